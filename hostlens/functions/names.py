"""Column expressions for DNS names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_name(name: Column) -> Column:
    """The form under which DNS compares a name.

    ASCII letters are lower-cased and one trailing dot (the root label) is
    removed.  Other characters, non-ASCII letters and spaces included, are kept
    as they are: DNS itself only folds ASCII case.
    """
    return F.regexp_replace(F.translate(name, _ASCII_UPPER, _ASCII_LOWER), "\\.\\z", "")
