"""A lookup join that stays balanced when a few keys carry most rows.

Joining log lines to a per-host table puts every line of one host in one
shuffle partition.  When one proxy sends a third of all requests, that task
does a third of the work.  Here the hot keys are split instead: a key whose
weight reaches ``hot_fraction`` of the total is hot, each of its fact rows
takes one of ``salts`` sub-keys from a hash of the row, and its dimension row
is copied once per sub-key.  Cold keys keep sub-key 0 and are not copied.

There can be at most ``1 / hot_fraction`` hot keys, so the list of them has a
proven size bound and is broadcast to tag the fact rows without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 64
DEFAULT_HOT_FRACTION = 0.001


def salted_left_join(facts: DataFrame, dim: DataFrame, key: str, weight: str,
                     salts: int = DEFAULT_SALTS, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """``facts`` left-joined to ``dim`` on ``key``; ``dim`` is unique on ``key``.

    ``weight`` is a column of ``dim`` giving the number of fact rows per key.
    """
    total = dim.select(F.sum(weight)).scalar()
    hot = (dim.filter(F.col(weight) >= total * F.lit(hot_fraction))
           .select(key, F.lit(True).alias("__hot")))
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    tagged = (facts.join(hot, key, "left")
              .withColumn("__salt", F.when(F.col("__hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
              .drop("__hot"))
    copies = (dim.join(hot, key, "left")
              .withColumn("__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                               .otherwise(F.array(F.lit(0)))))
              .drop("__hot"))
    return tagged.join(copies, [key, "__salt"], "left").drop("__salt")
