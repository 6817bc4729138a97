"""Groups of members that ties join, directly or through others.

Two steps alternate until every member is tied to the smallest of its group alone:
each member ties its larger neighbours to its smallest one, then its smaller ones.
No step gathers the neighbours of a member in one place, so a member with very many
is no burden, and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.materialize import materialize


def _lowest(ties: DataFrame, node: str, other: str) -> DataFrame:
    return ties.groupBy(node).agg(F.min(other).alias("lowest"))


def smallest_members(ties: DataFrame) -> DataFrame:
    """``member, smallest`` for every member of ``ties`` (``one, other``) but the smallest of each group.

    Repeated ties, ties to oneself and loops change nothing.
    """
    ties = materialize(ties.filter("one != other").select(F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low"))
                       .distinct())
    while True:
        several = ties.groupBy("high").count().filter("count > 1")
        further = ties.join(ties.select(F.col("high").alias("low")), "low", "left_semi")
        if several.isEmpty() and further.isEmpty():
            return ties.select(F.col("high").alias("member"), F.col("low").alias("smallest"))
        both = ties.select(F.col("high").alias("node"), F.col("low").alias("other")).union(ties.select("low", "high"))
        # A member may itself be the smallest of its neighbourhood.
        ties = materialize(both.join(_lowest(both, "node", "other"), "node").filter("other > node")
                           .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low")).distinct())
        lowest = materialize(_lowest(ties, "high", "low"))
        ties = materialize(ties.join(lowest, "high").filter("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                           .union(lowest).distinct())
