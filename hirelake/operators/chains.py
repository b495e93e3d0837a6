"""Follow links from row to row back to where they begin, in few steps however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sources.tables import stored


def chain_starts(steps: DataFrame) -> DataFrame:
    """``(node, start, distance)`` for rows ``(node, previous)``; ``previous`` is NULL where a chain begins.

    Every row points at an earlier one of its chain.  A step lets each row
    take over the pointer of the row it points at, which doubles the
    distance covered, so the number of steps grows with the logarithm of
    the longest chain.  Chains must not run in circles.
    """
    reached = stored(steps.select("node", F.coalesce("previous", "node").alias("start"),
                                  F.when(F.col("previous").isNull(), 0).otherwise(1).cast("bigint").alias("distance")), "chain")
    while True:
        further = reached.select(F.col("node").alias("at"), F.col("start").alias("further"), F.col("distance").alias("more"))
        moved = stored(reached.join(further, F.col("start") == F.col("at"))
                       .select("node", F.col("further").alias("start"), (F.col("distance") + F.col("more")).alias("distance"),
                               (F.col("more") > 0).alias("moved")), "chain")
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached
