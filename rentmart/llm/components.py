"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has the columns a and b of one ordered type, without nulls.
    Alternating star operations: every node's larger neighbours are hung on its
    smallest one, then its smaller neighbours likewise, until nothing moves.
    Chains shorten by half or more each time. Each step is written to ``folder``
    (shared storage), which cuts the lineage.
    """
    spark, step, before = links.sparkSession, 0, None
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # All links now lead from a node to a smaller one.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        small.write.parquet(f"{folder}/links_{step}")
        current = spark.read.parquet(f"{folder}/links_{step}")
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        step, before = step + 1, after
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root"), "root").distinct())
