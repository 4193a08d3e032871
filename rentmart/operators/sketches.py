"""Approximate statistics with stated error bounds.

Spark's ``percentile_approx`` (a mergeable quantile summary, rank error at
most n / accuracy) and ``approx_count_distinct`` (HyperLogLog++) are built-in
aggregates with partial aggregation, so each task sends a small sketch, not
its rows, through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart import config
from rentmart.operators.areas import rents_with_area

# Quantile summary accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_area_median(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Approximate median rent per (date, listed area) and per (date, 'all'), with the exact row count."""
    rows = rents_with_area(rents, homes, areas)
    grouped = rows.groupingSets([["date", "area_code"], ["date"]], "date", "area_code").agg(
        F.count(F.lit(1)).cast("int").alias("num_properties"),
        F.percentile_approx("price", 0.5, ACCURACY).cast("int").alias("approx_median"),
        F.grouping_id().alias("_level"))
    overall = F.col("_level") == 1
    return (grouped.where(overall | F.col("area_code").isNotNull())
            .select("date", F.when(overall, F.lit(config.ALL_AREA)).otherwise(F.col("area_code")).alias("area_code"),
                    "num_properties", "approx_median"))


def approx_distinct_listings(rents: DataFrame) -> DataFrame:
    """Approximate distinct listings per calendar month: month, approx_listings."""
    return (rents.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("prop_id", DISTINCT_RSD).alias("approx_listings")))


def approx_price_deciles(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Approximate rent deciles 1..9 per listed area over all snapshots: area_code, decile, price."""
    rows = rents_with_area(rents, homes, areas).where(
        F.col("area_code").isNotNull() & F.col("price").isNotNull())
    levels = [k / 10 for k in range(1, 10)]
    per_area = rows.groupBy("area_code").agg(
        F.percentile_approx("price", levels, ACCURACY).alias("_q"))
    return per_area.select("area_code", F.posexplode("_q").alias("_pos", "price")).select(
        "area_code", (F.col("_pos") + 1).cast("int").alias("decile"), F.col("price").cast("int").alias("price"))


def heavy_hitter_queries(responses: DataFrame, share: float = 0.01) -> DataFrame:
    """Geocoder queries holding more than ``share`` of all logged calls: query, approx_calls.

    Counts are exact (so within any approximation bound): a count per query
    is combined map-side, then only queries above the threshold are kept.
    """
    total = responses.count()
    counts = responses.groupBy("query").agg(F.count(F.lit(1)).alias("approx_calls"))
    return counts.where(F.col("approx_calls") > F.lit(share * total))
