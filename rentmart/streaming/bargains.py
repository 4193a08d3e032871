"""Alerts on new or reduced homes well below their area's rent, as rent rows arrive.

Rows arrive in date order; a batch may end within a date. All that a later batch
needs is small and written beside each batch: the listings seen in the last week,
and the price counts of each area's two latest dates. A batch reads only what the
one before it left and replaces only its own folders, so a replay or restart
repeats no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart import schemas
from rentmart.operators.areas import masked_area_code
from rentmart.streaming.common import file_stream, run_until_caught_up

OFF_MARKET_DAYS = 7

_LISTINGS = "prop_id long, date date, known int"
_PRICES = "area_code string, date date, price int, n long"
_ALERTS = "prop_id long, date date, area_code string, reason string, previous_price int, price int, area_median double"


def judged(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows with reason ('new', 'reduced' or NULL), previous_price and known.

    ``known`` is a listing's latest price since it was last new, that of the row
    included; ``seen`` holds it for the latest earlier row of each listing.
    """
    both = rows.withColumn("arrived", F.lit(True)).unionByName(
        seen.select("prop_id", "date", F.col("known").alias("price"), F.lit(False).alias("arrived")), allowMissingColumns=True)
    history = Window.partitionBy("prop_id").orderBy("date")
    since_new = Window.partitionBy("prop_id", "stay").orderBy("date")
    is_new = F.coalesce(F.datediff("date", F.lag("date").over(history)) > OFF_MARKET_DAYS, F.lit(True))
    return (both.withColumn("is_new", is_new).withColumn("stay", F.count_if("is_new").over(history))
            .withColumn("known", F.last("price", ignorenulls=True).over(since_new))
            .withColumn("previous_price", F.lag("known").over(since_new)).where("arrived")
            .withColumn("reason", F.when(F.col("is_new"), "new").when(F.col("price") < F.col("previous_price"), "reduced"))
            .select("prop_id", "date", "area_code", "price", "reason", "previous_price", "known"))


def earlier_medians(prices: DataFrame, rows: DataFrame) -> DataFrame:
    """For each area and date of ``rows``, the area's median on the latest earlier date with a price."""
    medians = prices.groupBy("area_code", "date").agg(F.percentile("price", F.lit(0.5), F.col("n")).alias("median"))
    days = rows.select("area_code", "date").distinct().join(medians, ["area_code", "date"], "full")
    before = Window.partitionBy("area_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("area_code", "date", F.last("median", ignorenulls=True).over(before).alias("area_median"))


def stream_bargain_alerts(spark: SparkSession, rents_path: str, homes: DataFrame, areas: DataFrame, state_dir: str, percent: int = 90,
                          max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Stream rent rows into alerts; return all alerts after catching up.

    A home is alerted on when it is new (not seen in the seven days before) or
    cheaper than at its last known price, and asks at most ``percent`` of its area's
    median on the latest earlier date. Columns: prop_id, date, area_code, reason,
    previous_price (NULL when new), price, area_median.
    """
    coded = masked_area_code(homes, areas).where("area_code is not null")
    stream = file_stream(spark, rents_path, schemas.RENTS, max_files_per_trigger, file_pattern)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        def path(name: str, number: int = batch_id) -> str:
            return f"{state_dir}/{name}/batch_id={number}"

        def left(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(path(name, batch_id - 1)) if batch_id else spark.createDataFrame([], schema)

        seen, counted = left("listings", _LISTINGS), left("prices", _PRICES)
        judged(batch.join(coded, "prop_id"), seen).write.mode("overwrite").parquet(path("rows"))
        rows = spark.read.parquet(path("rows"))

        listings = seen.unionByName(rows.select("prop_id", "date", "known")).groupBy("prop_id").agg(
            F.max("date").alias("date"), F.max_by("known", "date").alias("known"))
        latest = listings.agg(F.max("date")).first()[0]
        (listings.where(F.datediff(F.lit(latest).cast("date"), "date") <= OFF_MARKET_DAYS)
         .write.mode("overwrite").parquet(path("listings")))

        arrived = rows.where("price is not null").groupBy("area_code", "date", "price").agg(F.count(F.lit(1)).alias("n"))
        prices = counted.unionByName(arrived).groupBy("area_code", "date", "price").agg(F.sum("n").alias("n"))
        newest_first = Window.partitionBy("area_code").orderBy(F.desc("date"))
        days = prices.select("area_code", "date").distinct().withColumn("nth", F.row_number().over(newest_first)).where("nth <= 2")
        prices.join(days.drop("nth"), ["area_code", "date"]).write.mode("overwrite").parquet(path("prices"))

        cheap = F.col("price").cast("long") * 100 <= F.col("area_median") * percent
        (rows.where("reason is not null and price is not null").join(earlier_medians(prices, rows), ["area_code", "date"]).where(cheap)
         .select("prop_id", "date", "area_code", "reason", "previous_price", "price", "area_median")
         .write.mode("overwrite").parquet(path("alerts")))

    run_until_caught_up(stream.writeStream.foreachBatch(each_batch), f"{state_dir}/checkpoint")
    return read_bargain_alerts(spark, state_dir)


def read_bargain_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(_ALERTS).parquet(f"{state_dir}/alerts/*")
