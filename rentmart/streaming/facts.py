"""Keep the rent fact table current while price rows arrive.

A stateful streaming aggregation over the grouping sets (date, area) and
(date): the state holds, per group, the mergeable buffers of the exact median,
the sum and the counts, so a late row for an old date updates that date and a
replayed batch is counted once (the state store commits with the
checkpoint). The state is bounded by dates x areas, not by the rows. Each
epoch writes the whole (small) fact to its own folder; readers take the latest
complete epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart import config, schemas
from rentmart.operators.areas import masked_area_code
from rentmart.operators.facts import FACT_COLUMNS, fact_measures
from rentmart.streaming.common import file_stream, run_until_caught_up


def stream_area_fact(spark: SparkSession, rents_path: str, homes: DataFrame, areas: DataFrame,
                     state_dir: str, max_files_per_trigger: int | None = None,
        file_pattern: str | None = None) -> DataFrame:
    """Maintain property_fact from a stream of rent rows; return the fact after catching up."""
    coded = masked_area_code(homes, areas, ["prop_id", "postcode"]).select("prop_id", "area_code")
    rows = file_stream(spark, rents_path, schemas.RENTS, max_files_per_trigger, file_pattern) \
        .select("prop_id", "date", "price").join(coded, "prop_id", "inner")
    grouped = rows.groupingSets([["date", "area_code"], ["date"]], "date", "area_code") \
        .agg(*fact_measures(), F.grouping_id().alias("_level"))
    overall = F.col("_level") == 1
    fact = grouped.where(overall | F.col("area_code").isNotNull()).select(
        "date", F.when(overall, F.lit(config.ALL_AREA)).otherwise(F.col("area_code")).alias("area_code"),
        "avg_price", "median_price", "num_properties")
    out = f"{state_dir}/fact"

    def each_epoch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={batch_id:012d}")

    run_until_caught_up(fact.writeStream.outputMode("complete").foreachBatch(each_epoch),
                        f"{state_dir}/checkpoint")
    return read_stream_fact(spark, state_dir)


def read_stream_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact table as of the latest completed epoch."""
    all_epochs = spark.read.parquet(f"{state_dir}/fact")
    latest = all_epochs.agg(F.max("epoch")).first()[0]
    return all_epochs.where(F.col("epoch") == latest).select(*FACT_COLUMNS)
