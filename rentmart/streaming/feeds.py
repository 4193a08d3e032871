"""Streaming loads of the rate downloads and the quote feed.

Each micro-batch is parsed and appended with a key guard on the date, so the
first value seen for a date wins and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmart import schemas
from rentmart.operators import load
from rentmart.plans.warehouse import AppendTable
from rentmart.sources import feeds
from rentmart.streaming.common import file_stream, run_until_caught_up


def _added(spark: SparkSession, table: AppendTable) -> DataFrame:
    return AppendTable(table.name, table.schema, table.keys, table.write_path).read(spark)


def stream_rates_load(spark: SparkSession, downloads_path: str, rates: AppendTable, state_dir: str,
                      max_files_per_trigger: int | None = None,
        file_pattern: str | None = None) -> DataFrame:
    """Load arriving rate CSV downloads into ``rates``; return the rows this stream added."""
    stream = file_stream(spark, downloads_path, schemas.RATE_DOWNLOADS, max_files_per_trigger, file_pattern)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rates.insert_new(spark, load.new_rates(feeds.rates_csv(batch), rates.read(spark)))

    run_until_caught_up(stream.writeStream.foreachBatch(each_batch), f"{state_dir}/checkpoint")
    return _added(spark, rates)


def stream_close_load(spark: SparkSession, quotes_path: str, closes: AppendTable, state_dir: str,
                      max_files_per_trigger: int | None = None,
        file_pattern: str | None = None) -> DataFrame:
    """Load each arriving feed run's latest close into ``closes``; return the rows this stream added.

    Batches must hold whole runs (a run's bars arrive together).
    """
    stream = file_stream(spark, quotes_path, schemas.QUOTE_FEED, max_files_per_trigger, file_pattern)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        closes.insert_new(spark, load.new_closes(feeds.latest_close(batch), closes.read(spark)))

    run_until_caught_up(stream.writeStream.foreachBatch(each_batch), f"{state_dir}/checkpoint")
    return _added(spark, closes)
