"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """A Parquet file stream over the folder ``path`` that files land in.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds each
    micro-batch and ``file_pattern`` (a glob such as ``rents*.parquet``) picks
    which files of the folder belong to the stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start ``writer`` with a checkpoint, process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
