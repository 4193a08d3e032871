"""The scheduled run: load everything stored, then refresh the mart only after success.

Each step is retried once. The load is idempotent (key-guarded inserts) and
the refresh publishes a new version only when all its writes succeeded, so a
retry or a second run on the same inputs changes nothing further.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rentmart.plans.ingest import RawInputs, snapshot_ingest
from rentmart.plans.mart import mart_refresh, read_mart_table
from rentmart.plans.warehouse import AppendTable

log = logging.getLogger(__name__)


def _with_retry(step, name: str, retries: int = 1):
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            log.warning("%s failed; retrying", name, exc_info=True)
    return None


def scheduled_run(spark: SparkSession, inputs: RawInputs, tables: dict[str, AppendTable], areas: DataFrame,
                  work_dir: str, mart_root: str, retries: int = 1) -> DataFrame:
    """Ingest, then refresh; return the refreshed property_fact as published."""
    _with_retry(lambda: snapshot_ingest(spark, inputs, tables, work_dir), "ingest", retries)
    _with_retry(lambda: mart_refresh(spark, tables["rents"].read(spark), tables["homes"].read(spark), areas,
                                     mart_root), "mart refresh", retries)
    return read_mart_table(spark, mart_root, "property_fact")
