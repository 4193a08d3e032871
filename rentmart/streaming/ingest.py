"""Incremental load of arriving result pages into homes and rents.

Each micro-batch of pages is turned into cards, geocoded from a look-up table
built once, and loaded like the batch load, with card order replaced by
arrival order (fetched_at, page_id, card_pos). The tables themselves are the
state: each batch is compared with them first, so one replayed after a crash adds
nothing twice, and a listing whose first-arriving card was invalid is remembered in
a rejected-ids table so that its later cards add neither a home nor prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentmart import config, schemas
from rentmart.operators import load
from rentmart.plans.ingest import judge_listings, write_geocode_cache
from rentmart.plans.mart import mart_refresh
from rentmart.plans.warehouse import AppendTable
from rentmart.streaming.common import file_stream, run_until_caught_up

REJECTED_IDS = T.StructType([T.StructField("prop_id", T.LongType())])


def load_page_batch(spark: SparkSession, pages: DataFrame, batch_id: int, cache: DataFrame,
                    homes: AppendTable, rents: AppendTable, rejected: AppendTable, state_dir: str) -> None:
    """Load one micro-batch of pages: rejected ids, then new homes, then new rents.

    Listings rejected earlier are none of the batch's candidates, so neither they nor their prices are accepted.
    """
    open_cards = load.parsed_cards(pages).join(rejected.read(spark), "prop_id", "left_anti")
    found = judge_listings(open_cards, cache, homes.read(spark), rents.read(spark), f"{state_dir}/batches/{batch_id}", config.ARRIVAL_ORDER)
    rejected.append(found.properties.where("not known and reason is not null"))
    homes.append(load.accepted_properties(found.properties))
    rents.append(load.accepted_prices(found.prices))


def incremental_ingest(spark: SparkSession, pages_path: str, responses: DataFrame, homes: AppendTable,
                       rents: AppendTable, state_dir: str, areas: DataFrame | None = None,
                       mart_root: str | None = None, max_files_per_trigger: int | None = None,
        file_pattern: str | None = None) -> DataFrame:
    """Stream the pages under ``pages_path`` into homes and rents until caught up.

    Returns the rent rows this stream has added (the rows appended to
    ``rents.write_path``). When ``mart_root`` is given the mart is refreshed
    after the stream has caught up.
    """
    cache = write_geocode_cache(spark, responses, f"{state_dir}/geocode_cache")
    rejected = AppendTable("rejected_ids", REJECTED_IDS, ["prop_id"], f"{state_dir}/rejected_ids")
    stream = file_stream(spark, pages_path, schemas.LISTING_PAGES, max_files_per_trigger, file_pattern)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_page_batch(spark, batch, batch_id, cache, homes, rents, rejected, state_dir)

    run_until_caught_up(stream.writeStream.foreachBatch(each_batch), f"{state_dir}/checkpoint")
    if mart_root is not None and areas is not None:
        mart_refresh(spark, rents.read(spark), homes.read(spark), areas, mart_root)
    added = AppendTable("rents_added", schemas.RENTS, ["prop_id", "date"], rents.write_path)
    return added.read(spark).select(F.col("prop_id"), F.col("date"), F.col("price"))
