"""Streams over arriving result pages: running crawl counts and geocoded cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart import config, schemas
from rentmart.functions.text import parse_listing_id
from rentmart.plans.ingest import write_geocode_cache
from rentmart.sources.geocoder import geocoded_listings
from rentmart.sources.pages import card_fields, card_texts, listing_cards
from rentmart.streaming.common import file_stream, run_until_caught_up


def stream_crawl_counts(spark: SparkSession, pages_path: str, state_dir: str,
                        max_files_per_trigger: int | None = None,
        file_pattern: str | None = None) -> DataFrame:
    """Running cards, distinct listings and pages per crawl; returns the counts after catching up.

    Each micro-batch parses its pages once and writes one small row per page
    and per card (its listing id) into a folder named by the batch id,
    replacing it on a replay, so a batch counts once. The totals are an
    aggregation over those rows; late pages count under their own snapshot
    date.
    """
    stream = file_stream(spark, pages_path, schemas.LISTING_PAGES, max_files_per_trigger, file_pattern)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # One small row per page (card_pos 0 or NULL) and per card (its listing id).
        texts = card_texts(batch, ["snapshot_date", "search_id"], outer=True)
        rows = card_fields(texts, ["snapshot_date", "search_id", "card_pos"])
        is_page = F.coalesce(F.col("card_pos"), F.lit(0)) == 0
        (rows.select("snapshot_date", "search_id", is_page.alias("is_page"),
                     F.when(~is_page, parse_listing_id("raw_id")).alias("prop_id"))
         .write.mode("overwrite").parquet(f"{state_dir}/rows/batch_id={batch_id}"))

    run_until_caught_up(stream.writeStream.foreachBatch(each_batch), f"{state_dir}/checkpoint")
    return read_crawl_counts(spark, state_dir)


def read_crawl_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current totals: snapshot_date, search_id, cards, listings, pages."""
    rows = spark.read.parquet(f"{state_dir}/rows")
    return rows.groupBy("snapshot_date", "search_id").agg(
        F.count(F.when(~F.col("is_page"), 1)).alias("cards"),
        F.count_distinct("prop_id").alias("listings"),
        F.count(F.when(F.col("is_page"), 1)).alias("pages"))


def stream_geocode_enrich(spark: SparkSession, pages_path: str, responses: DataFrame, state_dir: str,
                          max_files_per_trigger: int | None = None,
        file_pattern: str | None = None) -> DataFrame:
    """Geocode the cards of arriving pages against a look-up table built once.

    A stream-static join written by the exactly-once Parquet file sink, so a
    replayed batch adds no rows. Returns the enriched cards written so far:
    page_id, card_pos, address, postcode, latitude, longitude.
    """
    cache = write_geocode_cache(spark, responses, f"{state_dir}/geocode_cache")
    stream = file_stream(spark, pages_path, schemas.LISTING_PAGES, max_files_per_trigger, file_pattern)
    enriched = geocoded_listings(listing_cards(stream), cache, config.LOOKUP_COPIES).select(
        "page_id", "card_pos", "address", "postcode", "latitude", "longitude")
    out = f"{state_dir}/enriched"
    run_until_caught_up(enriched.writeStream.format("parquet").option("path", out), f"{state_dir}/checkpoint")
    return spark.read.parquet(out)
