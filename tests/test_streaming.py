"""Streaming jobs give the batch result whatever the batch split, and restart cleanly."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentmart import config, jobs
from rentmart.functions import parse_listing_id
from rentmart.operators import facts, load
from rentmart.sources.geocoder import geocode_cache, geocoded_listings
from rentmart.sources.pages import listing_cards
from rentmart.sources.tables import Tables
from rentmart.streaming import facts as stream_facts
from rentmart.streaming import pages as stream_pages
from tests.helpers import TABLES, canon


def _land(src: str, folder, sort_keys, parts: int, start: int = 0, stop: int | None = None,
          prefix: str = "part", first_time: int = 1_700_000_000) -> str:
    """Write the rows of ``src`` in ``sort_keys`` order as ``parts`` files, oldest first."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(k, "ascending") for k in sort_keys]))
    folder.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(start, parts if stop is None else stop):
        path = folder / f"{prefix}-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (first_time + i, first_time + i))
    return str(folder)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _expected_stream_rents(spark, small_dir):
    """The batch load with arrival order, which the stream must reproduce."""
    t = Tables(spark, small_dir)
    cards = load.card_table(t.listing_pages, t.geocode_responses)
    cands = load.property_candidates(cards, order=config.ARRIVAL_ORDER)
    props = load.new_properties(cands, t.homes)
    known = t.homes.select("prop_id").unionByName(props.select("prop_id"))
    return load.new_prices(load.price_candidates(cards, config.ARRIVAL_ORDER), t.rents, known)


def test_stream_area_fact_equals_batch(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    landing = _land(f"{small_dir}/rents.parquet", tmp_path / "rents", ["prop_id"], parts=3)
    got = stream_facts.stream_area_fact(spark, landing, t.homes, t.area_codes, str(tmp_path / "state"),
                                        max_files_per_trigger=1)
    cols = ["date", "area_code", "avg_price", "median_price", "num_properties"]
    assert _rows(got, cols) == _rows(facts.property_fact(t.rents, t.homes, t.area_codes), cols)


def test_stream_page_counts_and_enrichment(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    landing = _land(f"{small_dir}/listing_pages.parquet", tmp_path / "pages", ["fetched_at", "page_id"], parts=3)
    got = stream_pages.stream_crawl_counts(spark, landing, str(tmp_path / "c"), max_files_per_trigger=1)
    cards = listing_cards(t.listing_pages).withColumn("prop_id", parse_listing_id("raw_id"))
    exp = (t.listing_pages.groupBy("snapshot_date", "search_id").agg(F.count(F.lit(1)).alias("pages"))
           .join(cards.groupBy("snapshot_date", "search_id").agg(
               F.count(F.lit(1)).alias("cards"), F.count_distinct("prop_id").alias("listings")),
               ["snapshot_date", "search_id"], "left")
           .select("snapshot_date", "search_id", F.coalesce("cards", F.lit(0)).alias("cards"),
                   F.coalesce("listings", F.lit(0)).alias("listings"), "pages"))
    cols = ["snapshot_date", "search_id", "cards", "listings", "pages"]
    assert _rows(got, cols) == _rows(exp, cols)

    enriched = stream_pages.stream_geocode_enrich(spark, landing, t.geocode_responses, str(tmp_path / "e"),
                                                  max_files_per_trigger=2)
    batch = geocoded_listings(listing_cards(t.listing_pages), geocode_cache(t.geocode_responses))
    cols = ["page_id", "card_pos", "address", "postcode", "latitude", "longitude"]
    assert _rows(enriched, cols) == _rows(batch, cols)


def test_stream_listing_episodes_equal_batch(spark, small_dir, tmp_path):
    from rentmart.operators import market
    from rentmart.streaming import episodes as stream_episodes
    t = Tables(spark, small_dir)
    # Rows land ordered by listing, not by date, so later files carry earlier
    # dates; then part of the rows arrive a second time.
    landing = _land(f"{small_dir}/rents.parquet", tmp_path / "rents", ["prop_id", "date"], parts=3)
    _land(f"{small_dir}/rents.parquet", tmp_path / "rents", ["date"], parts=2, start=1, prefix="again",
          first_time=1_700_000_100)
    got = stream_episodes.stream_listing_episodes(spark, landing, str(tmp_path / "state"), max_files_per_trigger=1)
    cols = ["prop_id", "episode", "start_date", "end_date", "snapshots", "min_price", "max_price"]
    assert _rows(got, cols) == _rows(market.listing_episodes(t.rents), cols)


@pytest.mark.parametrize("job", ["incremental_ingest", "stream_rates_load", "stream_close_load", "stream_area_fact", "stream_bargain_alerts", "stream_crawl_counts", "stream_geocode_enrich", "stream_listing_episodes"])
def test_tables_of_many_files(spark, small_dir, tmp_path, job):
    """A table may be one file or a folder of files; a stream reads either whole."""
    for name in TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        for i in range(2):
            half = table.num_rows // 2
            pq.write_table(table.slice(i * half, None if i else half), tmp_path / f"{name}.parquet" / f"part-{i}.parquet")
    run = getattr(jobs, job)
    expected = canon(run(spark, small_dir).collect())
    assert expected and canon(run(spark, str(tmp_path)).collect()) == expected
