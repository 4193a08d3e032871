"""Physical plans: no Python in the hot paths, no cartesian products, filters at the scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from rentmart import jobs, schemas
from rentmart.operators.load import parsed_cards
from rentmart.sources import geocoder
from rentmart.sources.geocoder import geocode_cache
from rentmart.sources.pages import listing_cards
from rentmart.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    jobs.property_fact, jobs.current_properties, jobs.listing_cards, jobs.geocoded_listings,
    jobs.new_properties, jobs.monthly_area_rent, jobs.rolling_median_rent, jobs.market_flow,
    jobs.rent_with_indicators, jobs.price_outliers, jobs.geocode_failures, jobs.nearest_listed_area,
], ids=lambda j: j.__name__)
def test_no_python_and_no_pairwise_join(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in PYTHON_NODES + PAIRWISE_NODES:
        assert node not in text, node


def test_latest_date_filter_reaches_scan(spark, small_dir):
    text = plan_text(jobs.latest_prices(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date," in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.property_fact(spark, small_dir))
    assert "ReadSchema: struct<prop_id:bigint,postcode:string>" in text
    assert "address" not in text


def test_fact_aggregates_partially_before_shuffle(spark, small_dir):
    text = plan_text(jobs.property_fact(spark, small_dir))
    assert "partial_percentile" in text


def test_pages_are_scanned_once_for_each_element(spark, small_dir):
    """A filter on ids and addresses doesn't repeat the search for their tags."""
    text = plan_text(jobs.address_drift(spark, small_dir))
    searches = text.count("regexp_extract(chunk") + text.count("regexp_substr(chunk")
    assert searches == 2


def test_each_attribute_is_searched_once(spark, small_dir):
    text = plan_text(jobs.listing_cards(spark, small_dir))
    assert [text.count(f"regexp_extract({tag}") for tag in ("_anchor", "_address")] == [1, 1]
    assert "RLIKE" not in text


@pytest.fixture
def many_splits(spark):
    """Reads files in many splits, although each file has its rows in one piece, which a single task reads."""
    conf = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_pages_stored_in_one_piece_are_shared_out(spark, tmp_path, many_splits):
    rows = [(i, dt.date(2024, 1, 1), 1, i, dt.datetime(2024, 1, 1), f'<p class="l-searchResult">{random.Random(i).randbytes(4000).hex()}') for i in range(60)]
    pages = spark.createDataFrame(rows, schemas.LISTING_PAGES)
    pages.coalesce(1).write.parquet(f"{tmp_path}/pages")
    cards = listing_cards(spark.read.parquet(f"{tmp_path}/pages")).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in cards) == 60 and len(cards) > 8


def test_responses_are_shared_out_before_they_are_parsed_and_sorted(spark, small_dir, many_splits, monkeypatch):
    plans = []
    monkeypatch.setattr(geocoder, "staged", lambda df: plans.append(plan_text(df)) or df)
    geocode_cache(Tables(spark, small_dir).geocode_responses)
    dealt = [line for line in plans[0].splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 1 and "query" in dealt[0] and "fetched_at" in dealt[0]
