"""Whole loads and the mart refresh: reruns, retries after a stop, and atomic publishing."""

from __future__ import annotations

import pytest

from rentmart.operators import load
from rentmart.plans import ingest
from rentmart.sources.geocoder import geocode_cache
from rentmart.sources.tables import Tables


def _inputs(t):
    return ingest.RawInputs(t.listing_pages, t.geocode_responses, t.rate_downloads, t.quote_feed)


def _keys_unique(spark, tables):
    for name, table in tables.items():
        df = table.read(spark)
        assert df.count() == df.select(*table.keys).distinct().count(), name


def test_ingest_loads_candidates_then_nothing(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    tables = ingest.base_tables(small_dir, str(tmp_path / "tables"))
    audit = {r.table_name: (r.rows_before, r.rows_loaded, r.rows_after)
             for r in ingest.snapshot_ingest(spark, _inputs(t), tables, str(tmp_path / "run1")).collect()}
    assert set(audit) == {"homes", "rents", "interest_rates", "index_close"}
    for before, loaded, after in audit.values():
        assert before + loaded == after
    assert audit["homes"][0] == t.homes.count() and audit["rents"][0] == t.rents.count()
    again = {r.table_name: r.rows_loaded
             for r in ingest.snapshot_ingest(spark, _inputs(t), tables, str(tmp_path / "run2")).collect()}
    assert again == {"homes": 0, "rents": 0, "interest_rates": 0, "index_close": 0}
    _keys_unique(spark, tables)
    # every loaded rent belongs to a home
    orphans = tables["rents"].read(spark).join(tables["homes"].read(spark), "prop_id", "left_anti").count()
    assert orphans == t.rents.join(t.homes, "prop_id", "left_anti").count()


def test_retry_after_stop_between_writes(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    full = ingest.base_tables(small_dir, str(tmp_path / "full"))
    ingest.snapshot_ingest(spark, _inputs(t), full, str(tmp_path / "full_run"))

    broken = ingest.base_tables(small_dir, str(tmp_path / "broken"))
    cards, cache = load.parsed_cards(t.listing_pages), geocode_cache(t.geocode_responses)
    # The homes write succeeds, then the run stops before rents are written.
    broken["homes"].insert_new(spark, load.new_properties(load.property_candidates(cards, cache),
                                                          broken["homes"].read(spark)))
    audit = {r.table_name: r.rows_loaded for r in
             ingest.snapshot_ingest(spark, _inputs(t), broken, str(tmp_path / "retry")).collect()}
    assert audit["homes"] == 0 and audit["rents"] > 0
    for name in ("homes", "rents", "interest_rates", "index_close"):
        a = sorted(map(tuple, full[name].read(spark).collect()))
        b = sorted(map(tuple, broken[name].read(spark).collect()))
        assert a == b, name
