"""The fact table, dimensions, snapshot and dashboard numbers on the hand-made set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentmart.operators import dashboard, facts
from rentmart.sources.areas import AreaListError, area_dim, area_seed
from tests.fixtures import D1, D2, EXPECTED_FACT, frames


def test_property_fact(spark):
    homes, rents, areas = frames(spark)
    got = {(r.date, r.area_code): (r.avg_price, r.median_price, r.num_properties)
           for r in facts.property_fact(rents, homes, areas).collect()}
    assert got == EXPECTED_FACT


def test_fact_union_of_branches_equals_one_pass(spark):
    homes, rents, areas = frames(spark)
    union = facts.area_fact(rents, homes, areas).unionByName(facts.overall_fact(rents, homes))
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, facts.property_fact(rents, homes, areas).collect()))


def test_fact_does_not_depend_on_partitioning(spark):
    homes, rents, areas = frames(spark)
    base = sorted(map(tuple, facts.property_fact(rents, homes, areas).collect()))
    for n in (1, 3, 7):
        again = facts.property_fact(rents.repartition(n), homes.repartition(n), areas)
        assert sorted(map(tuple, again.collect())) == base


def test_lower_case_postcode_is_listed_in_list_spelling(spark):
    homes, rents, areas = frames(spark)
    homes = homes.withColumn("postcode", F.when(F.col("prop_id") == 1, F.lit("sw11 1aa")).otherwise(F.col("postcode")))
    got = {(r.date, r.area_code) for r in facts.area_fact(rents, homes, areas).collect()}
    assert (D1, "SW11") in got and all(code in ("SW11", "SW4") for _, code in got)


def test_current_properties_and_date_dim(spark):
    homes, rents, areas = frames(spark)
    cur = {r.prop_id: (r.area_code, r.price, r.date) for r in facts.current_properties(rents, homes, areas).collect()}
    assert cur == {1: ("SW11", 2100, D2), 3: ("SW4", None, D2), 4: (None, 3100, D2), 5: (None, 2499, D2),
                   6: ("SW11", 2301, D2)}
    dd = sorted(tuple(r) for r in facts.date_dim(rents).collect())
    assert dd == [(D1, "September", 2023), (D2, "September", 2023)]


def test_histogram_and_district_means(spark):
    homes, rents, areas = frames(spark)
    cur = facts.current_properties(rents, homes, areas)
    hist = {r.binned_price: r.num_listings for r in dashboard.price_histogram(cur).collect()}
    assert hist == {2200: 1, 2400: 2, 3200: 1, None: 1}
    means = {r.district: (r.num_listings, r.avg_price) for r in dashboard.district_avg_price(cur, areas).collect()}
    assert means == {"Battersea": (2, 2200.5), "Clapham": (1, None)}


def test_rent_trend_filters_and_labels(spark):
    homes, rents, areas = frames(spark)
    fact = facts.property_fact(rents, homes, areas)
    rows = dashboard.rent_trend(fact, areas, ["all", "SW4"]).collect()
    assert {(r.area_code, r.district, r.month, r.year) for r in rows} == {
        ("all", "all districts", "September", 2023), ("SW4", "Clapham", "September", 2023)}
    assert len(dashboard.rent_trend(fact, areas).collect()) == len(EXPECTED_FACT)


def test_medians_per_row(spark):
    homes, rents, areas = frames(spark)
    by_date = {(r.prop_id, r.date): r.median_price for r in facts.date_median_window(rents, homes).collect()}
    assert by_date[(3, D2)] == 2400.0 and by_date[(1, D1)] == 2003.0
    by_area = {(r.prop_id, r.date): r.median_price for r in facts.area_median_window(rents, homes, areas).collect()}
    assert by_area[(1, D1)] == 2001.5 and by_area[(3, D2)] is None


def test_mart_checks_hold(spark):
    homes, rents, areas = frames(spark)
    rows = facts.mart_checks(facts.property_fact(rents, homes, areas)).collect()
    assert {r.date: (r.all_count, r.area_count_sum, r.areas, r.holds) for r in rows} == {
        D1: (5, 3, 2, True), D2: (5, 3, 2, True)}


@pytest.mark.parametrize("bad", [
    [("SW4", "Clapham"), ("sw4", "Clapham again")],
    [("all", "Everything")],
    [(None, "Nowhere")],
    [("SW111", "Too long code")],
    [("SW4", "A district name that is long")],
    [("SW4", None)],
])
def test_area_list_refused(spark, bad):
    areas = spark.createDataFrame(bad, "area_code string, district string")
    with pytest.raises(AreaListError):
        area_seed(areas)


def test_area_dim_adds_all(spark):
    _, _, areas = frames(spark)
    assert sorted(tuple(r) for r in area_dim(areas).collect()) == [
        ("SW11", "Battersea"), ("SW4", "Clapham"), ("all", "all districts")]


def test_table_scan_refuses_misfit(spark, tmp_path):
    from rentmart import schemas
    from rentmart.sources.tables import read_table
    good = tmp_path / "good"
    spark.createDataFrame([(1, "a", None, 1.5, 2.5)],
                          "prop_id int, address string, postcode string, latitude double, longitude double") \
        .write.parquet(str(good))
    with pytest.raises(ValueError, match="latitude"):
        read_table(spark, str(good), schemas.HOMES, "homes")
    missing = tmp_path / "missing"
    spark.createDataFrame([(1, "a")], "prop_id bigint, address string").write.parquet(str(missing))
    with pytest.raises(ValueError, match="missing column postcode"):
        read_table(spark, str(missing), schemas.HOMES, "homes")


def test_indicators_keep_dates_without_homes(spark):
    import datetime as dt
    from decimal import Decimal

    from rentmart import schemas
    homes, rents, areas = frames(spark)
    orphan_day = dt.date(2023, 9, 8)
    rents = rents.unionByName(spark.createDataFrame([(99, orphan_day, 1000)], schemas.RENTS))
    rates = spark.createDataFrame([(dt.date(2023, 9, 2), Decimal("5.1"))], schemas.INTEREST_RATES)
    closes = spark.createDataFrame([(dt.date(2023, 8, 31), Decimal("450.5"))], schemas.INDEX_CLOSE)
    fact = facts.property_fact(rents, homes, areas)
    rows = {r.date: r for r in dashboard.rent_with_indicators(fact, rates, closes, rents).collect()}
    assert set(rows) == {D1, D2, orphan_day}
    assert rows[orphan_day].num_properties is None and rows[orphan_day].rate_date == dt.date(2023, 9, 2)
    assert rows[D1].rate is None and rows[D1].close_date == dt.date(2023, 8, 31)
    assert rows[D2].avg_price == 2500
