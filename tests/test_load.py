"""Load candidates, validation, keyed inserts and the feed loads on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from rentmart import config, schemas
from rentmart.operators import dashboard, load

CARD_COLUMNS = ("page_id bigint, snapshot_date date, search_id int, page_no int, fetched_at timestamp, "
                "card_pos int, address string, prop_id bigint, price int, postcode string, "
                "latitude double, longitude double")
D1, D2 = dt.date(2023, 9, 1), dt.date(2023, 9, 4)
T1, T2 = dt.datetime(2023, 9, 1, 12), dt.datetime(2023, 9, 4, 12)


def _cards(spark, rows):
    return spark.createDataFrame(rows, CARD_COLUMNS)


def _card(page, day, ts, pos, prop, price, address="1 Oak Road", postcode="SW1 1AA", lat=51.5, lon=-0.1,
          page_no=1):
    return (page, day, 1, page_no, ts, pos, address, prop, price, postcode, lat, lon)


def test_first_card_wins_within_and_across_crawls(spark):
    cards = _cards(spark, [
        _card(2, D1, T1, 1, 10, 2100, address="Second page", page_no=2),
        _card(1, D1, T1, 5, 10, 2000, address="First page"),
        _card(1, D1, T1, 6, 10, 2050, address="Same page later"),
        _card(3, D2, T2, 1, 10, 1900, address="Next crawl"),
        _card(3, D2, T2, 2, None, 999, address="No id"),
    ])
    first = {r.prop_id: (r.page_id, r.card_pos, r.address) for r in load.property_candidates(cards).collect()}
    assert first == {10: (1, 5, "First page")}
    prices = {(r.prop_id, r.date): r.price for r in load.price_candidates(cards).collect()}
    assert prices == {(10, D1): 2000, (10, D2): 1900}


def test_new_properties_validate_and_never_update(spark):
    long_address = "x" * 101
    cards = _cards(spark, [
        _card(1, D1, T1, 1, 1, 2000, address="Known, new address"),
        _card(1, D1, T1, 2, 2, 2000),
        _card(1, D1, T1, 3, 3, 2000, address=long_address),
        _card(1, D1, T1, 4, 4, 2000, address=None),
        _card(1, D1, T1, 5, 5, 2000, postcode="SW1 1AA EXTRA"),
        _card(1, D1, T1, 6, 6, 2000, lat=None),
        _card(1, D1, T1, 7, 7, 2000, postcode=None),
        _card(2, D2, T2, 1, 3, 2000, address="Valid later, still rejected"),
    ])
    homes = cards.sparkSession.createDataFrame(
        [(1, "Stored address", "SW1 1AA", Decimal("51.5"), Decimal("-0.1"))], schemas.HOMES)
    cands = load.property_candidates(cards)
    new = {r.prop_id: r.address for r in load.new_properties(cands, homes).collect()}
    assert new == {2: "1 Oak Road", 7: "1 Oak Road"}
    rents = cards.sparkSession.createDataFrame([(2, D1, 1500)], schemas.RENTS)
    properties = load.judged_properties(cands, homes)
    judged = load.judged_prices(load.price_candidates(cards), rents.select("prop_id", "date"), properties)
    rejected = {(r.table_name, r.prop_id, r.reason) for r in load.constraint_violations(cards, properties, judged).collect()}
    assert rejected == {("homes", 3, "address_too_long"), ("homes", 4, "address_null"),
                        ("homes", 5, "postcode_too_long"), ("homes", 6, "coordinates_null"),
                        ("rents", 3, "orphan"), ("rents", 4, "orphan"), ("rents", 5, "orphan"),
                        ("rents", 6, "orphan")}
    known = homes.select("prop_id").unionByName(load.new_properties(cands, homes).select("prop_id"))
    prices = {(r.prop_id, r.date) for r in load.new_prices(load.price_candidates(cards), rents, known).collect()}
    assert prices == {(1, D1), (7, D1)} == {(r.prop_id, r.date) for r in load.accepted_prices(judged).collect()}


def test_rates_high_water(spark):
    empty = spark.createDataFrame([], schemas.INTEREST_RATES)
    assert load.rates_high_water(empty, dt.date(2023, 9, 8)).first().high_water == dt.date(2023, 9, 1)
    some = spark.createDataFrame([(dt.date(2023, 9, 5), Decimal("5"))], schemas.INTEREST_RATES)
    assert load.rates_high_water(some, dt.date(2023, 9, 8)).first().high_water == dt.date(2023, 9, 5)


def test_as_of_join(spark):
    dates = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 10),), (dt.date(2023, 1, 12),)], "date date")
    series = spark.createDataFrame([(dt.date(2023, 1, 5), 1.0), (dt.date(2023, 1, 10), 2.0)], "date date, v double")
    got = sorted(tuple(r) for r in dashboard.as_of(dates, series, ["v"], "v_date").collect())
    assert got == [(dt.date(2023, 1, 1), None, None), (dt.date(2023, 1, 10), dt.date(2023, 1, 10), 2.0),
                   (dt.date(2023, 1, 12), dt.date(2023, 1, 10), 2.0)]


def test_lifetimes_keep_null_first_price_and_zero_rents_are_safe(spark):
    from rentmart.operators import market, models
    rents = spark.createDataFrame([(1, dt.date(2023, 1, 2), None), (1, dt.date(2023, 2, 6), 1000),
                                   (2, dt.date(2023, 1, 2), 0), (2, dt.date(2023, 2, 6), 900)], schemas.RENTS)
    life = {r.prop_id: (r.first_price, r.last_price) for r in market.listing_lifetimes(rents).collect()}
    assert life == {1: (None, 1000), 2: (0, 900)}
    assert models.repeat_rent_index(rents).count() == 0
    homes = spark.createDataFrame([(1, "a", "SW1 1AA", Decimal("1"), Decimal("1")),
                                   (2, "b", "SW1 1AB", Decimal("1"), Decimal("1"))], schemas.HOMES)
    areas = spark.createDataFrame([("SW1", "Somewhere")], schemas.AREA_CODES)
    change = market.month_over_month_change(market.monthly_area_rent(rents, homes, areas)).collect()
    assert len(change) == 4
