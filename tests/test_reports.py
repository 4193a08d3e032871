"""Reports on homes and areas, against reference SQL and small made-up histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rentmart import jobs, schemas
from rentmart.operators import reports
from rentmart.operators.market import listing_episodes
from rentmart.sources.tables import Tables
from tests.helpers import duckdb_over, same_rows

DAY = dt.date(2024, 1, 1)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_relisted_homes_match_reference_sql(spark, small_dir):
    t = Tables(spark, small_dir)
    same_rows(reports.relisted_homes(t.rents, t.homes), duckdb_over(small_dir), reports.RELISTED_HOMES_SQL)


def test_relisted_homes_follow_only_finished_listings(spark):
    # Made-up listings: 1 and 2 end on day 7, 3 starts that day, 4 later, 5 is next door.
    place = (None, Decimal("51.4"), Decimal("-0.1"))
    homes = spark.createDataFrame([(1, "1 Oak  Road", *place), (2, " 1 OAK road ", *place), (3, "1 oak road", *place),
                                   (4, "1 Oak Road", *place), (5, "2 Oak Road", *place)], schemas.HOMES)
    rents = spark.createDataFrame([(1, _day(0), 900), (1, _day(7), 1000), (2, _day(0), 800), (2, _day(7), 0),
                                   (3, _day(7), 1100), (4, _day(9), 1200), (5, _day(20), 700)], schemas.RENTS)
    found = [tuple(r) for r in reports.relisted_homes(rents, homes).collect()]
    assert found == [(4, 3, _day(7), _day(9), 2, 1100, 1200, pytest.approx(1200 / 1100 - 1))]


def test_time_to_let_matches_a_count_by_hand(spark, small_dir):
    t = Tables(spark, small_dir)
    days = [r.date for r in t.rents.select("date").distinct().collect()]
    known = {r.prop_id for r in t.homes.select("prop_id").collect()}
    episodes = [((e.end_date - e.start_date).days, (max(days) - e.end_date).days > 7)
                for e in listing_episodes(t.rents).collect() if e.prop_id in known and (e.start_date - min(days)).days > 7]
    expected, share = [], 1.0
    for n in sorted({d for d, ended in episodes if ended}):
        at_risk, ended = sum(d >= n for d, _ in episodes), sum(d == n and over for d, over in episodes)
        share *= 1 - ended / at_risk
        expected.append((n, at_risk, ended, pytest.approx(share)))
    rows = jobs.time_to_let(spark, small_dir).where("area_code = 'all'").orderBy("days").collect()
    assert expected and [tuple(r)[1:] for r in rows] == expected


def test_reports_take_empty_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    none = t.rents.limit(0)
    report = reports.area_market_report(none, t.homes, t.area_codes).collect()
    assert len(report) == t.area_codes.count() + 1 and all(r.listings == 0 and r.gone is None for r in report)
    assert reports.time_to_let(none, t.homes, t.area_codes).count() == 0
    assert reports.relisted_homes(none, t.homes).count() == 0


def test_append_rows_adds_exactly_the_new_prices(spark, small_dir):
    before, new = Tables(spark, small_dir).rents, jobs.new_prices(spark, small_dir)
    after = jobs.append_rows(spark, small_dir).select("prop_id", "date", "price")
    expected = before.select("prop_id", "date", "price").unionByName(new.select("prop_id", "date", "price"))
    assert new.count() and after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0
