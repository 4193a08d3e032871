"""Comparable rents against a search through all pairs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt
from statistics import median

from rentmart import schemas
from rentmart.operators.comparables import comparable_rents
from rentmart.sources.tables import Tables
from tests.test_plan_shape import plan_text


def away(a, b) -> float:
    (la, lo), (ma, mo) = (tuple(map(radians, map(float, p))) for p in (a, b))
    return 2 * asin(sqrt(sin((la - ma) / 2) ** 2 + cos(la) * cos(ma) * sin((lo - mo) / 2) ** 2))


def expected(rents, homes, n):
    last, places = max(d for _, d, _ in rents), {i: (la, lo) for i, _, _, la, lo in homes}
    now = {i: p for i, d, p in rents if d == last and i in places}
    for i, price in now.items():
        near = sorted((away(places[i], places[j]), j) for j, p in now.items() if j != i and p is not None)[:n]
        prices = [now[j] for _, j in near]
        middle = median(prices) if prices else None
        yield i, price, len(prices), middle, round(price / middle - 1, 9) if price is not None and middle else None


def check(spark, rents, homes, n):
    got = comparable_rents(spark.createDataFrame(rents, schemas.RENTS), spark.createDataFrame(homes, schemas.HOMES), n)
    rows = [(r.prop_id, r.price, r.comparables, r.median_price, None if r.difference is None else round(r.difference, 9)) for r in got.collect()]
    assert sorted(rows) == sorted(expected(rents, homes, n))


def test_towns_villages_poles_and_towers(spark):
    """Made-up homes: a dense town, scattered ones, both sides of the 180th meridian, and forty in one place."""
    rng, day = random.Random(8), dt.date(2024, 1, 1)
    spots = [(51.4 + rng.gauss(0, 0.01), -0.2 + rng.gauss(0, 0.01)) for _ in range(150)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    spots += [(10, 179.999), (10, -179.998), (10.001, 179.99), (90, 0), (89.9, 120), (89.9, -60)] + [(51.41, -0.21)] * 40
    homes = [(i, "x", None, Decimal(f"{la:.8f}"), Decimal(f"{lo:.8f}")) for i, (la, lo) in enumerate(spots)]
    rents = [(i, day, rng.choice([None, 0, *range(900, 3000, 7)])) for i in range(len(spots))] + [(0, dt.date(2023, 1, 1), 5), (9999, day, 1000)]
    check(spark, rents, homes, 10)
    check(spark, rents[:4], homes, 10)
    check(spark, [(1, day, None)], homes, 3)


def test_whole_table(spark, small_dir):
    t = Tables(spark, small_dir)
    check(spark, list(map(tuple, t.rents.collect())), list(map(tuple, t.homes.collect())), 10)


def test_no_rents(spark):
    assert comparable_rents(spark.createDataFrame([], schemas.RENTS), spark.createDataFrame([], schemas.HOMES)).count() == 0


def test_only_offers_within_reach_are_sorted(spark, small_dir):
    """The join of places and offers drops all that lies farther away than the nearest ones can."""
    t = Tables(spark, small_dir)
    conditions = [line for line in plan_text(comparable_rents(t.rents, t.homes)).splitlines() if line.startswith("Join condition")]
    assert any("<= reach" in line for line in conditions)
