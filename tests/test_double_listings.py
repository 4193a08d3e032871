"""Homes under several listing ids at once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rentmart import schemas
from rentmart.operators import double_listings
from rentmart.operators.double_listings import double_listed_homes
from tests.test_plan_shape import plan_text

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 5)
# Made-up homes: id, address, metres north of a corner, and rents on two dates.
LISTED = [
    (1, "Flat 2, 10 Oak Road, Harton, SW4", 0, 1500, 1500),
    (2, "flat 2  10 Oak Rd, Harton", 5, 1500, 1450),       # the first home, with a short form and without its area
    (3, "Flat 2, 10 Oak Raod, Harton, SW4", 10, None, 1450),  # letters swapped; meets the second at 1450
    (4, "Flat 3, 10 Oak Road, Harton, SW4", 0, 1500, 1500),   # another flat
    (5, "Flat 2, 10 Oak Road, Harton, SW4", 900, 1500, 1500),  # too far away
    (6, "Elm Lane, Harton", 300, 900, None), (7, "Elm Lane, Harton", 300, None, 900),  # one after the other
    (8, "", 300, 900, 900), (9, ", ", 300, 900, 900),     # no words to go by
]


def test_spellings_places_and_times(spark):
    homes = [(i, a, None, Decimal(f"{51.4 + north / 111_195:.8f}"), Decimal("-0.2")) for i, a, north, *_ in LISTED]
    rents = [(i, day, price) for i, _, _, *prices in LISTED for day, price in zip((D1, D2), prices)]
    got = double_listed_homes(spark.createDataFrame(rents, schemas.RENTS), spark.createDataFrame(homes, schemas.HOMES))
    assert sorted((r.home_id, r.prop_id, r.snapshots, r.first_date, r.last_date, r.listings) for r in got.collect()) == [
        (1, 1, 1, D1, D1, 2), (1, 2, 2, D1, D2, 2), (1, 3, 1, D2, D2, 2)]


def test_no_homes(spark):
    assert double_listed_homes(spark.createDataFrame([], schemas.RENTS), spark.createDataFrame([], schemas.HOMES)).count() == 0


def test_tasks_grow_with_the_texts(spark, monkeypatch):
    """However many homes there are, a task gets few keys, and its squares are whole. The streets are made up for the test."""
    streets = ["Oak Road", "Oak Raod", "Elm Lane", "Elm Lane", "Ash Grove"]
    homes = spark.createDataFrame([(i, f"{i // 5} {s}", None, Decimal("51.4"), Decimal("-0.2")) for i, s in enumerate(streets * 8)], schemas.HOMES)
    monkeypatch.setattr(double_listings, "KEYS_PER_TASK", 100)
    links = double_listings.similar_homes(homes, 0.0004)
    assert links.count() == 16
    letters = sum(len(s) - 1 for s in ("Oak Road", "Oak Raod", "Elm Lane", "Ash Grove")) * 8 * 4
    assert f"{1 + letters // 100}), REPARTITION_BY_NUM" in plan_text(links)
