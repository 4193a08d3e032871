"""A small hand-made data set with the cases that decide the mart's numbers.

Addresses and coordinates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rentmart import schemas

D1, D2 = dt.date(2023, 9, 1), dt.date(2023, 9, 4)

AREAS = [("SW4", "Clapham"), ("SW11", "Battersea")]

HOMES = [
    (1, "1 Oak Road", "SW11 1AA"),
    (2, "2 Elm Road", "SW11"),
    (3, "3 Ash Road", "SW4 7AB"),
    (4, "4 Fir Road", "SW6 2CD"),
    (5, "5 Yew Road", None),
    (6, "6 Bay Road", "SW11 5ZZ"),
]

# (prop_id, date, price); a missing pair has no row, None is a NULL price.
RENTS = [
    (1, D1, 2000), (1, D2, 2100),
    (2, D1, 2003),
    (3, D1, 1800), (3, D2, None),
    (4, D1, 3100), (4, D2, 3100),
    (5, D1, 2500), (5, D2, 2499),
    (6, D2, 2301),
]

EXPECTED_FACT = {
    (D1, "SW11"): (2001, 2001, 2),
    (D1, "SW4"): (1800, 1800, 1),
    (D1, "all"): (2280, 2003, 5),
    (D2, "SW11"): (2200, 2200, 2),
    (D2, "SW4"): (None, None, 1),
    (D2, "all"): (2500, 2400, 5),
}


def frames(spark):
    """homes, rents and area_codes DataFrames of the hand-made set."""
    homes = spark.createDataFrame(
        [(p, a, pc, Decimal("51.40000000") + Decimal(p) / 1000, Decimal("-0.15000000") - Decimal(p) / 1000)
         for p, a, pc in HOMES], schemas.HOMES)
    rents = spark.createDataFrame(RENTS, schemas.RENTS)
    areas = spark.createDataFrame(AREAS, schemas.AREA_CODES)
    return homes, rents, areas
