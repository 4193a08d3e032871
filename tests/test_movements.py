"""Change drivers, relative shifts and the rent map against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from rentmart import schemas
from rentmart.operators.areas import masked_area_code
from rentmart.operators.market import monthly_area_rent
from rentmart.operators.movements import cut_into_periods, relative_rent_shifts, rent_change_drivers
from rentmart.operators.rent_map import rent_map
from rentmart.sources.tables import Tables
from tests.fixtures import frames


def drivers(rents, codes):
    prices = defaultdict(lambda: defaultdict(dict))
    for prop, day, price in rents:
        if price is not None and prop in codes:
            for group in {codes[prop], "all"} - {None}:
                prices[group][day][prop] = price
    for group, days in prices.items():
        for before, day in itertools.pairwise(sorted(days)):
            old, new = days[before], days[day]
            both, mean, last = old.keys() & new.keys(), fmean(new.values()), fmean(old.values())
            parts = (None,) * 3
            if both:
                a, b = fmean(new[p] for p in both), fmean(old[p] for p in both)
                parts = (mean - a, a - b, b - last)
            yield group, day, before, mean, last, mean - last, len(both), *parts


def close(got, expected):
    got, expected = sorted(map(tuple, got), key=lambda r: r[:2]), sorted(expected, key=lambda r: r[:2])
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert [pytest.approx(x, abs=1e-6) if isinstance(x, float) else x for x in b] == list(a)


@pytest.mark.parametrize("made", [True, False])
def test_change_drivers(spark, small_dir, made):
    t = Tables(spark, small_dir)
    homes, rents, areas = frames(spark) if made else (t.homes, t.rents, t.area_codes)
    codes = {r.prop_id: r.area_code for r in masked_area_code(homes, areas).collect()}
    close(rent_change_drivers(rents, homes, areas).collect(), drivers(map(tuple, rents.collect()), codes))


def best_cut(values, shortest, penalty):
    """All ways to cut the series, the best by cost, number of periods and places of the cuts."""
    inner, found = range(1, len(values)), []
    for k in range(len(values)):
        for cuts in itertools.combinations(inner, k):
            parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, len(values)])]
            if k == 0 or min(map(len, parts)) >= shortest:
                cost = sum(sum((v - fmean(p)) ** 2 for v in p) for p in parts) + penalty * len(parts)
                found.append((round(cost, 11), len(parts), [0, *cuts]))
    return min(found)[2]


def test_cuts_are_the_best_of_all():
    rng = random.Random(4)
    series = [[rng.choice([0.0, 0.1, 0.2]) for _ in range(rng.randint(1, 11))] for _ in range(150)]
    for values in [*series, [0.0, 0.0, 0.0, 0.1, 0.2, 0.2, 0.2], [0.5] * 9]:
        assert cut_into_periods(values, 3, 0.005) == best_cut(values, 3, 0.005)


def test_relative_shifts(spark, small_dir):
    t = Tables(spark, small_dir)
    medians = {(r.area_code, r.month): r.median_price for r in monthly_area_rent(t.rents, t.homes, t.area_codes).collect()}
    series = defaultdict(list)
    for (area, month), price in sorted(medians.items()):
        if area != "all" and price and medians["all", month]:
            series[area].append((month, math.log(price / medians["all", month])))
    expected = []
    for area, months in series.items():
        starts, last = best_cut([x for _, x in months], 3, 0.005), None
        for a, b in itertools.pairwise([*starts, len(months)]):
            level = math.exp(fmean(x for _, x in months[a:b]))
            expected.append((area, months[a][0], months[b - 1][0], b - a, level, None if last is None else level / last - 1))
            last = level
    close(relative_rent_shifts(t.rents, t.homes, t.area_codes).collect(), expected)


def km(lat, lon, to_lat, to_lon):
    a, b, c, d = map(math.radians, (lat, lon, to_lat, to_lon))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_rent_map(spark):
    """Every cell of a coarse grid over the whole globe, with made-up homes at its borders and poles."""
    spots = [(51.4, -0.2), (51.4, -0.2), (52.3, 0.9), (10, 179.9), (10, -179.9), (89.9, 20), (-90, 0), (0, 0), (95, 0), (5, 185)]
    day = dt.date(2024, 1, 1)
    homes = [(i, "x", None, Decimal(la).quantize(Decimal("1e-8")), Decimal(lo).quantize(Decimal("1e-8"))) for i, (la, lo) in enumerate(spots)]
    rents = [(i, day, 1000 + 100 * i) for i in range(len(spots))] + [(0, dt.date(2023, 1, 1), 1), (99, day, 5)]
    homes.append((50, "no price", None, Decimal("51.4"), Decimal("-0.2")))
    rents.append((50, day, None))
    expected = []
    for row, column in itertools.product(range(-45, 45), range(-90, 90)):
        at = 2 * (row + 0.5), 2 * (column + 0.5)
        near = [(1 - (d / 300) ** 2, 1000 + 100 * i) for i, (la, lo) in enumerate(spots[:8]) if (d := km(la, lo, *at)) < 300]
        if near:
            expected.append((row, column, *at, len(near), sum(w * p for w, p in near) / sum(w for w, _ in near)))
    got = rent_map(spark.createDataFrame(rents, schemas.RENTS), spark.createDataFrame(homes, schemas.HOMES), cell=2.0, reach=300.0)
    close(got.collect(), expected)
    assert rent_map(spark.createDataFrame([], schemas.RENTS), spark.createDataFrame([], schemas.HOMES)).count() == 0
