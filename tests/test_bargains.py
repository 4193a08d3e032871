"""Bargain alerts from a stream against plain Python, however the rows are cut into batches."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from statistics import median

import pyarrow as pa
import pyarrow.parquet as pq

from rentmart import schemas
from rentmart.operators.areas import masked_area_code
from rentmart.sources.tables import Tables
from rentmart.streaming.bargains import read_bargain_alerts, stream_bargain_alerts


def expected(rents, codes):
    history, prices = defaultdict(dict), defaultdict(lambda: defaultdict(list))
    for prop, day, price in sorted(rents, key=lambda r: r[:2]):
        if codes.get(prop):
            history[prop][day] = price
            if price is not None:
                prices[codes[prop]][day].append(price)
    for prop, rows in history.items():
        last, known = None, None
        for day, price in rows.items():
            new = last is None or (day - last).days > 7
            before = None if new else known
            reason = "new" if new else "reduced" if price is not None and before is not None and price < before else None
            days = [d for d in prices[codes[prop]] if d < day]
            if reason and price is not None and days:
                middle = median(prices[codes[prop]][max(days)])
                if 10 * price <= 9 * middle:
                    yield prop, day, codes[prop], reason, before, price, middle
            last, known = day, price if price is not None else before


def land(folder, rows, cuts):
    """Files of the rows between the cuts, named and dated in order."""
    folder.mkdir(exist_ok=True)
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        path, part = folder / f"rents-{a:06d}.parquet", rows[a:b]
        pq.write_table(pa.table({"prop_id": pa.array([r[0] for r in part], pa.int64()), "date": pa.array([r[1] for r in part], pa.date32()),
                                 "price": pa.array([r[2] for r in part], pa.int32())}), path)
        os.utime(path, (1_700_000_000 + a, 1_700_000_000 + a))


def test_batches_within_dates_and_a_restart(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    codes = {r.prop_id: r.area_code for r in masked_area_code(t.homes, t.area_codes).collect()}
    rng = random.Random(2)
    # Cheaper and missing prices are made up, so that all cases occur.
    rows = [(r.prop_id, r.date, rng.choice([r.price, r.price, r.price and r.price * 3 // 4, None])) for r in t.rents.collect()]
    rows.sort(key=lambda r: (r[1], rng.random()))
    alerts = sorted(expected(rows, codes))
    assert {a[3] for a in alerts} == {"new", "reduced"}

    half, state = len(rows) // 2, str(tmp_path / "state")
    land(tmp_path / "rents", rows[:half], [half // 3, half // 2])
    stream_bargain_alerts(spark, str(tmp_path / "rents"), t.homes, t.area_codes, state, max_files_per_trigger=1)
    land(tmp_path / "rents", rows, [half // 3, half // 2, half, half + 40])
    stream_bargain_alerts(spark, str(tmp_path / "rents"), t.homes, t.area_codes, state, max_files_per_trigger=1)
    stream_bargain_alerts(spark, str(tmp_path / "rents"), t.homes, t.area_codes, state)
    assert sorted(map(tuple, read_bargain_alerts(spark, state).collect())) == alerts


def test_no_rows(spark, tmp_path):
    land(tmp_path / "rents", [], [])
    homes, areas = spark.createDataFrame([], schemas.HOMES), spark.createDataFrame([], schemas.AREA_CODES)
    assert stream_bargain_alerts(spark, str(tmp_path / "rents"), homes, areas, str(tmp_path / "state")).count() == 0
