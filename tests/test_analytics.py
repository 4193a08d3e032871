"""Approximate statistics within their bounds, models against brute force, quality reports."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from rentmart import jobs
from tests import brute


def _table(small_dir, name):
    return pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()


def _area_rows(small_dir):
    """(prop_id, date, price, listed area or None) of rents joined to homes, in pure Python."""
    areas = {a["area_code"].upper(): a["area_code"] for a in _table(small_dir, "area_codes")}
    homes = {}
    for h in _table(small_dir, "homes"):
        pc = h["postcode"]
        outward = None if pc is None else pc.split(" ", 1)[0]
        homes[h["prop_id"]] = areas.get(outward.upper()) if outward is not None else None
    return [(r["prop_id"], r["date"], r["price"], homes[r["prop_id"]])
            for r in _table(small_dir, "rents") if r["prop_id"] in homes]


def _within_rank(value, prices, target_rank, tolerance):
    ranks = [i + 1 for i, p in enumerate(sorted(prices)) if p == value]
    return any(abs(r - target_rank) <= tolerance for r in ranks)


def test_approx_area_median_rank_bound(spark, small_dir):
    groups = defaultdict(list)
    counts = Counter()
    for _, d, price, area in _area_rows(small_dir):
        for key in ([(d, area)] if area else []) + [(d, "all")]:
            counts[key] += 1
            if price is not None:
                groups[key].append(price)
    rows = jobs.approx_area_median(spark, small_dir).collect()
    assert {(r.date, r.area_code) for r in rows} == set(counts)
    for r in rows:
        key = (r.date, r.area_code)
        assert r.num_properties == counts[key]
        prices = groups.get(key, [])
        if not prices:
            assert r.approx_median is None
        else:
            n = len(prices)
            assert _within_rank(r.approx_median, prices, n / 2, 0.01 * n + 1)


def test_approx_deciles_rank_bound_and_order(spark, small_dir):
    groups = defaultdict(list)
    for _, _, price, area in _area_rows(small_dir):
        if area and price is not None:
            groups[area].append(price)
    rows = sorted(jobs.approx_price_deciles(spark, small_dir).collect(), key=lambda r: (r.area_code, r.decile))
    assert {r.area_code for r in rows} == set(groups)
    last = {}
    for r in rows:
        n = len(groups[r.area_code])
        assert _within_rank(r.price, groups[r.area_code], r.decile * n / 10, 0.01 * n + 1)
        assert r.price >= last.get(r.area_code, -math.inf)
        last[r.area_code] = r.price


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = defaultdict(set)
    for r in _table(small_dir, "rents"):
        exact[r["date"].replace(day=1)].add(r["prop_id"])
    got = {r.month: r.approx_listings for r in jobs.approx_distinct_listings(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for month, ids in exact.items():
        assert abs(got[month] - len(ids)) <= 0.05 * len(ids)


def test_heavy_hitters_bounds(spark, small_dir):
    calls = Counter(r["query"] for r in _table(small_dir, "geocode_responses"))
    n = sum(calls.values())
    got = {r.query: r.approx_calls for r in jobs.heavy_hitter_queries(spark, small_dir).collect()}
    for q, c in calls.items():
        if c > 0.01 * n:
            assert q in got and c <= got[q] <= c + 0.001 * n
        if c <= 0.009 * n:
            assert q not in got


def test_repeat_rent_index_matches_least_squares(spark, small_dir):
    by_prop = defaultdict(list)
    for r in _table(small_dir, "rents"):
        if r["price"] is not None:
            by_prop[r["prop_id"]].append((r["date"], r["price"]))
    pairs = []
    for rows in by_prop.values():
        rows.sort()
        for (d1, p1), (d2, p2) in zip(rows, rows[1:]):
            m1, m2 = d1.replace(day=1), d2.replace(day=1)
            if m1 != m2:
                pairs.append((m1, m2, math.log(p2 / p1)))
    months = sorted({m for a, b, _ in pairs for m in (a, b)})
    got = {r["month"]: (r["pairs"], r["index"]) for r in jobs.repeat_rent_index(spark, small_dir).collect()}
    # connected component of the first month
    comp, frontier = {months[0]}, [months[0]]
    while frontier:
        m = frontier.pop()
        for a, b, _ in pairs:
            for x, y in ((a, b), (b, a)):
                if x == m and y not in comp:
                    comp.add(y)
                    frontier.append(y)
    cm = sorted(comp)
    idx = {m: i for i, m in enumerate(cm)}
    design = np.zeros((len(pairs), len(cm)))
    y = np.zeros(len(pairs))
    for k, (a, b, v) in enumerate(pairs):
        if a in idx and b in idx:
            design[k, idx[b]] += 1
            design[k, idx[a]] -= 1
            y[k] = v
    x = np.zeros(len(cm))
    if len(cm) > 1:
        x[1:] = np.linalg.lstsq(design[:, 1:], y, rcond=None)[0]
    assert set(got) == set(cm)
    assert got[cm[0]][1] == 100.0
    for m in cm:
        touching = sum(1 for a, b, _ in pairs if m in (a, b))
        assert got[m][0] == touching
        assert abs(got[m][1] - 100 * math.exp(x[idx[m]])) < 1e-6 * got[m][1]


def test_nearest_area_and_clusters(spark, small_dir):
    rows = jobs.nearest_listed_area(spark, small_dir).collect()
    assert all(r.area_code is not None and r.distance >= 0 for r in rows)
    clusters = jobs.location_clusters(spark, small_dir).collect()
    homes = _table(small_dir, "homes")
    assert len(clusters) == len(homes)
    assert len({r.cluster for r in clusters}) <= 14


def test_rent_forecast_one_row_per_area(spark, small_dir):
    df = jobs.rent_forecast(spark, small_dir)
    assert df.columns == ["area_code", "month", "last_month", "last_median", "rate", "forecast_median"]
    rows = df.collect()
    assert len({r.area_code for r in rows}) == len(rows)
    assert all(r.month > r.last_month and r.forecast_median is not None for r in rows)


def test_regression_matches_numpy(spark, small_dir):
    r = jobs.rent_rate_regression(spark, small_dir).first()
    rates = sorted((x["date"], float(x["IUMSOIA"])) for x in _table(small_dir, "interest_rates"))
    per_date = defaultdict(list)
    for _, d, price, _ in _area_rows(small_dir):
        if price is not None:
            per_date[d].append(price)
    xs, ys = [], []
    for d, prices in per_date.items():
        before = [v for day, v in rates if day <= d]
        if before:
            xs.append(before[-1])
            ys.append(float(np.median(prices)))
    assert r.points == len(xs)
    if len(xs) >= 2 and np.var(xs) > 0:
        slope, intercept = np.polyfit(xs, ys, 1)
        assert abs(r.slope - slope) < 1e-6 * max(1, abs(slope))
        assert abs(r.intercept - intercept) < 1e-6 * max(1, abs(intercept))


def test_page_parse_report_and_failures_match_brute_force(spark, small_dir):
    pages = _table(small_dir, "listing_pages")
    exp = defaultdict(lambda: [0] * 7)
    for p in pages:
        e = exp[(p["snapshot_date"], p["search_id"])]
        e[0] += 1
        if p["html"] is None:
            e[1] += 1
            continue
        cards = brute.cards_of(p["html"])
        e[2] += not cards
        e[3] += len(cards)
        e[4] += sum(brute.parse_id(c["raw_id"]) is None for c in cards)
        e[5] += sum(c["raw_price"] is None for c in cards)
        e[6] += sum(c["raw_price"] is not None and brute.parse_price(c["raw_price"]) is None for c in cards)
    got = {(r.snapshot_date, r.search_id): [r.pages, r.null_pages, r.pages_without_cards, r.cards, r.bad_ids,
                                            r.missing_prices, r.unparsed_prices]
           for r in jobs.page_parse_report(spark, small_dir).collect()}
    assert got == dict(exp)

    calls, queries = Counter(), defaultdict(set)
    for r in _table(small_dir, "geocode_responses"):
        parse = brute.bing if r["provider"] == "bing" else brute.google
        parses, n, postcode, _, _ = parse(r["status"], r["body"])
        reason = ("http_error" if r["status"] >= 300 else "no_body" if r["body"] is None else
                  "bad_json" if not parses else "no_results" if n <= 0 else
                  "no_postcode" if postcode is None else "ok")
        calls[(r["provider"], reason)] += 1
        queries[(r["provider"], reason)].add(r["query"])
    got = {(r.provider, r.reason): (r.calls, r.queries) for r in jobs.geocode_failures(spark, small_dir).collect()}
    assert got == {k: (calls[k], len(queries[k])) for k in calls}


def test_drift_and_duplicates_match_brute_force(spark, small_dir):
    homes = {h["prop_id"]: h["address"] for h in _table(small_dir, "homes")}
    drift, dup, dup_pages = {}, Counter(), defaultdict(set)
    for p in _table(small_dir, "listing_pages"):
        for c in brute.cards_of(p["html"]):
            pid = brute.parse_id(c["raw_id"])
            if pid is None:
                continue
            dup[(p["snapshot_date"], pid)] += 1
            dup_pages[(p["snapshot_date"], pid)].add(p["page_id"])
            if pid in homes and c["address"] is not None and c["address"] != homes[pid]:
                first, n = drift.get((pid, c["address"]), (p["snapshot_date"], 0))
                drift[(pid, c["address"])] = (min(first, p["snapshot_date"]), n + 1)
    got = {(r.prop_id, r.card_address): (r.first_seen, r.cards) for r in jobs.address_drift(spark, small_dir).collect()}
    assert got == drift
    got = {(r.snapshot_date, r.prop_id): (r.cards, r.pages) for r in jobs.duplicate_cards(spark, small_dir).collect()}
    assert got == {k: (v, len(dup_pages[k])) for k, v in dup.items() if v > 1}
