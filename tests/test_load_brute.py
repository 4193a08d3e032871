"""Card-level and load queries against a pure-Python version over the stored test tables."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from rentmart import jobs
from tests import brute

ORDER = ("snapshot_date", "search_id", "page_no", "fetched_at", "page_id", "card_pos")


def _round(x, places, limit):
    if x is None:
        return None
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return d if abs(d) < limit else None


@pytest.fixture(scope="module")
def expected(small_dir):
    pages = pq.read_table(f"{small_dir}/listing_pages.parquet").to_pylist()
    resp = pq.read_table(f"{small_dir}/geocode_responses.parquet").to_pylist()
    homes = {h["prop_id"] for h in pq.read_table(f"{small_dir}/homes.parquet").to_pylist()}
    rent_keys = {(r["prop_id"], r["date"]) for r in pq.read_table(f"{small_dir}/rents.parquet").to_pylist()}
    calls, best = {}, {}
    for r in resp:
        calls[r["query"]] = calls.get(r["query"], 0) + 1
        if r["provider"] != "google" or r["status"] >= 300:
            continue
        parses, n, pc, lat, lng = brute.google(r["status"], r["body"])
        key = (-r["fetched_at"].timestamp(), r["body"])
        if parses and n >= 1 and (r["query"] not in best or key < best[r["query"]][0]):
            best[r["query"]] = (key, (pc, lat, lng), r["fetched_at"])
    cards = []
    for p in pages:
        for i, c in enumerate(brute.cards_of(p["html"]), start=1):
            q = None if c["address"] is None else (c["address"] + ", London, UK").replace(" ", "%20")
            pc, lat, lng = best[q][1] if q in best else (None, None, None)
            cards.append(dict(p, card_pos=i, **c, prop_id=brute.parse_id(c["raw_id"]),
                              price=brute.parse_price(c["raw_price"]), postcode=pc, lat=lat, lng=lng))
    cards.sort(key=lambda c: tuple(c[k] for k in ORDER))
    first, firstp = {}, {}
    for c in cards:
        if c["prop_id"] is not None:
            first.setdefault(c["prop_id"], c)
            firstp.setdefault((c["prop_id"], c["snapshot_date"]), c)

    def reason(c):
        if c["address"] is None:
            return "address_null"
        if len(c["address"]) > 100:
            return "address_too_long"
        if c["postcode"] is not None and len(c["postcode"]) > 10:
            return "postcode_too_long"
        if _round(c["lat"], 8, 100) is None or _round(c["lng"], 8, 1000) is None:
            return "coordinates_null"
        return None

    new_props = {p: c for p, c in first.items() if reason(c) is None and p not in homes}
    valid = {p for p, c in first.items() if reason(c) is None}
    known = homes | set(new_props)
    rejected = {("cards", None, c["snapshot_date"], c["page_id"], c["card_pos"], "bad_id")
                for c in cards if c["prop_id"] is None}
    rejected |= {("homes", p, None, c["page_id"], c["card_pos"], reason(c))
                 for p, c in first.items() if reason(c) is not None and p not in homes}
    rejected |= {("rents", k[0], k[1], c["page_id"], c["card_pos"], "orphan")
                 for k, c in firstp.items() if k not in rent_keys and k[0] not in homes and k[0] not in valid}
    return dict(cards=cards, first=first, new_props=new_props, calls=calls, best=best, rejected=rejected,
                new_prices={k: c["price"] for k, c in firstp.items() if k not in rent_keys and k[0] in known})


def test_geocode_cache(spark, small_dir, expected):
    got = {r.query: (r.calls, r.chosen_at, r.postcode, r.latitude, r.longitude)
           for r in jobs.geocode_cache(spark, small_dir).collect()}
    exp = {q: (n, expected["best"][q][2]) + expected["best"][q][1] if q in expected["best"]
           else (n, None, None, None, None) for q, n in expected["calls"].items()}
    assert {q: v[:1] + v[2:] for q, v in got.items()} == {q: v[:1] + v[2:] for q, v in exp.items()}
    assert {q: v[1] is None for q, v in got.items()} == {q: v[1] is None for q, v in exp.items()}


def test_per_card_queries(spark, small_dir, expected):
    cards = {(c["page_id"], c["card_pos"]): c for c in expected["cards"]}
    wide = {(r.page_id, r.card_pos): (r.id, r.price, r.address, r.postcode, r.latitude, r.longitude)
            for r in jobs.listings_wide(spark, small_dir).collect()}
    assert wide == {k: (c["raw_id"], c["price"], c["address"], c["postcode"], c["lat"], c["lng"])
                    for k, c in cards.items()}
    rows = {(r.page_id, r.card_pos): (r.prop_id, r.snapshot_date, r.latitude, r.longitude)
            for r in jobs.property_rows(spark, small_dir).collect()}
    assert rows == {k: (c["prop_id"], c["snapshot_date"], _round(c["lat"], 8, 100), _round(c["lng"], 8, 1000))
                    for k, c in cards.items()}
    prices = {(r.page_id, r.card_pos): (r.prop_id, r.date, r.price) for r in jobs.price_rows(spark, small_dir).collect()}
    assert prices == {k: (c["prop_id"], c["snapshot_date"], c["price"]) for k, c in cards.items()}
    ids = {(r.page_id, r.card_pos): r.prop_id for r in jobs.parse_listing_id(spark, small_dir).collect()}
    assert ids == {k: c["prop_id"] for k, c in cards.items()}


def test_first_per_key_and_inserts(spark, small_dir, expected):
    first = {r.prop_id: (r.page_id, r.card_pos, r.address) for r in jobs.first_per_key(spark, small_dir).collect()}
    assert first == {p: (c["page_id"], c["card_pos"], c["address"]) for p, c in expected["first"].items()}
    props = {r.prop_id: (r.address, r.postcode) for r in jobs.new_properties(spark, small_dir).collect()}
    assert props == {p: (c["address"], c["postcode"]) for p, c in expected["new_props"].items()}
    prices = {(r.prop_id, r.date): r.price for r in jobs.new_prices(spark, small_dir).collect()}
    assert prices == expected["new_prices"]
    rejected = {tuple(r) for r in jobs.constraint_violations(spark, small_dir).collect()}
    assert rejected == expected["rejected"]


def test_clusters_assign_nearest_centre(spark, small_dir):
    rows = jobs.location_clusters(spark, small_dir).collect()
    centres = {r.cluster: (r.centre_lat, r.centre_lon) for r in rows}
    homes = {h["prop_id"]: (float(h["latitude"]), float(h["longitude"]))
             for h in pq.read_table(f"{small_dir}/homes.parquet").to_pylist()}
    for r in rows:
        lat, lon = homes[r.prop_id]
        dist = {k: (lat - c[0]) ** 2 + (lon - c[1]) ** 2 for k, c in centres.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-12
