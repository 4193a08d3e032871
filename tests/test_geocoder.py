"""Geocoder response parsing and the look-up table's choice of response."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentmart.sources import geocoder
from rentmart.sources.geocoder import geocode_bing_fields, geocode_cache, geocode_google_fields, geocoded_listings
from tests import brute

COLUMNS = "query string, provider string, status int, body string, fetched_at timestamp"
T0 = dt.datetime(2023, 9, 1, 12, 0)


def _google(components, lat=51.5, lng=-0.1):
    return json.dumps({"results": [{"address_components": components,
                                    "geometry": {"location": {"lat": lat, "lng": lng}}}], "status": "OK"})


def _comp(name, *types):
    return {"long_name": name, "short_name": name, "types": list(types)}


def test_google_fields_rules(spark):
    rows = [
        ("full", "google", 200, _google([_comp("1", "street_number"), _comp("SW11 1AA", "postal_code")]), T0),
        ("prefix_first", "google", 200, _google([_comp("SW2", "postal_code_prefix", "postal_code"),
                                                 _comp("SW2 6RX", "postal_code")]), T0),
        ("second_type", "google", 200, _google([_comp("SW4 1AA", "political", "postal_code")]), T0),
        ("no_postcode", "google", 200, _google([_comp("London", "postal_town")]), T0),
        ("no_results", "google", 200, json.dumps({"results": [], "status": "ZERO_RESULTS"}), T0),
        ("rate_limited", "google", 429, json.dumps({"results": [], "status": "OVER_QUERY_LIMIT"}), T0),
        ("error_with_results", "google", 500, _google([_comp("SW9 9ZZ", "postal_code")]), T0),
        ("truncated", "google", 200, _google([_comp("SW11 1AA", "postal_code")])[:60], T0),
        ("no_body", "google", 504, None, T0),
        ("no_geometry", "google", 200, json.dumps({"results": [{"address_components": [_comp("sw8 1aa", "postal_code")]}]}), T0),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.query: (r.postcode, r.latitude, r.longitude) for r in geocode_google_fields(df).collect()}
    assert got == {
        "full": ("SW11 1AA", 51.5, -0.1), "prefix_first": ("SW2", 51.5, -0.1),
        "second_type": (None, 51.5, -0.1), "no_postcode": (None, 51.5, -0.1),
        "no_results": (None, None, None), "rate_limited": (None, None, None),
        "error_with_results": (None, None, None), "truncated": (None, None, None),
        "no_body": (None, None, None), "no_geometry": ("sw8 1aa", None, None),
    }


def test_bing_fields_rules(spark):
    def body(address, coords):
        res = {"geocodePoints": [{"coordinates": coords}]}
        if address is not None:
            res["address"] = address
        return json.dumps({"resourceSets": [{"resources": [res]}]})
    rows = [("a", "bing", 200, body({"postalCode": "SW2 1AA"}, [51.4, -0.2]), T0),
            ("b", "bing", 200, body({"locality": "London"}, [51.3, -0.3]), T0),
            ("c", "bing", 200, json.dumps({"resourceSets": []}), T0),
            ("d", "bing", 503, None, T0),
            ("e", "bing", 200, "{bad", T0)]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.query: (r.postcode, r.latitude, r.longitude) for r in geocode_bing_fields(df).collect()}
    assert got == {"a": ("SW2 1AA", 51.4, -0.2), "b": (None, 51.3, -0.3), "c": (None, None, None),
                   "d": (None, None, None), "e": (None, None, None)}


def test_cache_choice(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        ("q1", "google", 200, _google([_comp("SW1 1AA", "postal_code")], lat=1.0), T0),
        ("q1", "google", 200, _google([_comp("SW1 2BB", "postal_code")], lat=2.0), later),
        ("q1", "google", 429, json.dumps({"results": []}), later + dt.timedelta(days=1)),
        ("q1", "google", 200, _google([_comp("SW1 1AA", "postal_code")], lat=1.0), T0),
        ("q2", "google", 200, json.dumps({"results": []}), T0),
        ("q2", "bing", 200, json.dumps({"resourceSets": []}), later),
        # two responses at the same time: the smaller body wins
        ("q3", "google", 200, _google([_comp("SW3 9ZZ", "postal_code")], lat=3.5), T0),
        ("q3", "google", 200, _google([_comp("SW3 1AA", "postal_code")], lat=3.0), T0),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.query: (r.calls, r.chosen_at, r.postcode, r.latitude) for r in geocode_cache(df).collect()}
    b1 = _google([_comp("SW3 9ZZ", "postal_code")], lat=3.5)
    b2 = _google([_comp("SW3 1AA", "postal_code")], lat=3.0)
    smaller = ("SW3 9ZZ", 3.5) if b1 < b2 else ("SW3 1AA", 3.0)
    assert got == {"q1": (4, later, "SW1 2BB", 2.0), "q2": (2, None, None, None),
                   "q3": (2, T0) + smaller}


def test_geocoded_listings_keeps_every_card(spark):
    cache = spark.createDataFrame([("Oak%20Road,%20London,%20UK", 1, T0, "SW1 1AA", 1.0, 2.0)],
                                  "query string, calls bigint, chosen_at timestamp, postcode string, "
                                  "latitude double, longitude double")
    cards = spark.createDataFrame([(1, 1, "Oak Road"), (1, 2, None), (1, 3, "Elm Road")],
                                  "page_id bigint, card_pos int, address string")
    got = sorted(tuple(r) for r in geocoded_listings(cards, cache).select(
        "page_id", "card_pos", "postcode", "latitude").collect())
    assert got == [(1, 1, "SW1 1AA", 1.0), (1, 2, None, None), (1, 3, None, None)]


def test_google_fields_match_brute_force(spark, small_dir):
    resp = pq.read_table(f"{small_dir}/geocode_responses.parquet").to_pylist()
    exp = sorted(((r["query"], r["status"]) + brute.google(r["status"], r["body"])[2:]
                  for r in resp if r["provider"] == "google"), key=str)
    df = geocode_google_fields(spark.read.parquet(f"{small_dir}/geocode_responses.parquet"))
    got = sorted(((r.query, r.status, r.postcode, r.latitude, r.longitude) for r in df.collect()), key=str)
    assert got == exp


def test_latest_responses_of_one_time(spark):
    """Of different bodies at a query's latest time the smallest counts. The responses are made up for the test."""
    def body(lat):
        return f'{{"results":[{{"geometry":{{"location":{{"lat":{lat},"lng":0.5}}}}}}]}}'

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", early, 1.5), ("a", late, 3.5), ("a", late, 2.5), ("b", late, 4.5), ("b", late, 4.5), ("b", early, 0.5)]
    responses = spark.createDataFrame([(q, "google", 200, body(lat), at) for q, at, lat in rows], COLUMNS)
    got = geocode_cache(responses).select("query", "calls", "latitude").collect()
    assert sorted(map(tuple, got)) == [("a", 3, 2.5), ("b", 3, 4.5)]


def test_only_deciding_responses_are_parsed(spark, monkeypatch):
    """Earlier responses are parsed only where the latest has no result. The responses are made up for the test."""
    found = '{"results":[{"geometry":{"location":{"lat":%s,"lng":0.5}}}]}'
    rows = [("a", found % 1.5, 1), ("a", found % 2.5, 2), ("a", found % 3.5, 3), ("b", found % 4.5, 1), ("b", found % 5.5, 2),
            ("b", '{"results":[]}', 3), ("c", "{", 1), ("d", found % 6.5, 1), ("d", "{", 1)]
    responses = spark.createDataFrame([(q, "google", 200, body, dt.datetime(2024, 1, day)) for q, body, day in rows], COLUMNS)
    read, parsed = geocoder._read_fields, []

    def counted(answers, *args):
        parsed.append(sorted(r.query for r in answers.select("query").collect()))
        return read(answers, *args)

    monkeypatch.setattr(geocoder, "_read_fields", counted)
    got = geocode_cache(responses).select("query", "calls", F.dayofmonth("chosen_at"), "latitude").collect()
    assert sorted(map(tuple, got)) == [("a", 3, 3, 3.5), ("b", 3, 2, 5.5), ("c", 1, None, None), ("d", 2, 1, 6.5)]
    assert parsed == [["a", "b", "c", "d", "d"], ["b", "b", "b", "c"]]
