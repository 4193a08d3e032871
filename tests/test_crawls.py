"""Crawl completeness and the geocoding backlog against plain Python over the parsed cards."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rentmart import config
from rentmart.operators.crawls import crawl_completeness, geocode_backlog
from rentmart.operators.load import parsed_cards
from rentmart.sources.geocoder import geocode_cache
from rentmart.sources.tables import Tables


def completeness(pages, cards):
    stored = Counter((r.search_id, r.snapshot_date) for r in pages)
    with_cards, found = defaultdict(set), defaultdict(set)
    for c in cards:
        with_cards[c.search_id, c.snapshot_date].add(c.page_no)
        found[c.search_id, c.snapshot_date] |= {c.prop_id} - {None}
    for search in {s for s, _ in stored}:
        days = sorted(d for s, d in stored if s == search)
        span = [days[0] + dt.timedelta(i) for i in range((days[-1] - days[0]).days + 1)]
        for day in sorted({*days, *(d for d in span if d.weekday() in (0, 4))}):
            seen = found[search, day]
            before = [found[search, d] for d in days if d < day and found[search, d]]
            after = [found[search, d] for d in days if d > day and found[search, d]]
            missed = len((before[-1] & after[0]) - seen) if before and after else 0
            numbers = with_cards[search, day]
            lost = len(set(range(1, max(numbers) + 1)) - numbers) if numbers else 0
            yield search, day, stored[search, day], max(numbers, default=None), lost, len(seen), missed


def test_crawl_completeness(spark, small_dir):
    """Some crawls are left out, some emptied and some pages moved, so that there is something to find."""
    pages = Tables(spark, small_dir).listing_pages
    days = sorted(r[0] for r in pages.select("snapshot_date").distinct().collect())
    pages = (pages.where(~F.col("snapshot_date").isin(days[3], days[8], days[9])).withColumn("page_no", (F.col("page_no") + F.col("page_id") % 3).cast("int"))
             .withColumn("html", F.when(~F.col("snapshot_date").isin(days[5], days[12]), F.col("html"))))
    expected = sorted(completeness(pages.select("search_id", "snapshot_date").collect(), parsed_cards(pages).collect()))
    assert any(r[2] == 0 for r in expected) and any(r[4] for r in expected) and any(r[6] for r in expected)
    assert sorted(map(tuple, crawl_completeness(pages).collect())) == expected


def test_geocode_backlog(spark, small_dir):
    """Half of the answers are taken away, and a third of the queries were never sent."""
    t = Tables(spark, small_dir)
    part = F.crc32("query") % 6
    responses = t.geocode_responses.where(part > 1).withColumn("status", F.when(part < 5, 503).otherwise(F.col("status")))
    homes = t.homes.where("prop_id % 2 = 0")
    known = {r.prop_id for r in homes.collect()}
    placed = {r["query"] for r in geocode_cache(responses).where("latitude is not null and longitude is not null").collect()}
    calls = defaultdict(list)
    for r in responses.where("provider = 'google'").collect():
        calls[r["query"]].append((r.fetched_at, r.status))
    first = {}
    for card in sorted(parsed_cards(t.listing_pages).collect(), key=lambda c: [c[f] for f in config.CARD_ORDER]):
        first.setdefault(card.prop_id, card)
    waiting = defaultdict(list)
    for prop, card in first.items():
        query = card.address and (card.address + ", London, UK").replace(" ", "%20")
        if prop is not None and prop not in known and query and len(card.address) <= 100 and query not in placed:
            waiting[query].append(card.snapshot_date)
    expected = sorted((q, len(days), min(days), len(calls[q]), max(calls[q])[1] if calls[q] else None) for q, days in waiting.items())
    assert {r[3] == 0 for r in expected} == {True, False}
    assert sorted(map(tuple, geocode_backlog(t.listing_pages, responses, homes).collect())) == expected
