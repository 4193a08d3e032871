"""Candidate rows for the base tables, their validation and the keyed inserts.

Loads insert only unseen keys and never update a stored row. Within a batch
the first row per key wins, in card order (or arrival order for streams);
that is a ``min_by`` over an order struct, which Spark combines map-side, so a
listing featured on every page is reduced in each task before the shuffle.
The insert itself is a set-based anti-join against the target table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart import config
from rentmart.functions.numeric import to_decimal
from rentmart.functions.text import parse_listing_id, parse_price
from rentmart.sources.feeds import LATEST_CLOSE_SQL, RATES_CSV_SQL
from rentmart.sources.geocoder import geocode_cache, geocoded_listings
from rentmart.sources.pages import listing_cards


def parsed_cards(pages: DataFrame) -> DataFrame:
    """Every card with its parsed listing id and monthly price (no geocoding).

    Columns: page_id, snapshot_date, search_id, page_no, fetched_at, card_pos,
    raw_id, raw_price, address, prop_id, price. This is what the loads work
    from: prices need no coordinates, and properties are geocoded only after
    their first card has been picked.
    """
    return listing_cards(pages).withColumn("prop_id", parse_listing_id("raw_id")) \
        .withColumn("price", parse_price("raw_price"))


def card_table(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Every card with its parsed id and price and its geocoded fields.

    Columns: those of :func:`parsed_cards` plus postcode, latitude, longitude
    (doubles as returned by the geocoder). One row per card, for the per-card
    reports; the cards of a listing featured on every page are dealt out among
    several tasks.
    """
    return card_table_from_cache(pages, geocode_cache(responses))


def card_table_from_cache(pages: DataFrame, cache: DataFrame) -> DataFrame:
    """:func:`card_table` with an already built geocoder look-up table."""
    return geocoded_listings(parsed_cards(pages), cache, config.LOOKUP_COPIES)


def parse_listing_ids(cards: DataFrame) -> DataFrame:
    """page_id, card_pos, raw_id and the numeric prop_id of every card."""
    return cards.select("page_id", "card_pos", "raw_id", parse_listing_id("raw_id").alias("prop_id"))


def parse_prices(cards: DataFrame) -> DataFrame:
    """page_id, card_pos, raw_price and the monthly price of every card."""
    return cards.select("page_id", "card_pos", "raw_price", parse_price("raw_price").alias("price"))


def listings_wide(table: DataFrame) -> DataFrame:
    """One wide row per card: page_id, card_pos, id (raw), price, address, postcode, latitude, longitude."""
    return table.select("page_id", "card_pos", F.col("raw_id").alias("id"), "price", "address",
                        "postcode", "latitude", "longitude")


def property_rows(table: DataFrame) -> DataFrame:
    """Candidate property rows, one per card, coordinates rounded into the stored decimals."""
    return table.select("page_id", "card_pos", "snapshot_date", "prop_id", "address", "postcode",
                        to_decimal("latitude", 10, 8).alias("latitude"),
                        to_decimal("longitude", 11, 8).alias("longitude"))


def price_rows(table: DataFrame) -> DataFrame:
    """Candidate price rows, one per card, dated by the page's snapshot date."""
    return table.select("page_id", "card_pos", "prop_id", F.col("snapshot_date").alias("date"), "price")


def _first(order: list[str], fields: list[str]) -> Column:
    return F.min_by(F.struct(*fields), F.struct(*order))


def first_per_key(table: DataFrame, keys: list[str], fields: list[str],
                  order: list[str] | None = None) -> DataFrame:
    """The first row per key in ``order``: keys plus ``fields`` taken whole from that row."""
    order = order or config.CARD_ORDER
    picked = table.groupBy(*keys).agg(_first(order, fields).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[f].alias(f) for f in fields])


_PROPERTY_FIELDS = ["page_id", "card_pos", "snapshot_date", "address", "postcode", "latitude", "longitude"]
_CARD_FIELDS = ["page_id", "card_pos", "snapshot_date", "address"]


def property_candidates(cards: DataFrame, cache: DataFrame | None = None,
                        order: list[str] | None = None) -> DataFrame:
    """First card per listing id (cards without an id dropped), with its property fields.

    Columns: prop_id, page_id, card_pos, snapshot_date, address, postcode,
    latitude decimal(10,8), longitude decimal(11,8).

    With a geocoder look-up table ``cache``, ``cards`` are parsed cards and
    only the first card of each listing is geocoded: one row per listing
    reaches the join, so a listing shown on every page is no hot key there.
    Without one, ``cards`` must already carry postcode, latitude, longitude.
    """
    order = order or config.CARD_ORDER
    rows = cards.where(F.col("prop_id").isNotNull())
    if cache is None:
        extra = [c for c in order if c not in _PROPERTY_FIELDS]
        rows = rows.select("prop_id", *extra, *_CARD_FIELDS, "postcode",
                           to_decimal("latitude", 10, 8).alias("latitude"),
                           to_decimal("longitude", 11, 8).alias("longitude"))
        return first_per_key(rows, ["prop_id"], _PROPERTY_FIELDS, order)
    first = first_per_key(rows, ["prop_id"], _CARD_FIELDS, order)
    return geocoded_listings(first, cache).select(
        "prop_id", *_CARD_FIELDS, "postcode", to_decimal("latitude", 10, 8).alias("latitude"),
        to_decimal("longitude", 11, 8).alias("longitude"))


def rejection_reason() -> Column:
    """First broken rule of a property candidate, NULL when it is valid."""
    return (F.when(F.col("address").isNull(), F.lit("address_null"))
            .when(F.length("address") > config.ADDRESS_MAX_LEN, F.lit("address_too_long"))
            .when(F.length("postcode") > config.POSTCODE_MAX_LEN, F.lit("postcode_too_long"))
            .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("coordinates_null")))


def judged_properties(candidates: DataFrame, homes: DataFrame) -> DataFrame:
    """Property candidates with ``known`` (already a home) and ``reason`` (the first broken rule, NULL when valid)."""
    known = homes.select("prop_id").distinct().withColumn("known", F.lit(True))
    return (candidates.join(known, "prop_id", "left")
            .withColumns({"known": F.coalesce("known", F.lit(False)), "reason": rejection_reason()}))


def accepted_properties(properties: DataFrame) -> DataFrame:
    """Of judged properties, the rows to insert: valid ones that are not yet homes; known ids are never updated."""
    return (properties.where("not known and reason is null")
            .select("prop_id", "address", "postcode", "latitude", "longitude"))


def new_properties(candidates: DataFrame, homes: DataFrame) -> DataFrame:
    """Valid first-seen candidates whose id is not yet in homes."""
    return accepted_properties(judged_properties(candidates, homes))


def price_candidates(table: DataFrame, order: list[str] | None = None) -> DataFrame:
    """First card per (listing id, snapshot date): prop_id, date, price, page_id, card_pos."""
    order = order or config.CARD_ORDER
    rows = table.where(F.col("prop_id").isNotNull())
    first = first_per_key(rows, ["prop_id", "snapshot_date"], ["price", "page_id", "card_pos"], order)
    return first.withColumnRenamed("snapshot_date", "date")


def stored_keys(rents: DataFrame, dates: DataFrame) -> DataFrame:
    """Keys of the rent rows dated on one of ``dates`` (its only column).

    The dates are few (snapshots of one load, bounded by the calendar), so
    they are read first and filtered as literals: the filter reaches the scan
    and prunes a date-partitioned rents table to the dates that can clash.
    """
    return rents.where(F.col("date").isin([r[0] for r in dates.distinct().collect()])).select("prop_id", "date")


def judged_prices(prices: DataFrame, stored: DataFrame, properties: DataFrame) -> DataFrame:
    """Price candidates with ``stored`` (the key is in rents) and ``accepted`` (the listing is a home, or about to be one).

    ``stored`` holds the keys in rents on the dates of ``prices``, ``properties`` the judged candidates of the same cards.
    """
    stored = stored.distinct().withColumn("stored", F.lit(True))
    accepted = properties.select("prop_id", (F.col("known") | F.col("reason").isNull()).alias("accepted"))
    return (prices.join(stored, ["prop_id", "date"], "left").join(accepted, "prop_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("stored", "accepted")}))


def accepted_prices(prices: DataFrame) -> DataFrame:
    """Of judged prices, the rows to insert."""
    return prices.where("accepted and not stored").select("prop_id", "date", "price")


def new_prices(prices: DataFrame, rents: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Price rows whose key is not yet in rents and whose listing is (or is about to be) a home.

    ``known_ids`` holds the ids of homes plus those of the properties being
    inserted in the same load.
    """
    return (prices.join(stored_keys(rents, prices.select("date")), ["prop_id", "date"], "left_anti")
            .join(known_ids.select("prop_id"), "prop_id", "left_semi")
            .select("prop_id", "date", "price"))


def constraint_violations(cards: DataFrame, properties: DataFrame, prices: DataFrame) -> DataFrame:
    """Every candidate row the load rejects, with the broken rule; ``properties`` and ``prices`` are judged.

    Columns: table_name, prop_id, date, page_id, card_pos, reason.
    'cards'/'bad_id' for a card whose id cannot be read; 'homes' with the first
    broken rule for an invalid first card of an unknown listing; 'rents'/'orphan'
    for a new price of a listing that is neither a home nor a valid candidate.
    """
    bad_ids = cards.where(F.col("prop_id").isNull()).select(
        F.lit("cards").alias("table_name"), F.col("prop_id").cast("long").alias("prop_id"),
        F.col("snapshot_date").alias("date"), "page_id", "card_pos", F.lit("bad_id").alias("reason"))
    invalid = properties.where("not known and reason is not null").select(
        F.lit("homes").alias("table_name"), "prop_id", F.lit(None).cast("date").alias("date"), "page_id", "card_pos", "reason")
    orphans = prices.where("not accepted and not stored").select(
        F.lit("rents").alias("table_name"), "prop_id", "date", "page_id", "card_pos", F.lit("orphan").alias("reason"))
    return bad_ids.unionByName(invalid).unionByName(orphans)


def new_rates(rate_rows: DataFrame, interest_rates: DataFrame) -> DataFrame:
    """First value per date from the downloads, for dates not yet loaded; revisions ignored."""
    rows = rate_rows.where(F.col("date").isNotNull() & F.col("IUMSOIA").isNotNull())
    first = rows.groupBy("date").agg(
        F.min_by("IUMSOIA", F.struct("run_date", "download_id", "line_no")).alias("IUMSOIA"))
    return first.join(interest_rates.select("date"), "date", "left_anti").select("date", "IUMSOIA")


def new_closes(closes: DataFrame, index_close: DataFrame) -> DataFrame:
    """Each run's latest close, first per date in run order (ties: smaller close), for new dates."""
    first = closes.groupBy("date").agg(F.min_by("close", F.struct("run_date", "close")).alias("close"))
    return first.join(index_close.select("date"), "date", "left_anti").select("date", "close")


def rates_high_water(interest_rates: DataFrame, run_date: _dt.date,
                     lookback_days: int = config.RATE_LOOKBACK_DAYS) -> DataFrame:
    """One row: run_date and the date the next rate download starts from."""
    return interest_rates.agg(
        F.lit(run_date).alias("run_date"),
        F.coalesce(F.max("date"), F.date_sub(F.lit(run_date), lookback_days)).alias("high_water"))


def rates_in_window(rate_rows: DataFrame, lo, hi) -> DataFrame:
    """Distinct downloaded (date, IUMSOIA) rows with lo <= date <= hi."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    return (rate_rows.where(F.col("date").isNotNull() & F.col("IUMSOIA").isNotNull()
                            & (F.col("date") >= lo_c) & (F.col("date") <= F.lit(hi)))
            .select("date", "IUMSOIA").distinct())


# Reference SQL (DuckDB dialect) for tests, over views named after the tables.
# The rate queries read the parsed CSV rows, given by the rates CSV reference SQL.

NEW_RATES_SQL = f"""
WITH c AS ({RATES_CSV_SQL}),
f AS (SELECT date, arg_min(IUMSOIA, (run_date, download_id, line_no)) AS IUMSOIA
      FROM c WHERE date IS NOT NULL AND IUMSOIA IS NOT NULL GROUP BY date)
SELECT date, IUMSOIA FROM f WHERE date NOT IN (SELECT date FROM interest_rates)
"""

NEW_CLOSES_SQL = f"""
WITH lc AS ({LATEST_CLOSE_SQL}),
f AS (SELECT date, arg_min(close, (run_date, close)) AS close FROM lc GROUP BY date)
SELECT date, close FROM f WHERE date NOT IN (SELECT date FROM index_close)
"""

RATES_HIGH_WATER_SQL = """
SELECT DATE '2024-12-30' AS run_date, coalesce(max(date), DATE '2024-12-30' - 7) AS high_water FROM interest_rates
"""

RATES_IN_WINDOW_SQL = f"""
WITH c AS ({RATES_CSV_SQL}),
hw AS ({RATES_HIGH_WATER_SQL})
SELECT DISTINCT date, IUMSOIA FROM c, hw
WHERE c.date IS NOT NULL AND c.IUMSOIA IS NOT NULL AND c.date >= hw.high_water AND c.date <= DATE '2024-12-30'
"""
