"""Data-quality reports over the stored inputs and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart import config
from rentmart.functions.dates import utc_date
from rentmart.functions.text import outward_code, parse_listing_id, parse_price
from rentmart.sources.areas import area_lookup
from rentmart.sources.feeds import RATES_CSV_SQL
from rentmart.sources.geocoder import response_fields
from rentmart.sources.pages import card_fields, card_texts


def page_parse_report(pages: DataFrame) -> DataFrame:
    """Per crawl (snapshot_date, search_id): pages, NULL pages, pages without cards, cards,
    unreadable ids, missing prices and unparsed prices.

    One scan of the pages: each page yields one row per card plus one row for
    the page itself, and a single aggregation by crawl (combined map-side)
    counts both, so there is no second read of the page text and no join.
    """
    keep = ["snapshot_date", "search_id", "_null", "_n_cards", "card_pos"]
    texts = card_texts(pages.withColumn("_null", F.col("html").isNull()),
                       ["snapshot_date", "search_id", "_null"], outer=True)
    rows = card_fields(texts, keep)
    page = F.coalesce(F.col("card_pos"), F.lit(0)) == 0
    card = ~page
    raw_id, raw_price = F.col("raw_id"), F.col("raw_price")
    return rows.groupBy("snapshot_date", "search_id").agg(
        F.count(F.when(page, 1)).alias("pages"),
        F.count(F.when(page & F.col("_null"), 1)).alias("null_pages"),
        F.count(F.when(page & ~F.col("_null") & (F.col("_n_cards") == 0), 1)).alias("pages_without_cards"),
        F.count(F.when(card, 1)).alias("cards"),
        F.count(F.when(card & parse_listing_id(raw_id).isNull(), 1)).alias("bad_ids"),
        F.count(F.when(card & raw_price.isNull(), 1)).alias("missing_prices"),
        F.count(F.when(card & raw_price.isNotNull() & parse_price(raw_price).isNull(), 1)).alias("unparsed_prices"))


def geocode_failures(responses: DataFrame) -> DataFrame:
    """Stored geocoder calls by provider and first failure reason: provider, reason, calls, queries."""
    keep = ["query", "provider", "status", F.col("body").isNull().alias("_no_body")]
    parsed = response_fields(responses, keep)
    reason = (F.when(F.col("status") >= 300, "http_error")
              .when(F.col("_no_body"), "no_body")
              .when(~F.col("parses"), "bad_json")
              .when(F.col("results") <= 0, "no_results")
              .when(F.col("postcode").isNull(), "no_postcode")
              .otherwise("ok"))
    return (parsed.select("provider", "query", reason.alias("reason"))
            .groupBy("provider", "reason")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("query").alias("queries")))


def rate_revisions(rate_rows: DataFrame) -> DataFrame:
    """Dates whose downloaded rate differs between downloads: date, first_value, last_value, downloads."""
    rows = rate_rows.where(F.col("date").isNotNull() & F.col("IUMSOIA").isNotNull())
    order = F.struct("run_date", "download_id", "line_no")
    per_date = rows.groupBy("date").agg(
        F.count_distinct("IUMSOIA").alias("_values"),
        F.min_by("IUMSOIA", order).alias("first_value"), F.max_by("IUMSOIA", order).alias("last_value"),
        F.count_distinct("download_id").alias("downloads"))
    return per_date.where(F.col("_values") >= 2).drop("_values")


def quote_revisions(quotes: DataFrame) -> DataFrame:
    """Index bars whose close changed between feed runs: ticker, ts, first_close, last_close, runs."""
    per_bar = quotes.groupBy("ticker", "ts").agg(
        F.count_distinct("close").alias("_values"),
        F.min_by("close", F.struct("run_date", "close")).alias("first_close"),
        F.max_by("close", F.struct("run_date", "close")).alias("last_close"),
        F.count_distinct("run_date").alias("runs"))
    return per_bar.where(F.col("_values") >= 2).drop("_values")


def address_drift(cards: DataFrame, homes: DataFrame) -> DataFrame:
    """Known listings whose card shows another address than the stored one.

    Columns: prop_id, stored_address, card_address, first_seen, cards.
    """
    seen = cards.select(parse_listing_id("raw_id").alias("prop_id"), F.col("address").alias("card_address"),
                        "snapshot_date").where(F.col("prop_id").isNotNull() & F.col("card_address").isNotNull())
    per_address = seen.groupBy("prop_id", "card_address").agg(
        F.min("snapshot_date").alias("first_seen"), F.count(F.lit(1)).alias("cards"))
    return (per_address.join(homes.select("prop_id", F.col("address").alias("stored_address")), "prop_id")
            .where(F.col("card_address") != F.col("stored_address"))
            .select("prop_id", "stored_address", "card_address", "first_seen", "cards"))


def postcode_quirks(homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Stored postcodes counted by shape: category, homes."""
    pc = F.col("postcode")
    keyed = homes.select("postcode", F.upper(outward_code("postcode")).alias("_area_key")) \
        .join(area_lookup(areas), "_area_key", "left")
    category = (F.when(pc.isNull(), "null")
                .when(pc.startswith(" "), "leading_space")
                .when(pc.rlike(r"\p{Ll}"), "lower_case")
                .when(~F.contains(pc, F.lit(" ")),
                      F.when(F.length(pc) <= config.AREA_CODE_MAX_LEN, "outward_only").otherwise("unspaced"))
                .when(F.col("_listed_code").isNull(), "unlisted")
                .otherwise("ok"))
    return keyed.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("homes"))


def duplicate_cards(cards: DataFrame) -> DataFrame:
    """Listings shown more than once on one crawl date: snapshot_date, prop_id, cards, pages."""
    rows = cards.select("snapshot_date", parse_listing_id("raw_id").alias("prop_id"), "page_id") \
        .where(F.col("prop_id").isNotNull())
    return (rows.groupBy("snapshot_date", "prop_id")
            .agg(F.count(F.lit(1)).alias("cards"), F.count_distinct("page_id").alias("pages"))
            .where(F.col("cards") > 1))


def late_pages(pages: DataFrame, max_days: int = 1) -> DataFrame:
    """Crawls with pages stored more than ``max_days`` after their snapshot date.

    Columns: snapshot_date, pages, late_pages, max_days_late, first_fetched, last_fetched.
    """
    late = F.datediff(utc_date("fetched_at"), F.col("snapshot_date"))
    per_crawl = pages.select("snapshot_date", "fetched_at", late.alias("_late")).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("_late") > max_days, 1)).alias("late_pages"),
        F.max("_late").cast("int").alias("max_days_late"), F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
    return per_crawl.where(F.col("late_pages") > 0)


def refetched_pages(pages: DataFrame) -> DataFrame:
    """Result pages stored more than once for one crawl position, and whether the copies agree.

    Columns: snapshot_date, search_id, page_no, copies, identical, first_page_id.
    Copies agree when every html is NULL, or none is and all are equal.
    """
    digest = F.unhex(F.sha2("html", 256))  # page texts stay out of the shuffle
    per_slot = pages.groupBy("snapshot_date", "search_id", "page_no").agg(
        F.count(F.lit(1)).alias("copies"), F.count("html").alias("_with_html"),
        F.min(digest).alias("_lo"), F.max(digest).alias("_hi"),
        F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("first_page_id"))
    identical = (F.col("_with_html") == 0) | (
        (F.col("_with_html") == F.col("copies")) & (F.col("_lo") == F.col("_hi")))
    return (per_slot.where(F.col("copies") > 1)
            .select("snapshot_date", "search_id", "page_no", "copies", identical.alias("identical"),
                    "first_page_id"))


# Reference SQL (DuckDB dialect) for tests, over views named after the tables.

LATE_PAGES_SQL = """
WITH p AS (SELECT snapshot_date, fetched_at,
                  CAST(CAST(timezone('UTC', fetched_at) AS DATE) - snapshot_date AS INTEGER) AS late
           FROM listing_pages)
SELECT snapshot_date, count(*) AS pages, count(*) FILTER (WHERE late > 1) AS late_pages,
       max(late) AS max_days_late, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM p GROUP BY snapshot_date HAVING count(*) FILTER (WHERE late > 1) > 0
"""

REFETCHED_PAGES_SQL = """
SELECT snapshot_date, search_id, page_no, count(*) AS copies,
       (count(html) = 0) OR (count(html) = count(*) AND count(DISTINCT html) = 1) AS identical,
       arg_min(page_id, (fetched_at, page_id)) AS first_page_id
FROM listing_pages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

QUOTE_REVISIONS_SQL = """
SELECT ticker, ts, arg_min(close, (run_date, close)) AS first_close,
       arg_max(close, (run_date, close)) AS last_close, count(DISTINCT run_date) AS runs
FROM quote_feed GROUP BY ticker, ts HAVING count(DISTINCT close) >= 2
"""

POSTCODE_QUIRKS_SQL = """
SELECT CASE WHEN postcode IS NULL THEN 'null'
            WHEN starts_with(postcode, ' ') THEN 'leading_space'
            WHEN regexp_matches(postcode, '[a-z]') THEN 'lower_case'
            WHEN strpos(postcode, ' ') = 0 THEN CASE WHEN length(postcode) <= 4 THEN 'outward_only' ELSE 'unspaced' END
            WHEN upper(substr(postcode, 1, strpos(postcode, ' ') - 1)) NOT IN (SELECT upper(area_code) FROM area_codes)
              THEN 'unlisted'
            ELSE 'ok' END AS category,
       count(*) AS homes
FROM homes GROUP BY 1
"""

RATE_REVISIONS_SQL = f"""
WITH c AS ({RATES_CSV_SQL})
SELECT date, arg_min(IUMSOIA, (run_date, download_id, line_no)) AS first_value,
       arg_max(IUMSOIA, (run_date, download_id, line_no)) AS last_value,
       count(DISTINCT download_id) AS downloads
FROM c WHERE date IS NOT NULL AND IUMSOIA IS NOT NULL GROUP BY date HAVING count(DISTINCT IUMSOIA) >= 2
"""
