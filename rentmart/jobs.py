"""Jobs: each reads the tables of one data folder and returns a DataFrame.

A job is the operator of the same name applied to the tables stored as
``<data_dir>/<table>.parquet``. Jobs that write (loads, mart refresh, streams)
keep their output under a new folder beneath ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.functions import dates as _dates
from rentmart.functions import numeric as _numeric
from rentmart.functions import text as _text
from rentmart.operators import areas as area_ops
from rentmart.operators import comparables, crawls, dashboard, double_listings, facts, load, market, models, movements, quality, reports, sketches
from rentmart.operators import rent_map as maps
from rentmart.plans import catalog, ingest, mart, revisions, schedule
from rentmart.plans import mart_update as updates
from rentmart.session import run_dir, staged
from rentmart.sources import feeds, geocoder, pages
from rentmart.sources import areas as area_src
from rentmart.sources.tables import Tables, stored_table
from rentmart.streaming import bargains as stream_bargains
from rentmart.streaming import episodes as stream_episodes
from rentmart.streaming import facts as stream_facts
from rentmart.streaming import feeds as stream_feeds
from rentmart.streaming import ingest as stream_ingest
from rentmart.streaming import pages as stream_pages


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- mart -----------------------------------------------------------------

def property_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and count of rents per snapshot date and listed area, plus 'all'."""
    t = _t(spark, data_dir)
    return facts.property_fact(t.rents, t.homes, t.area_codes)


def area_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date and listed area: truncated mean, truncated median, count."""
    t = _t(spark, data_dir)
    return facts.area_fact(t.rents, t.homes, t.area_codes)


def overall_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date over every listing: truncated mean, truncated median, count, as 'all'."""
    t = _t(spark, data_dir)
    return facts.overall_fact(t.rents, t.homes)


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshot dates with month name and year."""
    return facts.date_dim(_t(spark, data_dir).rents)


def current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on the latest snapshot date with home details and masked area code."""
    t = _t(spark, data_dir)
    return facts.current_properties(t.rents, t.homes, t.area_codes)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent rows on the latest snapshot date of the whole table."""
    return facts.latest_prices(_t(spark, data_dir).rents)


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rent row joined to its home's address, postcode and coordinates."""
    t = _t(spark, data_dir)
    return area_ops.priced_listings(t.rents, t.homes)


def masked_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's area code when listed, else NULL."""
    t = _t(spark, data_dir)
    return area_ops.masked_area_code(t.homes, t.area_codes)


def in_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent rows of homes in listed areas, with the area code."""
    t = _t(spark, data_dir)
    return area_ops.in_area_prices(t.rents, t.homes, t.area_codes)


def date_median_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rent row with the exact median rent of its date."""
    t = _t(spark, data_dir)
    return facts.date_median_window(t.rents, t.homes)


def area_median_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-area rent row with the exact median rent of its date and area."""
    t = _t(spark, data_dir)
    return facts.area_median_window(t.rents, t.homes, t.area_codes)


def area_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated area list."""
    return area_src.area_seed(_t(spark, data_dir).area_codes)


def area_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed areas plus the 'all' row."""
    return area_src.area_dim(_t(spark, data_dir).area_codes)


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: does the 'all' count cover the listed-area counts?"""
    return facts.mart_checks(property_fact(spark, data_dir))


# --- raw inputs and loads -------------------------------------------------


def _day(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def _latest_run(df: DataFrame) -> _dt.date:
    """The latest run recorded in a feed table: the default run date of the feed jobs."""
    return df.agg(F.max("run_date")).first()[0]


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.listing_cards(_t(spark, data_dir).listing_pages)


def _card_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return load.card_table(t.listing_pages, t.geocode_responses)


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card on every stored result page."""
    return _cards(spark, data_dir)


def parse_listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric listing id of every card."""
    return load.parse_listing_ids(_cards(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent of every card; NULL when the text is not a monthly price."""
    return load.parse_prices(_cards(spark, data_dir))


def geocode_google_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode and coordinates of every stored Google response."""
    return geocoder.geocode_google_fields(_t(spark, data_dir).geocode_responses)


def geocode_bing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode and coordinates of every stored Bing response."""
    return geocoder.geocode_bing_fields(_t(spark, data_dir).geocode_responses)


def geocoded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card with postcode and coordinates from its chosen geocoder response."""
    return _card_table(spark, data_dir).select("page_id", "card_pos", "address", "postcode",
                                               "latitude", "longitude")


def listings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per card: raw id, parsed price, address, postcode, coordinates."""
    return load.listings_wide(_card_table(spark, data_dir))


def property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate property rows, one per card."""
    return load.property_rows(_card_table(spark, data_dir))


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate price rows, one per card."""
    return load.price_rows(load.parsed_cards(_t(spark, data_dir).listing_pages))


def _judged(spark: SparkSession, t: Tables, job: str) -> ingest.JudgedListings:
    """The load's candidates compared with the stored tables, kept in a new run folder."""
    return ingest.judged_inputs(_raw_inputs(t), t.homes, t.rents, run_dir(spark, job))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first card per listing id across all crawls."""
    t = _t(spark, data_dir)
    return load.property_candidates(load.parsed_cards(t.listing_pages),
                                    geocoder.geocode_cache(t.geocode_responses))


def new_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid first-seen properties not yet in homes."""
    t = _t(spark, data_dir)
    candidates = load.property_candidates(load.parsed_cards(t.listing_pages),
                                          geocoder.geocode_cache(t.geocode_responses))
    return load.new_properties(candidates, t.homes)


def new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First price per listing and snapshot date not yet in rents, for known or new homes."""
    return load.accepted_prices(_judged(spark, _t(spark, data_dir), "new_prices").prices)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate row the load rejects, with the broken rule."""
    found = _judged(spark, _t(spark, data_dir), "constraint_violations")
    return load.constraint_violations(found.cards, found.properties, found.prices)


def rates_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated rate rows parsed from every successful CSV download."""
    return feeds.rates_csv(_t(spark, data_dir).rate_downloads)


def new_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First downloaded rate per date, for dates not yet loaded."""
    t = _t(spark, data_dir)
    return load.new_rates(feeds.rates_csv(t.rate_downloads), t.interest_rates)


def rates_high_water(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Date the next rate download starts from (run date: default the latest recorded download run)."""
    t = _t(spark, data_dir)
    run_date = _latest_run(t.rate_downloads) if run_date is None else _day(run_date)
    return load.rates_high_water(t.interest_rates, run_date)


def rates_in_window(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Downloaded rate rows between the high-water date and the run date, both inclusive.

    Defaults: hi is the latest recorded download run, lo the high-water date for it.
    """
    t = _t(spark, data_dir)
    hi = _latest_run(t.rate_downloads) if hi is None else _day(hi)
    if lo is None:
        lo = load.rates_high_water(t.interest_rates, _day(hi)).first()["high_water"]
    return load.rates_in_window(feeds.rates_csv(t.rate_downloads), _day(lo), _day(hi))


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed run's bar at its latest timestamp, close rounded to five places."""
    return feeds.latest_close(_t(spark, data_dir).quote_feed)


def new_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latest close for dates not yet in index_close."""
    t = _t(spark, data_dir)
    return load.new_closes(feeds.latest_close(t.quote_feed), t.index_close)


def quote_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bars of the five latest trading dates before the run date (default: the latest feed run), as then known."""
    quotes = _t(spark, data_dir).quote_feed
    return feeds.quote_history(quotes, _latest_run(quotes) if as_of is None else _day(as_of))


# --- scalar functions over whole tables ----------------------------------

def outward_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outward code of every stored postcode."""
    return _t(spark, data_dir).homes.select("prop_id", "postcode",
                                            _text.outward_code("postcode").alias("outward"))


def geocode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder look-up text of every home's address."""
    return _t(spark, data_dir).homes.select("prop_id", "address",
                                            _text.geocode_query("address").alias("query"))


def price_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rent in its 200-pound bin."""
    return _t(spark, data_dir).rents.select("prop_id", "date", "price",
                                            _numeric.price_bin("price").alias("binned_price"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded rate date with month name and year."""
    return _t(spark, data_dir).interest_rates.select("date", *_dates.date_parts("date"))


def date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate download's dates as the feed request and the loader write them."""
    return _t(spark, data_dir).rate_downloads.select(
        "download_id", _dates.iso_date_text("run_date").alias("run_text"),
        _dates.feed_date_text("date_from").alias("from_text"),
        _dates.feed_date_text("date_to").alias("to_text"))


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Google coordinates rounded into the stored decimal types."""
    g = geocoder.geocode_google_fields(_t(spark, data_dir).geocode_responses)
    return g.select("query", "fetched_at", _numeric.to_decimal("latitude", 10, 8).alias("latitude"),
                    _numeric.to_decimal("longitude", 11, 8).alias("longitude"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The homes table read with its declared schema (the read fails on a misfit)."""
    return _t(spark, data_dir).homes


# --- dashboard and market analytics ----------------------------------------

def _fact_and_tables(spark: SparkSession, data_dir: str):
    t = _t(spark, data_dir)
    return t, facts.property_fact(t.rents, t.homes, t.area_codes)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per 200-pound price bin."""
    return dashboard.price_histogram(current_properties(spark, data_dir))


def district_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current rent per listed district."""
    t = _t(spark, data_dir)
    return dashboard.district_avg_price(facts.current_properties(t.rents, t.homes, t.area_codes), t.area_codes)


def rent_trend(spark: SparkSession, data_dir: str, areas=None) -> DataFrame:
    """Fact rows of chosen areas (default: all) with district and calendar labels."""
    t, fact = _fact_and_tables(spark, data_dir)
    return dashboard.rent_trend(fact, t.area_codes, areas)


def rent_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall rent per date beside the latest interest rate and index close."""
    t = _t(spark, data_dir)
    return dashboard.rent_with_indicators(facts.overall_fact(t.rents, t.homes), t.interest_rates, t.index_close, t.rents)


def monthly_area_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent statistics per listed area and overall."""
    t = _t(spark, data_dir)
    return market.monthly_area_rent(t.rents, t.homes, t.area_codes)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each area's monthly median against the previous month."""
    return market.month_over_month_change(monthly_area_rent(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's monthly median rent against the same month a year earlier."""
    return market.year_over_year_change(monthly_area_rent(spark, data_dir))


def area_rent_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent quartiles and interquartile range per listed area and overall."""
    t = _t(spark, data_dir)
    return market.area_rent_spread(t.rents, t.homes, t.area_codes)


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each listing stayed up, its returns, first and last rent."""
    return market.listing_lifetimes(_t(spark, data_dir).rents)


def price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reduction of a listing's asking rent."""
    return market.price_cuts(_t(spark, data_dir).rents)


def market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings up, new, returning and gone per snapshot date."""
    return market.market_flow(_t(spark, data_dir).rents)


def listing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's appearances split by more than a week off the market."""
    return market.listing_episodes(_t(spark, data_dir).rents)


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes back on the market under a new listing id, after this load's new homes and rents."""
    t = _t(spark, data_dir)
    found = _judged(spark, t, "relisted_homes")
    return reports.relisted_homes(t.rents.unionByName(load.accepted_prices(found.prices)),
                                  t.homes.unionByName(load.accepted_properties(found.properties)))


def area_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock, median rent, new, gone and reduced listings per area against four weeks earlier."""
    t = _t(spark, data_dir)
    return reports.area_market_report(t.rents, t.homes, t.area_codes)


def time_to_let(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings still up after each number of days, per area."""
    t = _t(spark, data_dir)
    return reports.time_to_let(t.rents, t.homes, t.area_codes)


def misplaced_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes whose address names another listed area than their postcode."""
    t = _t(spark, data_dir)
    return reports.misplaced_homes(t.homes, t.rents, t.area_codes)


def rolling_median_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent per area and overall over the four latest snapshots up to each date."""
    t = _t(spark, data_dir)
    return market.rolling_median_rent(t.rents, t.homes, t.area_codes)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rents outside their area's interquartile fences on that date."""
    t = _t(spark, data_dir)
    return market.price_outliers(t.rents, t.homes, t.area_codes)


def approx_area_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rent per date and area, plus 'all'."""
    t = _t(spark, data_dir)
    return sketches.approx_area_median(t.rents, t.homes, t.area_codes)


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per month."""
    return sketches.approx_distinct_listings(_t(spark, data_dir).rents)


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rent deciles per listed area."""
    t = _t(spark, data_dir)
    return sketches.approx_price_deciles(t.rents, t.homes, t.area_codes)


def heavy_hitter_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder queries holding more than one percent of all calls."""
    return sketches.heavy_hitter_queries(_t(spark, data_dir).geocode_responses)


def nearest_listed_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes without a listed area assigned to the nearest listed area centre."""
    t = _t(spark, data_dir)
    return models.nearest_listed_area(t.homes, t.area_codes)


def rent_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of overall median rent against the interest rate."""
    t = _t(spark, data_dir)
    return models.rent_rate_regression(t.rents, t.homes, t.interest_rates)


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repeat-rent index from the same listings' successive rents."""
    return models.repeat_rent_index(_t(spark, data_dir).rents)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial clusters of homes for the map view."""
    return models.location_clusters(_t(spark, data_dir).homes)


def rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's median rent per listed area."""
    t = _t(spark, data_dir)
    return models.rent_forecast(t.rents, t.homes, t.area_codes, t.interest_rates)


# --- data-quality reports ---------------------------------------------------

def page_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: pages, empty pages, cards and unreadable fields."""
    t = _t(spark, data_dir)
    return quality.page_parse_report(t.listing_pages)


def geocode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocoder calls by provider and failure reason."""
    return quality.geocode_failures(_t(spark, data_dir).geocode_responses)


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose downloaded rate changed between downloads."""
    return quality.rate_revisions(feeds.rates_csv(_t(spark, data_dir).rate_downloads))


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index bars whose close changed between feed runs."""
    return quality.quote_revisions(_t(spark, data_dir).quote_feed)


def address_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known listings whose card shows another address than the stored one."""
    t = _t(spark, data_dir)
    return quality.address_drift(pages.listing_cards(t.listing_pages), t.homes)


def postcode_quirks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored postcodes counted by shape."""
    t = _t(spark, data_dir)
    return quality.postcode_quirks(t.homes, t.area_codes)


def duplicate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings shown more than once on one crawl date."""
    return quality.duplicate_cards(_cards(spark, data_dir))


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls with pages stored more than a day late."""
    return quality.late_pages(_t(spark, data_dir).listing_pages)


def refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages stored more than once for one crawl position."""
    return quality.refetched_pages(_t(spark, data_dir).listing_pages)


# Reference SQL (DuckDB dialect) of the scalar-function jobs above, for tests.

OUTWARD_CODE_SQL = """
SELECT prop_id, postcode,
       CASE WHEN strpos(postcode, ' ') > 0 THEN substr(postcode, 1, strpos(postcode, ' ') - 1) ELSE postcode END
         AS outward
FROM homes
"""

GEOCODE_QUERY_SQL = """
SELECT prop_id, address, replace(address || ', London, UK', ' ', '%20') AS query FROM homes
"""

PRICE_BIN_SQL = """
SELECT prop_id, date, price,
       CAST(sign(price) * floor((abs(price) + 100) / 200) * 200 AS INTEGER) AS binned_price
FROM rents
"""

DATE_PARTS_SQL = """
SELECT date, strftime(date, '%B') AS month, CAST(year(date) AS INTEGER) AS year FROM interest_rates
"""

DATE_TEXT_SQL = """
SELECT download_id, strftime(run_date, '%Y-%m-%d') AS run_text, strftime(date_from, '%d/%b/%Y') AS from_text,
       strftime(date_to, '%d/%b/%Y') AS to_text
FROM rate_downloads
"""

TABLE_SCAN_SQL = """
SELECT prop_id, address, postcode, latitude, longitude FROM homes
"""

HEAVY_HITTER_QUERIES_SQL = """
SELECT query, count(*) AS approx_calls FROM geocode_responses GROUP BY query
HAVING count(*) > 0.01 * (SELECT count(*) FROM geocode_responses)
"""


def comparable_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current listing's rent against the ten nearest current listings."""
    t = _t(spark, data_dir)
    return comparables.comparable_rents(t.rents, t.homes)


def double_listed_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that show a home while another listing shows it at the same rent."""
    t = _t(spark, data_dir)
    return double_listings.double_listed_homes(t.rents, t.homes)


def rent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rents smoothed into the cells of a map grid."""
    t = _t(spark, data_dir)
    return maps.rent_map(t.rents, t.homes)


def rent_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change in mean rent between snapshots, split into new, repriced and gone listings."""
    t = _t(spark, data_dir)
    return movements.rent_change_drivers(t.rents, t.homes, t.area_codes)


def relative_rent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each area kept its rent level relative to the region's."""
    t = _t(spark, data_dir)
    return movements.relative_rent_shifts(t.rents, t.homes, t.area_codes)


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored or skipped crawl with its lost pages and missed listings."""
    return crawls.crawl_completeness(_t(spark, data_dir).listing_pages)


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder queries still to be answered before new listings can be loaded."""
    t = _t(spark, data_dir)
    return crawls.geocode_backlog(t.listing_pages, t.geocode_responses, t.homes)


# --- jobs that write --------------------------------------------------------
# Base tables are read from the data folder plus this run's append folder and
# new rows are appended to the run folder, so the stored tables stay as given.

def _raw_inputs(t: Tables) -> ingest.RawInputs:
    return ingest.RawInputs(t.listing_pages, t.geocode_responses, t.rate_downloads, t.quote_feed)


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored crawl and feed download into the base tables; return rows loaded per table."""
    t, run = _t(spark, data_dir), run_dir(spark, "snapshot_ingest")
    return ingest.snapshot_ingest(spark, _raw_inputs(t), ingest.base_tables(data_dir, f"{run}/tables"), run)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, loaded and after for each base table in one ingest."""
    t, run = _t(spark, data_dir), run_dir(spark, "load_audit")
    return ingest.snapshot_ingest(spark, _raw_inputs(t), ingest.base_tables(data_dir, f"{run}/tables"), run)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this load's new price rows to rents and return rents read back."""
    t, run = _t(spark, data_dir), run_dir(spark, "append_rows")
    return ingest.append_new_prices(spark, _raw_inputs(t), ingest.base_tables(data_dir, f"{run}/tables"), run)


def geocode_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geocoder look-up table (one chosen result per query) and return it read back."""
    run = run_dir(spark, "geocode_cache")
    return ingest.write_geocode_cache(spark, _t(spark, data_dir).geocode_responses, f"{run}/geocode_cache")


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring loaded rents in line with their stored pages; return what was corrected."""
    t, run = _t(spark, data_dir), run_dir(spark, "price_corrections")
    return revisions.correct_prices(load.parsed_cards(t.listing_pages), revisions.RevisedRents(t.rents, f"{run}/rents"), run)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the base tables and the mart under names in Spark's catalog; describe their columns."""
    return catalog.catalog_tables(_t(spark, data_dir), run_dir(spark, "catalog_tables"))


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the mart; return the row count of each written table."""
    t, run = _t(spark, data_dir), run_dir(spark, "mart_refresh")
    return mart.mart_refresh(spark, t.rents, t.homes, t.area_codes, f"{run}/mart")


def mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct loaded rents, then bring the published mart up to date; return the dates that had to be computed again."""
    t, run = _t(spark, data_dir), run_dir(spark, "mart_update")
    updates.mart_update(spark, t.rents, t.homes, t.area_codes, f"{run}/mart")
    rents = revisions.RevisedRents(t.rents, f"{run}/rents")
    revisions.correct_prices(load.parsed_cards(t.listing_pages), rents, run)
    return updates.mart_update(spark, rents.read(), t.homes, t.area_codes, f"{run}/mart")


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five mart views; return each view's row count."""
    t = _t(spark, data_dir)
    return mart.register_views(spark, t.rents, t.homes, t.area_codes)


def twice_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored inputs, then refresh the mart; return the refreshed fact table."""
    t, run = _t(spark, data_dir), run_dir(spark, "twice_weekly_run")
    return schedule.scheduled_run(spark, _raw_inputs(t), ingest.base_tables(data_dir, f"{run}/tables"),
                                  t.area_codes, run, f"{run}/mart")


# --- streaming jobs -------------------------------------------------------------
# Each reads one stored table as a file stream and keeps its checkpoint and
# output in a new run folder.

def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream result pages into homes and rents; return the rent rows the stream added."""
    t, run = _t(spark, data_dir), run_dir(spark, "incremental_ingest")
    tables = ingest.base_tables(data_dir, f"{run}/tables")
    return stream_ingest.incremental_ingest(
        spark, stored_table(data_dir, "listing_pages"), t.geocode_responses, tables["homes"], tables["rents"],
        f"{run}/state", areas=t.area_codes, mart_root=f"{run}/mart")


def stream_area_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the rent fact table from a stream of rent rows."""
    t, run = _t(spark, data_dir), run_dir(spark, "stream_area_fact")
    return stream_facts.stream_area_fact(spark, stored_table(data_dir, "rents"), t.homes, t.area_codes, run)


def stream_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rate downloads into interest_rates; return the rows added."""
    run = run_dir(spark, "stream_rates_load")
    tables = ingest.base_tables(data_dir, f"{run}/tables")
    return stream_feeds.stream_rates_load(spark, stored_table(data_dir, "rate_downloads"), tables["interest_rates"], f"{run}/state")


def stream_close_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quote-feed runs into index_close; return the rows added."""
    run = run_dir(spark, "stream_close_load")
    tables = ingest.base_tables(data_dir, f"{run}/tables")
    return stream_feeds.stream_close_load(spark, stored_table(data_dir, "quote_feed"), tables["index_close"], f"{run}/state")


def stream_crawl_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cards, listings and pages per crawl from a stream of pages."""
    run = run_dir(spark, "stream_crawl_counts")
    return stream_pages.stream_crawl_counts(spark, stored_table(data_dir, "listing_pages"), run)


def stream_geocode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the cards of a stream of pages."""
    t, run = _t(spark, data_dir), run_dir(spark, "stream_geocode_enrich")
    return stream_pages.stream_geocode_enrich(spark, stored_table(data_dir, "listing_pages"), t.geocode_responses, run)


def stream_listing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing episodes kept current from a stream of rent rows."""
    run = run_dir(spark, "stream_listing_episodes")
    return stream_episodes.stream_listing_episodes(spark, stored_table(data_dir, "rents"), run)


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on new or reduced homes well below their area's rent from a stream of rent rows."""
    t, run = _t(spark, data_dir), run_dir(spark, "stream_bargain_alerts")
    return stream_bargains.stream_bargain_alerts(spark, stored_table(data_dir, "rents"), t.homes, t.area_codes, run)
