"""Numbers behind the dashboard: price histogram, district means, trends, indicators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmart import config
from rentmart.functions.dates import date_parts
from rentmart.functions.numeric import price_bin
from rentmart.sources.areas import area_dim, validate_areas


def price_histogram(current: DataFrame, width: int = config.PRICE_BIN_WIDTH) -> DataFrame:
    """Current listings per price bin; NULL prices form one NULL bin. Columns: binned_price, num_listings."""
    return (current.select(price_bin("price", width).alias("binned_price"))
            .groupBy("binned_price").agg(F.count(F.lit(1)).alias("num_listings")))


def district_avg_price(current: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean current rent per listed district (plain mean, NULL prices not averaged).

    Columns: area_code, district, num_listings, avg_price.
    """
    validate_areas(areas)
    listed = current.where(F.col("area_code").isNotNull())
    return (listed.join(areas.select("area_code", "district"), "area_code", "inner")
            .groupBy("area_code", "district")
            .agg(F.count(F.lit(1)).alias("num_listings"), F.avg("price").alias("avg_price")))


def rent_trend(fact: DataFrame, areas: DataFrame, selected: Iterable[str] | None = None) -> DataFrame:
    """Fact rows of the chosen areas (default: all, 'all' included) with district and calendar labels.

    Columns: date, area_code, district, month, year, avg_price, median_price, num_properties.
    The calendar labels are the date dimension's, computed from the date itself.
    """
    validate_areas(areas)
    rows = fact if selected is None else fact.where(F.col("area_code").isin(list(selected)))
    return (rows.join(area_dim(areas), "area_code", "inner")
            .select("date", "area_code", "district", *date_parts("date"),
                    "avg_price", "median_price", "num_properties"))


def as_of(dates: DataFrame, series: DataFrame, value_cols: list[str], prefix_date: str) -> DataFrame:
    """For each date, the latest series row on or before it.

    ``dates`` has a ``date`` column; ``series`` has ``date`` and
    ``value_cols``. Returns ``date``, ``<prefix_date>`` (the series date used)
    and the values. Both inputs are daily calendars (one row per snapshot or
    business day), so the single ordered pass that carries the last value
    forward runs over calendar-sized data, never over listing rows. A date
    before the first series row gets NULLs.
    """
    payload = F.struct(F.col("date").alias(prefix_date), *value_cols)
    tagged_series = series.select("date", F.lit(0).alias("_side"), payload.alias("_v"))
    tagged_dates = dates.select("date").distinct().select(
        "date", F.lit(1).alias("_side"), F.lit(None).cast(tagged_series.schema["_v"].dataType).alias("_v"))
    w = Window.orderBy("date", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = tagged_series.unionByName(tagged_dates).select(
        "date", "_side", F.last("_v", ignorenulls=True).over(w).alias("_v"))
    # The whole series row is carried forward, so date and values always match.
    return filled.where(F.col("_side") == 1).select(
        "date", *[F.col("_v")[c].alias(c) for c in [prefix_date] + value_cols])


def rent_with_indicators(fact: DataFrame, interest_rates: DataFrame, index_close: DataFrame,
                         rents: DataFrame | None = None) -> DataFrame:
    """Overall rent per snapshot date beside the latest rate and index close on or before it.

    One row per distinct date of ``rents`` (or of the fact when rents are not
    given); a date without an overall fact row keeps NULL measures.
    Columns: date, avg_price, median_price, num_properties, rate_date, rate, close_date, close.
    """
    overall = fact.where(F.col("area_code") == config.ALL_AREA).select(
        "date", "avg_price", "median_price", "num_properties")
    if rents is not None:
        overall = rents.select("date").distinct().join(overall, "date", "left")
    rate = as_of(overall, interest_rates.select("date", F.col("IUMSOIA").alias("rate")), ["rate"], "rate_date")
    close = as_of(overall, index_close.select("date", "close"), ["close"], "close_date")
    return (overall.join(rate, "date", "left").join(close, "date", "left")
            .select("date", "avg_price", "median_price", "num_properties", "rate_date", "rate",
                    "close_date", "close"))


# Reference SQL (DuckDB dialect) for tests, over views named after the tables.

PRICE_HISTOGRAM_SQL = """
WITH cur AS (SELECT price FROM rents WHERE date = (SELECT max(date) FROM rents)
             AND prop_id IN (SELECT prop_id FROM homes))
SELECT CAST(CASE WHEN price IS NULL THEN NULL
                 ELSE sign(price) * floor((abs(price) + 100) / 200) * 200 END AS INTEGER) AS binned_price,
       count(*) AS num_listings
FROM cur GROUP BY 1
"""

DISTRICT_AVG_PRICE_SQL = """
WITH coded AS (
  SELECT h.prop_id, a.area_code, a.district FROM homes h JOIN area_codes a
    ON upper(CASE WHEN strpos(h.postcode, ' ') > 0 THEN substr(h.postcode, 1, strpos(h.postcode, ' ') - 1)
                  ELSE h.postcode END) = upper(a.area_code))
SELECT c.area_code, c.district, count(*) AS num_listings, avg(r.price) AS avg_price
FROM rents r JOIN coded c ON r.prop_id = c.prop_id
WHERE r.date = (SELECT max(date) FROM rents)
GROUP BY c.area_code, c.district
"""

RENT_WITH_INDICATORS_SQL = """
WITH fact AS (
  SELECT r.date, CAST(CAST(sum(price) AS BIGINT) // count(price) AS INTEGER) AS avg_price,
         CAST(trunc(quantile_cont(price, 0.5)) AS INTEGER) AS median_price,
         CAST(count(*) AS INTEGER) AS num_properties
  FROM rents r JOIN homes h ON r.prop_id = h.prop_id GROUP BY r.date),
overall AS (SELECT d.date, f.avg_price, f.median_price, f.num_properties
            FROM (SELECT DISTINCT date FROM rents) d LEFT JOIN fact f ON f.date = d.date)
SELECT o.date, o.avg_price, o.median_price, o.num_properties,
       (SELECT max(i.date) FROM interest_rates i WHERE i.date <= o.date) AS rate_date,
       (SELECT i.IUMSOIA FROM interest_rates i WHERE i.date = (SELECT max(i2.date) FROM interest_rates i2
                                                               WHERE i2.date <= o.date)) AS rate,
       (SELECT max(c.date) FROM index_close c WHERE c.date <= o.date) AS close_date,
       (SELECT c.close FROM index_close c WHERE c.date = (SELECT max(c2.date) FROM index_close c2
                                                          WHERE c2.date <= o.date)) AS close
FROM overall o
"""
