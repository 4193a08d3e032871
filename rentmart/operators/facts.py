"""The mart's rent fact table, its dimensions and the current listings.

Measures per group, as the mart defines them:

* ``avg_price``: sum of non-NULL prices divided by their count, truncated
  toward zero (integer division, never a float mean cast back).
* ``median_price``: exact median of non-NULL prices (middle value, or mean of
  the two middle values) truncated toward zero. ``percentile`` keeps a count per
  distinct price in each group and is merged map-side before the shuffle;
  whole-pound rents keep that map small even for the overall series.
* ``num_properties``: rows counted, NULL prices included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart import config
from rentmart.functions.dates import date_parts
from rentmart.operators.areas import masked_area_code, rents_with_area


def fact_measures(price: str = "price") -> list[Column]:
    """avg_price, median_price and num_properties of a group of rent rows."""
    p = F.col(price)
    return [
        F.expr(f"CAST(CASE WHEN count({price}) > 0 THEN sum(CAST({price} AS BIGINT)) div count({price}) END AS INT)")
        .alias("avg_price"),
        F.percentile(p, F.lit(0.5)).cast("int").alias("median_price"),
        F.count(F.lit(1)).cast("int").alias("num_properties"),
    ]


FACT_COLUMNS = ["date", "area_code", "avg_price", "median_price", "num_properties"]


def area_fact(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per (date, listed area) with at least one rent row."""
    rows = rents_with_area(rents, homes, areas).where(F.col("area_code").isNotNull())
    return rows.groupBy("date", "area_code").agg(*fact_measures()).select(*FACT_COLUMNS)


def overall_fact(rents: DataFrame, homes: DataFrame) -> DataFrame:
    """One row per date over every rent row with a home, labelled ``all``.

    Unlisted areas and NULL postcodes count; the row is never derived from the
    per-area rows.
    """
    rows = rents.select("prop_id", "date", "price").join(homes.select("prop_id"), "prop_id", "inner")
    return (rows.groupBy("date").agg(*fact_measures())
            .select("date", F.lit(config.ALL_AREA).alias("area_code"),
                    "avg_price", "median_price", "num_properties"))


def property_fact(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """The flagship fact: per-area rows and the ``all`` row of every snapshot date.

    One pass: the join and the area mask run once, then a single aggregation
    over the grouping sets (date, area_code) and (date). Detail rows whose
    area is unlisted are dropped; the (date) rows become ``all``, so the
    overall series still covers unlisted and NULL areas.
    """
    rows = rents_with_area(rents, homes, areas)
    grouped = (rows.groupingSets([["date", "area_code"], ["date"]], "date", "area_code")
               .agg(*fact_measures(), F.grouping_id().alias("_level")))
    overall = F.col("_level") == 1
    return (grouped.where(overall | F.col("area_code").isNotNull())
            .select("date",
                    F.when(overall, F.lit(config.ALL_AREA)).otherwise(F.col("area_code")).alias("area_code"),
                    "avg_price", "median_price", "num_properties"))


def date_dim(rents: DataFrame) -> DataFrame:
    """Each distinct snapshot date with its full English month name and year."""
    return rents.select("date").distinct().select("date", *date_parts("date"))


def latest_date(rents: DataFrame) -> _dt.date | None:
    """The latest snapshot date in the rents table (a single scalar)."""
    return rents.agg(F.max("date").alias("d")).first()["d"]


def latest_prices(rents: DataFrame, on: _dt.date | None = None) -> DataFrame:
    """Rent rows on the latest date of the whole table: prop_id, date, price.

    The date is found first and then used as a literal, so the filter reaches
    the Parquet scan (and prunes partitions of a date-partitioned table).
    """
    day = on if on is not None else latest_date(rents)
    cond = F.col("date") == F.lit(day) if day is not None else F.lit(False)
    return rents.where(cond).select("prop_id", "date", "price")


def current_properties(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Listings on the latest loaded date with coordinates, masked area code, price and date."""
    latest = latest_prices(rents)
    coded = masked_area_code(homes, areas, ["prop_id", "address", "postcode", "latitude", "longitude"])
    return (latest.join(coded, "prop_id", "inner")
            .select("prop_id", "address", "postcode", "latitude", "longitude", "area_code", "price", "date"))


def date_median_window(rents: DataFrame, homes: DataFrame) -> DataFrame:
    """Each rent row with a home, with the exact median price of its date (not truncated).

    The median is an aggregate per date joined back on the date, not a window:
    a window would send every row of a date to one task. It is broadcast: there
    is one per snapshot date, however many rents.
    """
    rows = rents.select("prop_id", "date", "price").join(homes.select("prop_id"), "prop_id", "inner")
    medians = rows.groupBy("date").agg(F.percentile("price", F.lit(0.5)).alias("median_price"))
    return rows.join(F.broadcast(medians), "date", "left").select("prop_id", "date", "price", "median_price")


def area_median_window(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Each in-area rent row with the exact median price of its (date, area) (not truncated)."""
    rows = rents_with_area(rents, homes, areas).where(F.col("area_code").isNotNull())
    medians = rows.groupBy("date", "area_code").agg(F.percentile("price", F.lit(0.5)).alias("median_price"))
    return (rows.join(medians, ["date", "area_code"], "left")
            .select("prop_id", "date", "area_code", "price", "median_price"))


def mart_checks(fact: DataFrame) -> DataFrame:
    """Laws of the fact per date: the ``all`` count covers the listed-area counts.

    Columns: date, all_count, area_count_sum, areas, holds.
    """
    is_all = F.col("area_code") == config.ALL_AREA
    per_date = fact.groupBy("date").agg(
        F.max(F.when(is_all, F.col("num_properties"))).alias("all_count"),
        F.coalesce(F.sum(F.when(~is_all, F.col("num_properties").cast("long"))), F.lit(0)).cast("long")
        .alias("area_count_sum"),
        F.count(F.when(~is_all, F.lit(1))).cast("int").alias("areas"),
        F.coalesce(F.min(F.when(~is_all, F.col("num_properties"))), F.lit(1)).alias("_min_area"),
    )
    holds = ((F.col("all_count") >= F.col("area_count_sum")) & (F.col("_min_area") > 0))
    return per_date.select("date", "all_count", "area_count_sum", "areas",
                           F.coalesce(holds, F.lit(False)).alias("holds"))


# Reference SQL (DuckDB dialect) for the queries above, written independently
# of the DataFrame code over views named after the tables, for tests.
# Homes with their listed area code in the list's spelling (NULL if unlisted).
CODED_HOMES_CTE = """
coded AS (
  SELECT h.*, a.area_code
  FROM homes h
  LEFT JOIN area_codes a
    ON upper(CASE WHEN strpos(h.postcode, ' ') > 0
                  THEN substr(h.postcode, 1, strpos(h.postcode, ' ') - 1)
                  ELSE h.postcode END) = upper(a.area_code)
)"""

FACT_MEASURES = """
  CAST(CAST(sum(price) AS BIGINT) // count(price) AS INTEGER) AS avg_price,
  CAST(trunc(quantile_cont(price, 0.5)) AS INTEGER) AS median_price,
  CAST(count(*) AS INTEGER) AS num_properties"""

AREA_FACT_SQL = f"""
WITH {CODED_HOMES_CTE}
SELECT r.date, c.area_code, {FACT_MEASURES}
FROM rents r JOIN coded c ON r.prop_id = c.prop_id
WHERE c.area_code IS NOT NULL
GROUP BY r.date, c.area_code
"""

OVERALL_FACT_SQL = f"""
SELECT r.date, 'all' AS area_code, {FACT_MEASURES}
FROM rents r JOIN homes h ON r.prop_id = h.prop_id
GROUP BY r.date
"""

PROPERTY_FACT_SQL = f"""
SELECT * FROM ({AREA_FACT_SQL})
UNION ALL
SELECT * FROM ({OVERALL_FACT_SQL})
"""

DATE_DIM_SQL = """
SELECT DISTINCT date, strftime(date, '%B') AS month, CAST(year(date) AS INTEGER) AS year
FROM rents
"""

LATEST_PRICES_SQL = """
SELECT prop_id, date, price FROM rents WHERE date = (SELECT max(date) FROM rents)
"""

CURRENT_PROPERTIES_SQL = f"""
WITH {CODED_HOMES_CTE}
SELECT c.prop_id, c.address, c.postcode, c.latitude, c.longitude, c.area_code, r.price, r.date
FROM rents r JOIN coded c ON r.prop_id = c.prop_id
WHERE r.date = (SELECT max(date) FROM rents)
"""

PRICED_LISTINGS_SQL = """
SELECT r.prop_id, r.date, r.price, h.address, h.postcode, h.latitude, h.longitude
FROM rents r JOIN homes h ON r.prop_id = h.prop_id
"""

MASKED_AREA_CODE_SQL = f"""
WITH {CODED_HOMES_CTE}
SELECT prop_id, postcode, area_code FROM coded
"""

IN_AREA_PRICES_SQL = f"""
WITH {CODED_HOMES_CTE}
SELECT r.prop_id, r.date, r.price, c.area_code
FROM rents r JOIN coded c ON r.prop_id = c.prop_id
WHERE c.area_code IS NOT NULL
"""

DATE_MEDIAN_WINDOW_SQL = """
SELECT r.prop_id, r.date, r.price,
       quantile_cont(r.price, 0.5) OVER (PARTITION BY r.date) AS median_price
FROM rents r JOIN homes h ON r.prop_id = h.prop_id
"""

AREA_MEDIAN_WINDOW_SQL = f"""
WITH {CODED_HOMES_CTE}
SELECT r.prop_id, r.date, c.area_code, r.price,
       quantile_cont(r.price, 0.5) OVER (PARTITION BY r.date, c.area_code) AS median_price
FROM rents r JOIN coded c ON r.prop_id = c.prop_id
WHERE c.area_code IS NOT NULL
"""

AREA_DIM_SQL = """
SELECT area_code, district FROM area_codes
UNION ALL SELECT 'all', 'all districts'
"""

MART_CHECKS_SQL = f"""
WITH fact AS ({PROPERTY_FACT_SQL})
SELECT date,
       max(CASE WHEN area_code = 'all' THEN num_properties END) AS all_count,
       CAST(coalesce(sum(CASE WHEN area_code <> 'all' THEN num_properties END), 0) AS BIGINT) AS area_count_sum,
       CAST(count(CASE WHEN area_code <> 'all' THEN 1 END) AS INTEGER) AS areas,
       coalesce(max(CASE WHEN area_code = 'all' THEN num_properties END)
                  >= coalesce(sum(CASE WHEN area_code <> 'all' THEN num_properties END), 0)
                AND coalesce(min(CASE WHEN area_code <> 'all' THEN num_properties END), 1) > 0, false) AS holds
FROM fact GROUP BY date
"""
