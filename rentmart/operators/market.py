"""Market analytics over the loaded rents: monthly statistics, listing histories and flows.

Per-listing histories use windows partitioned by listing id; a listing has at
most one row per snapshot date, so a partition is bounded by the number of
snapshots (about two a week), never by the data volume. Per-date and per-area
statistics are aggregations combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmart import config
from rentmart.operators.areas import rents_with_area


def snapshot_index(rents: DataFrame) -> DataFrame:
    """Distinct snapshot dates numbered 1, 2, ... in date order: date, idx.

    One row per snapshot date, so numbering them in a single ordered pass
    handles a calendar's worth of rows, not the rents.
    """
    dates = rents.select("date").distinct()
    return dates.select("date", F.row_number().over(Window.orderBy("date")).alias("idx"))


def labelled(grouped: DataFrame, level: int = 1) -> DataFrame:
    """Keep per-area rows with a listed area and label the overall rows, those at ``level``, 'all'."""
    overall = F.col("_level") == level
    return (grouped.where(overall | F.col("area_code").isNotNull())
            .withColumn("area_code", F.when(overall, F.lit(config.ALL_AREA)).otherwise(F.col("area_code")))
            .drop("_level"))


def _by_month(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    return rents_with_area(rents, homes, areas).withColumn("month", F.trunc("date", "month"))


def monthly_prices(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Monthly observations, exact median_price and mean_price per listed area and overall ('all').

    Prices are counted first, so that medians and means come from few rows.
    """
    priced = F.when(F.col("price").isNotNull(), F.col("_n"))
    return labelled(
        _by_month(rents, homes, areas).groupBy("month", "area_code", "price").agg(F.count(F.lit(1)).alias("_n"))
        .groupingSets([["month", "area_code"], ["month"]], "month", "area_code").agg(
            F.sum("_n").alias("observations"),
            F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price"),
            F.try_divide(F.sum(F.col("price").cast("long") * F.col("_n")), F.sum(priced)).alias("mean_price"),
            F.grouping_id().alias("_level")))


def monthly_area_rent(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Monthly rent statistics per listed area and overall ('all').

    Columns: month (first day), area_code, observations, listings (distinct
    listings), median_price (exact), mean_price. Listings are counted apart from
    prices; together, a median would be kept for each listing.
    """
    listings = (_by_month(rents, homes, areas).select("month", "area_code", "prop_id").distinct()
                .groupingSets([["month", "area_code"], ["month"]], "month", "area_code")
                .agg(F.count_distinct("prop_id").alias("listings"), F.grouping_id().alias("_level")))
    return (monthly_prices(rents, homes, areas).join(labelled(listings), ["month", "area_code"])
            .select("month", "area_code", "observations", "listings", "median_price", "mean_price"))


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Each monthly median beside the same area's median of the previous calendar month.

    Columns: month, area_code, median_price, prev_median, change.
    """
    prev = monthly.select(F.add_months("month", 1).alias("month"), "area_code",
                          F.col("median_price").alias("prev_median"))
    return (monthly.select("month", "area_code", "median_price")
            .join(prev, ["month", "area_code"], "left")
            .select("month", "area_code", "median_price", "prev_median",
                    (F.try_divide(F.col("median_price"), F.col("prev_median")) - 1).alias("change")))


def year_over_year_change(monthly: DataFrame) -> DataFrame:
    """Each monthly median beside the same area's median twelve months earlier.

    Columns: month, area_code, median_price, year_ago_median, change.
    """
    ago = monthly.select(F.add_months("month", 12).alias("month"), "area_code",
                         F.col("median_price").alias("year_ago_median"))
    return (monthly.select("month", "area_code", "median_price")
            .join(ago, ["month", "area_code"], "left")
            .select("month", "area_code", "median_price", "year_ago_median",
                    (F.try_divide(F.col("median_price"), F.col("year_ago_median")) - 1).alias("change")))


def area_rent_spread(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Monthly quartiles of rent per listed area and overall ('all'), for the spread view.

    Exact quartiles with linear interpolation, from one ``percentile``
    aggregation over the grouping sets (month, area) and (month).
    Columns: month, area_code, observations, q1, median_price, q3, iqr.
    """
    rows = rents_with_area(rents, homes, areas).withColumn("month", F.trunc("date", "month"))
    grouped = rows.groupingSets([["month", "area_code"], ["month"]], "month", "area_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.grouping_id().alias("_level"))
    return labelled(grouped).select(
        "month", "area_code", "observations", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median_price"),
        F.get("_q", 2).alias("q3"), (F.get("_q", 2) - F.get("_q", 0)).alias("iqr"))


def _with_index(rents: DataFrame) -> DataFrame:
    # One row per snapshot date, so it is small at any size; rents stay where they are.
    return rents.select("prop_id", "date", "price").join(F.broadcast(snapshot_index(rents)), "date", "inner")


def listing_lifetimes(rents: DataFrame) -> DataFrame:
    """Per listing: first and last date, snapshots, episodes (runs of consecutive snapshots),
    first and last asking rent (NULL kept)."""
    rows = _with_index(rents)
    prev = F.lag("idx").over(Window.partitionBy("prop_id").orderBy("date"))
    starts = rows.withColumn("_start", (prev.isNull() | (prev != F.col("idx") - 1)).cast("long"))
    return starts.groupBy("prop_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("num_snapshots"), F.sum("_start").alias("num_episodes"),
        F.min_by("price", "date").alias("first_price"), F.max_by("price", "date").alias("last_price"))


def price_cuts(rents: DataFrame) -> DataFrame:
    """Every asking-rent reduction against the listing's previous known price.

    Columns: prop_id, date, previous_date, previous_price, price, cut. NULL
    prices are skipped over.
    """
    priced = rents.where(F.col("price").isNotNull()).select("prop_id", "date", "price")
    w = Window.partitionBy("prop_id").orderBy("date")
    return (priced.select("prop_id", "date", "price",
                          F.lag("date").over(w).alias("previous_date"),
                          F.lag("price").over(w).alias("previous_price"))
            .where(F.col("price") < F.col("previous_price"))
            .select("prop_id", "date", "previous_date", "previous_price", "price",
                    (F.col("previous_price") - F.col("price")).alias("cut")))


def market_flow(rents: DataFrame) -> DataFrame:
    """Per snapshot date: active listings, new ones, ones back after a gap, ones gone since the last date."""
    idx = snapshot_index(rents)
    rows = rents.select("prop_id", "date").join(F.broadcast(idx), "date", "inner")  # one row per snapshot date
    w = Window.partitionBy("prop_id").orderBy("idx")
    marked = rows.select("prop_id", "idx", F.lag("idx").over(w).alias("_prev"),
                         F.lead("idx").over(w).alias("_next"))
    per_date = marked.groupBy("idx").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("_prev").isNull(), 1)).alias("new_listings"),
        F.count(F.when(F.col("_prev") < F.col("idx") - 1, 1)).alias("returning"))
    gone = (marked.where(F.col("_next").isNull() | (F.col("_next") > F.col("idx") + 1))
            .groupBy((F.col("idx") + 1).alias("idx")).agg(F.count(F.lit(1)).alias("gone")))
    return (idx.join(per_date, "idx", "left").join(gone, "idx", "left")
            .select("date", F.coalesce("active", F.lit(0)).alias("active"),
                    F.coalesce("new_listings", F.lit(0)).alias("new_listings"),
                    F.coalesce("returning", F.lit(0)).alias("returning"),
                    F.coalesce("gone", F.lit(0)).alias("gone")))


def listing_episodes(rents: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Each listing's appearances split where it was off the market for more than ``max_gap_days``.

    Columns: prop_id, episode, start_date, end_date, snapshots, min_price, max_price.
    """
    w = Window.partitionBy("prop_id").orderBy("date")
    prev = F.lag("date").over(w)
    flagged = rents.select("prop_id", "date", "price",
                           (prev.isNull() | (F.datediff("date", prev) > max_gap_days)).cast("int").alias("_new"))
    numbered = flagged.withColumn(
        "episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy("prop_id", "episode").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("snapshots"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def rolling_median_rent(rents: DataFrame, homes: DataFrame, areas: DataFrame, window: int = 4) -> DataFrame:
    """Median rent per listed area and 'all' over the ``window`` latest snapshot dates up to each date.

    Rows are first reduced to a price histogram per (date, area) (a count per
    distinct price, combined map-side). Each histogram row is then copied to
    the (at most ``window``) snapshot dates whose window holds it, and one
    aggregation over the grouping sets (date, area) and (date) takes the
    exact median with ``percentile``'s frequency argument. The copies are of
    histogram rows, not of rent rows. Columns: date, area_code, observations,
    median_price.
    """
    idx = snapshot_index(rents)
    histogram = (rents_with_area(rents, homes, areas)
                 .groupBy("date", "area_code", "price").agg(F.count(F.lit(1)).alias("_n")))
    spread = histogram.join(idx, "date", "inner").select(
        "area_code", "price", "_n", F.explode(F.sequence(F.col("idx"), F.col("idx") + (window - 1))).alias("idx"))
    targets = spread.join(idx.withColumnRenamed("date", "target"), "idx", "inner")
    grouped = targets.groupingSets([["target", "area_code"], ["target"]], "target", "area_code").agg(
        F.sum("_n").alias("observations"), F.percentile("price", F.lit(0.5), F.col("_n")).alias("median_price"),
        F.grouping_id().alias("_level"))
    return (labelled(grouped)
            .select(F.col("target").alias("date"), "area_code", "observations", "median_price"))


def price_outliers(rents: DataFrame, homes: DataFrame, areas: DataFrame, k: float = 1.5) -> DataFrame:
    """In-area rents outside their (date, area)'s interquartile fences.

    q1 and q3 interpolate linearly between closest ranks. Columns: prop_id,
    date, area_code, price, q1, q3.
    """
    rows = rents_with_area(rents, homes, areas).where(
        F.col("area_code").isNotNull() & F.col("price").isNotNull())
    quartiles = rows.groupBy("date", "area_code").agg(
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    fenced = rows.join(quartiles, ["date", "area_code"], "inner").select(
        "prop_id", "date", "area_code", "price", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return fenced.where((F.col("price") < F.col("q1") - k * iqr) | (F.col("price") > F.col("q3") + k * iqr))


# Reference SQL (DuckDB dialect) for tests, over views named after the tables.

_CODED = """
coded AS (
  SELECT h.prop_id, a.area_code FROM homes h LEFT JOIN area_codes a
    ON upper(CASE WHEN strpos(h.postcode, ' ') > 0 THEN substr(h.postcode, 1, strpos(h.postcode, ' ') - 1)
                  ELSE h.postcode END) = upper(a.area_code)),
rows AS (SELECT r.prop_id, r.date, r.price, c.area_code FROM rents r JOIN coded c ON r.prop_id = c.prop_id)"""

MONTHLY_AREA_RENT_SQL = f"""
WITH {_CODED}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, area_code, count(*) AS observations,
       count(DISTINCT prop_id) AS listings, quantile_cont(price, 0.5) AS median_price, avg(price) AS mean_price
FROM rows WHERE area_code IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', date) AS DATE), 'all', count(*), count(DISTINCT prop_id),
       quantile_cont(price, 0.5), avg(price)
FROM rows GROUP BY 1
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_AREA_RENT_SQL})
SELECT a.month, a.area_code, a.median_price, b.median_price AS prev_median,
       a.median_price / b.median_price - 1 AS change
FROM m a LEFT JOIN m b ON b.area_code = a.area_code AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

LISTING_LIFETIMES_SQL = """
WITH s AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM rents)),
r AS (SELECT rents.*, s.idx, lag(s.idx) OVER (PARTITION BY prop_id ORDER BY rents.date) AS prev
      FROM rents JOIN s ON rents.date = s.date)
SELECT prop_id, min(date) AS first_date, max(date) AS last_date, count(*) AS num_snapshots,
       CAST(sum(CASE WHEN prev IS NULL OR prev <> idx - 1 THEN 1 ELSE 0 END) AS BIGINT) AS num_episodes,
       (SELECT price FROM rents x WHERE x.prop_id = r.prop_id ORDER BY date LIMIT 1) AS first_price,
       (SELECT price FROM rents x WHERE x.prop_id = r.prop_id ORDER BY date DESC LIMIT 1) AS last_price
FROM r GROUP BY prop_id
"""

PRICE_CUTS_SQL = """
WITH p AS (SELECT prop_id, date, price,
                  lag(date) OVER (PARTITION BY prop_id ORDER BY date) AS previous_date,
                  lag(price) OVER (PARTITION BY prop_id ORDER BY date) AS previous_price
           FROM rents WHERE price IS NOT NULL)
SELECT prop_id, date, previous_date, previous_price, price, previous_price - price AS cut
FROM p WHERE price < previous_price
"""

MARKET_FLOW_SQL = """
WITH s AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM rents)),
f AS (SELECT prop_id, min(date) AS first_date FROM rents GROUP BY prop_id)
SELECT s.date,
  (SELECT count(DISTINCT prop_id) FROM rents r WHERE r.date = s.date) AS active,
  (SELECT count(*) FROM f WHERE f.first_date = s.date) AS new_listings,
  (SELECT count(DISTINCT r.prop_id) FROM rents r WHERE r.date = s.date
     AND NOT EXISTS (SELECT 1 FROM rents p WHERE p.prop_id = r.prop_id AND p.date = s.prev_date)
     AND EXISTS (SELECT 1 FROM rents e WHERE e.prop_id = r.prop_id AND e.date < s.date)) AS returning,
  (SELECT count(DISTINCT p.prop_id) FROM rents p WHERE p.date = s.prev_date
     AND NOT EXISTS (SELECT 1 FROM rents r WHERE r.prop_id = p.prop_id AND r.date = s.date)) AS gone
FROM s
"""

LISTING_EPISODES_SQL = """
WITH f AS (SELECT prop_id, date, price,
                  CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w > 7 THEN 1 ELSE 0 END AS n
           FROM rents WINDOW w AS (PARTITION BY prop_id ORDER BY date)),
e AS (SELECT *, CAST(sum(n) OVER (PARTITION BY prop_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS episode
      FROM f)
SELECT prop_id, episode, min(date) AS start_date, max(date) AS end_date, count(*) AS snapshots,
       min(price) AS min_price, max(price) AS max_price
FROM e GROUP BY prop_id, episode
"""

ROLLING_MEDIAN_RENT_SQL = f"""
WITH {_CODED},
s AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM rents)),
x AS (SELECT t.date AS target, r.area_code, r.price
      FROM rows r JOIN s ON r.date = s.date JOIN s t ON t.idx BETWEEN s.idx AND s.idx + 3)
SELECT target AS date, area_code, count(*) AS observations, quantile_cont(price, 0.5) AS median_price
FROM x WHERE area_code IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT target, 'all', count(*), quantile_cont(price, 0.5) FROM x GROUP BY 1
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_CODED},
q AS (SELECT date, area_code, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM rows WHERE area_code IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT r.prop_id, r.date, r.area_code, r.price, q.q1, q.q3
FROM rows r JOIN q ON r.date = q.date AND r.area_code = q.area_code
WHERE r.price IS NOT NULL AND (r.price < q.q1 - 1.5 * (q.q3 - q.q1) OR r.price > q.q3 + 1.5 * (q.q3 - q.q1))
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_AREA_RENT_SQL})
SELECT a.month, a.area_code, a.median_price, b.median_price AS year_ago_median,
       a.median_price / b.median_price - 1 AS change
FROM m a LEFT JOIN m b ON b.area_code = a.area_code AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

AREA_RENT_SPREAD_SQL = f"""
WITH {_CODED},
x AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, area_code, price FROM rows)
SELECT month, area_code, count(*) AS observations, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3,
       quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr
FROM x WHERE area_code IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT month, 'all', count(*), quantile_cont(price, 0.25), quantile_cont(price, 0.5), quantile_cont(price, 0.75),
       quantile_cont(price, 0.75) - quantile_cont(price, 0.25)
FROM x GROUP BY 1
"""
