"""Models over the loaded rents: nearest area, rent against rates, repeat-rent index,
location clusters and a next-month forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentmart import config
from rentmart.operators.areas import masked_area_code
from rentmart.operators.dashboard import as_of
from rentmart.operators.market import monthly_area_rent
from rentmart.session import staged
from rentmart.sources.areas import validate_areas


def nearest_listed_area(homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Homes without a listed area, assigned to the listed area whose centre is nearest.

    A centre is the mean latitude and longitude of the homes of that area.
    Distance is straight-line in degrees; ties go to the smaller area code.
    Columns: prop_id, area_code, distance.

    There is one centre per listed area, and the area list is validated (so
    its size is bounded); the centres are attached to every home as one small
    array and the nearest is picked with array functions, with no join
    between homes and centres.
    """
    validate_areas(areas)
    coded = masked_area_code(homes, areas, ["prop_id", "postcode", "latitude", "longitude"])
    centres = (coded.where(F.col("area_code").isNotNull()).groupBy("area_code")
               .agg(F.avg(F.col("latitude").cast("double")).alias("lat"),
                    F.avg(F.col("longitude").cast("double")).alias("lon")))
    centre_list = [(r["area_code"], r["lat"], r["lon"]) for r in centres.collect()]
    centre_col = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(la).alias("lat"), F.lit(lo).alias("lon"))
                           for c, la, lo in centre_list]) if centre_list else \
        F.array().cast("array<struct<code:string,lat:double,lon:double>>")
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    best = F.array_min(F.transform(centre_col, lambda c: F.struct(
        F.sqrt(F.pow(lat - c["lat"], 2) + F.pow(lon - c["lon"], 2)).alias("distance"),
        c["code"].alias("code"))))
    return (coded.where(F.col("area_code").isNull())
            .select("prop_id", best.alias("_best"))
            .select("prop_id", F.col("_best.code").alias("area_code"), F.col("_best.distance").alias("distance")))


def rent_rate_regression(rents: DataFrame, homes: DataFrame, interest_rates: DataFrame) -> DataFrame:
    """Least-squares line of the overall median rent against the prevailing interest rate.

    One point per snapshot date: y the exact median rent of that date, x the
    latest rate on or before it. Columns: points, slope, intercept, r_squared
    (NULL with fewer than two points or a constant rate).
    """
    rows = rents.select("prop_id", "date", "price").join(homes.select("prop_id"), "prop_id", "inner")
    medians = rows.groupBy("date").agg(F.percentile("price", F.lit(0.5)).alias("y"))
    rates = as_of(medians, interest_rates.select("date", F.col("IUMSOIA").cast("double").alias("x")),
                  ["x"], "rate_date")
    points = medians.join(rates, "date", "left").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    enough = (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0)
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.when(enough, F.regr_slope("y", "x")).alias("slope"),
        F.when(enough, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(enough, F.regr_r2("y", "x")).alias("r_squared"))


_INDEX_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("pairs", T.LongType()),
    T.StructField("index", T.DoubleType())])


def _solve_index(edges: pd.DataFrame) -> pd.DataFrame:
    """Least-squares month effects from aggregated repeat-rent pairs.

    ``edges`` holds one row per (m1, m2) month pair with the number of pairs
    and the sum of their log rent ratios; the months form a small graph (one
    node per calendar month), so the normal equations are solved directly.
    """
    if edges.empty:
        return pd.DataFrame({"month": [], "pairs": [], "index": []})
    months = sorted(set(edges["m1"]) | set(edges["m2"]))
    base = months[0]
    adjacency = {m: set() for m in months}
    for a, b in zip(edges["m1"], edges["m2"]):
        adjacency[a].add(b)
        adjacency[b].add(a)
    seen, stack = {base}, [base]
    while stack:
        for nxt in adjacency[stack.pop()]:
            if nxt not in seen:
                seen.add(nxt)
                stack.append(nxt)
    comp = [m for m in months if m in seen]
    pos = {m: i for i, m in enumerate(comp)}
    size = len(comp)
    lap = np.zeros((size, size))
    rhs = np.zeros(size)
    pairs = dict.fromkeys(comp, 0)
    for a, b, n, s in zip(edges["m1"], edges["m2"], edges["n"], edges["s"]):
        if a not in pos or b not in pos:
            continue
        i, j = pos[a], pos[b]
        lap[i, i] += n
        lap[j, j] += n
        lap[i, j] -= n
        lap[j, i] -= n
        rhs[j] += s
        rhs[i] -= s
        pairs[a] += int(n)
        pairs[b] += int(n)
    x = np.zeros(size)
    if size > 1:
        x[1:] = np.linalg.solve(lap[1:, 1:], rhs[1:])
    return pd.DataFrame({"month": comp, "pairs": [pairs[m] for m in comp], "index": 100.0 * np.exp(x)})


def repeat_rent_index(rents: DataFrame) -> DataFrame:
    """Monthly repeat-rent index, first month 100, from the same listings' successive rents.

    Pairs are consecutive priced rows of a listing in different calendar
    months (a pair with a rent of zero or below has no log ratio and is left
    out). The pairs are aggregated per (month, month) in Spark, which bounds
    the solver's input by the number of month pairs, not by the listings.
    Columns: month, pairs, index.
    """
    priced = rents.where(F.col("price").isNotNull()).select("prop_id", "date", "price")
    w = Window.partitionBy("prop_id").orderBy("date")
    pairs = (priced.select(F.trunc(F.lag("date").over(w), "month").alias("m1"),
                           F.trunc("date", "month").alias("m2"),
                           F.log(F.try_divide(F.col("price"), F.lag("price").over(w))).alias("y"))
             .where(F.col("m1").isNotNull() & (F.col("m1") != F.col("m2")) & F.col("y").isNotNull()))
    edges = pairs.groupBy("m1", "m2").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
    return edges.withColumn("_all", F.lit(1)).groupBy("_all").applyInPandas(
        lambda pdf: _solve_index(pdf.drop(columns=["_all"])), _INDEX_SCHEMA)


def location_clusters(homes: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """Spatial clusters of listings for the map view (k-means on coordinates).

    Columns: prop_id, cluster, centre_lat, centre_lon. k defaults to 14, the
    size of the usual area list. Training runs as distributed Spark ML jobs.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    k = k or config.LOCATION_CLUSTERS
    points = homes.select("prop_id", F.col("latitude").cast("double").alias("lat"),
                          F.col("longitude").cast("double").alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    spark = homes.sparkSession
    centre_df = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
                                      "cluster int, centre_lat double, centre_lon double")
    return (model.transform(features).select("prop_id", "cluster")
            .join(F.broadcast(centre_df), "cluster").select("prop_id", "cluster", "centre_lat", "centre_lon"))


def rent_forecast(rents: DataFrame, homes: DataFrame, areas: DataFrame, interest_rates: DataFrame) -> DataFrame:
    """Next month's median rent per listed area from its history and the interest rate.

    A pooled linear model: next month's median from this month's median, the
    month's mean interest rate and an area effect, fitted with Spark ML on the
    monthly series. Columns: area_code, month (forecast month), last_month,
    last_median, rate, forecast_median.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # A row per area and month, computed once; the model is fitted on these alone.
    monthly = staged(monthly_area_rent(rents, homes, areas).where(
        (F.col("area_code") != config.ALL_AREA) & F.col("median_price").isNotNull()))
    rate = (interest_rates.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.avg(F.col("IUMSOIA").cast("double")).alias("rate")))
    w = Window.partitionBy("area_code").orderBy("month")
    series = (monthly.select("area_code", "month", "median_price").join(rate, "month", "left")
              .withColumn("rate", F.last("rate", ignorenulls=True).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("next_median", F.lead("median_price").over(w))
              .withColumn("next_month", F.lead("month").over(w)))
    # A month before the first known rate takes the mean rate; without any rate, all months take 0.
    mean_rate = rate.agg(F.avg("rate")).first()[0] or 0.0
    series = series.withColumn("known_rate", F.coalesce("rate", F.lit(mean_rate)))
    indexer = StringIndexer(inputCol="area_code", outputCol="_area_idx", handleInvalid="keep").fit(series)
    encoded = OneHotEncoder(inputCols=["_area_idx"], outputCols=["_area_vec"], handleInvalid="keep") \
        .fit(indexer.transform(series))
    assembler = VectorAssembler(inputCols=["median_price", "known_rate", "_area_vec"], outputCol="features",
                                handleInvalid="error")

    def prepare(df):
        return assembler.transform(encoded.transform(indexer.transform(df)))

    # An area's last month also counts as one unchanged month, so every area has a row to learn from.
    last = series.where(F.col("next_median").isNull())
    train = prepare(series.where(F.months_between("next_month", "month") == 1)
                    .unionByName(last.withColumn("next_median", F.col("median_price").cast("double"))))
    latest = prepare(last)
    model = LinearRegression(featuresCol="features", labelCol="next_median", regParam=0.01).fit(train)
    return model.transform(latest).select(
        "area_code", F.add_months("month", 1).alias("month"), F.col("month").alias("last_month"),
        F.col("median_price").alias("last_median"), "rate", F.col("prediction").alias("forecast_median"))


# Reference SQL (DuckDB dialect) for tests, over views named after the tables.

NEAREST_LISTED_AREA_SQL = """
WITH coded AS (
  SELECT h.prop_id, CAST(h.latitude AS DOUBLE) AS lat, CAST(h.longitude AS DOUBLE) AS lon, a.area_code
  FROM homes h LEFT JOIN area_codes a
    ON upper(CASE WHEN strpos(h.postcode, ' ') > 0 THEN substr(h.postcode, 1, strpos(h.postcode, ' ') - 1)
                  ELSE h.postcode END) = upper(a.area_code)),
c AS (SELECT area_code, avg(lat) AS clat, avg(lon) AS clon FROM coded WHERE area_code IS NOT NULL GROUP BY 1),
d AS (SELECT u.prop_id, c.area_code, sqrt(pow(u.lat - c.clat, 2) + pow(u.lon - c.clon, 2)) AS distance,
             row_number() OVER (PARTITION BY u.prop_id ORDER BY sqrt(pow(u.lat - c.clat, 2) + pow(u.lon - c.clon, 2)),
                                c.area_code) AS rn
      FROM coded u, c WHERE u.area_code IS NULL)
SELECT prop_id, area_code, distance FROM d WHERE rn = 1
"""

RENT_RATE_REGRESSION_SQL = """
WITH m AS (SELECT r.date, quantile_cont(r.price, 0.5) AS y FROM rents r JOIN homes h ON r.prop_id = h.prop_id
           GROUP BY r.date),
p AS (SELECT m.date, m.y, (SELECT CAST(i.IUMSOIA AS DOUBLE) FROM interest_rates i
                           WHERE i.date = (SELECT max(i2.date) FROM interest_rates i2 WHERE i2.date <= m.date)) AS x
      FROM m),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS points,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r_squared
FROM q
"""
