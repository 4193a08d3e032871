"""Reports on homes and areas: relisted homes, the area report, time to let, misplaced homes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart import config
from rentmart.operators.areas import masked_area_code
from rentmart.operators.market import labelled, listing_episodes
from rentmart.sources.areas import area_dim, area_lookup

OFF_MARKET_DAYS = 7


def _change(new: str, old: str) -> Column:
    return F.try_divide(F.col(new).cast("double"), F.col(old).cast("double")) - 1


def relisted_homes(rents: DataFrame, homes: DataFrame) -> DataFrame:
    """Listings of a home that an earlier, finished listing already showed, with the change in rent.

    Two listings show the same home when coordinates and address are equal;
    case and repeated or outer spaces of the address do not count. One ordered
    pass over a home's first and last dates finds each listing's predecessor, so
    no pairs of listings are formed. Columns: prop_id, previous_id,
    previous_last_date, first_date, days_off, previous_price, price, change.
    """
    listings = rents.groupBy("prop_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("price", "date").alias("price"), F.max_by("price", "date").alias("last_price"))
    address = F.regexp_replace(F.trim(F.lower("address")), " +", " ")
    placed = homes.select("prop_id", "latitude", "longitude", address.alias("place")).join(listings, "prop_id")
    place = ["latitude", "longitude", "place"]
    start = placed.select(*place, "prop_id", "price", "first_date", F.col("first_date").alias("day"), F.lit(0).alias("is_end"))
    end = placed.select(*place, "prop_id", F.col("last_date").alias("day"), F.lit(1).alias("is_end"),
                        F.struct("prop_id", "last_date", "last_price").alias("ended"))
    # On one day starts come first: a listing only follows those that ended before that day.
    before = (Window.partitionBy(*place).orderBy("day", "is_end", "prop_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (start.unionByName(end, allowMissingColumns=True)
            .withColumn("previous", F.last("ended", ignorenulls=True).over(before))
            .where("is_end = 0 and previous is not null")
            .select("prop_id", F.col("previous.prop_id").alias("previous_id"),
                    F.col("previous.last_date").alias("previous_last_date"), "first_date",
                    F.datediff("first_date", "previous.last_date").alias("days_off"),
                    F.col("previous.last_price").alias("previous_price"), "price")
            .withColumn("change", _change("price", "previous_price")))


def area_market_report(rents: DataFrame, homes: DataFrame, areas: DataFrame, days: int = 28) -> DataFrame:
    """Stock and median rent per listed area and overall, now and at least ``days`` days earlier.

    The earlier date is the latest snapshot that is old enough; without one, all
    that depends on it is NULL. Columns: area_code, date, previous_date, listings,
    previous_listings, median_price, previous_median, change, new_listings (first
    seen after the earlier date), gone, reduced.
    """
    latest: _dt.date | None = rents.agg(F.max("date")).first()[0]
    earlier = latest and rents.where(F.col("date") <= F.lit(latest - _dt.timedelta(days))).agg(F.max("date")).first()[0]
    now, then = F.lit(latest).cast("date"), F.lit(earlier).cast("date")
    on_now, on_then = F.col("date") == now, F.col("date") == then
    listings = rents.groupBy("prop_id").agg(
        F.count(F.when(on_now, 1)).alias("now"), F.count(F.when(on_then, 1)).alias("then"), F.min("date").alias("first_date"),
        F.max(F.when(on_now, F.col("price"))).alias("price"), F.max(F.when(on_then, F.col("price"))).alias("old_price"))
    rows = listings.where("now > 0 or then > 0").join(masked_area_code(homes, areas), "prop_id")

    def counted(condition: str | Column) -> Column:
        return F.count(F.when(F.expr(condition) if isinstance(condition, str) else condition, 1))

    grouped = labelled(rows.groupingSets([["area_code"], []], "area_code").agg(
        counted("now > 0").alias("listings"), counted("then > 0").alias("previous_listings"),
        F.percentile("price", F.lit(0.5)).alias("median_price"), F.percentile("old_price", F.lit(0.5)).alias("previous_median"),
        counted((F.col("now") > 0) & (F.col("first_date") > then)).alias("new_listings"),
        counted("then > 0 and now = 0").alias("gone"), counted("price < old_price").alias("reduced"),
        F.grouping_id().alias("_level")))

    def number(name: str, needs_earlier: bool = True) -> Column:
        known = F.coalesce(F.col(name), F.lit(0).cast("long"))
        return (F.when(then.isNotNull(), known) if needs_earlier else known).alias(name)

    return (area_dim(areas).select("area_code").join(grouped, "area_code", "left")
            .select("area_code", now.alias("date"), then.alias("previous_date"), number("listings", False),
                    number("previous_listings"), "median_price", "previous_median",
                    _change("median_price", "previous_median").alias("change"),
                    number("new_listings"), number("gone"), number("reduced")))


def time_to_let(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Share of listings still up after each number of days, per listed area and overall.

    A product-limit estimate over listing episodes: those still up near the last
    snapshot count as at risk only, and those that were up at the start of the
    records are left out, as their real start is unknown. Columns: area_code,
    days, at_risk, ended, share_up.
    """
    first, last = rents.agg(F.min("date"), F.max("date")).first()
    episodes = (listing_episodes(rents, OFF_MARKET_DAYS)
                .where(F.datediff("start_date", F.lit(first).cast("date")) > OFF_MARKET_DAYS)
                .select("prop_id", F.datediff("end_date", "start_date").alias("days"),
                        (F.datediff(F.lit(last).cast("date"), "end_date") > OFF_MARKET_DAYS).cast("long").alias("ended")))
    rows = episodes.join(masked_area_code(homes, areas), "prop_id")
    counts = labelled(rows.groupingSets([["area_code", "days"], ["days"]], "area_code", "days").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("ended").alias("ended"), F.grouping_id().alias("_level")), level=2)
    # One row per area and number of days: these windows run over a calendar, not over listings.
    longest_first = Window.partitionBy("area_code").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("area_code").orderBy("days")
    return (counts.withColumn("at_risk", F.sum("episodes").over(longest_first)).where("ended > 0")
            .withColumn("share_up", F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first))
            .select("area_code", "days", "at_risk", "ended", "share_up"))


def misplaced_homes(homes: DataFrame, rents: DataFrame, areas: DataFrame) -> DataFrame:
    """Homes whose address names a listed area that their postcode misses or contradicts.

    The address is cut at all but ASCII letters and digits; its last part that is
    a listed code counts. Columns: prop_id, address, postcode, stored_area,
    address_area, reason ('no_postcode', 'unlisted' or 'conflict'), snapshots.
    """
    parts = homes.select("prop_id", F.posexplode(F.split("address", "[^A-Za-z0-9]+")).alias("at", "part"))
    named = (parts.withColumn("_area_key", F.upper("part")).join(area_lookup(areas), "_area_key")
             .groupBy("prop_id").agg(F.max_by("_listed_code", "at").alias("address_area")))
    stored = masked_area_code(homes, areas, ["prop_id", "address", "postcode"]).withColumnRenamed("area_code", "stored_area")
    misplaced = stored.join(named, "prop_id").where(~F.col("address_area").eqNullSafe(F.col("stored_area")))
    snapshots = rents.groupBy("prop_id").agg(F.count(F.lit(1)).alias("snapshots"))
    reason = (F.when(F.col("postcode").isNull(), "no_postcode").when(F.col("stored_area").isNull(), "unlisted")
              .otherwise("conflict"))
    return misplaced.join(snapshots, "prop_id", "left").select(
        "prop_id", "address", "postcode", "stored_area", "address_area", reason.alias("reason"),
        F.coalesce("snapshots", F.lit(0).cast("long")).alias("snapshots"))


# Reference SQL (DuckDB dialect) for tests, over views named after the tables.

_CODED = """coded AS (
  SELECT h.*, a.area_code FROM homes h LEFT JOIN area_codes a ON upper(split_part(h.postcode, ' ', 1)) = upper(a.area_code))"""

RELISTED_HOMES_SQL = """
WITH l AS (
  SELECT h.prop_id, h.latitude, h.longitude, regexp_replace(trim(lower(h.address), ' '), ' +', ' ', 'g') AS place,
         min(r.date) AS first_date, max(r.date) AS last_date,
         arg_min_null(r.price, r.date) AS price, arg_max_null(r.price, r.date) AS last_price
  FROM homes h JOIN rents r ON r.prop_id = h.prop_id GROUP BY ALL)
SELECT b.prop_id, a.prop_id AS previous_id, a.last_date AS previous_last_date, b.first_date,
       CAST(b.first_date - a.last_date AS INTEGER) AS days_off, a.last_price AS previous_price, b.price,
       CAST(b.price AS DOUBLE) / nullif(a.last_price, 0) - 1 AS change
FROM l a JOIN l b ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.place = b.place AND a.last_date < b.first_date
QUALIFY row_number() OVER (PARTITION BY b.prop_id ORDER BY a.last_date DESC, a.prop_id DESC) = 1
"""

AREA_MARKET_REPORT_SQL = f"""
WITH {_CODED},
d AS (SELECT max(date) AS d FROM rents),
p AS (SELECT d, (SELECT max(date) FROM rents WHERE date <= d - 28) AS p FROM d),
r AS (SELECT r.*, c.area_code, min(r.date) OVER (PARTITION BY r.prop_id) AS first_date FROM rents r JOIN coded c USING (prop_id)),
g AS (SELECT area_code AS g, area_code FROM area_codes UNION ALL SELECT 'all', NULL),
n AS (SELECT g.g, r.* FROM g JOIN r ON g.g = 'all' OR r.area_code = g.g JOIN p ON r.date = p.d),
o AS (SELECT g.g, r.* FROM g JOIN r ON g.g = 'all' OR r.area_code = g.g JOIN p ON r.date = p.p)
SELECT g.g AS area_code, d AS date, p AS previous_date, (SELECT count(*) FROM n WHERE n.g = g.g) AS listings,
       CASE WHEN p IS NOT NULL THEN (SELECT count(*) FROM o WHERE o.g = g.g) END AS previous_listings,
       (SELECT quantile_cont(price, 0.5) FROM n WHERE n.g = g.g) AS median_price,
       (SELECT quantile_cont(price, 0.5) FROM o WHERE o.g = g.g) AS previous_median,
       (SELECT quantile_cont(price, 0.5) FROM n WHERE n.g = g.g) / nullif((SELECT quantile_cont(price, 0.5) FROM o WHERE o.g = g.g), 0) - 1 AS change,
       CASE WHEN p IS NOT NULL THEN (SELECT count(*) FROM n WHERE n.g = g.g AND first_date > p.p) END AS new_listings,
       CASE WHEN p IS NOT NULL THEN (SELECT count(*) FROM o WHERE o.g = g.g AND prop_id NOT IN (SELECT prop_id FROM n)) END AS gone,
       CASE WHEN p IS NOT NULL THEN (SELECT count(*) FROM o JOIN n USING (g, prop_id) WHERE o.g = g.g AND n.price < o.price) END AS reduced
FROM g CROSS JOIN p
"""

MISPLACED_HOMES_SQL = f"""
WITH {_CODED},
parts AS (SELECT prop_id, unnest(regexp_split_to_array(address, '[^A-Za-z0-9]')) AS part,
                 generate_subscripts(regexp_split_to_array(address, '[^A-Za-z0-9]'), 1) AS pos FROM homes),
named AS (SELECT prop_id, arg_max(area_code, pos) AS address_area FROM parts JOIN area_codes ON upper(part) = upper(area_code) GROUP BY 1)
SELECT prop_id, address, postcode, area_code AS stored_area, address_area,
       CASE WHEN postcode IS NULL THEN 'no_postcode' WHEN area_code IS NULL THEN 'unlisted' ELSE 'conflict' END AS reason,
       (SELECT count(*) FROM rents r WHERE r.prop_id = coded.prop_id) AS snapshots
FROM coded JOIN named USING (prop_id) WHERE address_area IS DISTINCT FROM area_code
"""
