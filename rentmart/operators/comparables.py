"""Each current listing's rent against its nearest neighbours on the map.

A grid of cubes over the unit sphere serves as the index, so poles and the
180th meridian need no special case. The smallest cube around a place that holds
enough listings tells how far away the nearest ones can be at most. The search
then reads the cubes within this reach and keeps only what lies in it, so that
few more listings than asked for are ever sorted, in a city as in the country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.operators.facts import latest_prices
from rentmart.session import staged

FINEST = 21  # levels of the grid; sides halve from 4 (the whole sphere) to about 12 metres
PLACE = ["latitude", "longitude"]
CUBE = ["level", "x", "y", "z"]


def _axes() -> list[Column]:
    """Where a place lies on the unit sphere, each from -1 to 1."""
    lat, lon = (F.radians(F.col(c).cast("double")) for c in PLACE)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _number(at: Column) -> Column:
    """Number of the cube of the row's level that holds this value of an axis."""
    return F.floor((at + 1) / 4 * F.pow(F.lit(2.0), F.col("level"))).cast("long")


def _in_cubes(places: DataFrame) -> DataFrame:
    """Every place once for each level, with its cube there."""
    levels = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    return levels.select("*", *(_number(axis).alias(name) for axis, name in zip(_axes(), CUBE[1:])))


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Grows with the great-circle distance of two places, and is 0 for one and the same."""
    a, b, c, d = (F.radians(F.col(x).cast("double")) for x in (lat1, lon1, lat2, lon2))
    return F.pow(F.sin((a - c) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((b - d) / 2), 2)


def _first(rows: DataFrame, by: list[str], order: list[str], n: int) -> DataFrame:
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("_rank") <= n).drop("_rank")


def nearest_offers(places: DataFrame, offers: DataFrame, n: int) -> DataFrame:
    """The ``n`` offers nearest to each place (ties: smaller prop_id), in order: latitude, longitude, nearest.

    ``places`` are distinct; ``offers`` have prop_id, price and a place. At most
    ``n`` offers of one place can be among the nearest of any, so the rest of a
    crowded one, say a tower with thousands of listings, never meets others.
    """
    kept = _first(offers, PLACE, ["prop_id"], n)
    # Both this and the reach are written, so that no task has to sort for all steps at the same time.
    spots = staged(kept.groupBy(*PLACE).agg(F.collect_list(F.struct("prop_id", "price")).alias("offers")))
    indexed = _in_cubes(spots)
    full = indexed.groupBy(*CUBE).agg(F.sum(F.size("offers")).alias("n")).where(F.col("n") >= n).select(*CUBE)
    starts = _in_cubes(places).join(full, CUBE).groupBy(*PLACE).agg(F.max("level").alias("level"))
    at = ["at_latitude", "at_longitude"]
    away = _haversine(*at, *PLACE)

    def cubes(rows: DataFrame, *columns: Column | str) -> DataFrame:
        return rows.select(*(F.col(c).alias(a) for c, a in zip(PLACE, at)), "level", *columns)

    # The n-th nearest offer in the start cube bounds the distance of the n nearest of all.
    first = (cubes(starts, *(_number(axis).alias(name) for axis, name in zip(_axes(), CUBE[1:]))).join(indexed, CUBE)
             .select(*at, away.alias("away"), F.explode(F.sequence(F.lit(1), F.size("offers")))))
    reach = staged(_first(first, at, ["away"], n).groupBy(*at).agg(F.max("away").alias("reach")).withColumnsRenamed(dict(zip(at, PLACE))))
    # As a straight line, a little longer against rounding. Cubes at least as wide are read, at most three on each axis.
    line = 2 * F.sqrt("reach") * 1.000001 + 1e-9
    ring = (places.join(reach, PLACE, "left").withColumn("reach", F.coalesce("reach", F.lit(1.1))).withColumn("line", line)
            .withColumn("level", F.greatest(F.lit(0), F.least(F.lit(FINEST), F.floor(2 - F.log2("line")).cast("int")))))
    for axis, name in zip(_axes(), CUBE[1:]):
        ring = ring.withColumn(name, F.explode(F.sequence(_number(axis - F.col("line")), _number(axis + F.col("line")))))
    found = (cubes(ring, "reach", *CUBE[1:]).join(indexed, CUBE).where(away <= F.col("reach"))
             .select(*at, away.alias("away"), F.inline("offers")))
    return (_first(found, at, ["away", "prop_id"], n).groupBy(*at)
            .agg(F.array_sort(F.collect_list(F.struct("away", "prop_id", "price"))).alias("nearest"))
            .withColumnsRenamed(dict(zip(at, PLACE))))


def comparable_rents(rents: DataFrame, homes: DataFrame, n: int = 10) -> DataFrame:
    """Every current listing with the median rent of the ``n`` nearest others that have a price.

    Columns: prop_id, price, comparables (how many there are), median_price and
    difference (price relative to it, less 1; NULL where either is missing or the
    median is 0). A listing without a price gets its comparables too.
    """
    current = latest_prices(rents).join(homes.select("prop_id", *PLACE), "prop_id").select("prop_id", "price", *PLACE)
    # One more than asked for, as a listing may be among the nearest to its own place.
    nearest = nearest_offers(current.select(*PLACE).distinct(), current.where("price is not null"), n + 1)
    others = F.slice(F.filter("nearest", lambda o: o["prop_id"] != F.col("prop_id")), 1, n)
    prices = F.array_sort(F.transform(F.coalesce(others, F.array()), lambda o: o["price"].cast("double")))
    middle = (F.get("prices", F.floor((F.col("comparables") - 1) / 2).cast("int")) + F.get("prices", F.floor(F.col("comparables") / 2).cast("int"))) / 2
    return (current.join(nearest, PLACE, "left").select("prop_id", "price", prices.alias("prices"))
            .withColumn("comparables", F.size("prices")).withColumn("median_price", middle)
            .select("prop_id", "price", "comparables", "median_price",
                    (F.try_divide(F.col("price").cast("double"), "median_price") - 1).alias("difference")))
