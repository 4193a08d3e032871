"""Current rents smoothed into the cells of a map grid."""

from __future__ import annotations

from math import asin, degrees, radians, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.operators.facts import latest_prices

EARTH_KM = 6371.0


def rent_map(rents: DataFrame, homes: DataFrame, cell: float = 0.005, reach: float = 1.0) -> DataFrame:
    """Rent level of every cell with a current listing less than ``reach`` km from its centre.

    Cells are ``cell`` degrees wide and cover the globe; the 180th meridian and the
    poles are no borders. A listing weighs 1 - (distance / reach) squared. Listings
    of one place are added up first, so a tower full of them costs as much as one.
    Columns: lat_cell, lon_cell, latitude and longitude of the centre, listings, rent.
    """
    rows, columns = round(180 / cell), round(360 / cell)

    def centre(number: str) -> Column:
        return F.lit(cell) * (F.col(number) + 0.5)

    def numbers(middle: Column, extent: Column) -> Column:
        return F.explode(F.sequence(F.floor((middle - extent) / cell), F.floor((middle + extent) / cell)))

    places = (latest_prices(rents).where("price is not null").join(homes.select("prop_id", "latitude", "longitude"), "prop_id")
              .where("abs(latitude) <= 90 and abs(longitude) <= 180")
              .groupBy(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"), F.min("price").alias("low"), F.max("price").alias("high")))
    half = sin(min(reach / EARTH_KM / 2, radians(90))) ** 2  # haversine of the reach
    level = (places.withColumn("lat_cell", numbers(F.col("lat"), F.lit(degrees(2 * asin(half ** 0.5)))))
             .where(F.col("lat_cell").between(-(rows // 2), rows - rows // 2 - 1))
             .withColumn("latitude", centre("lat_cell"))
             .withColumn("across", F.pow(F.sin(F.radians(F.col("latitude") - F.col("lat")) / 2), 2))
             .withColumn("scale", F.cos(F.radians("lat")) * F.cos(F.radians("latitude"))))
    # How far the reach extends along the cell's own latitude; near a pole, all the way round.
    along = F.greatest(F.lit(half) - F.col("across"), F.lit(0.0))
    extent = F.when(along < F.col("scale"), F.degrees(2 * F.asin(F.sqrt(along / F.col("scale")))))
    whole = F.coalesce(extent >= 180 - cell, F.lit(True))
    turns = F.when(whole, F.sequence(F.lit(-(columns // 2)), F.lit(columns - columns // 2 - 1)).cast("array<long>")).otherwise(
        F.sequence(F.floor((F.col("lon") - extent) / cell), F.floor((F.col("lon") + extent) / cell)))
    met = (level.withColumn("turn", F.explode(turns))
           .withColumn("lon_cell", F.pmod(F.col("turn") + columns // 2, F.lit(columns)) - columns // 2)
           .withColumn("longitude", centre("lon_cell"))
           .withColumn("away", F.col("across") + F.col("scale") * F.pow(F.sin(F.radians(F.col("longitude") - F.col("lon")) / 2), 2))
           .withColumn("km", 2 * EARTH_KM * F.asin(F.sqrt(F.least("away", F.lit(1.0))))).where(F.col("km") < reach)
           .withColumn("weight", 1 - F.pow(F.col("km") / reach, 2)))
    mean = F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n"))
    return (met.groupBy("lat_cell", "lon_cell")
            .agg(F.sum("n").alias("listings"), F.greatest(F.least(mean, F.max("high")), F.min("low")).alias("rent"))
            .select(F.col("lat_cell").cast("int"), F.col("lon_cell").cast("int"), centre("lat_cell").alias("latitude"),
                    centre("lon_cell").alias("longitude"), "listings", "rent"))
