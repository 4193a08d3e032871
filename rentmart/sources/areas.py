"""The listed-area list: validated before the mart reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart import config, schemas


class AreaListError(ValueError):
    """The area list cannot be used as the mart's list of areas."""


def validate_areas(areas: DataFrame) -> int:
    """Check the area list and return its row count.

    Refused when an area code is NULL, repeated ignoring case, longer than 4
    characters or equal to ``all`` ignoring case, or when a district is NULL or
    longer than 15 characters. A list may have any number of rows.
    One small aggregation, run once per job.
    """
    code, district = F.col("area_code"), F.col("district")
    stats = (areas.select(code, district, F.upper(code).alias("_key"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("_key").alias("distinct_codes"),
                  F.sum(code.isNull().cast("int")).alias("null_codes"),
                  F.sum((F.length(code) > config.AREA_CODE_MAX_LEN).cast("int")).alias("long_codes"),
                  F.sum((F.upper(code) == config.ALL_AREA.upper()).cast("int")).alias("all_codes"),
                  F.sum(district.isNull().cast("int")).alias("null_districts"),
                  F.sum((F.length(district) > config.DISTRICT_MAX_LEN).cast("int")).alias("long_districts"))
             .first())
    rows = stats["rows"]
    problems = []
    if stats["null_codes"]:
        problems.append(f"{stats['null_codes']} NULL area codes")
    if stats["distinct_codes"] + (1 if stats["null_codes"] else 0) < rows:
        problems.append("area codes repeated ignoring case")
    if stats["long_codes"]:
        problems.append(f"{stats['long_codes']} area codes longer than {config.AREA_CODE_MAX_LEN}")
    if stats["all_codes"]:
        problems.append(f"area code '{config.ALL_AREA}' is reserved for the overall series")
    if stats["null_districts"]:
        problems.append(f"{stats['null_districts']} NULL districts")
    if stats["long_districts"]:
        problems.append(f"{stats['long_districts']} districts longer than {config.DISTRICT_MAX_LEN}")
    if problems:
        raise AreaListError("area list refused: " + "; ".join(problems))
    return rows


def area_seed(areas: DataFrame) -> DataFrame:
    """The validated area list, unchanged: area_code, district."""
    validate_areas(areas)
    return areas.select("area_code", "district")


def area_dim(areas: DataFrame) -> DataFrame:
    """Area dimension: the listed areas plus the ``all`` row of the overall series."""
    spark = areas.sparkSession
    all_row = spark.createDataFrame([(config.ALL_AREA, config.ALL_DISTRICT)], schemas.AREA_CODES)
    return areas.select("area_code", "district").unionByName(all_row)


def area_lookup(areas: DataFrame) -> DataFrame:
    """Look-up from upper-cased outward code to the spelling of the (validated) list.

    Spark broadcasts it by itself where it is small.
    """
    validate_areas(areas)
    return areas.select(F.upper("area_code").alias("_area_key"), F.col("area_code").alias("_listed_code"))
