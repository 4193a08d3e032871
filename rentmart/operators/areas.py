"""Area codes of properties and the rent rows joined to them.

Area rule: the outward code of the stored postcode (text before the first
space, whole postcode without one; nothing trimmed) is *listed* when it equals
a code of the area list ignoring case, and is then written in the list's
spelling. NULL and other codes are unlisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.functions.text import outward_code
from rentmart.sources.areas import area_lookup


def masked_area_code(homes: DataFrame, areas: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every home with ``area_code``: the listed spelling, or NULL when unlisted.

    The area list is broadcast, so this is a map-side join with no shuffle of
    the homes.
    """
    keep = keep if keep is not None else ["prop_id", "postcode"]
    keyed = homes.select(*keep, F.upper(outward_code("postcode")).alias("_area_key"))
    return (keyed.join(area_lookup(areas), "_area_key", "left")
            .select(*keep, F.col("_listed_code").alias("area_code")))


def priced_listings(rents: DataFrame, homes: DataFrame) -> DataFrame:
    """Every rent row joined to its home: prop_id, date, price, address, postcode, latitude, longitude.

    Rows without a matching home are dropped (inner join on prop_id).
    """
    return rents.select("prop_id", "date", "price").join(
        homes.select("prop_id", "address", "postcode", "latitude", "longitude"), "prop_id", "inner")


def rents_with_area(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Rent rows that have a home, with the home's masked area code.

    Columns: prop_id, date, price, area_code (NULL when unlisted). The area
    code is worked out on the homes side, once per property, before the join
    to the much larger rents table; only (prop_id, area_code) crosses the join.
    """
    coded = masked_area_code(homes, areas, ["prop_id", "postcode"]).select("prop_id", "area_code")
    return rents.select("prop_id", "date", "price").join(coded, "prop_id", "inner")


def in_area_prices(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Rent rows of homes whose area code is listed: prop_id, date, price, area_code."""
    return (rents_with_area(rents, homes, areas).where(F.col("area_code").isNotNull())
            .select("prop_id", "date", "price", "area_code"))
