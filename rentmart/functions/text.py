"""String expressions for listing cards, postcodes and geocoder queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmart import config

# A monthly asking price as shown on a card: pound sign, whole pounds with
# optional thousands commas, a space and "pcm".
MONTHLY_PRICE = r"^£([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+) pcm$"

# Listing ids are "prop" followed by the numeric id.
LISTING_ID_PREFIX = "prop"
LISTING_ID_DIGITS = r"^([0-9]{1,18})\z"

# The five character references HTML attributes use, decoded "&amp;" last so
# that an escaped reference such as "&amp;lt;" stays "&lt;".
HTML_ENTITIES = [("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&#39;", "'"), ("&amp;", "&")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove white space (including line breaks) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def decode_entities(c) -> Column:
    """Decode the HTML character references used in attribute values."""
    out = _col(c)
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def parse_price(c) -> Column:
    """Monthly rent in whole pounds from a card's price text; NULL for anything else.

    ``£1,250 pcm`` gives 1250. Weekly prices, ``POA``, empty or other text give
    NULL rather than a wrong number.
    """
    # No match extracts "", which the cast turns into NULL.
    digits = F.regexp_extract(trim_space(_col(c)), MONTHLY_PRICE, 1)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("int")


def parse_listing_id(c) -> Column:
    """Numeric listing id from a card anchor id such as ``prop101``; NULL when not numeric."""
    rest = F.replace(_col(c), F.lit(LISTING_ID_PREFIX), F.lit(""))
    # No match extracts "", which the cast turns into NULL.
    return F.regexp_extract(rest, LISTING_ID_DIGITS, 1).try_cast("long")


def outward_code(c) -> Column:
    """Text before the first space of a postcode, the whole postcode without one.

    Nothing is trimmed: a postcode starting with a space gives an empty code,
    and ``SW111AA`` stays whole.
    """
    return F.substring_index(_col(c), " ", 1)


def geocode_query(c, suffix: str = config.GEOCODE_SUFFIX) -> Column:
    """Geocoder look-up text: the address plus the region suffix, spaces written ``%20``.

    Only spaces are escaped, which is how stored responses were keyed.
    """
    return F.replace(F.concat(_col(c), F.lit(suffix)), F.lit(" "), F.lit("%20"))
