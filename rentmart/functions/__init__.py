"""Column expressions: each takes and returns a ``Column`` and runs inside the JVM."""
from rentmart.functions.numeric import price_bin, to_decimal
from rentmart.functions.text import (decode_entities, geocode_query, outward_code,
                                     parse_listing_id, parse_price, trim_space)

__all__ = [
     "price_bin", "to_decimal",
    "decode_entities", "geocode_query", "outward_code", "parse_listing_id", "parse_price",
    "trim_space",
]
