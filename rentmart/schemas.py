"""Declared schemas of the stored inputs, the base tables and the mart."""

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS, _NTZ, _DBL = T.TimestampType(), T.TimestampNTZType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LATITUDE = T.DecimalType(10, 8)
LONGITUDE = T.DecimalType(11, 8)
RATE = T.DecimalType(6, 4)
CLOSE = T.DecimalType(12, 5)

# Base tables: what earlier loads stored and what new loads append to.
HOMES = _schema(("prop_id", _L), ("address", _S), ("postcode", _S),
                ("latitude", LATITUDE), ("longitude", LONGITUDE))
RENTS = _schema(("prop_id", _L), ("date", _D), ("price", _I))
INTEREST_RATES = _schema(("date", _D), ("IUMSOIA", RATE))
INDEX_CLOSE = _schema(("date", _D), ("close", CLOSE))
AREA_CODES = _schema(("area_code", _S), ("district", _S))

# Stored raw inputs, as fetched.
LISTING_PAGES = _schema(("page_id", _L), ("snapshot_date", _D), ("search_id", _I),
                        ("page_no", _I), ("fetched_at", _TS), ("html", _S))
GEOCODE_RESPONSES = _schema(("query", _S), ("provider", _S), ("status", _I),
                            ("body", _S), ("fetched_at", _TS))
RATE_DOWNLOADS = _schema(("download_id", _L), ("run_date", _D), ("date_from", _D),
                         ("date_to", _D), ("status", _I), ("body", _S))
QUOTE_FEED = _schema(("ticker", _S), ("ts", _NTZ), ("close", _DBL),
                     ("run_date", _D), ("fetched_at", _TS))

# Mart tables.
PROPERTY_FACT = _schema(("date", _D), ("area_code", _S), ("avg_price", _I),
                        ("median_price", _I), ("num_properties", _I))
DATE_DIM = _schema(("date", _D), ("month", _S), ("year", _I))
CURRENT_PROPERTIES = _schema(("prop_id", _L), ("address", _S), ("postcode", _S),
                             ("latitude", LATITUDE), ("longitude", LONGITUDE),
                             ("area_code", _S), ("price", _I), ("date", _D))

TABLES = {
    "homes": HOMES,
    "rents": RENTS,
    "interest_rates": INTEREST_RATES,
    "index_close": INDEX_CLOSE,
    "area_codes": AREA_CODES,
    "listing_pages": LISTING_PAGES,
    "geocode_responses": GEOCODE_RESPONSES,
    "rate_downloads": RATE_DOWNLOADS,
    "quote_feed": QUOTE_FEED,
}
