"""Constants shared by the operators.

The values that decide results (labels, suffixes, widths, limits) live here so
that a different region or a different site layout only needs new parameters.
"""

# Label and district name of the overall series in the fact and area tables.
ALL_AREA = "all"
ALL_DISTRICT = "all districts"

# Text appended to a listing address before it is sent to the geocoder.
GEOCODE_SUFFIX = ", London, UK"

# Width of the dashboard's rent histogram bins, in pounds.
PRICE_BIN_WIDTH = 200

# Column limits of the base tables (characters).
ADDRESS_MAX_LEN = 100
POSTCODE_MAX_LEN = 10
AREA_CODE_MAX_LEN = 4
DISTRICT_MAX_LEN = 15

# Look-back used for the first rate download when no rate is loaded yet (days).
RATE_LOOKBACK_DAYS = 7

# Header line of the rate CSV feed and the date pattern of its rows.
RATE_CSV_HEADER = "DATE,IUMSOIA"
RATE_CSV_DATE_PATTERN = "dd MMM yyyy"

# Number of latest trading days the quote feed returns per request.
QUOTE_HISTORY_DAYS = 5

# Clusters of listings when no number is given.
LOCATION_CLUSTERS = 14

# Card order: the order in which stored cards were seen in a batch load.
CARD_ORDER = ["snapshot_date", "search_id", "page_no", "fetched_at", "page_id", "card_pos"]

# Arrival order: the order in which cards reach a streaming load.
ARRIVAL_ORDER = ["fetched_at", "page_id", "card_pos"]

# Tasks among which the cards of one address are dealt out when all of them are geocoded.
LOOKUP_COPIES = 8
