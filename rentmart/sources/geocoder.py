"""Postcode and coordinates from stored geocoder responses.

Responses were logged once per card, so the same query recurs on every crawl.
The look-up table parses each response once and keeps one chosen result per
distinct query; cards are then enriched by an equi-join on the query text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.functions.text import geocode_query
from rentmart.session import spread, staged


def _field(value, path: str, kind: str = "string"):
    """A field of a parsed body; NULL when it is missing or does not fit the type."""
    return F.try_variant_get(value, path, kind)


def _parsed(body):
    """The body inside a one-element array, or NULL when it is not one JSON value and nothing else.

    The brackets make text after the value an error; without them it would be ignored.
    """
    value = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(F.size(_field(value, "$", "array<variant>")) == 1, value)


def _google_parts(j):
    """(postcode, latitude, longitude, results) of a parsed Google body column."""
    def kind(component):  # the first type, also where the types are plain text
        return F.coalesce(_field(component, "$.types[0]"), _field(component, "$.types"))

    components = _field(j, "$[0].results[0].address_components", "array<variant>")
    postal = F.get(F.filter(components, lambda c: F.contains(kind(c), F.lit("postal_code"))), 0)
    place = "$[0].results[0].geometry.location"
    return (_field(postal, "$.long_name"), _field(j, f"{place}.lat", "double"), _field(j, f"{place}.lng", "double"),
            F.size(_field(j, "$[0].results", "array<variant>")))


def _bing_parts(j):
    """(postcode, latitude, longitude, results) of a parsed Bing body column."""
    first = "$[0].resourceSets[0].resources"
    point = f"{first}[0].geocodePoints[0].coordinates"
    return (_field(j, f"{first}[0].address.postalCode"), _field(j, f"{point}[0]", "double"), _field(j, f"{point}[1]", "double"),
            F.size(_field(j, first, "array<variant>")))


def response_fields(responses: DataFrame, keep: list[str] | None = None, shape: str | None = None) -> DataFrame:
    """Postcode and coordinates of every stored response, Google- or Bing-shaped by provider.

    Google: from the first result, postcode is the ``long_name`` of the first
    address component whose first type contains ``postal_code`` (so an
    outward-only ``postal_code_prefix`` matches), coordinates come from
    ``geometry.location``. Bing: from the first resource of the first
    resource set, ``address.postalCode`` and the first geocode point's
    coordinates. An HTTP status of 300 or more, a missing or unparsable body
    or no result gives NULL in all three; a missing field gives NULL for that
    field only. Extra columns for reports: ``parses`` and ``results`` (number
    of results, -1 when the body does not parse).

    One scan: each row's body is parsed once, into a column that the fields of
    its provider (or of ``shape``, "google" or "bing", when given) then read.
    """
    return _read_fields(spread(responses, "query", "fetched_at"), keep, shape)


def _read_fields(responses: DataFrame, keep: list[str] | None, shape: str | None) -> DataFrame:
    """:func:`response_fields` of rows that are dealt out already."""
    keep = keep if keep is not None else [c for c in responses.columns if c != "body"]
    if shape is None:
        is_bing = F.coalesce(F.col("provider") == "bing", F.lit(False))
    else:
        is_bing = F.lit(shape == "bing")
    parsed = responses.select(
        *keep, F.col("status").alias("_status"), is_bing.alias("_bing"), _parsed(F.col("body")).alias("_json"))
    g, b = _google_parts(F.col("_json")), _bing_parts(F.col("_json"))
    bing, parses = F.col("_bing"), F.col("_json").isNotNull()
    results = F.when(parses, F.coalesce(F.when(bing, b[3]).otherwise(g[3]), F.lit(0)))
    usable = (F.col("_status") < 300) & parses & (results > 0)
    kept = [c for c in parsed.columns if c not in ("_status", "_bing", "_json")]
    return parsed.select(
        *kept,
        *[F.when(usable, F.when(bing, b[i]).otherwise(g[i])).alias(name)
          for i, name in enumerate(["postcode", "latitude", "longitude"])],
        parses.alias("parses"),
        F.coalesce(results, F.lit(-1)).alias("results"),
    )


def google_fields(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`response_fields` of responses read as Google-shaped bodies."""
    return response_fields(responses, keep, shape="google")


def bing_fields(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`response_fields` of responses read as Bing-shaped bodies."""
    return response_fields(responses, keep, shape="bing")


def geocode_google_fields(responses: DataFrame) -> DataFrame:
    """Every Google response row, duplicates kept: query, fetched_at, status, postcode, latitude, longitude."""
    rows = responses.where(F.col("provider") == "google")
    return google_fields(rows, ["query", "fetched_at", "status"]).drop("parses", "results")


def geocode_bing_fields(responses: DataFrame) -> DataFrame:
    """Every Bing response row, duplicates kept: query, fetched_at, status, postcode, latitude, longitude."""
    rows = responses.where(F.col("provider") == "bing")
    return bing_fields(rows, ["query", "fetched_at", "status"]).drop("parses", "results")


_FIELDS = ["postcode", "latitude", "longitude"]


def _parsed_successes(responses: DataFrame, *extra: str) -> DataFrame:
    """The given responses (query, fetched_at, status, body) that hold a result, with its fields and a digest of the body."""
    parsed = _read_fields(responses, ["query", "fetched_at", "body", *extra], "google")
    # Spark would move a plain filter before the parsing and so repeat it there; it does not do so with ``inline``.
    found = F.when(F.col("parses") & (F.col("results") > 0), F.array(F.struct(*_FIELDS, F.xxhash64("body").alias("digest"))))
    return parsed.select("query", "fetched_at", "body", *extra, F.inline(found))


def geocode_cache(responses: DataFrame) -> DataFrame:
    """One parsed, chosen geocoder result per distinct query.

    Columns: query, calls (all rows with that query), chosen_at, postcode,
    latitude, longitude. The chosen response is the latest successful Google
    response with at least one result (ties on time: the smallest body). A
    query with none keeps its row with NULL fields.

    For most queries the latest answer has a result, so only that one is parsed.
    All answers are parsed where it has none, or where several came at that time.
    """
    # Only Google responses can be chosen. One without a time comes before all others.
    answered = F.coalesce((F.col("provider") == "google") & (F.col("status") < 300), F.lit(False))
    time = F.coalesce(F.unix_micros("fetched_at"), F.lit(2**63 - 1))
    answers = responses.where(answered).select("query", "fetched_at", "status", "body", time.alias("_time"))
    asked = staged(spread(responses, "query", "fetched_at").groupBy("query").agg(F.count(F.lit(1)).alias("calls"), F.max(F.when(answered, time)).alias("last")))

    # The side without bodies is held in memory, so that the answers are not sorted.
    def same(name: str) -> Column:
        return F.col("query").eqNullSafe(F.col(name))

    last = asked.select(F.col("query").alias("_query"), "last").hint("shuffle_hash")
    latest = _parsed_successes(answers.join(last, same("_query") & (F.col("_time") == F.col("last")))).groupBy("query").agg(
        F.max(F.struct("fetched_at", *_FIELDS)).alias("c"), (F.min("digest") != F.max("digest")).alias("tied"))
    found = staged(asked.join(latest.withColumnRenamed("query", "_query"), same("_query"), "left").select("query", "calls", "last", "c", "tied"))
    chosen = [F.col("c.fetched_at").alias("chosen_at"), *[F.col(f"c.{f}").alias(f) for f in _FIELDS]]
    is_open = F.col("last").isNotNull() & F.coalesce("tied", F.lit(True))
    rest = found.where(is_open).select(F.col("query").alias("_query"), "calls")
    if rest.isEmpty():
        return found.select("query", "calls", *chosen)
    others = _latest_success(answers.join(rest.select("_query").hint("shuffle_hash"), same("_query")))
    others = rest.join(others, same("_query"), "left").select(F.col("_query").alias("query"), "calls", "chosen_at", *_FIELDS)
    return found.where(~is_open).select("query", "calls", *chosen).unionByName(others)


def _latest_success(answers: DataFrame) -> DataFrame:
    """The latest of the given answers with a result, for each query that has one: query, chosen_at and the fields.

    ``min_by`` over an order key is combined map-side before the shuffle, so the
    heavily repeated query of a featured listing is reduced in every task rather
    than gathered in one. Tasks sort their rows for it, so these hold a digest in
    place of the body; bodies are compared only where a query's latest ones differ.
    """
    choice = F.min_by(F.struct("fetched_at", *_FIELDS, "digest"), F.struct(-F.unix_micros("fetched_at"), "digest"))
    found = staged(_parsed_successes(answers).groupBy("query")
                   .agg(choice.alias("c"), F.max(F.struct("fetched_at", "digest")).alias("last"))
                   .select("query", F.col("c.fetched_at").alias("chosen_at"), *[F.col(f"c.{f}").alias(f) for f in _FIELDS],
                           (F.col("c.digest") != F.col("last.digest")).alias("tied")))
    tied = found.where("tied").select(F.col("query").alias("_tied"), "chosen_at")
    if tied.isEmpty():
        return found.drop("tied")
    same = F.col("query").eqNullSafe(F.col("_tied")) & F.col("fetched_at").eqNullSafe(F.col("chosen_at"))
    latest = _parsed_successes(answers.join(tied.hint("shuffle_hash"), same), "chosen_at")
    smallest = latest.groupBy("query", "chosen_at").agg(F.min_by(F.struct(*_FIELDS), "body").alias("c"))
    return found.where("not tied").drop("tied").unionByName(smallest.select("query", "chosen_at", "c.*"))


def geocoded_listings(cards: DataFrame, cache: DataFrame, copies: int = 1) -> DataFrame:
    """Cards with postcode and coordinates from the look-up table, every card kept.

    Columns: page_id, card_pos, address, postcode, latitude, longitude, plus
    any other card columns given. A card with a NULL address or no chosen
    response keeps NULL fields. Where one listing may be on most pages, its
    look-up row is repeated ``copies`` times, and its cards (by page_id and
    card_pos) are dealt out among as many tasks.
    """
    keyed = cards.withColumn("_query", geocode_query("address"))
    found = cache.where(F.col("chosen_at").isNotNull()).select(
        F.col("query").alias("_query"), "postcode", "latitude", "longitude")
    if copies == 1:
        return keyed.join(found, "_query", "left").drop("_query")
    keyed = keyed.withColumn("_copy", F.pmod(F.xxhash64("page_id", "card_pos"), F.lit(copies)))
    found = found.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    return keyed.join(found, ["_query", "_copy"], "left").drop("_query", "_copy")
