"""Listing cards from stored search-result pages.

A card is an element whose ``class`` attribute holds the whole token
``l-searchResult``. Each page is cut at the start tag of every card, so one
card's text runs to the next card; the three fields are then read from the tags
with the card's classes. Comments and scripts are removed first, so a stale card
left in one is not read. This is regular-expression work inside the JVM, one page
at a time, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.functions.text import decode_entities, trim_space
from rentmart.session import spread

# What a browser doesn't show as elements: comments, scripts and styles, closed or running to the end of the page.
_HIDDEN = r"<(?:!--[\s\S]*?(?:-->|\z)|(?i:(script|style)(?=[\s/>])[\s\S]*?(?:</\1\s*>|\z)))"

# White space, written out: a class of single characters is looked up at once, and these are tested for every character.
_S = r" \t\n\x0B\f\r"

# One attribute of a tag, always taken whole, so that nothing inside a value is read as another one.
_VALUE = rf"""(?>"[^"]*"|'[^']*'|[^{_S}"'>][^{_S}>]*)"""
_ATTRIBUTE = rf"""(?>[{_S}/]*[^{_S}/>=]+(?:[{_S}]*=[{_S}]*{_VALUE})?)"""
_NAME = rf"(?>[A-Za-z][^{_S}/>]*)"


def _class_token(token: str) -> str:
    """Pattern of a start tag whose class attribute holds ``token`` as a whole word; group 1 is its name."""
    quoted = "|".join(rf"{q}(?:(?>[^{q}{_S}]*)[{_S}])*?{token}(?:[{_S}][^{q}]*)?{q}" for q in "\"'")
    return rf"<({_NAME}){_ATTRIBUTE}*?[{_S}/]*[cC][lL][aA][sS][sS][{_S}]*=[{_S}]*(?:{quoted}|{token}(?=[{_S}>])){_ATTRIBUTE}*[{_S}/]*>"


def _content(depth: int) -> str:
    """Pattern of all that stands in the element named by group 1, with up to ``depth`` of the same name in one another."""
    inner = rf"|<(?i:\1)(?=[{_S}/>]){_ATTRIBUTE}*[{_S}/]*>{_content(depth - 1)}</(?i:\1)[{_S}]*>" if depth else ""
    return rf"(?:[^<]++|<(?!/?(?i:\1)[{_S}/>]){inner})*+"


_CARD_START = "(?=" + _class_token("l-searchResult") + ")"
_ANCHOR = _class_token("propertyCard-anchor")
_ADDRESS = _class_token("propertyCard-address")
# The price element up to its end tag, or up to the next tag where that is missing.
_PRICE = _class_token("propertyCard-priceValue") + rf"(?:{_content(3)}(?=</(?i:\1)\s*>)|[^<]*)"


def _attribute_of(tag, name: str):
    """Attribute ``name`` of a start tag (a short string) as written, with its quotes; empty when absent."""
    return F.regexp_extract(tag, rf"^<{_NAME}{_ATTRIBUTE}*?[{_S}/]*(?i:{name})[{_S}]*=[{_S}]*({_VALUE})", 1)


def _unquoted(value):
    """The value of an attribute that :func:`_attribute_of` found; NULL when it found none."""
    quoted = F.left(value, F.lit(1)).isin('"', "'")
    return F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).when(value != "", value)


_PAGE_COLUMNS = ["page_id", "snapshot_date", "search_id", "page_no", "fetched_at"]


def card_texts(pages: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """Cut every page into card texts: ``keep`` columns, ``card_pos`` and ``chunk`` per card.

    With ``outer`` every page also keeps one row with ``card_pos`` 0 (NULL
    for a NULL page) and ``_n_cards``, its number of cards, for page-level
    counts from the same scan. The comment removal and the split run once
    per page.
    """
    clean = F.regexp_replace(F.col("html"), _HIDDEN, "")
    # A leading space keeps the text before the first card as element 0 even
    # when a page starts with a card.
    chunks = F.split(F.concat(F.lit(" "), clean), _CARD_START)
    if not outer:
        exploded = (spread(pages.where(F.col("html").isNotNull()), "page_id")
                    .select(*keep, F.posexplode(chunks).alias("card_pos", "chunk"))
                    .where(F.col("card_pos") > 0))
        return exploded.select(*keep, F.col("card_pos").cast("int").alias("card_pos"), "chunk")
    split = spread(pages, "page_id").select(*keep, chunks.alias("_chunks"))
    return split.select(*keep, (F.size("_chunks") - 1).alias("_n_cards"),
                        F.posexplode_outer("_chunks").alias("card_pos", "chunk"))


def card_fields(texts: DataFrame, keep: list[str]) -> DataFrame:
    """raw_id, raw_price and address of each card text (NULL chunk gives NULL fields).

    Each card text is scanned once per element; the short tags found are read
    in a second projection. Spark would move a later filter on ids or addresses
    before the scan and so repeat it there; it does not do so with ``inline``.
    """
    chunk = F.col("chunk")
    found = F.struct(F.regexp_substr(chunk, F.lit(_ANCHOR)), F.regexp_substr(chunk, F.lit(_ADDRESS)))
    tags = texts.select(*keep, F.inline(F.array(found)).alias("_anchor", "_address"), F.regexp_substr(chunk, F.lit(_PRICE)).alias("_price"))
    values = tags.select(*keep, _attribute_of(F.col("_anchor"), "id").alias("_id"), _attribute_of(F.col("_address"), "title").alias("_title"), "_price")
    return values.select(
        *keep,
        _unquoted(F.col("_id")).alias("raw_id"),
        trim_space(F.regexp_replace("_price", rf"</?{_NAME}{_ATTRIBUTE}*[{_S}/]*>", "")).alias("raw_price"),
        decode_entities(_unquoted(F.col("_title"))).alias("address"),
    )


def listing_cards(pages: DataFrame) -> DataFrame:
    """One row per card on every stored page, duplicates kept.

    Columns: page_id, snapshot_date, search_id, page_no, fetched_at, card_pos
    (1-based within the page), raw_id (anchor id), raw_price (price text,
    trimmed) and address (title of the address element, entities decoded).
    A missing element gives NULL. NULL pages, error pages and pages without
    cards give no rows.

    The page is cut into card texts which are exploded to rows first, then
    each card's fields are read.
    """
    keep = _PAGE_COLUMNS + ["card_pos"]
    return card_fields(card_texts(pages, _PAGE_COLUMNS), keep)
