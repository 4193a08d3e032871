"""Card extraction from stored pages: hand-built markup and a brute-force check on real pages."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from rentmart.sources.pages import listing_cards
from tests import brute

PAGE_COLUMNS = "page_id bigint, snapshot_date date, search_id int, page_no int, fetched_at timestamp, html string"


def _card(pid, price, title, attr_order=0, extra_class="is-list"):
    anchor = (f'<a class="propertyCard-anchor" id="{pid}"></a>' if attr_order == 0
              else f'<a id="{pid}" class="propertyCard-anchor"></a>')
    price_el = "" if price is None else f'<span class="propertyCard-priceValue">{price}</span>'
    addr = (f'<address class="propertyCard-address" title="{title}"></address>' if attr_order == 0
            else f'<address title="{title}" class="propertyCard-address property-address"></address>')
    return f'<div class="l-searchResult {extra_class}">{anchor}{addr}{price_el}</div>'


def _pages(spark, htmls):
    ts = dt.datetime(2023, 9, 1, 12, 0)
    rows = [(i + 1, dt.date(2023, 9, 1), 1, i + 1, ts, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, PAGE_COLUMNS)


def test_hand_built_pages(spark):
    wrapper = '<div id="l-searchResults" class="l-searchResults">'
    page1 = (wrapper + _card("prop101", "£2,000 pcm", "Oak &amp; Elm Road")
             + "<!-- stale\n" + _card("prop999", "£1 pcm", "Old Card Lane") + " -->"
             + _card("prop102", None, "Two  Spaces , WK1 ", attr_order=1)
             + _card("propx", "\n   £450 pw  \n", "Caf&#39;e &quot;Q&quot;", extra_class="is-featured is-list")
             + "</div>")
    empty = wrapper + '<div class="noResults">No properties match your search.</div></div>'
    error = "<html><head><title>503 Service Unavailable</title></head></html>"
    starts_with_card = _card("prop7", "POA", "Start")
    rows = listing_cards(_pages(spark, [page1, empty, error, None, starts_with_card])).orderBy(
        "page_id", "card_pos").collect()
    got = [(r.page_id, r.card_pos, r.raw_id, r.raw_price, r.address) for r in rows]
    assert got == [
        (1, 1, "prop101", "£2,000 pcm", "Oak & Elm Road"),
        (1, 2, "prop102", None, "Two  Spaces , WK1 "),
        (1, 3, "propx", "£450 pw", "Caf'e \"Q\""),
        (5, 1, "prop7", "POA", "Start"),
    ]


def test_matches_brute_force_parser(spark, small_dir):
    pages = pq.read_table(f"{small_dir}/listing_pages.parquet").to_pylist()
    expected = set()
    for p in pages:
        for i, c in enumerate(brute.cards_of(p["html"]), start=1):
            expected.add((p["page_id"], i, c["raw_id"], c["raw_price"], c["address"]))
    df = listing_cards(spark.read.parquet(f"{small_dir}/listing_pages.parquet"))
    got = {(r.page_id, r.card_pos, r.raw_id, r.raw_price, r.address) for r in df.collect()}
    assert got == expected
    assert df.count() == len(expected)


def test_tags_written_in_any_valid_way(spark):
    # Made-up markup with what browsers also accept.
    html = ("""<SCRIPT>var card = '<div class="l-searchResult"><a class="propertyCard-anchor" id="prop1"></a></div>';</script>"""
            """<div data-class="l-searchResult"></div><divclass="l-searchResult"></div>"""
            """<DIV CLASS=l-searchResult><a title="x id='7'" data-id=8 ID=prop2 class='propertyCard-anchor'></a>"""
            """<address title=Oak class="a propertyCard-address"></address>"""
            """<span class="propertyCard-priceValue">£1,<span class="big">9<SPAN>5</SPAN>0</span> <b>pcm</b></span> a month</div>"""
            """<li title="a > b" class="x\nl-searchResult"/><a class="propertyCard-anchor" title="id=9"></a><b class=propertyCard-priceValue>£9 pw<i>""")
    rows = listing_cards(_pages(spark, [html])).orderBy("card_pos").collect()
    assert [(r.raw_id, r.raw_price, r.address) for r in rows] == [("prop2", "£1,950 pcm", "Oak"), (None, "£9 pw", None)]


def test_long_price_without_end(spark):
    html = '<div class="l-searchResult"><span class="propertyCard-priceValue">£5 pcm' + "<b>x</b>" * 30000
    assert [r.raw_price for r in listing_cards(_pages(spark, [html])).collect()] == ["£5 pcm"]
