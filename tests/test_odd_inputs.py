"""Valid but unusual inputs: odd markup, odd response bodies, long area lists, missing rates. All made up here."""

from __future__ import annotations

import datetime as dt

from rentmart import schemas
from rentmart.functions.text import parse_listing_id
from rentmart.operators.models import rent_forecast
from rentmart.sources.areas import area_lookup
from rentmart.sources.geocoder import response_fields
from rentmart.sources.pages import listing_cards


def test_cards_with_any_quotes_and_inner_markup(spark):
    html = ("<div class='l-searchResult is-list'><a class='propertyCard-anchor' id='prop5'></a>"
            "<address title=\"Flat > 2, O'Neil Road\" class='propertyCard-address'></address>"
            "<span class='propertyCard-priceValue'><b>£1,000</b> pcm</span> per month</div>")
    day = dt.date(2023, 9, 1)
    pages = spark.createDataFrame([(1, day, 1, 1, dt.datetime(2023, 9, 1), html)],
                                  "page_id long, snapshot_date date, search_id int, page_no int, fetched_at timestamp, html string")
    assert [(r.raw_id, r.address, r.raw_price) for r in listing_cards(pages).collect()] == [
        ("prop5", "Flat > 2, O'Neil Road", "£1,000 pcm")]


def test_listing_id_with_a_line_break(spark):
    ids = spark.createDataFrame([("prop101",), ("prop101\n",)], "id string")
    assert [r[0] for r in ids.select(parse_listing_id("id")).collect()] == [101, None]


def test_response_bodies(spark):
    google = ('{"results":[{"address_components":[{"long_name":"SW4 9AB","types":%s}],'
              '"geometry":{"location":{"lat":%s,"lng":-0.1}}}],"status":"OK"}')
    bing = '{"resourceSets":[{"resources":[{"address":{"postalCode":"SW2 1AA"},"geocodePoints":[{"coordinates":["51.4",-0.2]}]}]}]}'
    rows = [("google", google % ('["postal_code"]', '"51.5"')), ("google", google % ('"postal_code"', "51.5")),
            ("google", google % ('["postal_code"]', "[]")), ("google", google % ('["postal_code"]', "51.5") + " <html>"),
            ("bing", bing), ("bing", bing + " x"), ("google", None), ("google", '{"results":[]}')]
    df = spark.createDataFrame([(str(i), p, 200, b, dt.datetime(2023, 1, 1)) for i, (p, b) in enumerate(rows)],
                               "query string, provider string, status int, body string, fetched_at timestamp")
    got = [(r.postcode, r.latitude, r.results) for r in response_fields(df).orderBy("query").collect()]
    assert got == [("SW4 9AB", 51.5, 1), ("SW4 9AB", 51.5, 1), ("SW4 9AB", None, 1), (None, None, -1),
                   ("SW2 1AA", 51.4, 1), (None, None, -1), (None, None, -1), (None, None, 0)]


def test_a_list_of_many_areas(spark):
    areas = spark.range(10_001).selectExpr("lower(hex(id)) area_code", "'d' district")
    assert area_lookup(areas).count() == 10_001


def test_forecast_without_rates_keeps_every_area(spark):
    homes = spark.createDataFrame([(1, "a", "SW2 1AA", None, None), (2, "b", "SW4 1AA", None, None)], schemas.HOMES)
    rents = spark.createDataFrame([(1, dt.date(2023, 1, 2), 1500), (1, dt.date(2023, 2, 6), 1550), (2, dt.date(2023, 2, 6), 2000)],
                                  schemas.RENTS)
    areas = spark.createDataFrame([("SW2", "x"), ("SW4", "y")], schemas.AREA_CODES)
    rows = rent_forecast(rents, homes, areas, spark.createDataFrame([], schemas.INTEREST_RATES)).collect()
    assert {r.area_code for r in rows} == {"SW2", "SW4"}
    assert all(0.8 < r.forecast_median / float(r.last_median) < 1.2 for r in rows)
