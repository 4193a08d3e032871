"""Crawl completeness, and the addresses that still wait for a geocoder result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart import config
from rentmart.functions.text import geocode_query
from rentmart.operators.load import parsed_cards, property_candidates
from rentmart.session import staged
from rentmart.sources.geocoder import geocode_cache

CRAWL = ["search_id", "snapshot_date"]
SCHEDULED_DAYS = (2, 6)  # Monday and Friday, as Spark's dayofweek numbers them


def crawl_completeness(pages: DataFrame) -> DataFrame:
    """Every crawl of a search, skipped ones of the schedule included, with what it lacks.

    A listing counts as missed by a crawl when the nearest earlier and the nearest
    later crawl of the search that found any listing both show it. Columns:
    search_id, snapshot_date, pages, last_page (NULL without a card), lost_pages,
    listings, missed.
    """
    # Pages are parsed once; what is kept has one row per listing and page number.
    cards = staged(parsed_cards(pages).select(*CRAWL, "page_no", "prop_id").distinct())
    stored = pages.groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("pages"))
    shown = cards.groupBy(*CRAWL).agg(
        F.max("page_no").alias("last_page"), F.count_distinct(F.when(F.col("page_no") >= 1, F.col("page_no"))).alias("with_cards"))
    found = cards.where("prop_id is not null").select(*CRAWL, "prop_id").distinct()

    # From here on, windows over a search see one row per crawl or scheduled day.
    span = pages.groupBy("search_id").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    schedule = (span.select("search_id", F.explode(F.sequence("first", "last")).alias("snapshot_date"))
                .where(F.dayofweek("snapshot_date").isin(*SCHEDULED_DAYS)))
    crawls = (stored.select(*CRAWL).union(schedule).distinct().join(stored, CRAWL, "left").join(shown, CRAWL, "left")
              .join(found.groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("listings")), CRAWL, "left"))
    in_order = Window.partitionBy("search_id").orderBy("snapshot_date")
    crawls = crawls.withColumn("at", F.count("listings").over(in_order))  # the latest crawl so far that found listings

    # A listing's next crawl is the following one, or the one after: then it was missed in between.
    numbered = found.join(crawls.where("listings is not null").select(*CRAWL, "at"), CRAWL)
    step = F.lead("at").over(Window.partitionBy("search_id", "prop_id").orderBy("at")) - F.col("at")
    steps = numbered.select("search_id", "at", step.alias("step")).groupBy("search_id", "at").agg(
        F.count(F.when(F.col("step") == 1, 1)).alias("in_both"), F.count(F.when(F.col("step") == 2, 1)).alias("skipped"))
    skipped = steps.select("search_id", (F.col("at") + 1).alias("at"), "skipped")
    missed = F.when(F.col("listings").isNull(), F.col("in_both")).otherwise(F.col("skipped"))

    def number(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    return (crawls.join(steps.drop("skipped"), ["search_id", "at"], "left").join(skipped, ["search_id", "at"], "left")
            .select(*CRAWL, number(F.col("pages")).alias("pages"), "last_page",
                    number(F.greatest("last_page", F.lit(0)) - F.col("with_cards")).alias("lost_pages"),
                    number(F.col("listings")).alias("listings"), number(missed).alias("missed")))


def geocode_backlog(pages: DataFrame, responses: DataFrame, homes: DataFrame) -> DataFrame:
    """Geocoder queries still to be answered before new listings can be loaded, each once.

    A listing waits when it is not in homes and its first card has a valid address
    without coordinates. Columns: query, listings, first_date, calls (Google calls
    made for it), last_status.
    """
    cards = parsed_cards(pages).join(homes.select("prop_id"), "prop_id", "left_anti")
    first = property_candidates(cards, geocode_cache(responses))
    waiting = (first.where((F.length("address") <= config.ADDRESS_MAX_LEN) & (F.col("latitude").isNull() | F.col("longitude").isNull()))
               .groupBy(geocode_query("address").alias("query"))
               .agg(F.count(F.lit(1)).alias("listings"), F.min("snapshot_date").alias("first_date")))
    calls = responses.where("provider = 'google'").groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"), F.max(F.struct("fetched_at", "status"))["status"].alias("last_status"))
    return waiting.join(calls, "query", "left").select(
        "query", "listings", "first_date", F.coalesce("calls", F.lit(0).cast("long")).alias("calls"), "last_status")
