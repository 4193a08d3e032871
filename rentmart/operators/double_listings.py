"""Homes advertised at the same time under several listing ids and spellings of one address.

No pairs of listings are compared. Each place and spelling is written to the keys
that similar ones share, and whatever meets at a key is the same home, so a key that
very many listings share costs one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.session import staged

# Short forms of words in addresses.
SHORT_FORMS = {
    "apartment": "flat", "apt": "flat", "av": "avenue", "ave": "avenue", "cl": "close", "cres": "crescent", "ct": "court", "dr": "drive",
    "gdns": "gardens", "gr": "grove", "hse": "house", "ln": "lane", "pl": "place", "rd": "road", "sq": "square", "st": "street", "ter": "terrace",
}
KEYS_PER_TASK = 500_000
AREA_AT_END = r"(?i),\s*[a-z]{1,2}[0-9][0-9a-z]?\s*$"


def spelling(address: str) -> tuple[Column, Column]:
    """An address as its numbers (single letters too, as in 'flat b') and its other words run together.

    Case, punctuation, short forms and an area code at the end make no difference.
    """
    words = F.filter(F.split(F.lower(F.regexp_replace(address, AREA_AT_END, "")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    full = F.create_map(*(F.lit(x) for pair in SHORT_FORMS.items() for x in pair))
    marks = F.filter(words, lambda w: w.rlike("[0-9]") | (F.length(w) == 1))
    rest = F.transform(F.array_except(words, marks), lambda w: F.coalesce(F.try_element_at(full, w), w))
    return F.array_join(marks, " "), F.array_join(rest, "")


def similar_homes(homes: DataFrame, side: float) -> DataFrame:
    """Pairs (prop_id, other) that link all similar listings, the smallest id at each shared key being the other.

    Similar are places in one square of ``side`` degrees (of four grids, each half a
    square off, so no border parts close neighbours) whose addresses have the same
    numbers and whose words are equal once at most one letter is left out of each.
    """
    numbers, words = spelling("address")
    place = ["square", "numbers"]
    near = homes.select("prop_id", numbers.alias("numbers"), words.alias("words"), F.explode(F.array(*(
        F.struct(F.lit(f"{a}{b}").alias("grid"), F.floor(F.col("latitude").cast("double") / side + a / 2).alias("y"),
                 F.floor(F.col("longitude").cast("double") / side + b / 2).alias("x")) for a in (0, 1) for b in (0, 1)))).alias("square"))
    # Copies of one text are linked to the first of them, which alone stands for it from there on.
    lowest = F.min("prop_id").over(Window.partitionBy(*place, "words"))
    texts = staged(near.where("words != '' and numbers is not null and prop_id is not null").withColumn("other", lowest))
    copies = texts.where("prop_id != other").select("prop_id", "other")
    # A text has a key for each letter. The keys of a square stay in its task, so their number sets the number of tasks.
    first = texts.where("prop_id = other").select("prop_id", *place, "words")
    tasks = 1 + (first.agg(F.sum(F.length("words"))).first()[0] or 0) // KEYS_PER_TASK
    # Letters are left out only where different texts meet in a square.
    here = Window.partitionBy(*place)
    meeting = first.repartition(tasks, *place).withColumns({"low": F.min("words").over(here), "high": F.max("words").over(here)}).where("low < high")
    without_one = F.transform(F.sequence(F.lit(1), F.length("words")), lambda i: F.concat(
        F.substring(F.col("words"), F.lit(1), i - 1), F.substring(F.col("words"), i + 1, F.length("words"))))
    keys = meeting.select("prop_id", *place, F.explode(F.array_distinct(F.concat(F.array("words"), without_one))).alias("key"))
    # Rows are sorted by the number first, which is faster than by texts.
    same_key = Window.partitionBy("number", *place, "key")
    links = (keys.withColumn("number", F.xxhash64(*place, "key")).select("prop_id", F.min("prop_id").over(same_key).alias("other"))
             .where("prop_id != other"))
    return copies.union(links).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Every linked prop_id with home_id, the smallest id that it is linked to directly or through others.

    Each step passes the smallest id on by one link; the steps end when none changes.
    """
    links = staged(links.union(links.select("other", "prop_id")).distinct())
    groups, changed = links.select("prop_id", F.col("prop_id").alias("home_id")).distinct(), True
    while changed:
        offered = (links.join(groups.withColumnsRenamed({"prop_id": "other", "home_id": "offer"}), "other")
                   .groupBy("prop_id").agg(F.min("offer").alias("offer")))
        step = staged(groups.join(offered, "prop_id").select(
            "prop_id", F.least("home_id", "offer").alias("home_id"), (F.col("offer") < F.col("home_id")).alias("changed")))
        groups, changed = step.drop("changed"), not step.where("changed").isEmpty()
    return groups


def double_listed_homes(rents: DataFrame, homes: DataFrame, side: float = 0.0004) -> DataFrame:
    """Listings that show a home while another listing shows it at the same rent.

    Listings of one home lie close together under similar addresses (see
    :func:`similar_homes`); sharing a date and a rent sets them apart from neighbours
    and from homes that came back. Flats of one house that give no flat number and
    ask the same rent can't be told apart and are listed too. Columns: home_id (the
    home's smallest listing id), prop_id, address, snapshots (dates shared with
    another listing), first_date and last_date of these, listings (most at one time).
    """
    groups = linked_groups(similar_homes(homes, side))
    shown = rents.where("price is not null").select("prop_id", "date", "price").join(groups, "prop_id")
    at_once = ["home_id", "date", "price"]
    double = shown.groupBy(*at_once).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = shown.join(double, at_once).groupBy("home_id", "prop_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max("n").alias("listings"))
    return found.join(homes.select("prop_id", "address"), "prop_id").select(
        "home_id", "prop_id", "address", "snapshots", "first_date", "last_date", "listings")
