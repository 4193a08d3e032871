"""Why rents move: causes of each change in the mean, and lasting shifts of an area against the region."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmart import config
from rentmart.operators.areas import rents_with_area
from rentmart.operators.market import labelled, monthly_prices

PERIODS = "area_code string, start_month date, end_month date, months int, relative_rent double, change double"


def rent_change_drivers(rents: DataFrame, homes: DataFrame, areas: DataFrame) -> DataFrame:
    """Each change in mean rent between snapshots, split into new, repriced and gone listings.

    Per listed area and overall ('all'), over listings with a price. A group holds
    all dates of its listings, so a listing stayed exactly when its own previous
    date is the group's. That leaves one small row per area and pair of dates, from
    which all means follow. Columns: area_code, date, previous_date, mean_price,
    previous_mean, change, stayed, from_new, from_prices, from_gone; the last three
    are NULL when no listing stayed and else add up to the change.
    """
    history = Window.partitionBy("prop_id").orderBy("date")
    rows = (rents_with_area(rents, homes, areas).where("price is not null")
            .withColumn("before", F.lag("date").over(history)).withColumn("old_price", F.lag("price").over(history)))
    moves = labelled(rows.groupingSets([["area_code", "date", "before"], ["date", "before"]], "area_code", "date", "before").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"), F.sum("old_price").alias("old_total"),
        F.grouping_id().alias("_level")), level=4)

    dates = Window.partitionBy("area_code").orderBy("date")
    means = (moves.groupBy("area_code", "date").agg((F.sum("total") / F.sum("n")).alias("mean_price"))
             .withColumn("previous_date", F.lag("date").over(dates)).withColumn("previous_mean", F.lag("mean_price").over(dates))
             .where("previous_date is not null"))
    stayed = moves.where("before is not null").select(
        "area_code", "date", F.col("before").alias("previous_date"), F.col("n").alias("stayed"),
        (F.col("total") / F.col("n")).alias("now"), (F.col("old_total") / F.col("n")).alias("then"))
    return means.join(stayed, ["area_code", "date", "previous_date"], "left").select(
        "area_code", "date", "previous_date", "mean_price", "previous_mean",
        (F.col("mean_price") - F.col("previous_mean")).alias("change"), F.coalesce("stayed", F.lit(0).cast("long")).alias("stayed"),
        (F.col("mean_price") - F.col("now")).alias("from_new"), (F.col("now") - F.col("then")).alias("from_prices"),
        (F.col("then") - F.col("previous_mean")).alias("from_gone"))


def cut_into_periods(values: list[float], shortest: int, penalty: float) -> list[int]:
    """Where the best periods of a series start: least squared distance from their means plus ``penalty`` each.

    Ties go to fewer periods, then to the earlier cut. A series too short for two
    periods is one.
    """
    n = len(values)
    centre = math.fsum(values) / n
    sums, squares = [0.0], [0.0]
    for v in values:
        sums.append(sums[-1] + v - centre)
        squares.append(squares[-1] + (v - centre) ** 2)
    best = {n: (0.0, 0, [])}  # from a start to the end: cost, number of periods, their starts
    for start in range(max(n - shortest, 0), -1, -1):
        for end in range(min(start + shortest, n), n + 1):
            if end not in best:
                continue
            cost, periods, starts = best[end]
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            new = (cost + spread + penalty, periods + 1, [start, *starts])
            old = best.get(start)
            # Sums that differ by rounding alone are ties.
            if old is None or new[0] < old[0] - 1e-12 or (new[0] <= old[0] + 1e-12 and new[1:] < old[1:]):
                best[start] = new
    return best[0][2]


def relative_rent_shifts(rents: DataFrame, homes: DataFrame, areas: DataFrame, shortest: int = 3, penalty: float = 0.005) -> DataFrame:
    """Periods in which an area's median rent kept its level relative to the region's.

    The logarithm of the two monthly medians' ratio is free of the common trend and
    season; each area's series is cut where that pays for the ``penalty``. A task
    gets an area's months, never its rents. Columns: area_code, start_month,
    end_month, months, relative_rent (1.1 is 10 % above the region), change (against
    the area's previous period).
    """
    medians = monthly_prices(rents, homes, areas).where("median_price > 0").select("area_code", "month", "median_price")
    overall = F.col("area_code") == config.ALL_AREA
    region = medians.where(overall).select("month", F.col("median_price").alias("region_price"))
    ratios = medians.where(~overall).join(region, "month").select("area_code", "month", F.log(F.col("median_price") / F.col("region_price")).alias("x"))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        starts = cut_into_periods(series["x"].tolist(), shortest, penalty)
        parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        levels = [math.exp(part["x"].mean()) for part in parts]
        return pd.DataFrame({
            "area_code": series["area_code"].iloc[0], "start_month": [part["month"].iloc[0] for part in parts],
            "end_month": [part["month"].iloc[-1] for part in parts], "months": [len(part) for part in parts],
            "relative_rent": levels, "change": [None, *(b / a - 1 for a, b in zip(levels, levels[1:]))]})

    return ratios.groupBy("area_code").applyInPandas(periods, PERIODS)
