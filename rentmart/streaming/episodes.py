"""Listing episodes kept current while rent rows arrive, late rows included.

A custom stateful operator: rows are grouped by listing and each listing's
state holds its snapshot dates and prices seen so far (bounded by the number
of snapshots it appeared on). When a batch brings rows for a listing, its
episodes are recomputed from the state, so a late row that bridges or splits
a gap corrects the earlier answer. Each batch writes the listings it changed
under its batch id; the current episodes of a listing are those of the
latest batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentmart import schemas
from rentmart.streaming.common import file_stream, run_until_caught_up

EPISODES = ("prop_id long, episode int, start_date date, end_date date, snapshots long, "
            "min_price int, max_price int")
_STATE = "dates array<date>, prices array<int>"


def episodes_of(prop_id: int, dates: list, prices: list, max_gap_days: int) -> pd.DataFrame:
    """Episodes of one listing from its (date, price) rows, dates unique."""
    rows = sorted(zip(dates, prices), key=lambda r: r[0])
    out, current = [], None
    for day, price in rows:
        if current is None or (day - current["end_date"]).days > max_gap_days:
            current = {"prop_id": prop_id, "episode": len(out) + 1, "start_date": day, "end_date": day,
                       "snapshots": 0, "prices": []}
            out.append(current)
        current["end_date"] = day
        current["snapshots"] += 1
        if price is not None and not pd.isna(price):
            current["prices"].append(int(price))
    return pd.DataFrame([{**{k: v for k, v in e.items() if k != "prices"},
                          "min_price": min(e["prices"]) if e["prices"] else None,
                          "max_price": max(e["prices"]) if e["prices"] else None} for e in out],
                        columns=["prop_id", "episode", "start_date", "end_date", "snapshots", "min_price",
                                 "max_price"])


def _update(max_gap_days: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = {}
        if state.exists:
            dates, prices = state.get
            seen = dict(zip(dates, prices))
        for pdf in batches:
            for day, price in zip(pdf["date"], pdf["price"]):
                seen.setdefault(day, None if pd.isna(price) else int(price))
        days = sorted(seen)
        state.update((days, [seen[d] for d in days]))
        yield episodes_of(int(key[0]), days, [seen[d] for d in days], max_gap_days)
    return update


def stream_listing_episodes(spark: SparkSession, rents_path: str, state_dir: str, max_gap_days: int = 7,
                            max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Stream rent rows into listing episodes; return the current episodes after catching up.

    A replayed row (same listing and date) is kept once, the first value
    seen winning, as in the rents table.
    """
    rows = file_stream(spark, rents_path, schemas.RENTS, max_files_per_trigger, file_pattern)
    episodes = rows.select("prop_id", "date", "price").groupBy("prop_id").applyInPandasWithState(
        _update(max_gap_days), EPISODES, _STATE, "update", GroupStateTimeout.NoTimeout)
    out = f"{state_dir}/episodes"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_until_caught_up(episodes.writeStream.outputMode("update").foreachBatch(each_batch),
                        f"{state_dir}/checkpoint")
    return read_stream_episodes(spark, state_dir)


def read_stream_episodes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current episodes: for each listing, the rows of the latest batch that wrote it."""
    written = spark.read.parquet(f"{state_dir}/episodes")
    latest = F.max("batch_id").over(Window.partitionBy("prop_id"))
    return (written.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
            .select("prop_id", "episode", "start_date", "end_date", "snapshots", "min_price", "max_price"))
