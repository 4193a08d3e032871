"""Dealing documents out to shards of near equal size, with equal texts together.

Longest-processing-time scheduling: groups are taken from the largest to the
smallest, and each goes to the shard with the least load so far, which a heap
finds. Groups of one size are interchangeable, so the schedule only needs the
number of groups of each size. Distinct sizes are few: those of a corpus of
``b`` bytes add up to ``b`` at most, so there are fewer than ``sqrt(2 * b)``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, buckets: int = 64) -> DataFrame:
    """Number the rows of each key from 0 without gaps, however many a key has.

    Rows are split into buckets by a hash of ``order``; a bucket's numbers start
    after those of the buckets before it, so no task sees all rows of a key.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "_bucket").count()
              .select(*keys, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    return (rows.withColumn("_row", F.row_number().over(inside) - 1).join(starts, [*keys, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_row")).drop("_bucket", "_start", "_row"))


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> Iterator[tuple[int, int, int, int]]:
    """Place ``(size, count)`` groups, largest size first: ``(size, shard, first, end)``.

    The groups of a size numbered from ``first`` up to ``end`` go to ``shard``.
    Each group goes to the least loaded shard (the lower number among equals).
    For a long run of one size, the level to which it fills the shards is found
    at once, and the heap places what is left.
    """
    heap = [(0, s) for s in range(shards)]
    for size, count in sizes:
        placed = dict.fromkeys(range(shards), 0)
        if count > 4 * shards:
            def needed(level: int) -> int:
                return sum(-(-(level - load) // size) for load, _ in heap if load < level)

            low, high = heap[0][0], heap[0][0] + size * (count + 1)
            while low < high:
                level = (low + high + 1) // 2
                low, high = (level, high) if needed(level) <= count else (low, level - 1)
            for i, (load, s) in enumerate(heap):
                placed[s] = max(0, -(-(low - load) // size))
                heap[i] = load + placed[s] * size, s
            heapq.heapify(heap)
            count -= sum(placed.values())
        for _ in range(count):
            load, s = heap[0]
            heapq.heapreplace(heap, (load + size, s))
            placed[s] += 1
        first = 0
        for s, n in placed.items():
            if n:
                yield size, s, first, first + n
                first += n


def assign_shards(docs: DataFrame, shards: int, *, overhead: int = 16, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Give every row a shard and a slot: ``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    A row's size is its UTF-8 bytes plus ``overhead`` (above 0). Rows with equal
    texts share a shard; null texts form a group of size ``overhead`` each, apart
    from empty ones. Slots number a shard's rows from 0 without gaps, by id.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long").alias("size"),
        F.coalesce(F.crc32(text_col), F.lit(0)).cast("long").alias("text_crc32"),
        F.coalesce(F.sha2(text_col, 256), F.lit("null")).alias("text_key"))
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("group_size"))
    sizes = groups.groupBy("group_size").count().orderBy(F.desc("group_size")).toPandas()
    spans = pd.DataFrame(schedule(zip(sizes["group_size"].tolist(), sizes["count"].tolist()), shards),
                         columns=["group_size", "shard", "first", "end"])
    spans = docs.sparkSession.createDataFrame(spans, "group_size long, shard int, first long, end long")
    placed = (numbered(groups, ["group_size"], ["text_key"], "place").join(spans, "group_size")
              .where((F.col("first") <= F.col("place")) & (F.col("place") < F.col("end"))).select("text_key", "shard"))
    return (numbered(rows.join(placed, "text_key"), ["shard"], ["id", "text_key"], "slot", buckets=1024)
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long")))
