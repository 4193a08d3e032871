"""Near copies by SimHash, found with tables of distances to pivots.

Two fingerprints that differ in at most ``d`` bits also differ by at most ``d``
in their distance to any third one. So each fingerprint gets a row of distances
to a fixed set of pivots, and a pair whose rows differ by more than ``d``
anywhere is discarded; only the rest is compared bit by bit.

To meet at all, fingerprints are dealt out by parts of their bits: of ``b``
blocks, ``d`` differing bits leave ``b - d`` alike, so every pair to be linked
agrees on one of the choices of ``b - d`` blocks. Inside such a bucket, rows
are sorted by their distance to the first pivot, and each is held only against
those within ``d`` of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.components import connected_components

SEED = 42
PIVOTS = 16
BIT = 64
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over the shingles of ``words`` words of a UTF-8 text, with A-Z in lower case."""
    parts = text.lower().split()  # bytes: only ASCII letters and ASCII white space
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(sizes)
    starts, ends = (ends - sizes)[:max(1, len(parts) - words + 1)].tolist(), (ends - 1)[words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(BIT, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int) -> Column:
    """SimHash of each text as a signed ``long``; 0 for null and for texts without words."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py() or b"", words) for t in texts.cast(pa.binary())], np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(text)


def pivots(n: int = PIVOTS) -> np.ndarray:
    """Fixed reference fingerprints, spread evenly by hashing their numbers."""
    return np.array([xxhash.xxh64_intdigest(i.to_bytes(8, "little"), SEED) for i in range(n)], np.uint64)


def _linker(distance: int):
    """A function of sorted rows (choice, bits, near, fingerprint) to links that connect each bucket's near ones."""
    references = pivots()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 4
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            choice, bits, near, prints = rows = [np.concatenate(x) for x in zip(kept, new)]
            n, old = len(prints), len(kept[0])
            bucket = np.cumsum(np.r_[0, (np.diff(choice) != 0) | (np.diff(bits) != 0)])[:n]
            starts = np.flatnonzero(np.r_[True, np.diff(bucket) != 0])[:n]
            table = np.bitwise_count(prints.view(np.uint64)[:, None] ^ references).astype(np.int8)
            group = np.arange(n)  # the first row of the component that a row is known to be in
            left, gap, a, b = np.arange(n), 0, [], []
            while len(left):
                gap += 1
                left = left[left + gap < n]
                right = left + gap
                close = (bucket[left] == bucket[right]) & (near[right] - near[left] <= distance)
                left, right = left[close], right[close]  # rows are sorted: who is too far now stays so
                fresh = (right >= old) & (group[left] != group[right])
                i, j = left[fresh], right[fresh]
                alike = (np.abs(table[i] - table[j]) <= distance).all(axis=1)
                i, j = i[alike], j[alike]
                same = np.bitwise_count(prints[i].view(np.uint64) ^ prints[j].view(np.uint64)) <= distance
                if not same.any():
                    continue
                i, j = i[same], j[same]
                a.append(prints[i])
                b.append(prints[j])
                while (group[i] != group[j]).any():
                    low, high = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
                    np.minimum.at(group, high, low)
                    while (group[group] != group).any():
                        group = group[group]
                # A bucket that is one component needs no more pairs.
                whole = np.minimum.reduceat(group, starts) == np.maximum.reduceat(group, starts)
                left = left[~whole[bucket[left]]]
            if a:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})
            if n:  # rows that the next batch can still come near to
                stay = (bucket == bucket[-1]) & (near[-1] - near <= distance)
                kept = [x[stay] for x in rows]

    return link


def near_copies(docs: DataFrame, folder: str, *, words: int = 4, distance: int = 4, blocks: int = 7,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near copies: ``id_col``, ``fingerprint`` (signed long) and ``component_id``.

    Texts whose fingerprints over shingles of ``words`` words differ in at most
    ``distance`` bits are linked; ``component_id`` is the smallest id that can be
    reached over links, the row's own included. Null texts and texts without
    words have the fingerprint zero and link like any other. Each input row gives
    one row; a null id is never chosen while its group has another. ``blocks``
    (over ``distance``) sets how finely fingerprints are dealt out and not what
    is found. ``folder`` is a new one in shared storage.
    """
    spark = docs.sparkSession
    (docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("fingerprint"))
     .write.parquet(f"{folder}/fingerprints"))
    rows = spark.read.parquet(f"{folder}/fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    edges = np.linspace(0, BIT, blocks + 1).round().astype(int).tolist()
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - distance)]
    masks = [m - (1 << BIT) if m >> (BIT - 1) else m for m in masks]
    first = int(pivots(1).view(np.int64)[0])
    dealt = (prints.select("fingerprint", F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(first))).alias("near"),
                           F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bits"))
             .repartition("choice", "bits").sortWithinPartitions("choice", "bits", "near"))
    links = dealt.select("choice", "bits", "near", "fingerprint").mapInArrow(_linker(distance), "a long, b long")
    links.distinct().write.parquet(f"{folder}/links")
    roots = connected_components(spark.read.parquet(f"{folder}/links"), folder)
    members = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(members.select("fingerprint", "root").join(smallest, "root").drop("root"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
