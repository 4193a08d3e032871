"""Removal of word passages that another document already has, by fixed-block anchors.

Any window of ``2 * b`` words holds one of its document's blocks of ``b`` words
that start at a multiple of ``b``. So it is enough to index those blocks and to
probe the index with the window of ``b`` words at every position of every
document. Around the hits, whole windows are compared by 96-bit digests, which
extends each hit to the full repeat, word for word.

Probes travel as packed columns, one row for each input chunk and slice of the
hash range, at about six bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTOR = np.uint64(0x9E3779B97F4A7C15)
CHUNK_WORDS = 1 << 19
SLICE_BYTES = 1 << 25  # of text for each slice of the hash range; a task holds one slice, about six times as much
NO_ID = 2**63 - 1
PACKED = "slice int, ids binary, counts binary, data binary, flags binary"
PACKED_SCHEMA = pa.schema([("slice", pa.int32()), *((c, pa.binary()) for c in ("ids", "counts", "data", "flags"))])


def anchors(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words at each position from which so many follow."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total, factor = np.zeros(n, np.uint64), np.uint64(1)
    span, at = 1, 0
    # Sums over 1, 2, 4, ... words; those that make up ``size`` are put together.
    while True:
        if size & span:
            total = total * np.uint64(pow(int(FACTOR), span, 1 << 64)) + hashes[at:at + n]
            at += span
        if span * 2 > size:
            break
        hashes = hashes[:-span] * np.uint64(pow(int(FACTOR), span, 1 << 64)) + hashes[span:]
        span *= 2
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _packed(ids: list[int], counts: list[int], hashes: np.ndarray, data: np.ndarray, flags: np.ndarray,
            slices: int) -> Iterator[pa.RecordBatch]:
    """Deal ``data`` out by hash, each slice still in document order with its documents' ids and counts."""
    if not len(hashes):
        return
    part = ((hashes >> np.uint64(40)) * np.uint64(slices) >> np.uint64(24)).astype(np.uint32)
    part = part.astype(np.uint16) if slices < 1 << 16 else part
    order = np.argsort(part, kind="stable")
    docs = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[order]
    part, data, flags, ids = part[order], data[order], flags[order], np.array(ids, np.int64)
    columns = [[] for _ in range(5)]
    for a, b in pairwise([*np.flatnonzero(np.r_[True, np.diff(part) != 0]).tolist(), len(part)]):
        first = np.flatnonzero(np.r_[True, np.diff(docs[a:b]) != 0])
        row = (int(part[a]), ids[docs[a:b][first]], np.diff(np.r_[first, b - a]).astype(np.uint32), data[a:b], np.packbits(flags[a:b]))
        for column, value in zip(columns, row):
            column.append(value if isinstance(value, int) else value.tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACKED_SCHEMA.types)], schema=PACKED_SCHEMA)


def _unpacked(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, data and flags of all rows of a slice."""
    ids, data, flags = [], [], []
    for row in table.to_batches():
        for i, n, d, f in zip(row["ids"], row["counts"], row["data"], row["flags"]):
            ids.append(np.repeat(np.frombuffer(i.as_py(), np.int64), np.frombuffer(n.as_py(), np.uint32)))
            data.append(np.frombuffer(d.as_py(), kind))
            flags.append(np.unpackbits(np.frombuffer(f.as_py(), np.uint8), count=len(data[-1])).astype(bool))
    return np.concatenate(ids), np.concatenate(data), np.concatenate(flags)


def _by_document(ids: np.ndarray, data: np.ndarray, slices: int) -> pa.Table:
    """Findings dealt out by document: one packed row for each slice of the ids."""
    order = np.argsort(ids, kind="stable")
    ids, counts = np.unique(ids[order], return_counts=True)
    mixed = ids.view(np.uint64) * FACTOR
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR
    packed = _packed(ids.tolist(), counts, np.repeat(mixed, counts), data[order], np.zeros(len(order), bool), slices)
    return pa.Table.from_batches(packed, PACKED_SCHEMA)


def _gathered(kind):
    """A function of one slice of the ids to a row for each document with all that was found for it."""
    def gather(table: pa.Table) -> pa.Table:
        ids, data, _ = _unpacked(table, kind)
        order = np.argsort(ids, kind="stable")
        ids, data = ids[order], data[order]
        first = np.flatnonzero(np.r_[True, np.diff(ids) != 0])[:len(ids)].tolist()
        return pa.table({"found_id": pa.array(ids[first], pa.int64()),
                         "hits": pa.array([data[a:b].tobytes() for a, b in pairwise([*first, len(ids)])], pa.binary())})

    return gather


# The lower 40 bits of a hash; the slice it is in tells most of the others.
SHORT = np.dtype([("low", "<u4"), ("high", "u1")])


def _short(hashes: np.ndarray) -> np.ndarray:
    out = np.empty(len(hashes), SHORT)
    out["low"], out["high"] = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) & np.uint64(0xFF)
    return out


def _long(short: np.ndarray) -> np.ndarray:
    return short["low"].astype(np.uint64) | short["high"].astype(np.uint64) << np.uint64(32)


def _prober(block: int, slices: int, keys: list[str]):
    """Texts to the hash at every position, flagged where a reference block starts."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, hashes, flags, held = [], [], [], [], 0
        for batch in batches:
            for i, text in zip(batch[keys[0]].to_pylist(), batch[keys[1]].cast(pa.binary())):
                found = anchors((text.as_py() or b"").split(), block)
                if len(found):
                    ids.append(i)
                    counts.append(len(found))
                    hashes.append(found)
                    flags.append(np.arange(len(found)) % block == 0)
                    held += len(found)
                if held >= CHUNK_WORDS:
                    every = np.concatenate(hashes)
                    yield from _packed(ids, counts, every, _short(every), np.concatenate(flags), slices)
                    ids, counts, hashes, flags, held = [], [], [], [], 0
        if held:
            every = np.concatenate(hashes)
            yield from _packed(ids, counts, every, _short(every), np.concatenate(flags), slices)

    return probe


def _hits(table: pa.Table, slices: int) -> pa.Table:
    """Of one slice: each document's hashes that equal a reference block and occur in two documents or more."""
    ids, data, blocks = _unpacked(table, SHORT)
    hashes = _long(data)
    index = np.unique(hashes[blocks])
    if not len(index):
        return PACKED_SCHEMA.empty_table()
    at = np.minimum(np.searchsorted(index, hashes), len(index) - 1)
    hit = index[at] == hashes
    ids, data, at = ids[hit], data[hit], at[hit]
    low, high = np.full(len(index), NO_ID), np.full(len(index), -NO_ID)
    np.minimum.at(low, at, ids)
    np.maximum.at(high, at, ids)
    shared = (low < high)[at]
    return _by_document(ids[shared], data[shared], slices)


def _extender(window: int, block: int, slices: int, key: str, text_col: str):
    """Documents with hits to the digests of all windows that hold one."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, digests, held = [], [], [], 0
            for i, text, hits in zip(batch[key].to_pylist(), batch[text_col].cast(pa.binary()), batch["hits"]):
                words = text.as_py().split()
                known = np.frombuffer(hits.as_py(), SHORT)
                marked = np.isin(_long(_short(anchors(words, block))), _long(known))
                upto = np.r_[0, np.cumsum(marked)]
                n = len(words) - window + 1
                if n > 0:
                    holds = np.flatnonzero(upto[window - block + 1:][:n] > upto[:n])
                    ids.append(i)
                    counts.append(len(holds))
                    digests.append(window_digests(words, holds, window))
                    held += len(holds)
                if held >= CHUNK_WORDS:
                    yield from _whole(ids, counts, digests, slices)
                    ids, counts, digests, held = [], [], [], 0
            if held:
                yield from _whole(ids, counts, digests, slices)

    return extend


def _whole(ids, counts, digests, slices):
    every = np.concatenate(digests)
    return _packed(ids, counts, np.ascontiguousarray(every.view("<u4").reshape(-1, 3)[:, :2]).view(np.uint64).ravel(), every,
                   np.zeros(len(every), bool), slices)


def window_digests(words: list[bytes], starts: np.ndarray, window: int) -> np.ndarray:
    """96-bit digests of the windows at ``starts``."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.r_[0, ends + 1]
    digest = xxhash.xxh3_128_digest
    return np.frombuffer(b"".join(digest(joined[a:b])[:12] for a, b in zip(begins[starts].tolist(), ends[starts + window - 1].tolist())), "V12")


def _later(table: pa.Table, slices: int) -> pa.Table:
    """Of one slice: each document's windows that a document with a smaller id has too, as 64-bit hashes."""
    ids, data, _ = _unpacked(table, "V12")
    words = np.frombuffer(data.tobytes(), "<u4").reshape(-1, 3)
    order = np.lexsort([ids, words[:, 2], words[:, 1], words[:, 0]])
    ids, words = ids[order], words[order]
    new = np.r_[True, (np.diff(words.astype(np.int64), axis=0) != 0).any(axis=1)]
    smallest = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
    later = ids > smallest
    return _by_document(ids[later], np.ascontiguousarray(words[later, :2]).view(np.uint64).ravel(), slices)


def _cleaner(window: int, text: Column, later: Column) -> Column:
    """Number of words, number removed, and the words kept where any are removed."""
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, known in zip(texts.cast(pa.binary()), found):
            words = (text.as_py() or b"").split()
            if not known.is_valid:
                out.append((len(words), 0, None))
                continue
            every = window_digests(words, np.arange(max(0, len(words) - window + 1)), window)
            hashes = np.ascontiguousarray(np.frombuffer(every.tobytes(), "<u4").reshape(-1, 3)[:, :2]).view(np.uint64).ravel()
            starts = np.isin(hashes, np.frombuffer(known.as_py(), np.uint64))
            change = np.zeros(len(words) + 1, np.int64)
            change[:len(starts)] += starts
            change[window:window + len(starts)] -= starts
            gone = np.cumsum(change)[:-1] > 0
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            out.append((len(words), int(gone.sum()), kept.decode()))
        n, removed, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          names=["n_words", "n_removed", "kept"])

    return clean(text, later)


def remove_repeats(docs: DataFrame, *, window: int = 50, slice_bytes: int = SLICE_BYTES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` to every row of ``docs``.

    A word is removed when it lies in a run of ``window`` words (at least 2) that also stands in
    a document with a smaller integer id. Words are separated by ASCII white
    space. ``kept`` holds the other words joined by single spaces, and is null
    where nothing is removed. Null and short texts lose nothing. A null id counts
    as the largest; rows with equal ids never remove words from each other, and
    repeats inside one document stay. Columns of these names are replaced.

    The texts' total size is measured first: hashes are compared in slices of
    their range, one for each ``slice_bytes`` of text, so a larger corpus has
    more groups rather than larger ones.
    """
    block = window // 2
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    slices = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // slice_bytes))
    docs = docs.drop("n_words", "n_removed", "kept").withColumn("_key", F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)))

    def of_documents(packed: DataFrame, work, kind) -> DataFrame:
        found = packed.groupBy("slice").applyInArrow(lambda table: work(table, slices), PACKED)
        return found.groupBy("slice").applyInArrow(_gathered(kind), "found_id long, hits binary").hint("shuffle_hash")

    probes = docs.select("_key", text_col).mapInArrow(_prober(block, slices, ["_key", text_col]), PACKED)
    hits = of_documents(probes, _hits, SHORT)
    # All columns go along, so that this exchange of the documents serves the last join too.
    windows = (docs.join(hits, F.col("_key") == F.col("found_id"))
               .mapInArrow(_extender(window, block, slices, "_key", text_col), PACKED))
    later = of_documents(windows, _later, np.uint64)
    cleaned = docs.join(later, F.col("_key") == F.col("found_id"), "left")
    return (cleaned.withColumn("_done", _cleaner(window, F.col(text_col), F.col("hits")))
            .withColumns({c: F.col(f"_done.{c}") for c in ("n_words", "n_removed", "kept")})
            .drop("_done", "_key", "found_id", "hits"))
