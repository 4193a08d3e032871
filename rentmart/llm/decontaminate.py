"""Benchmark items in documents, found in a latent semantic space.

Documents and items are cut into overlapping passages, weighted by TF-IDF over
all words of the items. One pass over all documents gives a randomised singular
value decomposition of their passages; another compares each passage with all
items by cosine in the space of the leading singular vectors, so an item is found
by its common words too where its names and numbers were changed. A candidate counts once the longest common subsequence of words
covers enough of the item, or somewhat less if the item's answer, its last
sentence, is there as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmart.llm.segments import Memo
from rentmart.llm.toxicity import EDGES
from rentmart.session import run_dir

HALF = 32  # words; a passage is two halves, and the next one starts a half later
RANK, EXTRA = 272, 8  # more directions than items at a time, so each item has its own
CHUNK_WORDS = 1 << 16
COMMON = 512  # most frequent words, counted in a dense matrix; the others are added one by one
ROWS = 1 << 11  # rows of a table taken at a time, few enough for a processor's cache
ITEMS = 256
TERM_SLICE = 256
SUMMED = 256  # tasks whose matrices are added up in one go
SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")


def plain(word: str) -> str:
    """A word without case and outer punctuation."""
    return word.lower().strip(EDGES)


def common_length(masks: dict[int, int], n: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a sequence of ``n``.

    ``masks`` has, for each word of that sequence, a bit at each of its places.
    """
    full = row = (1 << n) - 1
    for word in words:
        if mask := masks.get(word):
            both = row & mask
            row = (row + both | row - both) & full
    return n - row.bit_count()


def places(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


class Item:
    """Words of a benchmark item and of its answer."""

    def __init__(self, item_id, text: str):
        self.id, self.words = item_id, [w for w in map(plain, text.split()) if w]
        self.answer = [w for w in map(plain, SENTENCE_END.split(text.strip())[-1].split()) if w]


def _numbered(texts: DataFrame, words: list[str], folder: str) -> DataFrame:
    """Ids with the words of their texts as places in ``words``, -1 for others, written to ``folder``."""
    kind = np.min_scalar_type(-max(1, len(words)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(words)}
        numbers = Memo(lambda word: number.get(plain(word), -1))
        for batch in batches:
            lists = (text.as_py().split() for text in batch["text"])
            rows = [np.fromiter(map(numbers.__getitem__, found), kind, len(found)).tobytes() for found in lists]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "terms": pa.array(rows, pa.binary())})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, terms binary"
    texts.mapInArrow(work, schema).write.parquet(folder)
    return texts.sparkSession.read.schema(schema).parquet(folder)


def _chunks(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids of documents, the numbers of their words and where each document starts, some ten thousand words at a time."""
    for batch in batches:
        rows = batch["terms"].to_pylist()
        ends = np.cumsum([len(row) // kind.itemsize for row in rows])
        cuts = np.flatnonzero(np.diff(ends // CHUNK_WORDS, prepend=0, append=-1))
        for first, last in zip([0, *cuts], cuts):
            if first < last:
                starts = np.r_[0, ends[first:last] - (ends[first - 1] if first else 0)]
                yield batch["id"][first:last], np.frombuffer(b"".join(rows[first:last]), kind), starts


def _entries(terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half and number of each known word; and the first half of each text, with the end."""
    sizes = np.diff(starts)
    firsts = np.cumsum(np.r_[1, -(-sizes // HALF) + 1])  # an empty half stands before, between and after texts
    halves = np.repeat(firsts[:-1], sizes) + (np.arange(len(terms)) - np.repeat(starts[:-1], sizes)) // HALF
    known = terms >= 0
    return halves[known], terms[known].astype(np.int64), firsts


def _add_rows(total: np.ndarray, at: np.ndarray, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Add the given rows of ``table`` to the rows ``at`` of ``total``; ``at`` ascends."""
    for i in range(0, len(at), ROWS):
        part = at[i:i + ROWS]
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        total[part[first]] += np.add.reduceat(table[rows[i:i + ROWS]], first, axis=0)
    return total


def _common_counts(halves: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
    """How often each of the first COMMON terms is in each of ``n`` halves."""
    few = terms < COMMON
    return np.bincount(halves[few] * COMMON + terms[few], minlength=n * COMMON).reshape(n, COMMON).astype(np.float32)


def _passages(halves: np.ndarray, terms: np.ndarray, common: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each half but the last, the sum of rows of ``table`` over the words in it and in the next one."""
    rare = terms >= COMMON
    sums = _add_rows(common[:, :len(table)] @ table[:COMMON], halves[rare], table, terms[rare])
    return sums[:-1] + sums[1:]


def _texts_of(passages: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which text each passage is from."""
    return np.minimum(np.searchsorted(firsts, passages + 1, side="right") - 1, len(firsts) - 2)


def latent_space(numbered: DataFrame, kind: np.dtype, local: np.ndarray, weights: np.ndarray, items: np.ndarray,
                 share: float, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix A, one row for each term.

    A random test matrix W gives B = A'(AW) in one pass, summed over all tasks;
    B and W'B then determine the decomposition. ``local`` has the row of each
    numbered word, ``weights`` the weight of each row. The rows of ``items`` belong to A
    too, each ``share`` times, lest the items' own directions drown in the corpus.
    """
    test = np.random.default_rng(seed).standard_normal((len(weights), min(RANK + EXTRA, len(weights)))).astype(np.float32)
    weighted = test * weights[:, None].astype(np.float32)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weighted.shape, np.float32)
        for _, terms, starts in _chunks(batches, kind):
            halves, found, firsts = _entries(local[terms], starts)
            common = _common_counts(halves, found, firsts[-1] + 1)
            seen = _passages(halves, found, common, weighted)
            seen[1:] += seen[:-1]  # a half is in two passages
            total[:COMMON] += (common[:-1].T @ seen)[:len(total)]
            rare = np.flatnonzero(found >= COMMON)
            rare = rare[np.argsort(found[rare], kind="stable")]
            _add_rows(total, found[rare], seen, halves[rare])
        total *= weights[:, None]
        starts = range(0, len(total), TERM_SLICE)
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"first": pa.array(starts, pa.int32()), "task": pa.array([task] * len(starts), pa.int32()),
                                          "part": pa.array([total[i:i + TERM_SLICE].tobytes() for i in starts], pa.binary())})

    def add(kind):
        def work(key: tuple, table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(p.as_py(), kind).astype(float) for p in table["part"])
            return pa.table({"first": table["first"][:1], "task": pa.array([key[1].as_py()], pa.int32()),
                             "part": pa.array([total.tobytes()], pa.binary())})

        return work

    schema = "first int, task int, part binary"
    sums, tasks, number = numbered.mapInArrow(work, schema), numbered.rdd.getNumPartitions(), np.float32
    # Each step leaves one matrix of SUMMED, so no group grows with the number of tasks.
    while number is np.float32 or tasks > 1:
        sums = sums.groupBy("first", F.floor(F.col("task") / SUMMED)).applyInArrow(add(number), schema)
        tasks, number = -(-tasks // SUMMED), float
    parts = sorted(sums.collect())
    image = share * (items.T @ (items @ test))
    if parts:
        image += np.frombuffer(b"".join(p.part for p in parts)).reshape(test.shape)
    values, vectors = np.linalg.eigh((test.T @ image + image.T @ test) / 2)
    kept = values > max(values.max(), 1e-9) * 1e-7
    left, strength, _ = np.linalg.svd(image @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return left[:, :RANK]


def find_leaks(docs: DataFrame, items: DataFrame, *, cosine: float = 0.25, held: float = 0.2, covered: float = 0.8, partly: float = 0.6,
               answered: float = 0.8, item_rows: int = ITEMS, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``id_col``, ``item_col``, ``cosine``, ``covered``, ``answered``.

    One row for each document id and item, with the best passage's values. A
    passage that has at least ``cosine`` to an item, and the share ``held`` of the
    item's length along its direction, is compared word by word; the item is
    there when a common subsequence covers the share ``covered`` of its words, or the share ``partly`` with ``answered`` of its last sentence.
    Items without words and null texts match nothing. Items are worked through
    ``item_rows`` at a time, each time over all documents; only their distinct
    words are held all at once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, cosine double, covered double, answered double"
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // item_rows))

    def block_items(block: int) -> list[Item]:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        return [item for item in (Item(r.id, r.text) for r in rows) if item.words]

    words = sorted(set().union(*({w for item in block_items(block) for w in item.words} for block in range(blocks))))
    found = docs.sparkSession.createDataFrame([], schema)
    if words:
        numbered = _numbered(texts, words, f"{run_dir(docs.sparkSession, 'find_leaks')}/numbered")
        kind = np.min_scalar_type(-len(words))
        counts = dict(numbered.mapInArrow(_term_counts(len(words), kind), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        for block in range(blocks):
            if known := block_items(block):
                search = _searcher(numbered, kind, words, counts, known, (cosine, held, covered, partly, answered), (id_col, item_col))
                found = found.union(numbered.mapInArrow(search, schema))
    best = F.max(F.struct("covered", "answered", "cosine")).alias("best")
    return found.groupBy(id_col, item_col).agg(best).select(id_col, item_col, "best.cosine", "best.covered", "best.answered")


def _windows(passages: np.ndarray, docs: np.ndarray, firsts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of the words to compare: a passage with an item's length on both sides, within its text."""
    start = starts[docs] + (passages - firsts[docs]) * HALF
    return np.maximum(starts[docs], start - sizes), np.minimum(starts[docs + 1], start + 2 * HALF + sizes)


def _shared(terms: np.ndarray, first: np.ndarray, last: np.ndarray, item_terms: np.ndarray, items: np.ndarray) -> np.ndarray:
    """How many of each item's words are in its window; no common subsequence is longer."""
    unknown, shared = item_terms.max(initial=0) + 1, np.zeros(len(items), np.int64)
    for i in range(0, len(items), ROWS):
        part = slice(i, i + ROWS)
        sizes = last[part] - first[part]
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[part], sizes)
        there = np.zeros((len(sizes), unknown + 1), bool)
        there[row, terms[at]] = True  # words of no item go to the last column
        shared[part] = there[np.arange(len(sizes))[:, None], item_terms[items[part]]].sum(axis=1)
    return shared


def _term_counts(n: int, kind: np.dtype):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n + 1, np.int64)
        for _, terms, _ in _chunks(batches, kind):
            counts += np.bincount(terms.astype(np.int64) + 1, minlength=n + 1)
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, n), "n": counts})

    return work


def _searcher(numbered: DataFrame, kind: np.dtype, words: list[str], counts: dict[int, int], items: list[Item], limits: tuple, names: tuple):
    """A function of numbered documents to the items in them, after a pass over all documents."""
    cosine, held, covered, partly, answered = limits
    number = {w: i for i, w in enumerate(words)}
    own = np.array(sorted({number[w] for item in items for w in item.words}, key=lambda i: (-counts.get(i, 0), i)))
    local = np.full(len(words) + 1, -1)  # the last one is for -1, a word of no item
    local[own] = np.arange(len(own))
    seen, total = np.array([counts.get(i, 0) for i in own.tolist()]), sum(counts.values()) // HALF
    weights = np.log(2 + total / (1 + seen))
    lists = [local[[number[w] for w in item.words]] for item in items]
    rows = np.array([np.bincount(terms, minlength=len(own)) for terms in lists]) * weights
    space = latent_space(numbered, kind, local, weights, rows, max(1.0, total / len(items))) * weights[:, None]
    halves, found, firsts = _entries(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
    sums = _passages(halves, found, _common_counts(halves, found, firsts[-1] + 1), space)
    owner, strengths = _texts_of(np.arange(len(sums)), firsts), np.linalg.norm(sums, axis=1)
    # The passages at an item's edges hold little of it; those with most of its terms stand for it.
    most = np.zeros(len(items))
    np.maximum.at(most, owner, strengths)
    full = strengths >= np.maximum(0.7 * most[owner], 1e-9)
    owner, strengths, points = owner[full], strengths[full], sums[full] / strengths[full, None]
    space, points, least = space.astype(np.float32), points.T.astype(np.float32), (held * strengths).astype(np.float32)
    item_terms = np.full((len(items), max(map(len, lists))), len(own))
    for row, terms in zip(item_terms, lists):
        row[:len(terms)] = terms
    sizes = np.array([len(terms) for terms in lists])
    needed = np.array([min(partly, covered) * len(terms) for terms in lists]) - 1e-6
    wanted = [(item.id, len(item.words), places(terms.tolist()), len(item.answer), places([int(local[number[w]]) for w in item.answer]))
              for item, terms in zip(items, lists)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, terms, starts in _chunks(batches, kind):
            terms = local[terms]
            halves, found, firsts = _entries(terms, starts)
            sums = _passages(halves, found, _common_counts(halves, found, firsts[-1] + 1), space)
            along = sums @ points
            near, point = np.nonzero(along >= np.maximum(least, cosine * np.linalg.norm(sums, axis=1, keepdims=True)))
            docs, close = _texts_of(near, firsts), along[near, point] / np.linalg.norm(sums[near], axis=1).clip(1e-9)
            from_, to = _windows(near, docs, firsts, starts, sizes[owner[point]])
            some = _shared(terms, from_, to, item_terms, owner[point]) >= needed[owner[point]]
            out = []
            for doc, item, likeness, first, last in zip(*(x[some].tolist() for x in (docs, owner[point], close, from_, to))):
                item_id, n, item_places, n_answer, answer_places = wanted[item]
                window = terms[first:last].tolist()
                share = common_length(item_places, n, window) / n
                if share >= min(partly, covered):
                    answer = common_length(answer_places, n_answer, window) / max(1, n_answer)
                    if share >= covered or share >= partly and answer >= answered:
                        out.append((ids[doc].as_py(), item_id, likeness, share, answer))
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip([*names, "cosine", "covered", "answered"], map(list, zip(*out)))))

    return search
