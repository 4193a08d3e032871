"""Exact top-k search by inner product, with global histograms that close in on each cut.

Every query is scored against every candidate, in blocks of vectors. No scores
are kept: a first pass counts them in wide bins, which tells for each query the
bin that its k-th best score lies in; further passes divide that bin until it
holds a single score. A last pass returns only what reaches the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.session import run_dir

BINS = 4096
BLOCK_ROWS = 2048
EXACT = float(2**53)
LOWEST, FARTHEST = -(2**63), 2**63 - 1
BLOCK = "dim int, ids binary, vectors binary, low binary, width binary"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component, or null when the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector[, low, width]) as blocks of equal dimension."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch["vector"]])
        for dim in np.unique(sizes):
            for rows in np.array_split(np.flatnonzero(sizes == dim), -(-int((sizes == dim).sum()) // BLOCK_ROWS)):
                part = batch.take(pa.array(rows))
                columns = {"dim": pa.array([dim], pa.int32()), "ids": [part["id"]], "vectors": [part["vector"].flatten()],
                           "low": [part["low"]] if "low" in part.schema.names else [pa.array([], pa.int64())],
                           "width": [part["width"]] if "low" in part.schema.names else [pa.array([], pa.int64())]}
                yield pa.RecordBatch.from_pydict({k: v if k == "dim" else pa.array([v[0].to_numpy(zero_copy_only=False).tobytes()])
                                                  for k, v in columns.items()})


def _scores(query: dict, candidate: dict) -> np.ndarray:
    """Inner products; a query's own row gets the lowest number."""
    q, c = (np.frombuffer(x["vectors"], np.int64).reshape(-1, x["dim"]) for x in (query, candidate))
    if q.shape[1] * max(1.0, np.abs(q, dtype=float).max(initial=0)) * max(1.0, np.abs(c, dtype=float).max(initial=0)) < EXACT:
        scores = (q.astype(float) @ c.T.astype(float)).astype(np.int64)
    else:  # beyond the whole numbers of a double; scores end where a long does
        scores = np.clip(q.astype(object) @ c.T.astype(object), -FARTHEST, FARTHEST).astype(np.int64)
    own = np.frombuffer(query["ids"], np.int64)[:, None] == np.frombuffer(candidate["ids"], np.int64)
    return np.where(own, LOWEST, scores)


def _reaching(scores: np.ndarray, k: int) -> np.ndarray:
    """Which scores are at least the k-th best of their row; the rest can't be the k-th best of all."""
    if scores.shape[1] > k:
        return (scores >= np.partition(scores, -k, axis=1)[:, -k, None]) & (scores > LOWEST)
    return scores > LOWEST


def top_k(vectors: DataFrame, queries: Column, k: int, *, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, the candidate's id, ``score``.

    Rows for which ``queries`` is true are queries; all rows but those with the
    query's own id are candidates. Scores are inner products of components
    turned into ``floor(scale * x)``, exact wherever a long holds them; ties go to the smaller id, and a query with
    fewer candidates gets all. Vectors that are null, hold a null or non-finite
    component or have a null id take no part, and vectors of unlike length never
    meet. Of several rows with one query id, the smallest vector asks.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "top_k")
    # A cut is found in as many passes as bins of bins fit in the range of scores.
    usable = (vectors.withColumn("_asks", queries)
              .select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("vector"), "_asks")
              .where("id is not null and vector is not null and size(vector) > 0"))
    usable.write.parquet(f"{folder}/vectors")
    usable = spark.read.parquet(f"{folder}/vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    longest = usable.agg(F.max(length)).first()[0] or 0.0
    asking = usable.where("_asks").groupBy("id").agg(F.min("vector").alias("vector"))
    reach = F.ceil(F.least(length * longest * 1.001 + 1, F.lit(float(FARTHEST))))
    state = asking.select("id", (-reach).alias("low"), F.ceil(reach / (BINS / 2)).cast("long").alias("width"))
    widest = min(2.01 * longest * longest + 3, 2.0 * FARTHEST) / BINS
    wide = "decimal(20,0)"  # from the lowest score to the highest is farther than a long holds

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = (usable.select("id", "vector").mapInArrow(_blocks, BLOCK).drop("low", "width")
                  .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread))))

    def pairs(state: DataFrame, work, schema: str) -> DataFrame:
        """Each block of queries beside each block of candidates."""
        blocks = asking.join(state, "id").select("id", "vector", "low", "width").mapInArrow(_blocks, BLOCK)
        blocks = blocks.select(F.col("dim"), F.struct("ids", "vectors", "low", "width", "dim").alias("query"),
                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("part"))
        beside = candidates.select("dim", "part", F.struct("ids", "vectors", "dim").alias("candidate"))
        return beside.join(blocks, ["dim", "part"]).select("query", "candidate").mapInArrow(work, schema)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, candidate in zip(batch["query"], batch["candidate"]):
                query = query.as_py()
                scores = _scores(query, candidate.as_py())
                ids, low, width = (np.frombuffer(query[x], np.int64) for x in ("ids", "low", "width"))
                row, at = np.nonzero(_reaching(scores, k) & (scores >= low[:, None]))
                above = (scores[row, at] - low[row]).view(np.uint64)  # right even where the difference wraps around
                found = np.minimum(above // width[row].view(np.uint64), BINS).astype(np.int64)  # the last one: above the bin
                (row, found), n = np.unique(np.stack([row, found]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_pydict({"id": ids[row], "bin": found, "n": n})

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, candidate in zip(batch["query"], batch["candidate"]):
                query, candidate = query.as_py(), candidate.as_py()
                scores, others = _scores(query, candidate), np.frombuffer(candidate["ids"], np.int64)
                ids, low = (np.frombuffer(query[x], np.int64) for x in ("ids", "low"))
                row, at = np.nonzero(_reaching(scores, k) & (scores >= low[:, None]))
                order = np.lexsort([others[at], -scores[row, at], row])
                row, at = row[order], at[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k  # of equal scores, only the smallest ids can stay
                row, at = row[best], at[best]
                yield pa.RecordBatch.from_pydict({"query_id": ids[row], "id": others[at], "score": scores[row, at]})

    step = 0
    while True:
        counts = pairs(state, histogram, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        downward = Window.partitionBy("id").orderBy(F.desc("bin"))
        kth = (counts.withColumn("upto", F.sum("n").over(downward)).where(F.col("upto") >= k)
               .groupBy("id").agg(F.max("bin").alias("bin")))
        # Without a k-th candidate the bound stays below every score, so everything reaches the cut.
        state = state.join(kth, "id", "left").select(
            "id", (F.col("low").cast(wide) + F.coalesce("bin", F.lit(0)).cast(wide) * F.col("width").cast(wide)).cast("long").alias("low"),
            F.greatest(F.ceil(F.col("width") / BINS), F.lit(1)).cast("long").alias("width"))
        state.write.parquet(f"{folder}/cuts_{step}")
        state = spark.read.parquet(f"{folder}/cuts_{step}")
        if widest <= 1:
            break
        step, widest = step + 1, widest / BINS
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs(state, reaching, "query_id long, id long, score long").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score"))
