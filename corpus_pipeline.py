"""From raw documents to token pieces, in five stages.

``run(spark, data_dir)`` applies the stages to ``<data_dir>/documents.parquet``.
Each stage takes ``(spark, docs, data_dir)``; what it returns is written as
Parquet and read again as the next one's ``docs``, so a lost executor costs at
most the stage at work. All stages but the last keep the columns of documents.

Decisions are applied to rows by id and text together, so a null id or one that
several texts share changes nothing; only rows equal in both go or stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.llm import jobs
from rentmart.llm.decontaminate import find_leaks
from rentmart.llm.repeats import remove_repeats
from rentmart.llm.simhash import near_copies
from rentmart.llm.toxicity import toxicity
from rentmart.session import run_dir


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with a hash of id and text in place of the id."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose hash is none of the ``doc_id`` values in ``rows``."""
    rows = rows.select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(rows, F.xxhash64("doc_id", "text") == F.col("_row"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = jobs.toxicity_model(spark, docs, data_dir)
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, one document stays: the one whose row hash is smallest."""
    groups = near_copies(by_row(docs), run_dir(spark, "drop_copies"), words=jobs.COPY_WORDS, distance=jobs.COPY_BITS)
    return without(docs, groups.where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document has are cut out; a document without a word left goes."""
    cut = remove_repeats(docs, window=jobs.REPEAT_WORDS)
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .withColumns({"text": F.coalesce("kept", "text"),
                          "n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept"))})
            .select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return without(docs, find_leaks(by_row(docs), jobs.table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of every document that is left, with digests of the ids and of the text they decode to."""
    return jobs.with_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each written to a new folder in shared storage."""
    folder, docs = run_dir(spark, "corpus_pipeline"), jobs.table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
