"""Token counts per document through a stored cache of digests.

A count depends on the text and the tokenizer alone. Counts are therefore kept
in a table under the digest of the normalised text and the digest of the
tokenizer file; a run joins its documents to that table, encodes each distinct
text that is missing once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.segments import STOPS, Memo, space_led_parts, spaces_stand_alone

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def null_as_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file: another file is another version."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


@lru_cache(maxsize=4)
def _counter(path: str) -> Callable[[str], int]:
    """A function of a text to its number of tokens, as the file's own library gives it."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    plain = (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]))
    if not plain:
        return count

    def count_word(word: str) -> int:
        if word[-1:] in STOPS and word[:-1].isalpha():
            return inner[word[:-1]] + inner_stop[word[-1]]
        return count(" " + word)

    inner, inner_stop = Memo(count_word), Memo(count)

    def count_by_word(text: str) -> int:
        if spaces_stand_alone(text):
            first, *words = text.split(" ")
            return count(first) + sum(map(inner.__getitem__, words))
        return sum(map(count, space_led_parts(text)))

    return count_by_word


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str, *, id_col: str = "doc_id",
                 text_col: str = "text", normalise: Callable[[Column], Column] = null_as_empty) -> DataFrame:
    """Count the tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``, ``digest``.

    ``cache_dir`` is a shared folder that holds the counts of earlier runs; new
    counts are appended to it. ``normalise`` gives the text that is digested,
    measured and encoded (by default a null text is empty). One row comes back
    for each input row: repeated rows and null ids keep theirs. An empty text
    has no tokens. Other columns are not read.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_path)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    texts = (docs.select(F.col(id_col).alias("id"), normalise(F.col(text_col)).alias("text"))
             .withColumn("digest", F.sha2("text", 256)))
    # One row of each distinct missing text. Only ids and digests are grouped,
    # and the key of the join has the id in it, so copies spread over all tasks.
    missing = (texts.groupBy("digest").agg(F.min("id").alias("first_id")).join(cached(), "digest", "left_anti")
               .withColumnRenamed("digest", "wanted"))
    distinct = texts.join(missing.hint("shuffle_hash"),
                          (F.col("digest") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi")

    @F.arrow_udf("long")
    def n_tokens(text: pa.Array) -> pa.Array:
        count = _counter(tokenizer_path)
        return pa.array((count(t.as_py()) for t in text), pa.int64())

    (distinct.select(F.lit(version).alias("tokenizer"), "digest", n_tokens("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_dir))
    return (texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(cached(), "digest", "left")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", "digest"))
