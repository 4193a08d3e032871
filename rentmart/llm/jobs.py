"""The operators applied to stored tables, each as a function of ``(spark, data_dir)``.

Tables are ``<data_dir>/<name>.parquet``. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.llm.collocations import collocations
from rentmart.llm.decontaminate import find_leaks
from rentmart.llm.filter_audit import audit_filters, repeats_earlier
from rentmart.llm.pieces import decode_pieces, encode_pieces
from rentmart.llm.pii import KINDS, fit_pii, pii_spans
from rentmart.llm.repeats import remove_repeats
from rentmart.llm.search import top_k
from rentmart.llm.sharding import assign_shards
from rentmart.llm.simhash import near_copies
from rentmart.llm.token_counts import token_counts
from rentmart.llm.token_files import read_token_files, write_token_files
from rentmart.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from rentmart.llm.url_filter import judge_urls
from rentmart.session import run_dir
from rentmart.sources.tables import table_path

TOKEN_LIMIT = 1024
SHARDS = 40
END_ID = 2
COPY_WORDS, COPY_BITS = 4, 4
REPEAT_WORDS = 50
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it is over the limit."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                          f"{run_dir(spark, 'token_counts')}/cache")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near equal bytes, with equal texts together."""
    return (assign_shards(table(spark, data_dir, "documents"), SHARDS)
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids; their labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Learned from the labels of the other four fifths."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(docs, labels, run_dir(spark, "toxicity"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(spark, docs, data_dir)
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, copied or paraphrased."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    found = near_copies(table(spark, data_dir, "documents"), run_dir(spark, "near_copies"), words=COPY_WORDS, distance=COPY_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier ones already have in runs of fifty, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    whole = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs, window=REPEAT_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept", whole), 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to plane files and describe each document as read back."""
    folder = f"{run_dir(spark, 'token_files')}/ids"
    write_token_files(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), folder, end_id=END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to pieces and back; digests of the ids and of the decoded text."""
    return with_pieces(table(spark, data_dir, "documents")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ids, their number and digest, and the digest of the text they decode to."""
    model = tokenizer("piece_bpe_32k.model")
    return (docs.select("doc_id", encode_pieces(F.col("text"), model).alias("ids"))
            .select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                    F.sha2(decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256")))


def quality_filters(text: Column) -> dict[str, Column]:
    """On what a text fails each of four filters: short, repetitive, shouting, or with signs of code and markup."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What four quality filters and one for repeated texts (E) remove per source, in all 120 orders."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text", *(c.alias(k) for k, c in quality_filters(text).items()))
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return audit_filters(repeats_earlier(docs, "doc_id", "text", "E").join(labels, "doc_id", "left"), {k: F.col(k) for k in "ABCDE"},
                         {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}, F.col("source"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations(table(spark, data_dir, "documents"), run_dir(spark, "collocations"))


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much the patterns give, a digest of it, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("found", lambda s: s["certain"])
    return (docs.select("doc_id", pii_spans(F.col("text"), fit_pii(docs)).alias("found"))
            .select("doc_id", *map(number, KINDS), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")))
