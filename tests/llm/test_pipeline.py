"""The corpus pipeline on made-up documents, with null and repeated ids among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdeiorstn") for _ in range(RNG.randint(2, 9))) for _ in range(900)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    item, passage, copied = prose(40), prose(60), prose(120)
    texts = {"toxic": f"{prose(30)}. You are an idiot!", "copy 1": copied, "copy 2": copied, "leak": f"{prose(80)} {item} {prose(80)}",
             "first": f"{prose(40)} {passage} {prose(40)}", "second": f"{prose(90)} {passage} {prose(90)}", "null": None, "empty": "", "clean": prose(200)}
    ids = {"copy 1": 1, "copy 2": 2, "first": 3, "second": 4, "clean": None, "leak": None, "toxic": 5, "null": 6, "empty": 5}
    rows = [(ids[k], t, "en", "made up", len(t or "")) for k, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_stages(spark, data):
    folder, texts, passage = data
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def left(stage) -> list:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        return sorted((r.text for r in found.collect()), key=str)

    def without(*names: str) -> list:
        return sorted((t for k, t in texts.items() if k not in names), key=str)

    assert left(corpus_pipeline.drop_toxic) == without("toxic")
    # A null and an empty text are copies too.
    assert left(corpus_pipeline.drop_copies) in (without("copy 2", "null"), without("copy 2", "empty"))
    assert left(corpus_pipeline.drop_leaks) == without("leak")
    cut = left(corpus_pipeline.cut_repeats)
    assert texts["second"].replace(f"{passage} ", "") in cut and texts["first"] in cut and len(cut) == len(texts) - 1


def test_run(spark, data, tmp_path):
    found = corpus_pipeline.run(spark, data[0]).collect()
    assert len(found) == 5 and all(r.n_tokens == len(r.ids) for r in found)
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{data[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
