"""The filter audit against a plain run of every order."""

from __future__ import annotations

import re
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from rentmart.llm import jobs
from rentmart.llm.filter_audit import audit_filters, edge_orders

# Rows made up for the test: null and empty texts, copies, a null source, a repeated id.
LONG = " ".join(f"word{i}" for i in range(60))
DOCS = [(1, None, "a"), (2, "", "b"), (3, LONG, None), (4, LONG, "a"), (5, LONG.upper(), "a"), (6, "x " * 80, "a"), (7, LONG + " #", "b"),
        (8, "50 % OFF", ""), (9, LONG, "b"), (9, LONG, "b"), (10, "İ\x85é" * 30, "a"), (11, "x " * 80, "a")]
LABELS = [(4, 1, 0), (5, 0, 1), (9, 1, 1), (9, 0, 0), (77, 1, 1)]


def expected():
    quality = {i: max(q for j, q, _ in LABELS if j == i) for i, *_ in LABELS}
    toxic = {i: max(t for j, _, t in LABELS if j == i) for i, *_ in LABELS}
    rows = []
    for i, text, source in DOCS:
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": any((t or "") == text and j < i for j, t, _ in DOCS)}
        rows.append((source or "", {k for k, v in fails.items() if v}, quality.get(i), toxic.get(i)))
    for part in {r[0] for r in rows}:
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            everyone = left
            for k, name in enumerate(order):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                total[name] += len(gone)
                steps.append((part, "".join(order), k + 1, len(left), len(gone), sum(name in r[1] for r in everyone) - len(gone),
                              sum(r[1] == {name} for r in everyone), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)))
        yield from (s + (total[s[1][s[2] - 1]],) for s in steps)


@pytest.mark.parametrize("n", [1, 3, 5])
def test_every_order_takes_one_edge_a_step(n):
    ways = edge_orders(n)
    for step in range(n):
        assert sum(w for (state, _), w in ways.items() if state.bit_count() == step) == factorial(n)


def test_all_orders(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, text string, source string").withColumn("part", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_orders(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == sorted(expected())


def test_no_rows_and_no_filters(spark):
    rows = spark.createDataFrame([], "x string")
    assert audit_filters(rows, {"A": F.col("x") == "a"}, {}, F.col("x")).count() == 0
    with pytest.raises(ValueError):
        audit_filters(rows, {}, {}, F.col("x"))
