"""Personal data: patterns against naive ones, the field against brute force. All data here are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product
from math import exp, log

import pytest
from pyspark.sql import functions as F

from rentmart.llm import jobs
from rentmart.llm.pii import KINDS, NONE, SpanField, candidates, certain_spans, examples, fit_pii, pii_spans, regions, separate

RNG = random.Random(2)
NAIVE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
CARDS = ["4111111111111111", "5500 0055 5555 5559", "6011-0009-9013-9424"]


def naive(text: str) -> list[tuple[int, int, int]]:
    def holds(kind: str, span: str) -> bool:
        digits = [int(c) for c in span if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in span.split("."))
        if kind == "card":
            doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, (kind, p) in enumerate(NAIVE.items()) for m in re.finditer(p, text) if holds(kind, m[0])]


def person(i: int) -> str:
    return RNG.choice([f"+1 ({RNG.randint(200, 999)}) 555-{i:04}", f"mail ann{i}@mail{i % 9}.example.com", f"10.{i % 256}.7.1", RNG.choice(CARDS)])


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "no data", "@", "7" * 30000, "é+1 555 010 0200 ü", "a1 " * 5000]
    texts += [f"word {person(i)} text of {2000 + i % 20}-0{1 + i % 9}-11, version 4.{i} and {RNG.getrandbits(90):x} end" for i in range(300)]
    ids = [None, 7, 7, *range(100, 100 + len(texts) - 3)]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)], "doc_id long, text string, spans string, start int")


def test_patterns_equal_naive_ones():
    for _ in range(20000):
        text = "".join(RNG.choices(["a", "1", "25", "300", "@", ".", "+", "-", " ", "(", ")", "é", "_", *CARDS], [3, 9, 3, 1, 3, 6, 2, 2, 3, 1, 1, 1, 1, 1, 1, 1],
                                   k=RNG.randint(1, 25)))
        assert certain_spans(text) == naive(text), text
        inside = list(regions(text, naive(text)))
        assert all(any(a <= start and end <= b for a, b in inside) for _, start, end in naive(text))
        assert all(b <= c for (_, b), (c, _) in zip(inside, inside[1:]))


def all_ways(n: int, spans: list) -> list[list]:
    """Every set of spans that fit side by side, the empty one included."""
    ways = [[]]
    for _ in range(n):
        ways += [w + [s] for w in ways for s in spans if (not w or s[0] >= w[-1][1]) and w + [s] not in ways]
    return ways


def value(model: SpanField, way: list) -> float:
    ends = {j: k for _, j, k, _ in way}
    return sum(model.score(seen, k) + model.after.get((ends.get(i, NONE), k), 0.0) for i, _, k, seen in way)


def test_best_spans_and_slopes_equal_brute_force():
    region = "555-0100a@b.c"
    cuts, found = candidates(region, [])
    model = SpanField({(t, k): RNG.uniform(-1, 1) + 0.4 for _, _, seen, _ in found for t in seen for k in range(NONE)},
                      {(a, b): RNG.uniform(-1, 1) for a, b in product(range(NONE + 1), range(NONE))})
    found = RNG.sample(found, 5)
    ways = all_ways(4, [(i, j, k, seen) for i, j, seen, _ in found for k in range(NONE)])
    gold = {(i, j, k) for i, j, k, _ in max(ways, key=len)}

    def likelihood() -> float:
        return (value(model, [(i, j, k, next(s for a, b, s, _ in found if (a, b) == (i, j))) for i, j, k in gold])
                - log(sum(exp(value(model, w)) for w in ways)))

    slopes = model.slopes(len(cuts) - 1, found, gold)
    for key in RNG.sample(sorted(model.weights), 8) + RNG.sample(sorted(model.after), 8):
        of = model.weights if key in model.weights else model.after
        before = likelihood()
        of[key] += 1e-5
        assert slopes[key] == pytest.approx((likelihood() - before) / 1e-5, abs=1e-3)
        of[key] -= 1e-5

    cuts, found = candidates("1 555-0100", [])
    best = max(all_ways(2, [(i, j, k, seen) for i, j, seen, _ in found for k in range(NONE)]), key=lambda w: value(model, w))
    assert model.decode("1 555-0100", []) == [(k, cuts[i], cuts[j]) for i, j, k, _ in best]


def test_spans_that_patterns_miss(docs):
    model = fit_pii(docs)
    texts = {"call (523) 555-0155 now": "phone", "write to jo.smith (at) mail.example.com": "email", "2024-01-05, version 4.7": None, "x": None}
    rows = docs.sparkSession.createDataFrame([(t,) for t in texts], "t string").select("t", pii_spans(F.col("t"), model).alias("s")).collect()
    assert {r.t: r.s[0].kind if r.s else None for r in rows} == texts
    assert not any(s.certain for r in rows for s in r.s)
    assert fit_pii(docs.limit(0)).spans("call (523) 555-0155, or +1 (523) 555-0155") == [(3, 24, 41, True)]


def test_respelled_examples_keep_their_spans():
    for n, found, gold in examples("a@b.example +1 (523) 555-0155 4111111111111111"):
        assert len(gold) == len({k for *_, k in gold}) and max(j for _, j, _ in gold) <= n
    assert separate([(2, 5, 9), (1, 0, 6), (0, 0, 7)]) == [(0, 0, 7)]


def test_job(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_pii(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id != 7}
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id != 7:
            base = naive(texts[r.doc_id])
            listed = [f"{KINDS[k]}:{a}:{b}" for k, a, b in base]
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == n for k, *_ in base) for n in range(4))
            assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
            assert set(listed) <= set(r.spans.split(",")) and (listed or r.spans == "")
