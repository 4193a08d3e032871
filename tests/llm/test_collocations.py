"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rentmart.llm.collocations import collocations

RNG = random.Random(4)
WORDS = ["of", "the", "New", "York", "é", "É", "a\x01", "a", "city-hall", "日本"]


def made_up_docs():
    texts = [None, "", " \t ", "?!", "the " * 3000]
    for _ in range(300):
        words = RNG.choices(WORDS, [9, 9, 2, 1, 1, 1, 1, 3, 1, 1], k=RNG.randint(1, 60))
        texts.append("".join(("new\tYORK  city" if w == "York" else w) + RNG.choice([" ", " ", " ", "  ", ", ", ".\n", "\x0b"]) for w in words))
    return [(i, t, [None, "en", "fr", "und"][i % 4] if i > 4 else "en") for i, t in enumerate(texts + texts[9:60])]


def expected(docs, least, longest, share, best):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            held = any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not held:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("least, longest, share, best", [(5, 5, 100, 2000), (3, 4, 60, 20), (9, 2, 100, 50)])
def test_collocations(spark, tmp_path, least, longest, share, best):
    docs = made_up_docs()
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, lang string, phrase string, n int").repartition(3)
    found = collocations(table, f"{tmp_path}/x", least=least, longest=longest, share=share, best=best, filter_bits=1 << 15)
    want = sorted(expected(docs, least, longest, share, best))
    assert len(want) > 10 and sorted(map(tuple, found.collect())) == want


def test_no_documents(spark, tmp_path):
    assert collocations(spark.createDataFrame([], "text string, lang string"), f"{tmp_path}/x").count() == 0
