"""Corpus operators against brute force, on small rows made up here, with odd ones among them."""

from __future__ import annotations

import os
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentmart.llm import decontaminate
from rentmart.llm.components import connected_components
from rentmart.llm.decontaminate import find_leaks, latent_space
from rentmart.llm.pieces import codec, decode_pieces, encode_pieces
from rentmart.llm.repeats import remove_repeats
from rentmart.llm.search import top_k
from rentmart.llm.segments import Memo
from rentmart.llm.sharding import assign_shards, schedule
from rentmart.llm.simhash import fingerprint, near_copies
from rentmart.llm.token_counts import token_counts
from rentmart.llm.token_files import from_planes, id_encoder, read_token_files, to_planes, write_token_files
from rentmart.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from rentmart.llm.url_filter import judge_urls

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeiorstn") for _ in range(RNG.randint(2, 9))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE = prose(60)
TEXTS = [None, "", "  ", "a", "a  b \n c", " <|endoftext|> x", "Ünï çödé\x85 日本 🙂", "don't, they'll!  No.", "x" * 5000, prose(20000),
         f"{prose(30)} {PASSAGE} {prose(10)}", f"{PASSAGE}\n{prose(80)}", PASSAGE, PASSAGE, *(prose(70) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids that are null and repeated, and columns named like those that the operators use."""
    ids = [None if i == 3 else 7 if i == 8 else i for i in range(len(TEXTS))]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, TEXTS)], "doc_id long, text string, size string, id int")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/{uuid.uuid4().hex}"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library_and_are_cached(docs, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    want = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS)
    for _ in range(2):
        rows = token_counts(docs, path("byte_bpe_50k.json"), folder).collect()
        assert sorted((r.n_bytes, r.n_tokens) for r in rows) == want
    cached = docs.sparkSession.read.parquet(folder)
    assert cached.count() == len({t or "" for t in TEXTS})
    assert token_counts(docs.limit(0), path("byte_bpe_50k.json"), folder).count() == 0


def test_pieces_equal_the_library(docs):
    model = path("piece_bpe_32k.model")
    library = codec(model).library
    ids = docs.select("text", encode_pieces(F.col("text"), model).alias("ids"))
    for row in ids.select("text", "ids", decode_pieces(F.col("ids"), model).alias("back")).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.back == library.decode(row.ids)
    for _ in range(2000):
        text = "".join(RNG.choice("ab eio  th.\n▁é") for _ in range(RNG.randint(0, 40)))
        assert codec(model).encode(text).tolist() == library.encode(text)


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(docs, folder, bits):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    write_token_files(docs, path("word_bpe_49k.json"), folder, end_id=2, bits=bits)
    rows = sorted(read_token_files(docs.sparkSession, folder).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(TEXTS)
    found = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows)
    assert found == sorted([*library.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()


def test_words_encoded_by_themselves_equal_the_library():
    from tokenizers import Tokenizer

    library, encode = Tokenizer.from_file(path("word_bpe_49k.json")), id_encoder(path("word_bpe_49k.json"))
    pieces = codec(path("piece_bpe_32k.model")).library
    rng = random.Random(6)
    for _ in range(20000):
        text = "".join(rng.choice("abcXYZéÉßİıſñŸĲŉǅΣσ日'.,;!?$%*<|>09 \n\t\u0301\xad\xa0") for _ in range(rng.randint(0, 12)))
        assert codec(path("piece_bpe_32k.model")).encode(text).tolist() == pieces.encode(text), text
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_planes_of_any_length():
    for n in (1, 7, 8, 1001):
        ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32).tobytes()
        assert from_planes(to_planes(ids), n) == from_planes(to_planes(ids, True), n) == ids


def test_top_k(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 350)]  # ties
    odd = [(400, None), (410, [float("nan")] * 8), (420, [None] * 8), (None, [1.0] * 8), (430, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in top_k(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    assert set(found) == {i for i in whole if i % 10 == 0}
    for q, got in found.items():
        want = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        assert got == [(i, -s) for s, i in want]
    few = top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, 5).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert top_k(table.limit(0), F.lit(True), 5).count() == 0


def test_top_k_of_scores_near_the_end_of_a_long(spark):
    sizes = [2.9e6, 2.0e6, 2.1e6, 2.2e6, -2.9e6, -2.8e6]
    table = spark.createDataFrame([(i, [x]) for i, x in enumerate(sizes)], "vec_id long, embedding array<double>")
    for k in (2, 4):
        got = top_k(table, F.col("vec_id") == 0, k).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in got] == [(i, int(sizes[0] * 1024) * int(sizes[i] * 1024)) for i in (3, 2, 1, 5)[:k]]


def test_schedule_is_the_heap_schedule():
    for sizes in ([(90, 1), (7, 500), (3, 40), (1, 9)], [(5, 3)], []):
        loads, want = [0] * 6, [0] * 6
        for size, _, first, end in (found := list(schedule(sizes, 6))):
            loads[_] += size * (end - first)
        for size, count in sizes:
            for _ in range(count):
                want[want.index(min(want))] += size
        assert sorted(loads) == sorted(want)
        assert sum(e - f for *_, f, e in found) == sum(c for _, c in sizes)


def test_shards(docs):
    rows = assign_shards(docs, 4).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in TEXTS)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32, r.size > 16].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for (_, text), s in shards.items() if text)
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_urls_by_trie_and_by_join(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("b.net", "/en/", "allow"), ("b.net", "/en/x", "block"), ("org", "", "block")],
                                  "host string, path string, verdict string")
    want = {"http://A.net/q": "net/", "http://a.net": None, "x": None, None: None, "http://c.b.NET/en/1?q": "b.net/en/",
            "http://b.net/en/xy#z": "b.net/en/x", "http://bb.net/en/": "net/", "http://o.org?x": "org", "http://net.com/": None}
    pages = spark.createDataFrame([(u, "other") for u in want], "url string, rule string")
    for limit in (10, 1):
        rows = judge_urls(pages, rules, trie_rules=limit).collect()
        assert {r.url: r.rule for r in rows} == want
        assert all(r.verdict == "allow" for r in rows if r.rule is None)


def test_components_of_chains_and_stars(spark, folder):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), folder).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_copies(spark, folder):
    base = prose(400).split()
    texts = TEXTS + [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 8)]
    rows = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()
    prints = [fingerprint((t or "").encode(), 4) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == dict(enumerate(zip(prints, root)))


def test_repeats(docs):
    rows = remove_repeats(docs, window=50).collect()
    seen = defaultdict(lambda: 2**63)
    keyed = [(2**63 - 1 if r.doc_id is None else r.doc_id, (r.text or "").split(), r) for r in rows]
    for i, words, _ in keyed:
        for k in range(len(words) - 49):
            seen[tuple(words[k:k + 50])] = min(i, seen[tuple(words[k:k + 50])])
    for i, words, r in keyed:
        gone = {j for k in range(len(words) - 49) if seen[tuple(words[k:k + 50])] < i for j in range(k, k + 50)}
        assert r.n_removed == len(gone)
        assert r.kept == (" ".join(w for j, w in enumerate(words) if j not in gone) if gone else None)
    assert sum(r.n_removed > 0 for r in rows) == 3 and len(rows) == len(TEXTS)
    assert remove_repeats(docs.limit(0)).count() == 0
    assert sorted(remove_repeats(docs, slice_bytes=100).collect(), key=str) == sorted(rows, key=str)


def test_toxicity(spark, folder):
    """Made-up insults are learned from the labels, also as stems."""
    texts = [prose(40) + (f". You are a zork{RNG.choice('abc')}x!" if i % 4 == 0 else ".") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, folder)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert scores[900] == scores[901] < 0.5
    bare = fit_toxicity(docs, labels.limit(0), f"{folder}-bare")
    assert [r.s >= 0.5 for r in spark.createDataFrame([("You idiot.",), ("Hello.",)], "t string").select(toxicity(F.col("t"), bare).alias("s")).collect()] == [True, False]


def test_a_word_aimed_at_nobody_is_not_toxic_by_itself():
    model = ToxicityModel()
    texts = ["Beat the eggs.", "Take out the trash.", "You are trash."]
    assert [model.score(model.matches(t, Memo(model.symbol))) >= 0.5 for t in texts] == [False, False, True]


def test_leaks(spark):
    items = [prose(40) + ". " + prose(8) + "." for _ in range(30)]
    loose = items[3].split()
    del loose[4:40:7]
    texts = [prose(300), f"{prose(90)} {items[1]} {prose(50)}", items[2].upper(), f"{prose(20)} {' '.join(loose)}", None, "", prose(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, cosine int")
    bench = spark.createDataFrame(list(enumerate(items)) + [(90, None), (91, "")], "item_id long, text string")
    for rows in (256, 10):
        assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench, item_rows=rows).collect()) == [(1, 1), (2, 2), (3, 3)]
    assert find_leaks(docs.limit(0), bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0


def test_matrices_are_summed_in_steps(spark, monkeypatch, folder):
    """Passages of 11 tasks, two at a time, give the same space as all at once."""
    terms = np.random.default_rng(1).integers(-1, 40, (30, 90)).astype(np.int8)
    spark.createDataFrame([(i, row.tobytes()) for i, row in enumerate(terms)], "id int, terms binary").write.parquet(folder)
    numbered = spark.read.parquet(folder).repartition(11, "id")
    args = numbered, np.dtype(np.int8), np.r_[np.arange(40), -1], np.ones(40), np.eye(3, 40), 2.0
    whole = latent_space(*args)
    monkeypatch.setattr(decontaminate, "SUMMED", 2)
    again = latent_space(*args)
    assert np.allclose(whole @ whole.T, again @ again.T, atol=1e-4)


def test_leaks_with_other_names(spark):
    """An item is found by its common words when all its rarest ones were replaced."""
    words = prose(40).split()
    item, reworded = (" ".join(f"{w} {name}{i}" if i % 5 == 0 else w for i, w in enumerate(words)) for name in ("Qu", "Zy"))
    texts = [f"{prose(70)} {reworded} {prose(45)}", *(prose(300) for _ in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()] == [(0, 5)]
