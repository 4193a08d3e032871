"""Toxicity scores from a weighted grammar of clauses.

Words are read as symbols: insult, threat, target, negation, reporting verb, or
nothing. Small transducers, composed into one, pass over each clause and mark an
insult or threat as aimed (a target stands before it), negated or reported. The
document's score is a logistic function of how often each kind of match occurs.
The weights belong to the matches. Before any labels are seen, an insult or threat
that is aimed at nobody hardly counts; labelled documents may give it more weight.

The grammar and the seed words are given below. Which other words and word stems
insult is learned from labelled documents, and so are the weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmart.llm.segments import Memo

# Seed words in English, German, French and Spanish.
SEEDS = {
    "insult": "idiot moron fool loser scum trash stupid pathetic worthless disgusting dummkopf abschaum trottel "
              "imbécile crétin connard idiota imbécil estúpido basura",
    "threat": "kill hurt destroy beat punch töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your he she they him her them du ihr euch dich tu vous toi eux tú vosotros usted ustedes ellos",
    "negation": "not no never isn't aren't don't won't nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote called claimed quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
EDGES = ".,;:!?\"'()[]{}«»„“”‘’*_-"
CLAUSE_END = tuple(".!?;:")
STEMS = (4, 5, 6)
NEGATION_SCOPE = 4
SAMPLE_ROWS = 20_000
LEXICON_ROWS = 5_000  # patterns tested; rarer ones are insults by chance too often


class Transducer:
    """States and a step from (state, symbol) to (state, symbol)."""

    def __init__(self, start, step: Callable):
        self.start, self.step = start, step

    def then(self, other: "Transducer") -> "Transducer":
        """The composition: what this one writes, the other reads."""
        def step(state, symbol):
            a, middle = self.step(state[0], symbol)
            b, out = other.step(state[1], middle)
            return (a, b), out

        return Transducer((self.start, other.start), step)


def _marks(kind: str, mark: str, scope: int) -> Transducer:
    """Adds ``mark`` to insults and threats up to ``scope`` words after a word of ``kind``."""
    def step(left, symbol):
        if symbol == kind:
            return scope, symbol
        hit = left and symbol.endswith(("insult", "threat"))
        return max(0, left - 1), f"{mark} {symbol}" if hit else symbol

    return Transducer(0, step)


CLAUSE = 1 << 30
GRAMMAR = (_marks("negation", "negated", NEGATION_SCOPE).then(_marks("target", "aimed", CLAUSE))
           .then(_marks("report", "reported", CLAUSE)))
MATCHES = ["".join(f"{m} " for m, on in zip(("reported", "aimed", "negated"), marks) if on) + kind
           for kind in ("insult", "threat") for marks in product((False, True), repeat=3)]
# Log-odds before any labels are seen: an aimed match speaks for toxicity; a bare, reported or negated one hardly.
PRIOR = np.array([-3.0] + [5.0 if m.startswith("aimed") and "negated" not in m else 1.0 for m in MATCHES])


@dataclass
class ToxicityModel:
    """Insulting words and stems, and the weights of the matches (the first is the constant)."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self):
        self.known = {w: kind for kind, words in SEEDS.items() for w in words.split()}

    def symbol(self, word: str) -> str:
        """The symbol of a word as it stands in the text, with a stop where a clause ends."""
        end = "." if word.endswith(CLAUSE_END) else ""
        word = word.lower().strip(EDGES)
        if word in self.words or any(word[:n] in self.stems for n in STEMS):
            return "insult" + end
        return self.known.get(word, "") + end

    def matches(self, text: str, symbols: Memo) -> np.ndarray:
        """How many matches of each kind a text has."""
        found = list(map(symbols.__getitem__, text.split()))
        counts = Counter()
        if not {"insult", "insult.", "threat", "threat."}.isdisjoint(found):
            state = GRAMMAR.start
            for symbol in found:
                state, out = GRAMMAR.step(state, symbol.removesuffix("."))
                if out:
                    counts[out] += 1
                if symbol[-1:] == ".":
                    state = GRAMMAR.start
        return np.array([counts[m] for m in MATCHES])

    def score(self, matches: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + np.log2(1 + matches) @ self.weights[1:])))


def _patterns(text: str) -> set[str]:
    """Words of a text and the stems of longer ones, marked with an asterisk."""
    words = {w.lower().strip(EDGES) for w in text.split()} - {""}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _insults(rows: DataFrame, share: float, odds: float) -> set[str]:
    """Patterns in at least ``share`` of the toxic texts and ``odds`` times as frequent there as elsewhere.

    Only the LEXICON_ROWS patterns that most toxic texts have are tested.
    """
    def count(wanted: frozenset | None):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for batch in batches:
                for text in batch["text"].to_pylist():
                    found = _patterns(text)
                    counts.update(found if wanted is None else found & wanted)
            yield pa.RecordBatch.from_pydict({"pattern": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

        return work

    totals = dict(rows.groupBy("toxic").count().collect())
    least = max(3, share * totals.get(1, 0))
    common = (rows.where("toxic = 1").select("text").mapInArrow(count(None), "pattern string, n long").groupBy("pattern")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= least).orderBy(F.desc("n"), "pattern").limit(LEXICON_ROWS).collect())
    wanted = frozenset(r.pattern for r in common)
    clean = dict(rows.where("toxic = 0").select("text").mapInArrow(count(wanted), "pattern string, n long")
                 .groupBy("pattern").agg(F.sum("n")).collect())
    return {r.pattern for r in common
            if r.n / totals[1] >= odds * (clean.get(r.pattern, 0) + 0.5) / (totals.get(0, 0) + 1)}


def fit_weights(matches: np.ndarray, toxic: np.ndarray, pull: float = 0.5, steps: int = 50) -> np.ndarray:
    """Logistic regression by damped Newton steps, drawn towards the prior weights by ``pull``."""
    x, weights = np.column_stack([np.ones(len(toxic)), np.log2(1 + matches)]), PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - pull * (weights - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, folder: str, *, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS, share: float = 0.01, odds: float = 20.0) -> ToxicityModel:
    """Learn insults and weights from at most ``sample_rows`` labelled documents.

    ``labels`` has ``id_col`` and toxic (1 or 0; rows with null are left out). The
    sample is the part of the labels with the smallest hashes of their ids, so it
    does not depend on the order of rows. Words come from two thirds of it, weights
    from the rest. With few or no labels, the seed words and prior weights remain.
    ``folder`` is a new one in shared storage.
    """
    spark, order = docs.sparkSession, F.xxhash64("id")
    sample = (labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(order, "id").limit(sample_rows))
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
     .where("text is not null").write.parquet(f"{folder}/labelled"))
    rows = spark.read.parquet(f"{folder}/labelled").withColumn("fold", F.pmod(order, F.lit(3)))
    patterns = _insults(rows.where("fold > 0").dropDuplicates(["text"]), share, odds)
    model = ToxicityModel(frozenset(p for p in patterns if p[-1] != "*"), frozenset(p[:-1] for p in patterns if p[-1] == "*"))
    held = rows.where("fold = 0").select("toxic", match_counts(F.col("text"), model).alias("matches")).toPandas()
    if len(held):
        model.weights = fit_weights(np.stack(held["matches"]), held["toxic"].to_numpy())
    return model


def match_counts(text: Column, model: ToxicityModel) -> Column:
    """Number of matches of each kind, in the order of MATCHES."""
    @F.arrow_udf("array<double>")
    def count(texts: pa.Array) -> pa.Array:
        symbols = Memo(model.symbol)
        return pa.array([model.matches(t.as_py() or "", symbols).astype(float) for t in texts], pa.list_(pa.float64()))

    return count(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; a null text scores as an empty one."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols = Memo(model.symbol)
        for texts in batches:
            found = [model.matches(t.as_py() or "", symbols) for t in texts]
            yield pa.array(model.score(np.array(found).reshape(-1, len(MATCHES))), pa.float64())

    return score(text)
