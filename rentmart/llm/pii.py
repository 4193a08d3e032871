"""Personal data in texts, by a semi-Markov conditional random field over whole spans.

Strict patterns give the spans that are certain. Around digits and at signs, a
region of text is cut into atoms (runs of digits, runs of letters, single marks),
and every short run of atoms is a candidate span of each kind. What is scored
is the candidate as a whole: how many digits it has, how they are grouped, which
marks part them, whether a checksum holds, what borders on it. A dynamic
program over span ends then picks boundaries and kinds together; certain spans
are fixed in it, and it adds those that are written otherwise.

The weights are learned from the corpus at hand: its certain spans are the
examples, also respelled in ways that the patterns miss, and all other digits
and at signs near them are the counterexamples.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import md5
from math import exp, log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TOKEN = re.compile(r"\S+")
SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]", re.I)
AT = re.compile(r"@| ?[(\[]at[)\]] ?", re.I)
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)
LONGEST = 15  # atoms of a span that no pattern gives
NONE = len(KINDS)  # the label of an atom outside all spans
RARE = -4.0  # before any examples, a candidate of any kind is unlikely
SPANS = "array<struct<kind: string, start: int, end: int, certain: boolean>>"


def passes_luhn(digits: str) -> bool:
    """The checksum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns give, by kind and start; leftmost first, without overlaps within a kind."""
    spans, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((0, start, free))
        at = text.find("@", max(free, at + 1))
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(map(is_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def regions(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of each run of words that hold digits or at signs; no span reaches out of one."""
    found, last = [(start, end) for _, start, end in spans], None
    for token in TOKEN.finditer(text):
        if SIGN.search(token[0]):
            found.append(token.span())
            if AT.fullmatch(token[0]):  # the words on both sides belong to it
                after = TOKEN.match(text, token.end() + 1)
                found.append((last.start() if last else token.start(), after.end() if after else token.end()))
        last = token
    start = end = -2
    for a, b in sorted(found):
        if a > end + 1:
            if end > 0:
                yield start, end
            start, end = a, b
        end = max(end, b)
    if end > 0:
        yield start, end


@lru_cache(maxsize=20_000)
def traits(span: str, before: str, after: str) -> tuple[str, ...]:
    """What the field sees of a candidate: its own text as a whole and the characters next to it."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    parts = AT.split(span)
    found = ["any", f"{min(len(digits), 20)} digits", "groups " + " ".join(str(min(len(g), 9)) for g in groups[:6]),
             "marks " + "".join(sorted({c for c in span if not c.isalnum()}))[:6], f"letters {any(map(str.isalpha, span))}"]
    if before.isalnum() or after.isalnum() or "@" in (before, after):
        found.append("cut from a word")
    if len(digits) > 11 and len(digits) < 20 and passes_luhn(digits):
        found.append("checksum")
    if len(groups) == 4 and span == ".".join(groups) and all(map(is_octet, groups)):
        found.append("octets")
    if len(parts) > 1:
        found.append("name and host" if len(parts) == 2 and DOMAIN.fullmatch(parts[1]) and parts[0] and LOCAL.issuperset(parts[0]) else "at")
    return tuple(found)


def candidates(region: str, fixed: list[tuple[int, int, int]]) -> tuple[list[int], list[tuple[int, int, tuple, int | None]]]:
    """Ends of the atoms of a region, and (first atom, end atom, traits, kind if certain) of every candidate.

    ``fixed`` spans don't overlap; no other candidate touches their atoms.
    """
    cuts = [0, *(m.end() for m in ATOM.finditer(region))]
    place = {c: i for i, c in enumerate(cuts)}
    taken, found = bytearray(len(cuts)), []
    around = f" {region} "

    def seen(a: int, b: int) -> tuple:
        return traits(region[a:b], around[a], around[b + 1])

    for kind, a, b in fixed:
        i, j = place[a], place[b]
        taken[i:j] = b"\1" * (j - i)
        found.append((i, j, seen(a, b), kind))
    for i, a in enumerate(cuts[:-1]):
        if not (region[a].isalnum() or region[a] in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(cuts) - 1) + 1):
            if taken[j - 1]:
                break
            span = region[a:cuts[j]]
            if span[-1].isalnum() and len(span) < 100 and ("@" in span or sum(map(str.isdigit, span)) > 6 or AT.search(span)):
                found.append((i, j, seen(a, cuts[j]), None))
    return cuts, found


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(v - top) for v in values)) if top > -1e300 else top


@dataclass
class SpanField:
    """Weights of each trait for each kind, and of a span of one kind right after another label."""

    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    after: dict[tuple[int, int], float] = field(default_factory=dict)

    def score(self, seen: tuple[str, ...], kind: int) -> float:
        return sum(self.weights.get((trait, kind), RARE if trait == "any" else 0.0) for trait in seen)

    def lattice(self, n: int, found: list) -> tuple[list, list]:
        """Candidates by their end, as (start, kind, score, traits); and for each atom whether it may stand outside."""
        ends, free = [[] for _ in range(n + 1)], bytearray(b"\1" * n)
        for i, j, seen, kind in found:
            for k in range(NONE) if kind is None else (kind,):
                ends[j].append((i, k, self.score(seen, k), seen))
            if kind is not None:
                free[i:j] = bytes(j - i)
        return ends, free

    def decode(self, region: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The best set of spans of a region, with the fixed ones."""
        cuts, found = candidates(region, fixed)
        n, low = len(cuts) - 1, float("-inf")
        ends, free = self.lattice(n, found)
        best = [[low] * (NONE + 1) for _ in range(n + 1)]
        came = [[None] * (NONE + 1) for _ in range(n + 1)]
        best[0][NONE] = 0.0
        for j in range(1, n + 1):
            if free[j - 1]:
                last = max(range(NONE + 1), key=best[j - 1].__getitem__)
                best[j][NONE], came[j][NONE] = best[j - 1][last], (j - 1, last)
            for i, kind, score, _ in ends[j]:
                value, last = max((best[i][k] + self.after.get((k, kind), 0.0), k) for k in range(NONE + 1))
                if value + score > best[j][kind]:
                    best[j][kind], came[j][kind] = value + score, (i, last)
        spans, j = [], n
        label = max(range(NONE + 1), key=best[n].__getitem__)
        while j:
            i, last = came[j][label]
            if label != NONE:
                spans.append((label, cuts[i], cuts[j]))
            j, label = i, last
        return spans[::-1]

    def slopes(self, n: int, found: list, gold: set[tuple[int, int, int]]) -> dict:
        """Gradient of the log-likelihood of the ``gold`` spans (first atom, end atom, kind)."""
        ends, free = self.lattice(n, [(i, j, seen, None) for i, j, seen, _ in found])
        low = -1e308
        ahead = [[low] * (NONE + 1) for _ in range(n + 1)]
        ahead[0][NONE] = 0.0
        enter = []  # by start and kind: all ways up to a span that begins here
        for j in range(n + 1):
            if j:
                ahead[j] = [_log_sum([enter[i][kind] + s for i, kind, s, _ in ends[j] if kind == k] or [low]) for k in range(NONE)]
                ahead[j].append(_log_sum(ahead[j - 1]))
            enter.append([_log_sum([ahead[j][k] + self.after.get((k, kind), 0.0) for k in range(NONE + 1)]) for kind in range(NONE)])
        behind = [[low] * (NONE + 1) for _ in range(n + 1)]
        behind[n] = [0.0] * (NONE + 1)
        begins = [[] for _ in range(n + 1)]
        for j, spans in enumerate(ends):
            for i, kind, s, seen in spans:
                begins[i].append((j, kind, s, seen))
        total, slopes = _log_sum(ahead[n]), defaultdict(float)
        for i in range(n - 1, -1, -1):
            ways = [behind[i + 1][NONE]]
            onward = [(kind, s + behind[j][kind], j, seen) for j, kind, s, seen in begins[i]]
            behind[i] = [_log_sum(ways + [v + self.after.get((k, kind), 0.0) for kind, v, *_ in onward]) for k in range(NONE + 1)]
            for kind, v, j, seen in onward:
                share = ((i, j, kind) in gold) - exp(min(0.0, enter[i][kind] + v - total))
                for trait in seen:
                    slopes[trait, kind] += share
                for k in range(NONE + 1):
                    slopes[k, kind] -= exp(min(0.0, ahead[i][k] + self.after.get((k, kind), 0.0) + v - total))
        kinds_by_end = {j: kind for _, j, kind in gold}
        for i, _, kind in gold:
            slopes[kinds_by_end.get(i, NONE), kind] += 1
        return slopes

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """(kind, start, end, whether a pattern gives it), by kind and start."""
        if not SIGN.search(text):
            return []
        certain = certain_spans(text)
        found = {(*s, True) for s in certain}
        for start, end in regions(text, certain):
            fixed = separate([(k, a - start, b - start) for k, a, b in certain if start <= a < end])
            if not fixed or any(map(SIGN.search, outside(text[start:end], fixed))):
                found |= {(k, a + start, b + start, False) for k, a, b in self.decode(text[start:end], fixed)
                          if (k, a, b) not in fixed}
        return sorted(found)


def separate(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of spans that overlap, the one that begins first (then the longest)."""
    kept, free = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= free:
            kept.append((kind, a, b))
            free = b
    return kept


def outside(region: str, fixed: list[tuple[int, int, int]]) -> Iterator[str]:
    at = 0
    for _, a, b in fixed:
        yield region[at:a]
        at = b
    yield region[at:]


def respelled(kind: int, span: str) -> Iterator[str]:
    """The same data as people also write it."""
    if kind == 0:
        yield from (span.replace("@", at) for at in (" (at) ", "[at]"))
    elif kind == 2:
        digits = re.sub("[ -]", "", span)
        yield ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    elif kind == 3 and len(local := re.sub(r"^\+[0-9]+[ .-]*", "", span)) > 6:
        yield local


def examples(region: str) -> Iterator[tuple[int, list, set]]:
    """A region as it stands, and once for each respelling of its certain spans, ready for ``SpanField.slopes``."""
    fixed = separate(certain_spans(region))
    versions = [(region, fixed)]
    for k, (kind, a, b) in enumerate(fixed):
        for other in respelled(kind, region[a:b]):
            shift = len(other) - (b - a)
            moved = [(q, c + shift, d + shift) for q, c, d in fixed[k + 1:]]
            versions.append((region[:a] + other + region[b:], [*fixed[:k], (kind, a, a + len(other)), *moved]))
    for text, spans in versions:
        cuts, found = candidates(text, [])
        place = {c: i for i, c in enumerate(cuts)}
        gold = {(place[a], place[b], kind) for kind, a, b in spans if a in place and b in place}
        if len(gold) == len(spans) and gold <= {(i, j, k) for i, j, *_ in found for k in range(NONE)}:
            yield len(cuts) - 1, found, gold


def fit_spans(texts: list[str], rounds: int = 8, rate: float = 0.5, pull: float = 0.002) -> SpanField:
    """Learn from regions of text by stochastic gradient steps that shrink with each weight's past ones."""
    model, squares = SpanField(), defaultdict(lambda: 1e-6)
    rows = [e for text in texts for e in examples(text) if e[1]]
    for _ in range(rounds):
        for n, found, gold in rows:
            for key, slope in model.slopes(n, found, gold).items():
                of = model.weights if isinstance(key[0], str) else model.after
                prior = RARE if key[0] == "any" else 0.0
                slope -= pull * (of.get(key, prior) - prior)
                squares[key] += slope * slope
                of[key] = of.get(key, prior) + rate * slope / sqrt(squares[key])
    return model


def fit_pii(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 20_000,
            sample_regions: int = 1_000) -> SpanField:
    """Learn from at most ``sample_regions`` distinct regions with certain spans and as many without.

    They come from the ``sample_docs`` documents whose ids have the smallest
    hashes, so the order of rows has no influence. Rows with a null id or text
    are not learned from. With nothing to learn from, the field adds no spans.
    """
    order = F.xxhash64("id")
    sample = docs.select(F.col(id_col).alias("id")).where("id is not null").distinct().orderBy(order, "id").limit(sample_docs)

    @F.arrow_udf("array<struct<region: string, certain: boolean>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = certain_spans(text)
            rows.append([{"region": text[a:b], "certain": any(a <= s < b for _, s, _ in spans)} for a, b in regions(text, spans) if b - a < 200])
        return pa.array(rows, pa.list_(pa.struct([("region", pa.string()), ("certain", pa.bool_())])))

    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(SIGN.pattern))
             .join(F.broadcast(sample), "id").select(F.inline(cut("text"))).distinct())
    best = [found.where(F.col("certain") == certain).orderBy(F.xxhash64("region"), "region").limit(sample_regions) for certain in (True, False)]
    rows = [r.region for r in best[0].union(best[1]).collect()]
    return fit_spans(sorted(rows, key=lambda region: md5(region.encode()).digest()))  # a fixed order that mixes all kinds


def pii_spans(text: Column, model: SpanField) -> Column:
    """Spans of personal data in each text, by kind (in the order of KINDS) and start.

    ``start`` and ``end`` (exclusive) count code points; ``certain`` says that a
    strict pattern gives the span. Spans that are not certain overlap no others.
    A null or empty text has none.
    """
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": KINDS[k], "start": a, "end": b, "certain": sure} for k, a, b, sure in model.spans(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])))

    return find(text)
