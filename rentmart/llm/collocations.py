"""Phrases whose words occur together far more often than apart.

The corpus becomes streams of phrase counts. A phrase can only be frequent when
its parts are, so words are counted first, then pairs of frequent words, then
longer phrases of frequent pairs; each reading of the texts sums up within its
task before anything is shuffled. Which phrases passed is told to the next reading by
a bitmap of fixed size. It may let a phrase through by chance, never hold one
back, and the exact counts decide.

The counts are then read in two orders: by the words a phrase begins with, and
by those it ends with. Merge joins of streams sorted alike give the counts of
both sides of every cut and of the phrases that extend a phrase by a word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STOPS = b".,;:!?\n\x0b\x0c\r"
UPPER = bytes(range(65, 91))
# Lower case, a line break for all that ends a piece, a space for all that ends a word.
PLAIN = bytes.maketrans(UPPER + STOPS + b"\t", UPPER.lower() + b"\n" * len(STOPS) + b" ")
COUNTS = "lang string, phrase string, words int, n long"
TOTAL = ""  # stands for all words of a language
MIX = 0x2545F491  # any odd number below 2**31
LOW = 0xFFFFFFFF
CHUNK_WORDS = 2_000_000
DISTINCT_WORDS = 500_000


def _batch(lang: str, phrases: pa.Array, words: int, counts) -> pa.RecordBatch:
    size = len(phrases)
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * size, pa.string()), "phrase": phrases.cast(pa.string()),
        "words": pa.array(np.full(size, words, np.int32)), "n": pa.array(counts, pa.int64())})


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language with their number of occurrences, and all of them together as TOTAL."""
    counts, totals = defaultdict(Counter), Counter()

    def found() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            yield _batch(lang, pa.array(list(words), pa.binary()), 1, list(words.values()))
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words = text.as_py().encode().translate(PLAIN).split()
            counts[lang].update(words)
            totals[lang] += len(words)
        if sum(map(len, counts.values())) > DISTINCT_WORDS:
            yield from found()
    yield from found()
    for lang, n in totals.items():
        yield _batch(lang, pa.array([TOTAL.encode()]), 0, [n])


class Vocabulary(dict):
    """Numbers of the words that are in ``bitmap``; -1 for others and for the end of a piece, -2 for no word."""

    def __init__(self, lang: str, bitmap: np.ndarray):
        super().__init__({b"": -2, b"\n": -1})
        self.lang, self.bitmap, self.words, self.hashes = lang.encode() + b" ", bitmap, [], []

    def __missing__(self, word: bytes) -> int:
        value, number = crc32(self.lang + word), -1
        if self.holds(value):
            number = len(self.words)
            self.words.append(word)
            self.hashes.append(value)
        self[word] = number
        return number

    def holds(self, values):
        """Whether the bit of a hash, or of each of an array of them, is set."""
        slots = values & (8 * len(self.bitmap) - 1)
        return self.bitmap[slots >> 3] >> (slots & 7) & 1

    def numbers(self, text: str) -> np.ndarray:
        words = text.encode().translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        return np.append(found[found != -2], np.int32(-1))


def _phrases(vocabulary: Vocabulary, numbers: np.ndarray, lengths: range) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Distinct phrases of each length whose parts one word shorter than the first length are all in the bitmap."""
    known = lengths[0] - 1
    starts = len(numbers) - known + 1
    if starts < 1 or not vocabulary.words:
        return
    hashes, mixed, good = np.array(vocabulary.hashes, np.uint64)[numbers], np.zeros(starts, np.uint64), np.ones(starts, bool)
    for k in range(known):
        mixed = (mixed * np.uint64(MIX) + hashes[k:k + starts]) & np.uint64(LOW)
        good &= numbers[k:k + starts] >= 0
    good &= vocabulary.holds(mixed.astype(np.int64)).astype(bool)
    words = pa.array(vocabulary.words, pa.binary())
    for length in lengths:
        good = good[:-1] & good[1:]
        at = np.flatnonzero(good)
        code = numbers[at].astype(np.int64)
        for k in range(1, length):
            _, first, code, counts = np.unique(code << 32 | numbers[at + k], return_index=True, return_inverse=True, return_counts=True)
        columns = [words.take(pa.array(numbers[at[first] + k])) for k in range(length)]
        yield length, pc.binary_join_element_wise(*columns, b" "), counts


def count_phrases(lengths: range, bitmap):
    """A function for ``mapInArrow``: phrases of these lengths whose shorter parts are in the broadcast ``bitmap``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, np.uint8)
        vocabularies, texts, size = {}, defaultdict(list), 0

        def found() -> Iterator[pa.RecordBatch]:
            for lang, numbers in texts.items():
                for length, phrases, counts in _phrases(vocabularies[lang], np.concatenate(numbers), lengths):
                    yield _batch(lang, phrases, length, counts)
            texts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in vocabularies:
                    vocabularies[lang] = Vocabulary(lang, bits)
                texts[lang].append(vocabularies[lang].numbers(text.as_py()))
                size += len(texts[lang][-1])
            if size > CHUNK_WORDS or sum(map(len, vocabularies.values())) > DISTINCT_WORDS:
                yield from found()
                vocabularies, size = {}, 0
        yield from found()

    return count


def frequent_bitmap(counts: DataFrame, bits: int) -> bytes:
    """A bitmap of ``bits`` bits with one set for each phrase."""
    hashes = F.transform(F.split("phrase", " "), lambda word: F.crc32(F.concat("lang", F.lit(" "), word)))
    slot = F.aggregate(hashes, F.lit(0).cast("long"), lambda mixed, h: (mixed * MIX + h).bitwiseAND(F.lit(LOW))).bitwiseAND(F.lit(bits - 1)) + 1
    rows = (counts.where("words > 0").select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("part")))
    whole, part = bytearray(bits // 8), 4096
    for row in rows.toLocalIterator():
        whole[(row.bucket - 1) * part:row.bucket * part] = row.part
    return bytes(whole)


def phrase_counts(docs: DataFrame, folder: str, least: int, longest: int, filter_bits: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language: lang, phrase, words, n."""
    spark, path = docs.sparkSession, f"{folder}/counts"
    readings = [None, range(2, 3), *([range(3, longest + 1)] if longest > 2 else [])]
    for lengths in readings:
        if lengths is None:
            found = docs.mapInArrow(count_words, COUNTS)
        else:
            bitmap = spark.sparkContext.broadcast(frequent_bitmap(spark.read.schema(COUNTS).parquet(path), filter_bits))
            found = docs.mapInArrow(count_phrases(lengths, bitmap), COUNTS)
        (found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))
         .write.mode("append").parquet(path))
    return spark.read.schema(COUNTS).parquet(path)


def collocations(docs: DataFrame, folder: str, *, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5,
                 best: int = 2000, share: int = 100, filter_bits: int = 1 << 26) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are parted by spaces and tabs, phrases also end at ``.,;:!?`` and line
    breaks; A-Z count as a-z. A candidate has 2 to ``longest`` words and occurs
    ``least`` times or more (a). Its score is floor(1000 a n / (l r)) at the cut
    where that is lowest, the first such: l and r are the occurrences of what
    stands before and after the cut, n those of all words. A candidate goes when a
    longer one that holds it occurs at least ``share`` percent as often.

    A null text is empty, a null language ``und``; repeated rows count each time;
    no rows give no rows. ``folder`` is a new one in shared storage. ``filter_bits``, a power of
    two from 2**15 to 2**32, changes no result; a corpus with more frequent
    phrases than a tenth of it is counted faster with more.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = phrase_counts(docs, folder, least, longest, filter_bits)
    phrases = counts.where("words > 0")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    # Every cut of every candidate meets the counts of its beginning, then those of its end.
    begins, ends = (phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("begin", "l"), ("end", "r")))
    begin = F.expr("substring_index(phrase, ' ', cut)")
    totals = F.broadcast(counts.where("words = 0").select("lang", F.col("n").alias("all")))
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn("begin", begin)
            .withColumn("end", F.expr("substring(phrase, length(begin) + 2)"))
            .join(begins.hint("merge"), ["lang", "begin"]).join(ends.hint("merge"), ["lang", "end"]).join(totals, "lang")
            .withColumn("score", F.expr("(cast(1000 * a as decimal(38, 0)) * all) div (cast(l as decimal(38, 0)) * r)")))
    scored = (cuts.groupBy("lang", "phrase", "a", F.col("all").alias("n"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")))

    # A longer phrase that is frequent enough holds one longer by a single word that is so too.
    longer = candidates.where("words > 2")
    extended = (longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "a")
                .union(longer.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)"), "a"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {share} * a")
            .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
