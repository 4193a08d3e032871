"""SentencePiece encoding and decoding of merge-type (BPE) models, by backtracking.

A sequence of pieces is the one that merging gives exactly when merging the
text of every two neighbours gives those two again. So an encoder can walk
from left to right: take the longest piece that starts here (an Aho-Corasick pass
gives all matches of a part), keep it if it is compatible with the
piece before, else try shorter ones, and go back a piece when none is left.
Positions from which no way on was found are marked in a bit field and never
tried again, so the work stays in proportion to the length.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmart.llm.segments import Memo

SPACE = "▁"
NEVER = float("-inf")
REMEMBERED = 300_000
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encoder and decoder for one model file with the identity normaliser."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        norm, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        pieces = [p.piece for p in spec.pieces]
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        others = {p.type for p in spec.pieces} - {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or norm.precompiled_charsmap or others
                or not norm.add_dummy_prefix or norm.remove_extra_whitespaces or not norm.escape_whitespaces
                or any(SPACE in p.lstrip(SPACE) for p in normal)):
            raise ValueError(f"{path}: only BPE models that leave text as it is and start pieces at spaces are supported")
        self.library = SentencePieceProcessor(model_file=path)
        self.ids, self.pieces = normal, pieces
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        # Pieces that merging can form; others can never stand in an encoding.
        self.matcher = ahocorasick.Automaton()
        formed = [p for p in normal if len(p) == 1 or self.merge(p) == [p]]
        for p in formed:
            self.matcher.add_word(p, (len(p) - 1, normal[p]))
        self.matcher.make_automaton()
        known = set(formed)
        self.shorter = {normal[p]: next((normal[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in known), -1) for p in formed}
        self.fits = lru_cache(maxsize=300_000)(lambda left, right: self.merge(pieces[left] + pieces[right]) == [pieces[left], pieces[right]])
        self.joins_lines = any("\n" in p for p in normal)
        # Marks that no piece joins to a letter before them.
        joined = {b for p in formed for a, b in zip(p, p[1:]) if a.isalpha()}
        self.marks = "".join(set(string.punctuation) - joined)
        self.sizes = list(map(len, pieces))
        self.forget()
        # What decoding writes for each id; control ids are left to the library.
        self.written = np.array([p.replace(SPACE, " ").encode() if p in normal else b"" for p in pieces], dtype=object)
        for byte, i in self.byte_ids.items():
            self.written[i] = bytes([byte])
        self.special = np.array([p.type in (kinds.CONTROL, kinds.UNKNOWN) for p in spec.pieces])

    def forget(self) -> None:
        """Drop what was remembered of the texts so far; a worker lives on after its task."""
        self.fits.cache_clear()
        self.next = Memo(self.longest_fit, REMEMBERED)
        # Ids of a word with the space before it, and of one without, as the bytes of 32-bit integers.
        self.words = Memo(lambda word: self.encode_word(SPACE, word, self.words), REMEMBERED)
        self.inner = Memo(lambda word: self.encode_word("", word, self.inner), REMEMBERED)

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def encode_part(self, part: str) -> bytes:
        """Ids of a part that no piece reaches out of, as the bytes of 32-bit integers."""
        longest = [-1] * len(part)
        for end, (before, i) in self.matcher.iter(part):
            longest[end - before] = i  # matches come by their end, so the last is the longest
        if -1 in longest:
            return self.encode_unknown(part, longest)
        found, at, last, length, wanted = [], 0, -1, len(part), longest[0]
        following, shorter, sizes, failed = self.next, self.shorter, self.sizes, 0  # failed: a bit for each position
        while at < length:
            piece = following[last, wanted]
            if piece < 0:  # none fits here: go back and try a shorter one there
                failed |= 1 << at
                piece = found.pop()
                at -= sizes[piece]
                last, wanted = found[-1] if found else -1, shorter[piece]
            elif failed and failed >> at + sizes[piece] & 1:
                wanted = shorter[piece]
            else:
                found.append(piece)
                at, last = at + sizes[piece], piece
                wanted = longest[at] if at < length else -1
        return array("i", found).tobytes()

    def longest_fit(self, pair: tuple[int, int]) -> int:
        """The longest beginning of the second piece that may follow the first (-1: the start); -1 if there is none."""
        last, piece = pair
        while piece >= 0 and last >= 0 and not self.fits(last, piece):
            piece = self.shorter[piece]
        return piece

    def encode_unknown(self, part: str, longest: list[int]) -> bytes:
        """A part with characters outside the vocabulary, which merge with nothing; the rest is encoded between them."""
        ids, start = [], 0
        for at in [i for i, piece in enumerate(longest) if piece < 0] + [len(part)]:
            if start < at:
                ids.append(self.encode_part(part[start:at]))
            if at < len(part):
                ids.append(array("i", [self.byte_ids[b] for b in part[at].encode()] if self.byte_ids else [self.unknown]).tobytes())
            start = at + 1
        return b"".join(ids)

    def encode_word(self, space: str, word: str, memo: Memo) -> bytes:
        """Ids of ``space`` and a word, which is cut where no piece reaches across, so that more words share an entry."""
        if "\n" in word and not self.joins_lines:
            first, *lines = word.split("\n")
            line_break = self.encode_part("\n")
            return memo[first] + b"".join(line_break + self.inner[line] for line in lines)
        letters = word.rstrip(self.marks)
        if letters != word and letters[-1:].isalpha():
            return memo[letters] + self.inner[word[len(letters):]]
        return self.encode_part(space + word) if space or word else b""

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text, without begin or end ids; none for an empty text."""
        if not text:
            ids = b""
        elif SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            ids = b"".join(map(self.encode_part, PART.findall(SPACE + text.replace(" ", SPACE))))
        else:
            ids = b"".join(map(self.words.__getitem__, text.split(" ")))
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. Control ids and broken bytes are left to the library."""
        if not self.special[ids].any():
            try:
                text = b"".join(self.written[ids]).decode()
                return text[1:] if text[:1] == " " else text
            except UnicodeDecodeError:
                pass
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(text: Column, model_path: str) -> Column:
    """Ids of each text as ``array<int>``, equal to what the sentencepiece library gives.

    A null or empty text gives an empty array.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = codec(model_path)
        try:
            for texts in batches:
                lists = [model.encode(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *map(len, lists)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*lists, np.empty(0, np.int32)])))
        finally:
            model.forget()
            pa.default_memory_pool().release_unused()

    return encode(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Text of each array of ids, equal to what the sentencepiece library gives; null gives an empty text."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model = codec(model_path)
        return pa.array((model.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists), pa.string())

    return decode(ids)
