"""Binary files of token ids, stored as compressed planes.

Ids are cut into blocks of a fixed number. Within a block, the first bytes of
all ids stand together, then the second bytes, and so on (or the same by single
bits), since neighbouring high bytes are alike and compress to almost nothing.
Each plane is compressed with zstandard by itself.

One file holds the documents of one range of ids, in ascending order::

    magic | planes of block 0 | planes of block 1 | ... | documents | blocks | sizes of both | magic

``documents`` (id, number of ids) and ``blocks`` (offset, number of ids,
compressed size of each plane) are Arrow streams, so a reader finds any
document or block without reading the file up to there. A folder also holds a
Parquet table ``manifest`` with one row per file; files that a lost task left
behind are not in it and are never read.
"""

from __future__ import annotations

import string
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.llm.segments import Memo

MAGIC = b"IDPLANES"
TAIL = struct.Struct("<QQ8s")
BLOCK_IDS = 1 << 18
OUTPUT_BYTES = 16 << 20
# The pre-tokenizer pattern of vocabularies that drop white space, with their normalisers.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_FREE_NORMALISERS = {"NFC", "Replace", "Lowercase"}
# Marks that the pattern splits from letters before them; an apostrophe may belong to what follows.
MARKS = string.punctuation.replace("'", "")
LAST_LATIN = "\u017f"
# Byte-level models write a byte as its Latin-1 character if that is visible, else as the next free one from U+0100 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}


@lru_cache(maxsize=2)
def id_encoder(path: str) -> Callable[[str], bytes]:
    """A function of a text to its ids as little-endian unsigned 32-bit integers.

    The tokenizers library gives all ids. Where the vocabulary drops white space
    before it looks at words, each distinct word is encoded once.
    """
    import json

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    normalisers = {n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])}
    first = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    by_word = (normalisers == SPACE_FREE_NORMALISERS and first.get("type") == "Split" and first.get("invert")
               and first.get("behavior") == "Removed" and first.get("pattern") == {"Regex": WORDS}
               and not any(" " in t["content"] or "\n" in t["content"] or t["single_word"] or t["content"].rstrip(MARKS).isalpha()
                       for t in spec["added_tokens"]))
    if not by_word:
        return encode

    def encode_word(word: str) -> bytes:
        """Marks are split from the letters before them, and case is dropped, so most words share an entry."""
        letters = word.rstrip(MARKS)
        if not letters.lower().isalpha() or max(letters) > LAST_LATIN or not is_normalized("NFC", letters):
            return encode(word)
        if letters != word:
            return memo[letters] + memo[word[len(letters):]]
        if word != (lower := word.lower()):
            return memo[lower]
        # Neither normaliser nor pre-tokenizer changes such a word, so the model alone gives its ids.
        return np.array([t.id for t in tokenize(word.encode().decode("latin-1").translate(BYTE_SIGNS))], "<u4").tobytes()

    memo, tokenize = Memo(encode_word), tokenizer.model.tokenize
    return lambda text: b"".join(map(memo.__getitem__, text.replace("\n", " ").split(" ")))


def to_planes(ids: bytes, bits: bool = False) -> list[bytes]:
    """Compressed planes of a block: four of bytes, or 32 of bits."""
    columns = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    if bits:
        planes = np.packbits(np.unpackbits(columns, axis=1).T, axis=1)
    else:
        planes = np.ascontiguousarray(columns.T)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids of a block, from its planes."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        return np.packbits(np.unpackbits(raw, axis=1)[:, :n_ids].T, axis=1).tobytes()
    return raw.T.tobytes()


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class _File:
    """Writer of one file."""

    def __init__(self, out, bits: bool):
        self.out, self.bits, self.buffer = out, bits, bytearray()
        self.at, self.blocks, self.ids, self.counts = out.write(MAGIC) or len(MAGIC), [], [], []

    def add(self, ids: pa.Array, encoded: list[bytes]) -> None:
        self.ids.append(ids)
        self.counts += [len(x) // 4 for x in encoded]
        for x in encoded:
            self.buffer += x
            while len(self.buffer) >= 4 * BLOCK_IDS:
                self._block(4 * BLOCK_IDS)

    def _block(self, size: int) -> None:
        planes = to_planes(bytes(self.buffer[:size]), self.bits)
        del self.buffer[:size]
        self.blocks.append({"offset": self.at, "n_ids": size // 4, "sizes": list(map(len, planes))})
        self.out.write(b"".join(planes))
        self.at += sum(map(len, planes))

    def close(self) -> None:
        if self.buffer:
            self._block(len(self.buffer))
        docs = _stream(pa.table({"id": pa.chunked_array(self.ids), "n_ids": pa.array(self.counts, pa.int64())}))
        kind = pa.struct([("offset", pa.int64()), ("n_ids", pa.int64()), ("sizes", pa.list_(pa.int64()))])
        blocks = _stream(pa.Table.from_batches([pa.RecordBatch.from_struct_array(pa.array(self.blocks, kind))]))
        self.out.write(docs + blocks + TAIL.pack(len(docs), len(blocks), MAGIC))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, *, end_id: int | None = None,
                      bits: bool = False, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to ``folder``, in ascending order of ``id_col``.

    ``folder`` lies in storage that all executors share. ``end_id`` is appended
    to each document. A null text counts as empty; null ids come first, and rows
    with equal ids are ordered by a hash of their text. ``bits`` stores planes of
    bits instead of bytes. Other columns are not read.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie"))
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, part = id_encoder(tokenizer_path), None, TaskContext.get().partitionId()
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.planes"
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            if file is None and batch.num_rows:
                store.create_dir(path)
                file = _File(store.open_output_stream(f"{path}/{name}"), bits)
            if batch.num_rows:
                file.add(batch["id"], [encode(t.as_py()) + end for t in batch["text"]])
        if file is not None:
            file.close()
            file.out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "file": pa.array([name]), "first_id": file.ids[0][:1],
                "n_docs": pa.array([len(file.counts)], pa.int64()), "n_ids": pa.array([sum(file.counts)], pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    (rows.mapInArrow(write, f"part int, file string, first_id {kind}, n_docs long, n_ids long")
     .write.mode("errorifexists").parquet(f"{folder}/manifest"))


def _documents(source, start: int) -> Iterator[tuple[pa.Array, list[int], list[bytes]]]:
    """Ids, starts and token ids of a file's documents, some megabytes at a time."""
    size = source.size()
    source.seek(size - TAIL.size)
    n_docs, n_blocks, magic = TAIL.unpack(source.read(TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a file of token ids, or one that was cut off")
    source.seek(size - TAIL.size - n_blocks - n_docs)
    docs = pa.ipc.open_stream(source.read(n_docs)).read_all().combine_chunks()
    blocks = pa.ipc.open_stream(source.read(n_blocks)).read_all().to_pylist()
    buffer, first, starts, found, held = bytearray(), 0, [], [], 0
    blocks = iter(blocks)
    for i, n in enumerate(docs["n_ids"].to_pylist()):
        while len(buffer) < 4 * n:
            block = next(blocks)
            source.seek(block["offset"])
            buffer += from_planes([source.read(s) for s in block["sizes"]], block["n_ids"])
        found.append(bytes(buffer[:4 * n]))
        del buffer[:4 * n]
        starts.append(start)
        start, held = start + n, held + 4 * n
        if held >= OUTPUT_BYTES or i + 1 == len(docs):
            yield docs["id"].slice(first, len(found)).combine_chunks(), starts, found
            first, starts, found, held = i + 1, [], [], 0


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read the files back: ``id_col``, ``start`` (ids of all documents before) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers as ``binary``.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    for ids, starts, found in _documents(source, row["start"]):
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array(starts, pa.int64()), pa.array(found, pa.binary())], [id_col, "start", "ids"])

    kind = manifest.schema["first_id"].dataType.simpleString()
    return files.repartition(parts, "part").mapInArrow(read, f"`{id_col}` {kind}, start long, ids binary")
