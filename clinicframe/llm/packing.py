"""Packing tokenised documents into sequences of fixed size by best fit.

A document's tokens end with an end-of-text id. A special token's name within a text becomes
that token, as the tokenizer reads it by default. Only documents longer than a sequence are
cut. Tasks tokenise documents and keep one small row per piece; pieces are then dealt in
even shares to packing tasks, which place each piece, longest first, into the open
sequence that it fills best. The number of open sequences is fixed. Free space is kept in
the bits of one integer, so the best fit is the lowest set bit at or above the piece's
length, and when room for a new sequence is needed the fullest closes.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.words import slices
from clinicframe.session import stored
from clinicframe.sources.tables import read_table

#: White space with the text up to the next white space. Byte-level BPE never joins text across the start of
#: such a unit. The control characters 1C to 1F are white space to Python but not to the tokenizer.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
PIECES = "piece int, start long, length long, ids_crc32 long"


class UnitTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes, encoding each distinct unit once.

    Many new units are encoded as one text, which takes half the time of single ones. The tokens'
    lengths in bytes then tell which ids belong to which unit.
    """

    def __init__(self, path: str, remembered: int = 400_000, together: int = 100):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary, special = self.tokenizer.get_vocab(), self.tokenizer.get_added_tokens_decoder()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # a byte-level token is written with one character for each byte
            self.n_bytes[i] = len(token.encode()) if i in special else len(token)
        self.known: dict[str, bytes] = {}
        self.remembered, self.together = remembered, together

    def _learn(self, units: list[str], together: int) -> None:
        for i in range(0, len(units), 20_000):
            part = units[i:i + 20_000]
            found = self.tokenizer.encode_batch_fast(["".join(part[k:k + together]) for k in range(0, len(part), together)], add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(x.ids for x in found), "<u4")
            unit_ends = np.cumsum(pa.compute.binary_length(pa.array(part, pa.string())).to_numpy())
            ends = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), unit_ends) + 1)
            raw, start = ids.tobytes(), 0
            for unit, end in zip(part, ends.tolist(), strict=True):
                self.known[unit] = raw[start:end]
                start = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        units = [UNIT.findall(x) for x in texts]
        if len(self.known) > self.remembered:
            self.known = {u: self.known[u] for u in self.known.keys() & set().union(*units)}
        alone, joined = [], []
        for u in set().union(*units).difference(self.known):
            # Only a unit from a space to the end of a word stays a unit of its own between others.
            (joined if u[0] == " " and not u[-1].isspace() else alone).append(u)
        self._learn(alone, 1)
        self._learn(joined, self.together)
        for x in units:
            yield b"".join(map(self.known.__getitem__, x))


_tokenizers: dict[str, UnitTokenizer] = {}


def tokenizer(path: str) -> UnitTokenizer:
    """One tokenizer for each file and worker process."""
    if path not in _tokenizers:
        _tokenizers[path] = UnitTokenizer(path)
    return _tokenizers[path]


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are full."""
    first = n if n <= size else n % size or size
    return [(0, first), *((start, size) for start in range(first, n, size))]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     size: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of each document: id_col, piece, start, length and the CRC-32 of its ids."""
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in slices(batches, "text", 1 << 20):
            at, rows = [], []
            for i, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    at.append(i)
                    rows.append((k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(x, pa.int64()) for x in columns[1:])],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(pieces, f"id {docs.schema['id'].dataType.simpleString()}, {PIECES}").withColumnRenamed("id", id_col)


class OpenSequences:
    """Bounded-space best fit: place() gives the sequence and offset for a piece of n tokens."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free, self.n_open, self.made = 0, 0, 0  # free: bit f is set while a sequence with f free tokens is open
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, n: int) -> tuple[int, int]:
        fits = self.free >> n
        if fits:
            free = n + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.size, self.made
            self.made += 1
        if left := free - n:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.size - free


def pack(pieces: DataFrame, size: int = 2048, most_open: int = 65_536, pieces_per_task: int = 250_000) -> DataFrame:
    """The rows of pieces with sequence_id and offset; pieces needs a column length of 1 to size.

    Sequences never hold more than size tokens and have no gaps. Each task packs about
    pieces_per_task rows, so at most one task's last sequences in that many stay part empty.
    """
    pieces = stored(pieces, "packing-pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, room = TaskContext.get().partitionId() << 40, OpenSequences(size, most_open)
        for batch in batches:
            at = [room.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in at], pa.int64()), pa.array([o for _, o in at], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition(tasks).sortWithinPartitions(F.desc("length"), *[c for c in pieces.columns if c != "length"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies among sequences of 2,048 tokens.

    Null and empty texts are one end-of-text id. Repeated rows are packed each on its own,
    a null id included. Very long texts are cut into full pieces after a shorter first.
    """
    return pack(tokenised_pieces(docs, tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))


def document_sequences(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, warehouse_dir, "documents"))
