"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search goes through a text once and keeps, for each position, the best piece that ends
there. A piece can begin no further back than the longest piece is long, so only that
many last positions can still continue. As soon as the paths back from all of them meet in one
boundary, everything before it is settled: its ids are given out and forgotten.

With a unigram model the best piece is the one whose path has the highest sum of scores.
With a BPE model a piece may follow another exactly if merging the text of both by the
model's rules leaves the two apart. One piece per position meets this rule, so the search
gives the same ids as the merges do. Distinct words are searched once and remembered.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.words import slices
from clinicframe.sources.tables import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # piece types of a model file
UNIGRAM = 1  # model type of a model file
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """The pieces of a SentencePiece model file, with encode() and decode() for whole texts."""

    def __init__(self, path: str, remembered: int = 200_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            content = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.normalize = SentencePieceProcessor(model_proto=content).normalize
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        of_type = lambda *kinds: [(i, p) for i, p in enumerate(model.pieces) if p.type in kinds]
        self.ids = {p.piece: i for i, p in of_type(NORMAL, USER_DEFINED)}
        self.scores = {p.piece: p.score for _, p in of_type(NORMAL, USER_DEFINED)}
        self.bytes = [i for i, _ in of_type(BYTE)]
        self.unknown = of_type(UNKNOWN)[0][0]
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.ids), default=1)
        self.places = ahocorasick.Automaton()
        for piece in self.ids:
            self.places.add_word(piece, piece)
        self.places.make_automaton()
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.surface = [b""] * len(model.pieces)
        for text, i in self.ids.items():
            self.surface[i] = text.replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self.surface[self.unknown] = " ⁇ ".encode()
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.remembered = remembered

    def merged(self, text: str) -> list[str]:
        """The pieces that BPE merges leave: always the best-scored pair next, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        pair = before, piece
        if pair not in self.apart:
            if len(self.apart) > 4 * self.remembered:
                self.apart.clear()
            self.apart[pair] = self.merged(before + piece) == [x for x in pair if x]
        return self.apart[pair]

    def search(self, text: str) -> Iterator[str]:
        """The pieces of a text, given out as soon as they are settled."""
        best: dict[int, tuple[float, int, str]] = {0: (0.0, 0, "")}  # position: score, where its last piece starts, that piece
        done = 0

        def back(end: int) -> list[str]:
            path = []
            while end > done:
                _, end, piece = best[end]
                path.append(piece)
            return path[::-1]

        matches, over = self.places.iter(text), (len(text), "")  # by their last position, longest first
        last, match = next(matches, over)
        for end in range(1, len(text) + 1):
            found, ending = None, []
            while last < end:
                ending.append(match)
                last, match = next(matches, over)
            if text[end - 1] not in self.ids:
                ending.append(text[end - 1])
            for piece in ending:
                start = end - len(piece)
                if start not in best:
                    continue
                score, _, before = best[start]
                if self.unigram:
                    score += self.scores.get(piece, self.unknown_score)
                    if found is None or score > found[0]:
                        found = score, start, piece
                elif self.may_follow(before, piece):
                    found = score, start, piece
                    break
            if found:
                best[end] = found
            if end - done >= 4 * self.longest:
                open_ends = {e for e in range(end - self.longest + 1, end + 1) if e in best}
                while len(open_ends) > 1:
                    farthest = max(open_ends)
                    open_ends.remove(farthest)
                    open_ends.add(best[farthest][1])
                if (met := open_ends.pop()) > done:
                    yield from back(met)
                    done = met
                    best = {e: x for e, x in best.items() if e >= done}
        yield from back(len(text))

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        text = self.normalize(text) if text else ""
        parts = WORD.findall(text) if self.by_word else [text] if text else []
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in parts:
            if word not in self.known:
                ids = [i for piece in self.search(word) for i in self.ids_of(piece)]
                self.known[word] = struct.pack(f"<{len(ids)}i", *ids)
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """One model for each file and worker process."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id_col, ids, n_ids). Null and empty texts have no ids; repeated rows repeat."""
    path = model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in slices(batches, "text", 4 << 20):
            found = [model.encode(x) for x in batch.column("text").to_pylist()]
            n = np.array([len(x) // 4 for x in found], np.int32)
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], n.cumsum()]), pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pa.array(n)], ["id", "ids", "n_ids"])

    return docs.mapInArrow(encoded, f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>, n_ids int").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model_path: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """encoded with the text of each row's ids; null ids give null, no ids give an empty text."""
    path = model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"

    @F.pandas_udf("string")
    def text_of(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in columns:
            yield ids.map(lambda x: None if x is None else piece_model(path).decode(np.asarray(x)))

    return encoded.withColumn(text_col, text_of(F.col(ids_col)))


def document_pieces(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The piece ids of every whole document and the text that they decode to."""
    return decode_ids(encode_documents(read_table(spark, warehouse_dir, "documents")))
