from __future__ import annotations

import math
import os
import struct
import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinicframe.llm.packing import OpenSequences, UnitTokenizer, cut, document_sequences, packed_documents, tokenizer
from clinicframe.sources.tables import read_table

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PLAIN = Tokenizer.from_file(PATH)


def ids_of(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\x1c", " ", "　", "\x85", "a", "'s", "'", "1", "!", "é", "Word", "<|endoftext|>", "​"]), max_size=14))
def test_units_give_the_ids_of_the_whole_text(parts):
    text = "".join(parts)
    assert list(struct.unpack(f"<{len(PLAIN.encode(text, add_special_tokens=False).ids)}I", next(tokenizer(PATH).encode([text])))) == PLAIN.encode(text, add_special_tokens=False).ids


def test_the_name_of_a_special_token_is_that_token():
    text = "a <|endoftext|> b"
    assert list(struct.unpack("<4I", next(tokenizer(PATH).encode([text])))) == PLAIN.encode(text, add_special_tokens=False).ids


def test_new_units_are_encoded_together_and_common_ones_kept():
    class Counting:
        asked = 0

        def encode_batch_fast(self, texts, **options):
            self.asked += len(texts)
            return PLAIN.encode_batch_fast(texts, **options)

    # Made-up words for the test.
    texts = [" ".join(f"w{k * j}é{k}" for k in range(1000)) + " <|endoftext|>! \n" for j in range(1, 4)]
    encoder = UnitTokenizer(PATH, remembered=500)
    encoder.tokenizer = Counting()
    for text in texts:
        assert [*struct.unpack(f"<{len(ids_of(text)) - 1}I", next(encoder.encode([text]))), 0] == ids_of(text)
    assert encoder.tokenizer.asked < 50
    asked = encoder.tokenizer.asked
    assert b"".join(encoder.encode(texts[2:])) and encoder.tokenizer.asked == asked


def test_cuts_only_long_documents():
    assert cut(2048, 2048) == [(0, 2048)] and cut(2049, 2048) == [(0, 1), (1, 2048)] and cut(4096, 2048) == [(0, 2048), (2048, 2048)]


def test_best_fit_takes_the_fullest_that_has_room_and_closes_the_fullest():
    room = OpenSequences(10, 2)
    assert [room.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    room = OpenSequences(10, 2)
    assert [room.place(n) for n in (6, 7, 8, 2, 4)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6)]


def check_packing(rows, docs):
    held, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for i, text in docs:
        ids = ids_of(text)
        got = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in got] == [(k, *x) for k, x in enumerate(cut(len(ids), 2048))]
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.start:r.start + r.length])) for r in got)
    return len(held)


def test_all_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    made = check_packing(document_sequences(spark, sf001).collect(), docs)
    assert made <= 1.01 * math.ceil(sum(len(ids_of(t)) for _, t in docs) / 2048) + 1


def test_odd_rows(odd_docs, no_docs):
    once = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    check_packing(packed_documents(once).collect(), [(r.doc_id, r.text) for r in once.collect()])
    assert packed_documents(odd_docs).filter("piece = 0").count() == odd_docs.count()
    assert packed_documents(no_docs).count() == 0
