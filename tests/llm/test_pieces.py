from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from clinicframe.llm.pieces import PieceModel, decode_ids, document_pieces, encode_documents
from clinicframe.sources.tables import read_table

PATH = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
LIBRARY, MODEL = SentencePieceProcessor(model_file=PATH), PieceModel(PATH)
PARTS = st.lists(st.sampled_from([" ", "  ", "a", "the", "ing", "é", "\n", "梦", "▁", "\t", "1", "!!", "internationalization"]), max_size=40)


def ids(model, text):
    return np.frombuffer(model.encode(text), "<i4").tolist()


@settings(max_examples=500, deadline=None)
@given(PARTS)
def test_same_ids_and_texts_as_the_library(parts):
    text = "".join(parts)
    found = ids(MODEL, text)
    assert found == LIBRARY.encode(text) and MODEL.decode(np.array(found)) == LIBRARY.decode(found)


def test_unigram_model_finds_the_best_path(tmp_path):
    """A tiny unigram model made up for the test, over texts far longer than the search window."""
    model = sentencepiece_model_pb2.ModelProto.FromString(open(PATH, "rb").read())
    del model.pieces[:]
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("a", -1.5, 1), ("b", -1.7, 1), ("ab", -2.1, 1), ("ba", -2.6, 1), ("aba", -3.3, 1), ("▁a", -2.4, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback, model.trainer_spec.unk_id = 1, False, 0
    path = tmp_path / "tiny.model"
    path.write_bytes(model.SerializeToString())
    library, own = SentencePieceProcessor(model_file=str(path)), PieceModel(str(path))
    rng = np.random.default_rng(1)
    for n in (1, 5, 30, 500):
        text = "".join(rng.choice(list("aab "), n))
        score = lambda found: sum(library.get_score(i) for i in found)
        assert own.decode(np.array(ids(own, text), int)) == text and abs(score(ids(own, text)) - score(library.encode(text))) < 1e-4


def test_settled_pieces_come_before_the_end():
    seen, text = [], "word" * 2000
    for piece in MODEL.search(text):
        seen.append(piece)
    assert "".join(seen) == text


def test_all_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}
    for r in document_pieces(spark, sf0001).collect():
        assert r.ids == LIBRARY.encode(texts[r.doc_id]) and r.text == texts[r.doc_id]


def test_odd_rows(odd_docs, no_docs):
    found = decode_ids(encode_documents(odd_docs))
    assert sorted((r.doc_id or -1, r.text) for r in found.collect()) == sorted((r.doc_id or -1, r.text or "") for r in odd_docs.collect())
    assert decode_ids(encode_documents(no_docs)).count() == 0
