"""Pieces of texts are those of the sentencepiece library, and give the texts back."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from arrearage.llm.pieces import PieceModel, decode_texts, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return PieceModel(file.read())


def ids_of(model, text):
    return memoryview(model.encode(text)).cast("i").tolist()


@pytest.mark.parametrize("text", [
    "", " ", "   ", " lead", "trail  ", "a  b   c", "x▁y ▁", "a" * 3000, " " * 500, "日本語 テスト", "\U0001f600\U0001f600 x",
    "\x00\x01 a\x7f", "</s> <0x0A> <unk>", "line\nbreak\r\n\n  indent", "\t\ttabs\t", "Ünïcödé é", "=" * 99 + "-" * 77, "12345 1.5e-9"])
def test_texts_encode_and_decode_as_the_library_does(model, library, text):
    ids = library.encode(text)
    assert ids_of(model, text) == ids
    assert model.decode(ids) == library.decode(ids)


def test_joined_pieces_encode_as_the_library_does(model, library, rng):
    """Pieces in a random row often merge across their borders, which forces steps back."""
    pieces = list(model.ids)
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 9))).replace("▁", " ")
        assert ids_of(model, text) == library.encode(text)


def test_any_ids_decode_as_the_library_does(model, library, rng):
    """Made-up rows of ids, also bytes that are no text."""
    for _ in range(5000):
        ids = [rng.randrange(3, 259) if rng.random() < 0.7 else rng.randrange(32_000) for _ in range(rng.randrange(9))]
        assert model.decode(ids) == library.decode(ids)


def test_odd_rows(spark, odd_documents, library):
    found = decode_texts(encode_texts(odd_documents)).collect()
    texts = [r.text for r in odd_documents.collect()]
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(
        (str(d.doc_id), [*library.encode(t or ""), 2], t or "") for d, t in zip(odd_documents.collect(), texts))
    assert decode_texts(encode_texts(odd_documents.limit(0))).count() == 0
