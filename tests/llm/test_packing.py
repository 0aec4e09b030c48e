"""Packed pieces give back every document's ids, in full windows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrearage.llm import packing
from arrearage.llm.tokens import WordTokenizer
from tests.llm.conftest import prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("text", [
    "It's THE  end,\nisn't it? 12345 a_b", "Élan ǅ İstanbul ΣΑΣ naïve café ́x", "tab\tand nbsp\x1cand\x85more\r\n",
    " ".join(f"a{chr(c)}B1{chr(c)}{chr(c)}" for c in range(1, 0x250)), "ÉCOLE Straße µm² ¼ «x»—y’s",
    "x<|endoftext|>y <|startoftext|>", "", "日本語 \U0001f600\U0001f600 !!??", "\x00\x01 a\x7fb"])
def test_words_encode_as_the_tokenizer_does(text):
    with open(MODEL, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    assert np.frombuffer(words.encode(text), "<u4").tolist() == Tokenizer.from_file(MODEL).encode(
        text, add_special_tokens=False).ids


def check(rows, documents):
    """Every id in one piece, no gaps in sequences, and a power of two in each."""
    model = Tokenizer.from_file(MODEL)
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
        texts[r.doc_id].append((r.start, ids, r.doc_tokens))
    for pieces in sequences.values():
        at = 0
        for offset, length, context in sorted(pieces):
            assert offset == at
            at += length
        assert at == context <= 4096 and at & (at - 1) == 0
    expected = defaultdict(Counter)
    for doc_id, text in documents:
        expected[doc_id].update([*model.encode(text or "", add_special_tokens=False).ids, 2])
    assert {k: Counter(i for _, ids, _ in v for i in ids) for k, v in texts.items()} == expected
    return texts, sequences


@pytest.mark.parametrize("pool", [packing.POOL_TOKENS, 3_000])
def test_every_document_comes_back(spark, rng, monkeypatch, pool):
    monkeypatch.setattr(packing, "POOL_TOKENS", pool)
    documents = [(i, prose(rng, rng.choice([0, 1, 30, 300, 700, 6000]))) for i in range(150)]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    texts, _ = check(packing.pack_documents(df).collect(), documents)
    model = Tokenizer.from_file(MODEL)
    for doc_id, text in documents:
        whole = []
        for start, ids, total in sorted(texts[doc_id]):
            assert start == len(whole)
            whole += ids
        assert whole == [*model.encode(text, add_special_tokens=False).ids, 2] and total == len(whole)


def test_odd_rows(odd_documents):
    rows = packing.pack_documents(odd_documents).collect()
    check(rows, [(r.doc_id, r.text) for r in odd_documents.collect()])
    assert packing.pack_documents(odd_documents.limit(0)).count() == 0


def test_short_documents_fill_long_windows():
    windows, left = packing.fill_windows([3000, 700, 396, 200, 5000, 90], (4096, 2048, 1024, 512), last=False)
    assert windows[0] == [(4096, 4, 0)]
    assert windows[1][:3] == [(3000, 0, 0), (904, 4, 4096), (90, 5, 0)]
    assert sum(p[0] for w in windows for p in w) + sum(p[0] for p in left) == 9386


def test_step_groups_are_even():
    sizes = [4096] * 40 + [1024] * 60 + [512] * 80
    groups = packing.step_groups(sizes, 32_768)
    tokens = Counter()
    for size, group in zip(sizes, groups):
        tokens[group] += size
    assert len(tokens) == 8 and max(tokens.values()) - min(tokens.values()) <= 512
