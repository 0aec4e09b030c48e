"""Vectorised word hashes against words split in Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from arrearage.llm.words import PUNCTUATION, Words, blocks, kept_rows, shingle_sets, text_bytes, word_hashes

TEXTS = ["One two  THREE", None, "", " \t\n", "one", "é one\x0btwo x", "a b c d a b c d", "x" * 5000]


def test_words_match_bytes_split():
    data, offsets = text_bytes(pa.array(TEXTS))
    hashes, bounds = word_hashes(data, offsets)
    expected = [(t or "").encode().lower().split() for t in TEXTS]
    assert [b - a for a, b in zip(bounds[:-1], bounds[1:])] == [len(w) for w in expected]
    names = {}
    for word, value in zip([w for words in expected for w in words], hashes.tolist()):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_blocks_and_slices_give_the_same_hashes():
    column = pa.array(TEXTS)
    whole = word_hashes(*text_bytes(column))[0].tolist()
    data, offsets = text_bytes(column)
    parts = [h for a, b in blocks(offsets, 10) for h in word_hashes(data, offsets[a : b + 1])[0].tolist()]
    assert parts == whole
    assert word_hashes(*text_bytes(column.slice(5)))[0].tolist() == whole[4:]


def test_punctuation_parts_words_and_prefixes_match():
    words = Words(*text_bytes(pa.array(["Stop! it's well-known", "stop it s well known", "stopping"])), PUNCTUATION)
    first, second = (words.hashes[a:b].tolist() for a, b in zip(words.bounds[:2], words.bounds[1:3]))
    assert first == second
    assert words.prefixes(4)[0] == words.prefixes(4)[-1]


def test_shingle_sets():
    data, offsets = text_bytes(pa.array(["a b c a b c", "b c", "b  C", "", "a b c"]))
    sets = list(shingle_sets(*word_hashes(data, offsets), 3))
    assert [len(s) for s in sets] == [3, 1, 1, 0, 1]
    assert sets[1].tolist() == sets[2].tolist()
    assert sets[4][0] in sets[0]


def test_kept_rows_leave_in_pieces():
    texts = [None, "", *("x" * 300_000 for _ in range(10))]
    batch = pa.RecordBatch.from_pydict({"id": list(range(12)), "text": texts})
    keep = np.arange(12) % 3 != 1
    pieces = list(kept_rows(batch, keep, "text"))
    assert [i for piece in pieces for i in piece["id"].to_pylist()] == np.flatnonzero(keep).tolist()
    assert len(pieces) > 2 and max(piece.nbytes for piece in pieces) < 1_100_000
    assert not list(kept_rows(batch.slice(0, 0), keep[:0], "text"))
