"""Sub-word pieces of texts by a merge-type SentencePiece model, and texts back from them.

Such a model joins neighbouring pieces, best score first and leftmost among equals, until no
join is left.  The same pieces are found here without that queue: read the text from the
left, take the longest piece of the vocabulary, and step back to a shorter one wherever two
neighbours would have been joined differently.  A row of pieces is the model's own exactly
when every two neighbours stay apart once they are cut up and merged again.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Words, and pairs of pieces, kept for reuse.
KEPT = 500_000
LONGEST_KEPT = 64
# Marks beside the ids of pieces: no piece, and a character that is in none.
NONE, UNKNOWN = -1, -2
_WORD_ENDS = re.compile("(?<=[^ ]) ")


def _replace_bytes(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-bytes", _replace_bytes)


class _Words(dict):
    """Ids of words, each without the one space before it.

    A full table makes room for a new one, which takes over the words that are met again.
    """

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.model.ids_of(SPACE + word.replace(" ", SPACE))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceModel:
    """The pieces and scores of a SentencePiece model of the merge (BPE) type.

    It must leave texts as they are but for one space put in front, fall back to bytes for
    characters that it does not know, and have no piece that goes on after a word's end.
    """

    def __init__(self, model: bytes) -> None:
        source = SentencePieceProcessor(model_proto=model)
        names = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        plain = [i for i in range(len(names)) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        self.names, self.ids = names, {names[i]: i for i in plain}
        self.scores = {names[i]: source.get_score(i) for i in plain}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if source.encode("a  b ① ") != source.encode("a  b ① ".replace(" ", SPACE)) or \
                source.decode(source.encode(" ①  x ")) != " ①  x " or \
                any(map(re.compile(f"[^{SPACE}]{SPACE}").search, self.ids)):
            raise ValueError("the model changes texts or has pieces that span words")
        self.end = source.eos_id()
        self.surface = [b""] * len(names)
        for i in plain:
            self.surface[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.surface[source.unk_id()] = source.decode([source.unk_id()]).encode()
        # Pieces are looked up backwards: where one ends in the turned text, it begins in the text.
        self.automaton = ahocorasick.Automaton()
        self.size, self.shorter = [1] * len(names), [NONE] * len(names)
        for piece, i in self.ids.items():
            self.automaton.add_word(piece[::-1], i)
            self.size[i] = len(piece)
            self.shorter[i] = next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), NONE)
        self.automaton.make_automaton()
        self.words = _Words(self)
        self.apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by joining neighbours, best score first, then leftmost."""
        parts, scores = list(text), self.scores
        while True:
            best, place = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return parts
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces side by side, cut up and merged again, are the same two.

        Nothing merges with an unknown character or with the text's border.
        """
        pair = [self.names[i] for i in (left, right) if i >= 0]
        if len(self.apart) >= KEPT:
            self.apart.clear()
        known = self.apart[left << 32 | right] = self.merged("".join(pair)) == pair if pair else True
        return known

    def split(self, text: str) -> list[int]:
        """The pieces of a text whose spaces are marked; unknown characters stand alone."""
        count, size, shorter, apart = len(text), self.size, self.shorter, self.apart
        longest = [UNKNOWN] * count
        for end, piece in self.automaton.iter(text[::-1]):
            start = count - 1 - end
            if longest[start] == UNKNOWN or size[piece] > size[longest[start]]:
                longest[start] = piece
        failed = bytearray(count // 8 + 1)
        pieces: list[int] = []
        before, at, piece = NONE, 0, longest[0] if text else NONE
        while at < count:
            while piece != NONE:
                after = at + (size[piece] if piece >= 0 else 1)
                if not failed[after >> 3] >> (after & 7) & 1:
                    fits = apart.get(before << 32 | piece)
                    if fits or fits is None and self.compatible(before, piece):
                        break
                piece = shorter[piece] if piece >= 0 else NONE
            if piece != NONE:
                pieces.append(piece)
                before, at = piece, after
                piece = longest[at] if at < count else NONE
            else:  # no piece fits here after the one before: try a shorter one there
                failed[at >> 3] |= 1 << (at & 7)
                last = pieces.pop()
                at -= size[last] if last >= 0 else 1
                piece = shorter[last] if last >= 0 else NONE
                before = pieces[-1] if pieces else NONE
        return pieces

    def ids_of(self, text: str) -> bytes:
        """The ids of a text whose spaces are marked, with bytes for unknown characters."""
        pieces = self.split(text)
        if UNKNOWN in pieces:
            out, at = [], 0
            for piece in pieces:
                out += [piece] if piece >= 0 else [self.bytes[b] for b in text[at].encode()]
                at += self.size[piece] if piece >= 0 else 1
            pieces = out
        return array("i", pieces).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each, little-endian.

        No piece goes on after a word's end, so words with the spaces before them are
        encoded one by one.
        """
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        plain = "  " not in text and text[0] != " "
        return b"".join(map(self.words.__getitem__, text.split(" ") if plain else _WORD_ENDS.split(text)))

    def decode(self, ids: list[int]) -> str:
        """The text of a row of ids.  Bytes that are no text become one U+FFFD each."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace-bytes")
        first = next((i for i in ids if self.surface[i]), None)
        return text if first == self.bytes[ord(" ")] else text.removeprefix(" ")


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def _model(df: DataFrame, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, model: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                 end: bool = True, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``documents``, ids as an array of int.

    With ``decoded`` a column of that name holds the text that the ids give back.

    ``model`` is a SentencePiece file, by default ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.  With ``end`` the model's end id follows every text.  A null
    text counts as an empty one; repeated rows are encoded like any others.
    """
    shared = _model(documents, model)
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(shared.value)
        last = np.array([pieces.end] if end else [], "<i4").tobytes()
        for batch in batches:
            found = [pieces.encode(text.as_py() or "") + last for text in batch["text"]]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            if decoded:
                columns["decoded"] = pa.array([pieces.decode(memoryview(x).cast("i").tolist()) for x in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema)


def decode_texts(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text of the row's ``ids``.

    The end id and other marks have no text.  Null ``ids`` give an empty text.
    """
    shared = _model(encoded, model)
    names = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(shared.value)
        for batch in batches:
            texts = [pieces.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)
