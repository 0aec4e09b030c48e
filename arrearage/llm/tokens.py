"""Token ids of texts, by a tokenizer file, with the ids of words kept for reuse."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

KEPT_WORDS = 500_000

# Up to U+00FF a text is its own normal form, and these are the tokenizer's letters,
# numbers and other characters.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")


class WordTokenizer(dict):
    """Encodes texts with a BPE tokenizer that drops white space.

    No token of such a tokenizer spans white space, so a text's ids are those of its words
    in a row.  The dictionary maps words to their ids as little-endian unsigned 32-bit
    integers; it holds ``KEPT_WORDS`` at most and then starts again.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        self.whole = Tokenizer.from_str(model)
        self.special = re.compile("|".join(re.escape(x.content) for x in self.whole.get_added_tokens_decoder().values()) or r"\Z.")
        self.pieces: dict[str, bytes] = {}
        self.split = self.whole.pre_tokenizer.pre_tokenize_str
        self.letters = {c: self.split(chr(c))[0][0] for c in range(0xA1, 0x100) if chr(c).isprintable()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if self.special.search(word):
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        elif word.isprintable() and (word.isascii() or max(word) <= "\xff"):
            found = _PIECES.findall(word.lower())
            ids = self._piece(found[0]) if len(found) == 1 else b"".join(map(self._piece, found))
        else:
            ids = b"".join([self._tokens(x) for x, _ in self.split(self.whole.normalizer.normalize_str(word))])
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of characters of one kind."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= KEPT_WORDS:
                self.pieces.clear()
            ids = self.pieces[piece] = self._tokens(piece if piece.isascii() else piece.translate(self.letters))
        return ids

    def _tokens(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.whole.model.tokenize(piece)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
