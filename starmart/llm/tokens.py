"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

# White space as the tokenizers' patterns see it (the Unicode property).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Bytes that a remembered piece takes besides its text and ids.
_ENTRY = 160
_RUNS = ("  ", " \n", "\n ", "\n\n", "\0")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cut ``text`` before each run of white space.

    No token of a tokenizer that splits words at white space spans such a
    cut, so the ids of the text are the ids of its pieces in order.
    """
    if any(run in text for run in _RUNS):
        return _PIECE.findall(text)
    # Single blanks only: the same cuts without a regular expression.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


# A word of Latin letters, perhaps with a line break and a blank before it and
# signs behind it.  Tokenizers part these from the word.  The apostrophe is no
# such sign, as it splits contractions.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"(\n?)( ?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class PieceEncoder(dict):
    """The ids of each piece as bytes, worked out when it is first asked for.

    ``remember`` bounds the memory of the pieces kept, in bytes; once it is
    reached, further pieces are encoded whenever they occur.  Plain words go
    straight to the tokenizer's model, with letters in the form that its
    normalizer and splitter give them; that is several times faster than a
    pass through all its parts, which other pieces take.
    """

    def __init__(self, path: str, remember: int = 64_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self._tokenize = self.tokenizer.model.tokenize
        self._remember = remember
        letters = [chr(code) for code in range(256) if re.fullmatch(f"[{_LETTERS}]", chr(code))]
        self._forms = {ord(letter): self._prepared(letter) for letter in letters}
        self._forms[ord(" ")] = self._prepared(" a").removesuffix(self._prepared("a"))

    def _prepared(self, text: str) -> str:
        """``text`` as the tokenizer hands it to its model."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain and plain[2] != piece:
            ids = b"".join(map(self.__getitem__, plain.groups()))
        elif plain:
            ids = array("I", [token.id for token in self._tokenize(piece.translate(self._forms))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if self._remember > 0:
            self[piece] = ids
            self._remember -= _ENTRY + len(piece) + len(ids)
        return ids

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (none for NULL) as unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self.__getitem__, pieces(text or ""))), "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker."""
    return PieceEncoder(path)
