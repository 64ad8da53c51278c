"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

KEPT_PIECES = 300_000
# A word of Latin letters whose lower case has one form, and the ASCII marks after it.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# The letters by which byte-level vocabularies write bytes: printable ones as they are, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {byte: chr(byte) for byte in PRINTABLE} | {byte: chr(256 + n) for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class PieceTokenizer:
    """Encodes texts piece by piece between ASCII white space and remembers the pieces' ids.

    For byte-level tokenizers that lower-case, drop white space and never join
    letters with other characters; for them the ids equal those of the whole
    text.  Ids are little-endian unsigned 32-bit integers.  The memory holds the
    last ``KEPT_PIECES`` to twice as many pieces; those in use stay.  With
    ``plain``, a special token's name that stands in a text is encoded like
    other text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        pieces = text.encode().split() if text else []
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [self._recall(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
            if len(self.known) > KEPT_PIECES:
                self.known, self.older = {}, self.known
        return b"".join(found)

    def _recall(self, piece: bytes) -> bytes:
        ids = self.known.get(piece) or self.older.get(piece)
        if ids is None:
            text = piece.decode()
            parts = WORD_AND_MARKS.fullmatch(text)
            if not parts:
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            elif parts[2] or not parts[1].islower():
                ids = self._recall(parts[1].lower().encode()) + (self._recall(parts[2].encode()) if parts[2] else b"")
            else:
                letters = text if text.isascii() else "".join(map(BYTE_LETTERS.__getitem__, piece))
                ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])
        self.known[piece] = ids
        return ids


@lru_cache(1)
def piece_tokenizer(path: str, plain: bool = False) -> PieceTokenizer:
    """The tokenizer of this Python process."""
    return PieceTokenizer(path, plain)
