"""Texts encoded piece by piece, with the ids of frequent pieces kept in memory.

A piece ends where a character that isn't white space meets white space. Tokenizers that split there
in every context give a text the ids of its pieces in a row, so each piece needs encoding only once.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable

from tokenizers import Tokenizer, pre_tokenizers

KEPT_PIECES = 700_000
SPACE = "\t\n\v\f\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"  # Unicode white space
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_ASCII_WORDS = re.compile(r"[^ \t-\r]+")
# A word of Latin-1 letters and the ASCII signs after it, but for the apostrophe, which can join words.
_PLAIN = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class Kept(dict):
    """piece -> ids as little-endian 32-bit integers; computes and keeps what is missing."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) < KEPT_PIECES and len(piece) < 64:
            self[piece] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder:
    """A byte-level BPE of the tokenizers library, without added special tokens.

    Works for a tokenizer that splits at every end of a word: one that applies the usual byte-level
    split pattern, or one that drops white space altogether. Others are encoded whole.
    """

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_padding()
        self.library.no_truncation()
        told = json.loads(spec)
        steps = told["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        byte_level = [s for s in steps if s.get("type") == "ByteLevel"]
        drops = any(s.get("type") == "Split" and s["behavior"] == "Removed" and s["invert"] for s in steps)
        keeps = len(steps) == 1 and bool(byte_level) and byte_level[0]["use_regex"] and not byte_level[0]["add_prefix_space"] and not told["normalizer"]
        self.pieces = _ASCII_WORDS if drops and byte_level else PIECES if keeps else None
        self.lower = drops
        self.end = told["model"].get("end_of_word_suffix")
        self.model = self.library.model
        letters = "".join(map(chr, [*range(32, 127), *range(0xC0, 0x100)]))
        mapped = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.table = {ord(c): mapped.pre_tokenize_str(c)[0][0] for c in letters}
        self.kept = Kept(self._encode)

    def _encode(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if not plain:
            return packed(self.library.encode(piece, add_special_tokens=False).ids)
        space, word, signs = plain.groups()
        if self.lower:
            space, word = "", word.lower()
        ids = [t.id for t in self.model.tokenize((space + word).translate(self.table))]
        if signs:
            ids += [t.id for t in self.model.tokenize(signs.translate(self.table))]
        return packed(ids)

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.pieces is None:
            return packed(self.library.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.kept.__getitem__, self.pieces.findall(text)))


_loaded: dict[int, PieceEncoder] = {}


def encoder(spec: str) -> PieceEncoder:
    """The encoder of a tokenizer file's content, kept by the Python worker between tasks."""
    key = hash(spec)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceEncoder(spec)
    return _loaded[key]
