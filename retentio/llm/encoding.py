"""Whole-text encoding with a byte-level BPE vocabulary, with the token ids of repeated words kept in memory.

A byte-level BPE tokenizer cuts a text into pieces before it merges bytes, and no piece runs across a single space
between two other characters: the space always opens the next piece. So a text may be cut at such spaces, and the ids
of the parts joined give the ids of the whole text. Natural text repeats its words, and a dictionary lookup is
far cheaper than encoding. Tokens of such a vocabulary are byte strings that add up to the text, so offsets follow
from the token lengths.
"""

from __future__ import annotations

import json
import re

import numpy as np
import regex
from tokenizers import Tokenizer

SPACE = r"\t-\r \x85\xa0  -     　"
# How the byte-level vocabulary's tokenizer cuts text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
                       r"|[" + SPACE + "]+(?![^" + SPACE + "])|[" + SPACE + "]+")
INNER_SPACE = re.compile(r"\s \s")
CUT = re.compile(r"(?<!\s) (?!\s)")
MAX_WORDS = 700_000  # of each dictionary, about 150 MB
LONG_WORD = 64  # longer ones are not kept


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: its own, or the next free one from 256."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


class _Known(dict):
    """Token ids by text, as little-endian unsigned 32-bit integers; ``encode`` finds those that are missing."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= LONG_WORD:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[text] = ids
        return ids


class TokenEncoder:
    """Encodes texts with a byte-level BPE vocabulary file of the tokenizers library, adding no special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        if settings["normalizer"] or settings["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.letters = dict(enumerate(byte_letters()))
        self.model = self.tokenizer.model
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.words = _Known(self._word)  # by word, with the space before it
        self.loose = _Known(self._piece)  # by piece, without one

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # of these characters only the space has another letter
            letters = piece.replace(" ", self.letters[32])
        else:
            letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = self.id_bytes
        return b"".join([ids[t.id] for t in self.model.tokenize(letters)])

    def _joined(self, pieces: list[str]) -> bytes:
        return b"".join([self.words[p[1:]] if p[0] == " " else self.loose[p] for p in pieces])

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece(" " + word)
        # Most other words end with a mark or have a line break inside: these are cut there, which is cheaper than a search.
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self.words[word[:-1]] + self.loose[word[-1]]
        head, line_break, tail = word.partition("\n")
        if line_break and head and not head[-1].isspace() and tail.isalpha():
            return self.words[head] + self.loose[line_break] + self.loose[tail]
        pieces = PIECES.findall(" " + word)
        return self._piece(pieces[0]) if len(pieces) == 1 else self._joined(pieces)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        parts = CUT.split(text) if INNER_SPACE.search(text) else text.split(" ")
        return np.frombuffer(self._joined(PIECES.findall(parts[0])) + b"".join(map(self.words.__getitem__, parts[1:])), "<u4")

    def byte_lengths(self) -> np.ndarray:
        """UTF-8 bytes that each token id stands for."""
        lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            lengths[i] = len(token.encode()) if token in self.special else len(token)
        return lengths


_loaded: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of a vocabulary file, one for each Python worker, so that later tasks find its words known."""
    if path not in _loaded:
        _loaded[path] = TokenEncoder(path)
    return _loaded[path]
