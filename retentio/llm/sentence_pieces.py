"""SentencePiece encoding by backtracking, equal to the library's for merge-type (BPE) models.

A merge-type model joins neighbouring symbols by score until no two make a known piece. The result can be found without
the merges: a cutting of the text into pieces is the model's exactly if every two neighbours are compatible, that is, if
merging their joint text gives the two back. So the encoder takes the longest piece at each position (from one
Aho-Corasick pass), checks it against the piece before it, tries shorter ones where they do not agree, and steps back
where none does. The start of a text up to a given position has only one valid cutting, so a position that failed once is
marked in a bit field and never tried again: the work grows with the length of the text, however long.

Pieces hold the space mark only at their front. Text is therefore cut before each run of spaces, and the ids of short
parts are kept, since natural text repeats its words.

Defined cases: a missing text counts as empty and gives no ids but those of begin and end. Characters that the model does
not know become the pieces of their bytes. A model without byte pieces, or of another type, is refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from retentio.llm import tables

SPACE = "▁"
PARTS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
MAX_KNOWN = 700_000  # entries of each dictionary, about 100 MB
LONG_PART = 64  # longer ones are not kept
NONE = float("-inf")
DOCS_PER_BATCH = 200


class PieceEncoder:
    """Encodes and decodes texts with a merge-type SentencePiece model file."""

    def __init__(self, path: str):
        self.library = model = SentencePieceProcessor(model_file=path)
        self.bytes = {}  # id of the piece of each byte
        self.ids, self.scores = {}, {}
        self.pieces = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path} has no byte pieces, or has pieces with a space inside")
        probe = "merging words by their scores"
        self.known: dict[str, bytes] = {}
        self.agreed: dict[tuple[str, str], bool] = {}
        if self.encode(probe).tolist() != model.encode(probe, add_bos=True, add_eos=True):
            raise ValueError(f"{path} is not a merge-type model")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its best neighbours first and the leftmost of equals."""
        symbols, score = list(text), self.scores.get
        joint = [score(a + b, NONE) for a, b in zip(symbols, symbols[1:])]
        while joint and (best := max(joint)) > NONE:
            k = joint.index(best)
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            del joint[k]
            if k:
                joint[k - 1] = score(symbols[k - 1] + symbols[k], NONE)
            if k < len(joint):
                joint[k] = score(symbols[k] + symbols[k + 1], NONE)
        return symbols

    def agree(self, left: str, right: str) -> bool:
        """Whether merging gives these two pieces back; ``left`` is empty at the start of a part."""
        pair = left, right
        if pair not in self.agreed:
            if len(self.agreed) >= MAX_KNOWN:
                self.agreed.clear()
            self.agreed[pair] = self.merged(left + right) == [p for p in pair if p]
        return self.agreed[pair]

    def cut(self, part: str) -> list[str]:
        """The pieces of a part of any length, by backtracking; single characters stand for unknown ones."""
        size, ids, agreed = len(part), self.ids, self.agreed
        longest = [1] * size
        for end, length in self.pieces.iter(part):
            if length > longest[end + 1 - length]:
                longest[end + 1 - length] = length
        failed = bytearray(size // 8 + 1)
        found, last, start, length = [], "", 0, longest[0]
        while start < size:
            if length:
                end = start + length
                piece = part[start:end]
                if (length == 1 or piece in ids) and not failed[end >> 3] >> (end & 7) & 1:
                    fits = agreed.get((last, piece))
                    if self.agree(last, piece) if fits is None else fits:
                        found.append(piece)
                        last, start = piece, end
                        length = longest[end] if end < size else 0
                        continue
                length -= 1
            else:
                failed[start >> 3] |= 1 << (start & 7)
                length = len(found.pop()) - 1
                start -= length + 1
                last = found[-1] if found else ""
        return found

    def part_ids(self, part: str) -> bytes:
        """Ids of a part, as little-endian unsigned 32-bit integers."""
        ids = []
        for piece in self.cut(part):
            ids.extend([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])
        packed = np.array(ids, "<u4").tobytes()
        if len(part) <= LONG_PART:
            if len(self.known) >= MAX_KNOWN:
                self.known.clear()
            self.known[part] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, with those of begin and end."""
        known, ids = self.known, self.part_ids
        parts = PARTS.findall(self.library.normalize(text))
        return np.frombuffer(b"".join([np.array([self.library.bos_id()], "<u4").tobytes(),
                                       *[known.get(p) or ids(p) for p in parts],
                                       np.array([self.library.eos_id()], "<u4").tobytes()]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


_loaded: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, one for each Python worker, so that later tasks find its words known."""
    if path not in _loaded:
        _loaded[path] = PieceEncoder(path)
    return _loaded[path]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``ids``, little-endian unsigned 32-bit integers, and their ``decoded`` text."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            for k in range(0, batch.num_rows, DOCS_PER_BATCH):
                part = batch.slice(k, DOCS_PER_BATCH)
                ids = [pieces.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([pieces.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text that they decode to."""
    encoded = encode_documents(tables.documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
