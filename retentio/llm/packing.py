"""Patched frame-of-reference blocks of token ids, and the files that hold them.

A block holds up to ``BLOCK`` ids. Its minimum is subtracted from all of them; the differences are packed at the width
that fits ``PERCENTILE`` percent of them, and the high bits of those that don't fit follow in an exception list. So a few
rare ids do not widen a whole block.

File layout, little-endian: the blocks; the byte offset of each block (u64); the document table (ids i64, known u8,
token counts i64, sizes in that order); the footer (blocks, documents and tokens as i64, then ``MAGIC``). A block is:
ids u32, minimum u32, exceptions u32, width u32; the packed differences; exception places u32; exception high bits u32.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 4096
PERCENTILE = 95
MAGIC = b"PFORIDS1"
_HEAD = struct.Struct("<4I")
_FOOT = struct.Struct("<3q8s")


def pack_block(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One block as bytes; ``ids`` are 1 to ``BLOCK`` unsigned 32-bit integers."""
    least = int(ids.min())
    rest = ids.astype(np.uint32) - np.uint32(least)
    place = min(len(rest) - 1, int(len(rest) * percentile / 100))
    width = int(np.partition(rest, place)[place]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return b"".join((_HEAD.pack(len(rest), least, len(odd), width), np.packbits(bits, bitorder="little").tobytes(),
                     odd.astype("<u4").tobytes(), (rest[odd] >> np.uint32(width)).astype("<u4").tobytes()))


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    n, least, n_odd, width = _HEAD.unpack_from(data)
    packed = (n * width + 7) // 8
    raw = np.zeros(packed + 8, np.uint64)
    raw[:packed] = np.frombuffer(data, np.uint8, packed, _HEAD.size)
    first_bit = np.arange(n) * width
    at, value = first_bit >> 3, np.zeros(n, np.uint64)
    for k in range((width + 14) // 8):  # the bytes that an id may reach into
        value |= raw[at + k] << np.uint64(8 * k)
    value = (value >> (first_bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)
    places = np.frombuffer(data, "<u4", n_odd, _HEAD.size + packed)
    value[places] |= np.frombuffer(data, "<u4", n_odd, _HEAD.size + packed + 4 * n_odd).astype(np.uint64) << np.uint64(width)
    return (value + np.uint64(least)).astype("<u4")


class IdFileWriter:
    """Writes documents' token ids to an open stream, holding one unfinished block."""

    def __init__(self, stream):
        self.stream, self.at, self.starts = stream, 0, []
        self.docs: list[int | None] = []
        self.counts: list[int] = []
        self.open: list[np.ndarray] = []
        self.open_ids = 0

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.counts.append(len(ids))
        self.open.append(ids)
        self.open_ids += len(ids)
        if self.open_ids >= BLOCK:
            joined = np.concatenate(self.open)
            whole = len(joined) // BLOCK * BLOCK
            self._blocks(joined[:whole])
            self.open, self.open_ids = [joined[whole:]], len(joined) - whole

    def _blocks(self, ids: np.ndarray) -> None:
        for k in range(0, len(ids), BLOCK):
            self.starts.append(self.at)
            self._put(pack_block(ids[k:k + BLOCK]))

    def finish(self) -> None:
        if self.open_ids:
            self._blocks(np.concatenate(self.open))
        self._put(np.array(self.starts, "<u8").tobytes())
        self._put(np.array([d or 0 for d in self.docs], "<i8").tobytes())
        self._put(np.array([d is not None for d in self.docs], "u1").tobytes())
        self._put(np.array(self.counts, "<i8").tobytes())
        self._put(_FOOT.pack(len(self.starts), len(self.docs), sum(self.counts), MAGIC))


class IdFile:
    """Reads such a file; any run of ids is found through the block index without reading what comes before it."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        n_blocks, n_docs, self.n_tokens, magic = _FOOT.unpack(self._read(size - _FOOT.size, _FOOT.size))
        if magic != MAGIC:
            raise ValueError("not a token id file")
        tables = size - _FOOT.size - 8 * n_blocks - 17 * n_docs
        data = self._read(tables, size - _FOOT.size - tables)
        self.starts = np.append(np.frombuffer(data, "<u8", n_blocks), tables).astype(np.int64)
        ids = np.frombuffer(data, "<i8", n_docs, 8 * n_blocks)
        known = np.frombuffer(data, "u1", n_docs, 8 * n_blocks + 8 * n_docs)
        self.docs = [int(d) if k else None for d, k in zip(ids, known)]
        self.counts = np.frombuffer(data, "<i8", n_docs, 8 * n_blocks + 9 * n_docs)

    def _read(self, start: int, length: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(length)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids number ``first`` up to but not including ``last`` of the file."""
        if first >= last:
            return np.empty(0, "<u4")
        a, b = first // BLOCK, (last - 1) // BLOCK + 1
        base = int(self.starts[a])
        data = self._read(base, int(self.starts[b]) - base)
        blocks = [unpack_block(data[self.starts[k] - base:self.starts[k + 1] - base]) for k in range(a, b)]
        return np.concatenate(blocks)[first - a * BLOCK:last - a * BLOCK]
