"""Exact round trips: packed ids, token files, section counts and web archives."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from retentio.llm import encoding, mixing, packing, token_counts, token_files, warc
from retentio.llm.encoding import encoder

TEXTS = ["Plain words, said twice. Plain words", None, "", "  two  spaces \n \n and\tmore ", "über 日本語 🙂 it's 12x",
         "a" * 3000, "line one\nline two\n\nlast"]


@pytest.mark.parametrize("ids", [[0], [5] * 4096, list(range(3000)), [2**32 - 1, 0, 7], [1, 2, 3] * 900 + [50000]])
def test_blocks_round_trip(ids):
    assert packing.unpack_block(packing.pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_encoding_equals_the_library(vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    for text in [*TEXTS, " ", "　 x", "a <|endoftext|> b"]:
        assert encoder(vocabulary).encode(text or "").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_common_words_are_cut_without_a_search(vocabulary, monkeypatch):
    class Counted:
        searches = 0

        def findall(self, text, pieces=encoding.PIECES):
            self.searches += 1
            return pieces.findall(text)

    monkeypatch.setattr(encoding, "PIECES", counted := Counted())
    plain, fresh = Tokenizer.from_file(vocabulary), encoding.TokenEncoder(vocabulary)
    for text in ["It ends, über. So!\nThen more;\nand más?", "It a.\n\nb \nc d\ne, f\t\ng h\x1c\ni \nj k\xa0\nl m\n", "It 's, 1. ½,\nn"]:
        assert fresh.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
        if text.startswith("It ends"):
            assert counted.searches == 1  # for the first word


def test_token_files_round_trip(documents, vocabulary, tmp_path, no_documents):
    plain = Tokenizer.from_file(vocabulary)
    manifest = token_files.write_token_files(documents(TEXTS), str(tmp_path / "ids"), vocabulary)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(manifest, docs_per_read=2).collect()}
    start = 0
    for doc_id, text in enumerate(TEXTS, 1):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    none = token_files.write_token_files(no_documents, str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(none).collect() == []


def test_section_counts_add_up(documents, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    rows = token_counts.section_token_counts(documents(TEXTS), vocabulary).collect()
    for doc_id, text in enumerate(TEXTS, 1):
        starts = [a for a, _ in plain.encode(text or "", add_special_tokens=False).offsets]
        for r in (r for r in rows if r.doc_id == doc_id):
            assert r.n_tokens == sum(r.start <= a < r.end for a in starts)


def test_archives_store_equal_pages_once(spark, tmp_path):
    pages = [(1, "http://a/x y", b"same"), (2, None, b"same"), (3, "b\r\nX: 1", b"\r\n\r\nWARC/1.1"), (4, "c", None), (5, "d", b""),
             (9, "e", b"same")]
    captures = spark.createDataFrame(pages, "page_id long, url string, payload binary")
    rows = warc.resolve(warc.read_headers(warc.write_archives(captures, str(tmp_path / "warc")))).collect()
    assert {r.page_id: (r.record_type, r.payload_bytes, r.refers_to) for r in rows} == {
        1: ("revisit", 4, 9), 2: ("revisit", 4, 9), 3: ("response", 12, None), 4: ("revisit", 0, 5), 5: ("response", 0, None),
        9: ("response", 4, None)}
    assert all(r.payload_digest == warc.payload_digest(dict((p[0], p[2]) for p in pages)[r.page_id] or b"") for r in rows)


def test_mix_meets_capped_targets(documents, sentences):
    sources = ["a"] * 10 + ["b"] * 200 + [None] * 100
    sized = mixing.with_sizes(documents([sentences(i, 20 + i % 7) for i in range(310)], sources))
    rows = mixing.apply_mix(sized, mixing.plan_mix(sized)).collect()
    total = sum(r.size for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    assert targets["a"][0] == 2 * targets["a"][1]  # the small source with the large weight is clamped
    for source, (target, _) in targets.items():
        assert abs(sum(r.copies * r.size for r in rows if r.source == source) - target) <= 14
    assert max(r.copies for r in rows) <= 2
