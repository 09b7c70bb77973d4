"""Encoding by backtracking, hard negatives and spelling variants, against the library and brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from retentio.llm import hard_negatives, sentence_pieces, spelling_variants

ALPHABET = "    aeinrst\n\té日🙂▁1=-\x00"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, documents, model):
    draw, library = random.Random(5), SentencePieceProcessor(model_file=model)
    texts = [None, "", " ", "  two  spaces ", "<s> no mark </s>", "a" * 30_000, "ab" * 5_000, " " * 999, "▁x"]
    texts += ["".join(draw.choices(ALPHABET, k=draw.randint(1, 60))) for _ in range(2000)]
    texts += ["".join(library.id_to_piece(draw.randrange(259, 32000)) for _ in range(6)).replace("▁", " ") for _ in range(2000)]
    rows = sentence_pieces.encode_documents(documents(texts), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id - 1] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def plain_negatives(rows, every):
    """All scores of all pairs."""
    rows = sorted((i, label, np.floor(256 * np.array(v, float))) for i, v, label in rows
                  if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v))
    found = []
    for anchor, own, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-int(v @ vector), i, label) for i, label, v in rows if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scores if s[2] == own][:5]:
            window = [s for s in scores if s[2] != own and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found += [(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(window, 1)]
    return sorted(found)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)  # several blocks of rows and of anchors
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.05 * draw.normal(size=8)).tolist(), i % 4) for i in range(1000)]
    rows += [(2000 + i, centres[0].tolist(), i % 2) for i in range(400)]  # one vector many times: ties
    rows += [(3000, None, 1), (3010, [1.0] * 8, None), (3020, [math.nan] * 8, 1), (3030, [None] * 8, 1), (3040, [1.0, 2.0], 1),
             (3050, [1.0, 2.0], 1), (3051, [1.0, 1.9], 2), (3060, [0.0] * 8, 1), (3070, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    got = hard_negatives.hard_negatives(vectors, every=10)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)
    assert hard_negatives.hard_negatives(vectors.limit(0)).count() == 0


def test_trees_leave_out_far_nodes():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16)) * 300
    rows = np.floor(np.repeat(centres, 100, axis=0) + draw.normal(size=(4000, 16)))
    tree, seen = hard_negatives.CoverTree(rows, np.arange(4000)), {}
    best = tree.best(rows[0], np.ones(4000, bool), 5, seen=seen)
    scores = rows @ rows[0]
    assert best == sorted((-int(s), i) for i, s in enumerate(scores))[:5]
    assert sum(len(s) for s in seen.values()) < 1000


def plain_variants(counts):
    """Every two words compared."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    others = {w: [v for v in words if near(w, v)] for w in words}
    top = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in top.items() if words[v] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants_equal_all_pairs(spark):
    draw = random.Random(8)
    long = "".join(draw.choices("abc", k=3000))
    counts = Counter({"".join(draw.choices("abß", k=draw.randint(6, 9))): draw.choice([1, 2, 3, 40, 500]) for _ in range(900)})
    counts |= Counter({"a" * k: k for k in range(5, 40)})  # every word a part of the next
    counts |= Counter({long: 30, long[:2500] + "x" + long[2501:]: 3, long[1:]: 2, long[:7] + long[8:]: 2, "ÀÿÀÿÀÿÀ": 20, "ÀÿÀÿÀÿ": 9, "ÀÿÀzÀÿÀ": 2})
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    assert set(map(tuple, spelling_variants.spelling_variants(words).collect())) == plain_variants(counts)
    assert spelling_variants.spelling_variants(words.limit(0)).count() == 0


def test_letter_runs(documents):
    found = spelling_variants.letter_runs(documents(["Ab-CÉd 1x", None, "", "ñ×y"])).collect()
    assert sorted(map(tuple, found)) == [(1, "ab"), (1, "cÉd"), (1, "x"), (4, "ñ×y")]
