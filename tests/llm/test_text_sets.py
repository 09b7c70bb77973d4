"""Near duplicates, decontamination and quality against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from retentio.llm import contamination, near_duplicates, quality


def jaccard_groups(texts: list[str | None], size: int) -> dict[int, int]:
    sets = {}
    for i, t in enumerate(texts, 1):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                alike = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if alike and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_match_all_pairs(documents, sentences):
    base = sentences(1, 120).split()
    texts = [None, "", "   ", "one", "one", "ONE", sentences(2, 60), sentences(3, 60)]
    for k in range(25):  # near copies of one text, each with its own few changes, that form chains
        words = list(base)
        for j in range(k % 9):
            words[(7 * k + 13 * j) % 120] = f"w{k}x{j}"
        texts.append(" ".join(words))
    texts += [texts[8].upper(), "a b c d e f", "a b c d e f g"]
    got = near_duplicates.near_duplicate_groups(documents(texts), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == jaccard_groups(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_texts_that_share_an_id_stay_single_rows(spark, sentences):
    rows = [(1, sentences(1, 60)), (1, sentences(2, 60)), (2, sentences(1, 60)), (None, sentences(3, 60))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in got))) == ["(1, 1)", "(1, 1)", "(2, 1)", "(None, None)"]


def test_less_similar_texts_are_linked_on_request(documents, sentences):
    words = [sentences(k, 200).split() for k in range(30)]
    changed = [[f"x{i}" if i % 14 == 0 else w for i, w in enumerate(text)] for text in words]  # 15 of 200 words: two thirds alike
    texts = [" ".join(w) for pair in zip(words, changed) for w in pair]
    groups = {s: near_duplicates.near_duplicate_groups(documents(texts), words=2, similarity=s).filter("kept").count() for s in (60, 80)}
    assert groups == {60: 30, 80: 60}


def test_near_duplicates_of_nothing(no_documents):
    assert near_duplicates.near_duplicate_groups(no_documents).collect() == []


def test_contamination_matches_a_window_scan(spark, documents, sentences):
    items = [sentences(5, 40), "Short one!", None, "...", sentences(5, 40)]
    passage = items[0].split()
    texts = [sentences(6, 50) + " " + " ".join(passage[3:20]) + " " + sentences(7, 30), " ".join(passage[:12]),
             "a SHORT, one here", None, "", " ".join(passage[5:18]), " ".join([*passage[5:10], "other", *passage[11:24]])]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(items, 1)], "item_id long, text string")

    def words(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    expected = {}
    for doc_id, text in enumerate(texts, 1):
        found, hit, which = words(text), set(), set()
        for item_id, item in enumerate(items, 1):
            w = words(item)
            for run in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for i in range(len(found) - len(run) + 1):
                    if found[i:i + len(run)] == run:
                        hit.update(range(i, i + len(run)))
                        which.add(item_id)
        expected[doc_id] = (len(found), len(hit), sorted(which))
    got = contamination.contamination(documents(texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in got} == expected
    near = contamination.benchmark_matches(documents(texts), table)[0].filter("not exact")
    assert near.filter("doc_id = 7").count() > 0


def test_contamination_finds_every_near_copy_of_a_window(spark, documents, sentences):
    item = sentences(11, 13).split()
    table = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    # Made up for the test: the item with up to four words changed, at every choice of places, to words found nowhere else.
    changes = [c for n in range(5) for c in combinations(range(13), n)]
    texts = ["before " + " ".join(f"new{i}" if i in c else w for i, w in enumerate(item)) + " after" for c in changes]
    texts += [" ".join(item[3:]), " ".join(item[:10]), " ".join(item[4:])]  # cut off at either end
    got = {r.doc_id: (r["items"], r.near_items) for r in contamination.contamination(documents(texts), table).collect()}
    expected = [([5], []) if not c else ([], [5]) if len(c) <= 3 else ([], []) for c in changes]
    assert [got[i] for i in range(1, len(texts) + 1)] == expected + [([], [5]), ([], [5]), ([], [])]


def test_contamination_of_texts_made_of_few_words(spark, monkeypatch):
    """Words so common that lists are long and windows repeat, in many small parts and blocks, against a plain scan."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.choice([0, 1, 3, 6, 30, 60]))) for _ in range(60)]
    items = [" ".join(rng.choices("abcd", k=k)) for k in (2, 5, 6, 6, 8, 12)]
    ids = [None if i % 7 == 0 else i // 2 for i in range(60)]  # missing and repeated ones
    monkeypatch.setattr(contamination, "PART_BYTES", 500)
    monkeypatch.setattr(contamination, "WINDOWS_AT_ONCE", 4)
    monkeypatch.setattr(contamination, "RUNS_AT_ONCE", 50)

    def expected(text):
        words, items_hit, items_near, hit = text.split(), set(), set(), set()
        for item_id, item in enumerate(items):
            w = item.split()
            for run in [w[i:i + 6] for i in range(max(1, len(w) - 5))]:
                for start in range(1 - len(run), len(words)):
                    same = sum(0 <= start + i < len(words) and words[start + i] == x for i, x in enumerate(run))
                    if same == len(run):
                        items_hit.add(item_id)
                        hit.update(range(start, start + same))
                    elif same >= 0.75 * len(run):
                        items_near.add(item_id)
        return len(words), len(hit), sorted(items_hit), sorted(items_near - items_hit)

    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination.contamination(docs, table, window=6).collect()
    assert (sorted(str((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.near_items)) for r in got)
            == sorted(str((i, *expected(t))) for i, t in zip(ids, texts)))


def test_contamination_without_documents_or_items(spark, documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    item = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contamination.contamination(no_documents, item).collect() == []
    assert [(r.n_words, r.n_hit) for r in contamination.contamination(documents(["one two"]), none).collect()] == [(2, 0)]


def test_quality_statistics_and_outliers(documents, sentences):
    odd = " ".join(f"{w}%%%" for w in sentences(99, 60).split())
    texts = [sentences(i, 60) for i in range(30)] + [odd, None, "", "few words", "x y z a b " * 9, "same line here\n\nsame line here\n"]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(texts)).collect()}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].n_dup_lines) == (
            len(words), len(repeated), len(lines) - len(set(lines)))
    assert all(rows[i].kept for i in range(1, 31))
    assert not any(rows[i].kept for i in range(31, 37))


def test_words_between_bars_are_outliers_among_plain_texts(documents, sentences):
    plain = [sentences(i, 60) for i in range(40)]
    barred = sentences(50, 60).replace(" ", " | ")  # junk made up for the test: a sixth of its word characters are bars
    rows = {r.doc_id: r.kept for r in quality.quality_verdicts(documents([*plain, barred])).collect()}
    assert [i for i, kept in rows.items() if not kept] == [41]


def test_the_core_is_the_denser_of_two_kinds_of_texts(spark):
    """Just over half of the texts are alike; the medians lie between them and the others, which vary widely."""
    rng = random.Random(3)
    alike = [(i, 1100 + rng.randrange(100), 5.0) for i in range(110)]
    varied = [(i, int(10 ** rng.uniform(1, 2.7)), rng.uniform(5, 30)) for i in range(110, 200)]
    rows = [(i, "en", "web", n, int(n * length), 0, 0, 0) for i, n, length in alike + varied]
    columns = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_repeat_words long, n_dup_lines long"
    got = {r.doc_id: r.distance for r in quality.with_outlier_distance(spark.createDataFrame(rows, columns)).collect()}
    assert max(got[i] for i in range(110)) < sorted(got[i] for i in range(110, 200))[9]
