"""Deduplication, weighting and mixing of documents, against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecurate.llm import exact_text, importance, mixing, near_lines, near_text

DOCUMENT = "doc_id long, text string"


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


# ---- exact copies ------------------------------------------------------------------------


def exact(spark, rows, scratch):
    docs = spark.createDataFrame(rows, DOCUMENT)
    return exact_text.exact_duplicates(docs, exact_text.one_spaced(F.col("text")), f"{scratch}/exact")


def test_exact_copies_match_a_plain_grouping(spark, scratch):
    long = "shared beginning of many texts " * 300
    texts = ["a  b", "a\tb", "a b", None, "", " ", "x" * 64, "x" * 65, "x" * 64, long, long + "!", long, long[:-9] + "different", "x" * 2112, "x" * 2112]
    rows = list(enumerate(texts))
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact(spark, rows, scratch).collect()}
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert got == {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_exact_copies_keep_one_of_repeated_rows(spark, scratch):
    rows = [(1, "same"), (1, "same"), (None, "same"), (2, "other"), (2, "third"), (None, None)]
    result = exact(spark, rows, scratch)
    kept = result.where("kept").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "same"), (2, "other"), (2, "third"), (None, None)], key=str)


def test_exact_copies_of_an_empty_table(spark, scratch):
    assert exact(spark, [], scratch).collect() == []


def test_exact_copies_with_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "a", True, 5), (2, "a", True, 6)], "doc_id long, text string, kept boolean, _next int")
    result = exact_text.exact_duplicates(docs, F.col("text"), f"{scratch}/exact")
    assert [r["doc_id"] for r in result.where("kept").collect()] == [1]


# ---- near copies -------------------------------------------------------------------------


def in_common(a: list, b: list) -> int:
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def plain_similarity(a: list, b: list) -> float:
    m = in_common(a, b)
    return m / (len(a) + len(b) - m) if a or b else 1.0


def test_very_long_texts_align_in_seconds():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**32, 1_000_000, dtype=np.uint64).astype(np.uint32)
    b = np.delete(a, rng.choice(len(a), 20, replace=False))
    b[rng.choice(len(b), 20, replace=False)] = 7
    start = time.perf_counter()
    assert near_text.aligned_similarity(a, b) == pytest.approx(999_960 / 1_000_020, abs=1e-6)
    assert near_text.aligned_similarity(a, rng.permutation(a)[:900_000] + 1) == 0.0
    assert time.perf_counter() - start < 30


def test_narrow_bands_find_the_best_alignment():
    rng = random.Random(6)
    for _ in range(40):
        a = [rng.randint(0, rng.choice([5, 5000])) for _ in range(rng.randint(500, 900))]
        b = list(a)
        for _ in range(rng.randint(0, 90)):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 2)] = [rng.randint(0, 5000)] * rng.randint(0, 2)
        want = plain_similarity(a, b)
        got = near_text.aligned_similarity(np.array(a, np.uint32), np.array(b, np.uint32))
        assert got == pytest.approx(want if want >= 0.8 else 0.0)


def test_banded_alignment_equals_plain_alignment():
    rng = random.Random(3)
    for _ in range(500):
        a = [rng.randint(0, rng.choice([3, 50])) for _ in range(rng.randint(0, 40))]
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            b.insert(rng.randint(0, len(b)), rng.randint(0, 9))
            del b[rng.randint(0, len(b) - 1)]
        expected = plain_similarity(a, b)
        got = near_text.aligned_similarity(np.array(a, dtype="<u4"), np.array(b, dtype="<u4"))
        assert got == pytest.approx(expected if expected >= 0.8 else 0.0)


@pytest.mark.parametrize("block_words", [1_000_000, 100])
def test_near_copies_match_brute_force(spark, scratch, monkeypatch, block_words):
    monkeypatch.setattr(near_text, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    texts: list[str | None] = []
    for _ in range(12):
        words = made_up_words(rng, rng.randint(60, 200))
        texts.append(" ".join(words))
        for changes in (1, 2, 3, 9):
            changed = list(words)
            for _ in range(changes):
                changed[rng.randrange(len(changed))] = "changed" + str(rng.random())
            texts.append(" ".join(changed))
    texts += [texts[0], "two words", "Two  words", "two other", None, "", "word " * 3000]
    shingled = []
    for text in texts:
        words = (text or "").lower().split()
        shingled.append([tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else [])
    classes = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if min(len(shingled[i]), len(shingled[j])) >= 0.8 * max(len(shingled[i]), len(shingled[j])) and plain_similarity(shingled[i], shingled[j]) >= 0.8:
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "null id")], DOCUMENT)
    got = {r["doc_id"]: r["class_id"] for r in near_text.near_duplicates(docs, f"{scratch}/near").collect()}
    assert got == dict(enumerate(classes)) | {None: None}


def test_short_near_copies_are_found(spark, scratch):
    rng, texts, near = random.Random(8), [], []
    for n in [*range(6, 41)] * 4:
        words = made_up_words(rng, n)
        changed = words[: n - rng.randint(1, 1 + n // 8)]
        a, b = ([tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] for w in (words, changed))
        near.append(plain_similarity(a, b) >= 0.8)
        texts += [" ".join(words), " ".join(changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    got = {r["doc_id"]: r["class_id"] for r in near_text.near_duplicates(docs, f"{scratch}/near").collect()}
    assert sum(near) > 90 and [got[2 * i + 1] == 2 * i for i in range(len(near))] == near


def test_one_document_of_each_near_class_stays(spark, scratch):
    text = " ".join(made_up_words(random.Random(1), 100))
    docs = spark.createDataFrame([(4, text, 1), (7, text + " more", 1), (4, text, 1), (9, "else", 2), (None, "x", 3)], DOCUMENT + ", _again int")
    stay = near_text.without_near_duplicates(docs, f"{scratch}/near")
    assert sorted(r["doc_id"] or 0 for r in stay.collect()) == [0, 4, 9]


def test_near_copies_of_an_empty_table(spark, scratch):
    assert near_text.near_duplicates(spark.createDataFrame([], DOCUMENT), f"{scratch}/near").collect() == []


# ---- repeated lines ----------------------------------------------------------------------


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether lines are equal, or differ by one word that is at most a tenth of the longer one."""
    if a == b:
        return True
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1 or len(longer) < 10:
        return False
    return any(longer[:i] + longer[i + 1 :] == (shorter if len(shorter) < len(longer) else shorter[:i] + shorter[i + 1 :]) for i in range(len(longer)))


def test_repeated_lines_match_brute_force(spark, scratch):
    rng = random.Random(11)
    pool = [[rng.choice("abc") for _ in range(rng.randint(1, 6))] for _ in range(60)] + [made_up_words(rng, 30) for _ in range(5)]
    pool += [words[:n] for words in [made_up_words(rng, 12) for _ in range(4)] for n in range(7, 13)]
    texts: list[str | None] = []
    for _ in range(25):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(pool))
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "z"
            lines.append("  ".join(words) if rng.random() < 0.1 else " ".join(words))
        texts.append("\n".join([*lines, ""]))
    texts.append(None)
    rows = [(i, text) for i, text in enumerate(texts)]
    seen: list[tuple[int, int, list[str]]] = []
    expected = {}
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            words = line.split()
            if words:
                first = next(((d, m) for d, m, other in seen if within_one_word(words, other)), None)
                if first:
                    expected[i, n] = first
                seen.append((i, n, words))
    docs = spark.createDataFrame(rows, DOCUMENT)
    found = near_lines.repeated_lines(docs, f"{scratch}/lines")
    got = {(r["doc_id"], r["line"]): (r["first_doc_id"], r["first_line"]) for r in found.collect()}
    assert got == expected
    cleaned = {r["doc_id"]: r["text"] for r in near_lines.without_lines(docs, found).collect()}
    assert cleaned == {i: text if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in expected) for i, text in rows}


def test_short_lines_that_differ_stay(spark, scratch):
    texts = ["Yes\nSummary\nChapter 1\n- buy milk", "No\nSummary\nChapter 2\n- buy bread", "one two three four five six seven eight nine ten", "one two three four five six seven eight nine 10"]
    found = near_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCUMENT), f"{scratch}/lines")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0, 1, 0), (3, 0, 2, 0, 1)]


def test_lines_are_equal_whatever_white_space_they_have(spark, scratch):
    texts = ["one two", "one  two", "one\ttwo", "one\x0Btwo", "one\ftwo", "one two\r", " one \t two ", "one\u00a0two", None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    found = near_lines.repeated_lines(docs, f"{scratch}/lines")
    assert sorted(map(tuple, found.collect())) == [(i, 0, 0, 0, 0) for i in range(1, 7)]


# ---- importance and mixing ---------------------------------------------------------------


def test_resampling_tells_unseen_good_from_bad_documents(spark, scratch):
    rng = random.Random(2)
    good, bad = made_up_words(rng, 300), made_up_words(rng, 300)
    rows = [(i, " ".join(rng.choices(good if i % 4 else bad, k=80)), i) for i in range(800)]
    rows += [(1000, None, 0), (1001, "", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT + ", weight int")
    target = spark.createDataFrame([(i,) for i in range(0, 400) if i % 4], "doc_id long")
    result = {r["doc_id"]: r["kept"] for r in importance.resample(docs, target, f"{scratch}/weights").collect()}
    unseen = range(400, 800)
    assert np.mean([result[i] for i in unseen if i % 4]) > 0.97
    assert np.mean([result[i] for i in unseen if not i % 4]) < 0.05
    assert len(result) == 802


def test_resampling_without_targets_keeps_all(spark, scratch):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], DOCUMENT)
    result = importance.resample(docs, spark.createDataFrame([], "doc_id long"), f"{scratch}/weights")
    assert [r["kept"] for r in result.collect()] == [True, True]


def plain_rake(words: dict, evenness: float, kept: float) -> dict:
    """The part of each cell's words that stays, by plain loops."""
    total = sum(words.values())
    cells, axes = {c: n / total for c, n in words.items()}, range(3)
    left, targets = dict(cells), []
    for axis in axes:
        present: dict = {}
        for c, n in cells.items():
            present[c[axis]] = present.get(c[axis], 0) + n
        low, high = 0.0, 1.0
        for _ in range(60):
            factor = (low + high) / 2
            low, high = (factor, high) if sum(min(s, factor * s**evenness) for s in present.values()) < kept else (low, factor)
        targets.append({v: min(s, high * s**evenness) for v, s in present.items()})
    for _ in range(mixing.ROUNDS):
        for axis in axes:
            sums: dict = {}
            for c, n in left.items():
                sums[c[axis]] = sums.get(c[axis], 0) + n
            left = {c: min(cells[c], n * targets[axis][c[axis]] / sums[c[axis]]) for c, n in left.items()}
    return {c: left[c] / cells[c] for c in cells}


def test_every_one_of_many_sources_is_raked_to_its_own_target(spark, scratch):
    rng = random.Random(8)
    words = {(f"s{i}" if i else None, lang, topic): int(1000 * rng.paretovariate(0.8)) for i in range(150) for lang in ("en", None, "fr") for topic in range(3) if rng.random() < 0.8}
    cells = spark.createDataFrame([(*c, n) for c, n in words.items()], "source string, lang string, topic int, words long")
    got = {(r["source"], r["lang"], r["topic"]): r["part"] for r in mixing.rake(cells, f"{scratch}/rake").collect()}
    want = plain_rake(words, mixing.EVENNESS, mixing.WORDS_KEPT)
    assert got.keys() == want.keys() and max(abs(got[c] - want[c]) for c in want) < 1e-3
    assert sum(got[c] * words[c] for c in words) / sum(words.values()) == pytest.approx(0.9, abs=0.01)


def test_documents_of_unlike_words_have_unlike_topics(spark, scratch):
    rng = random.Random(9)
    vocabularies = [made_up_words(rng, 30) for _ in range(2)]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2], k=80)), "s", "en") for i in range(400)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, DOCUMENT + ", source string, lang string"), f"{scratch}/mix").collect()
    topics = [{r["topic"] for r in mixed if r["doc_id"] % 2 == half} for half in (0, 1)]
    assert topics[0] and topics[1] and not topics[0] & topics[1]


def test_mix_follows_its_targets(spark, scratch):
    rng = random.Random(4)
    rows = [(i, " ".join(made_up_words(rng, 50)), "big" if i % 10 else f"small{i % 3}", "en" if i % 5 else None, i) for i in range(3000)]
    rows += [(9000, None, None, None, 0), (9001, "", "big", "en", 0)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, DOCUMENT + ", source string, lang string, words int"), f"{scratch}/mix").cache()
    assert mixed.count() == len(rows)
    total, kept = (mixed.agg(F.sum("words")).first()[0], mixed.where("kept").agg(F.sum("words")).first()[0])
    assert kept / total == pytest.approx(0.9, abs=0.03)
    shares = {r["big"]: r["share"] for r in mixed.groupBy((F.col("source") == "big").alias("big")).agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[False] > 0.95 > shares[True]


def test_mix_of_an_empty_table(spark, scratch):
    assert mixing.mixed_documents(spark.createDataFrame([], DOCUMENT + ", source string, lang string"), f"{scratch}/mix").collect() == []
