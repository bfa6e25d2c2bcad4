"""Fill-in-the-middle texts, shards and the source audit, against plain Python on small made-up rows."""

from __future__ import annotations

import glob
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakecurate.llm import fill_middle, shards, source_audit

DOCUMENT = "doc_id long, text string"

# ---- fill in the middle ------------------------------------------------------------------


def lines_of(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def test_line_cuts_match_a_plain_split():
    rng = random.Random(5)
    texts = ["", "\n", "no line feed", "\n\n\n", "é\nü" * 40, "\n" * 70, "x" * 5000 + "\n", None]
    texts += ["".join(rng.choices("ab\nü\x0b\x8a😀", k=rng.randint(0, 60))) for _ in range(400)]
    first, second = (np.array([rng.randrange(2**32) for _ in texts]) for _ in range(2))
    for part in (slice(None), slice(3, 200)):  # a slice of a column starts inside its bytes
        own = texts[part]
        lines, begin, end = fill_middle.line_cuts(pa.array(texts, pa.string())[part], first[part], second[part])
        for i, text in enumerate(own):
            units = lines_of(text or "")
            cuts = sorted(int(d[part][i]) % (len(units) + 1) for d in (first, second))
            assert lines[i] == len(units)
            assert [begin[i], end[i]] == [len("".join(units[:c]).encode()) for c in cuts]


def formed(docs, **options):
    result = fill_middle.fill_in_middle(docs, **options)
    return result.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form")))


def test_texts_change_as_drawn_and_come_back(spark):
    long = "".join(f"line {i}\n" for i in range(100_000))
    texts = ["one\ntwo\nthree", "a\n" * 9, "holds <M> already\nx", "", None, "almost <P\nS>\n<", "ends\n", long]
    rows = [*enumerate(texts), (1, "a\n" * 9), (None, "x\ny\n")]
    for r in formed(spark.createDataFrame(rows, DOCUMENT)).collect():
        text = r["text"] or ""
        digest = hashlib.sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        units = lines_of(text)
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
        expected = ("plain", text) if not text or "<M>" in text else ("spm", spm) if draws[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["lines"], r["form"], r["output"], r["restored"]) == (len(units), *expected, text)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if r["form"] == "plain" else (len(prefix), len(middle)))


def test_share_of_changed_texts_and_clashing_columns(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a\\nb\\nc' AS text", "id AS form", "id AS _cut")
    counts = Counter(r["form"] for r in formed(docs, percent=30, suffix_first=0).collect())
    assert set(counts) == {"plain", "psm"} and 1000 < counts["psm"] < 1400
    assert formed(spark.createDataFrame([], DOCUMENT)).collect() == []


# ---- shards ------------------------------------------------------------------------------


def placed(rows, count, scratch, name="shards"):
    result = shards.place_in_shards(rows, "size", "same", count, f"{scratch}/{name}")
    by_shard = defaultdict(list)
    for r in result.collect():
        by_shard[r["shard"]].append(r)
    for own in by_shard.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    return by_shard


def spread(by_shard, count):
    sizes = [sum(r["size"] or 0 for r in by_shard[s]) for s in range(count)]
    return max(sizes) - min(sizes), sum(sizes) / count


def test_shards_are_even_though_a_third_of_the_rows_are_equal(spark, scratch):
    rows = spark.range(30_000).selectExpr("id", "1 + pmod(hash(id), 97) AS size", "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS same")
    by_shard = placed(rows, 16, scratch)
    difference, mean = spread(by_shard, 16)
    assert sum(map(len, by_shard.values())) == 30_000 and difference <= mean / 32
    hot = [s for s, own in by_shard.items() if any(r["same"] == 0 for r in own)]
    assert sorted(hot) == list(range(min(hot), max(hot) + 1)) and len(hot) < 9


def test_small_groups_stay_together(spark, scratch):
    by_shard = placed(spark.range(20_000).selectExpr("id", "10L AS size", "id % 2000 AS same"), 8, scratch)
    homes = defaultdict(set)
    for s, own in by_shard.items():
        for r in own:
            homes[r["same"]].add(s)
    assert sum(len(h) > 1 for h in homes.values()) <= 7  # only groups on the boundary of two shards are split


def test_large_rows_are_dealt_out_first(spark, scratch):
    rng = random.Random(2)
    rows = [(i, int(rng.paretovariate(1.1) * 10), i) for i in range(500)]
    by_shard = placed(spark.createDataFrame(rows, "id long, size long, same long"), 5, scratch)
    difference, mean = spread(by_shard, 5)
    assert difference <= max(mean / 32, max(r[1] for r in rows))


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, 0, 5)] * 40, [(1, 7, 5)] * 40, [(i, 10**12, i) for i in range(3)]])
def test_shards_of_odd_tables(spark, scratch, rows):
    by_shard = placed(spark.createDataFrame(rows, "shard long, size long, same long"), 4, scratch)
    assert sum(map(len, by_shard.values())) == len(rows)
    if len(rows) == 40 and rows[0][1]:
        assert [len(by_shard[s]) for s in range(4)] == [10] * 4


def test_overfull_ranges_are_cut_again(spark):
    # Nearly all rows are tiny beside a few large ones, so samples by size alone would leave them in a few ranges.
    rows = spark.range(60_000).selectExpr("id AS _row", "IF(id % 1000 = 0, 100000000L, 0L) AS _size", "xxhash64(id) AS _key")
    sums = shards._running_sums(rows, 20)
    held = [r["count"] for r in sums.groupBy("_range").count().collect()]
    assert max(held) <= 2 * 60_000 / (20 * shards.RANGES_PER_SHARD)
    assert sums.agg(F.count_distinct("_index"), F.min("_index"), F.max("_index")).first()[:] == (60_000, 0, 59_999)


def test_written_shards_keep_their_order(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "5L AS size", "id AS same", "CAST(id AS string) AS text")
    result = shards.place_in_shards(rows, "size", "same", 6, f"{scratch}/on-the-way")
    shards.write_shards(result, f"{scratch}/written")
    assert [len(glob.glob(f"{scratch}/written/shard={s}/*.parquet")) for s in range(6)] == [1] * 6
    slots = [r["slot"] for r in spark.read.parquet(*glob.glob(f"{scratch}/written/shard=3/*.parquet")).collect()]
    assert slots == list(range(len(slots)))


# ---- source audit ------------------------------------------------------------------------


def plain_audit(rows) -> set:
    word, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = word.findall((text or "").translate(lower))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    result = set()
    for lang, seen in documents.items():
        terms, sources = [t for t, n in seen.items() if n >= 10], [s for at, s in counts if at == lang]

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(o, sum(differ(own[s][t], own[o][t]) for t in terms)) for o in sources if o != s]
            over = [(t, differ(own[s][t], whole[t])) for t in terms if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", over)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[: 10 if part == "term" else None]
                result |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


def made_up_rows(count: int, sources: int) -> list[tuple]:
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("the", "Éa", "ü", "zug", "X", "日本") for b in "abcdefghij"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(count):
        source = f"s{i % sources}" if i % 7 else None
        own = weights if i % 2 else weights[::-1]
        text = " ".join(rng.choices(words, own, k=rng.randint(0, 40))) + rng.choice(["", "\t12,x_y", "\x00Æ’"])
        rows.append((rng.choice(["en", "de", None]), source, text if i % 11 else None))
    return rows


@pytest.mark.parametrize("rows", [[], [("en", "a", None), ("en", "b", "few words"), (None, None, "")], made_up_rows(300, 4)])
def test_audit_matches_plain_counting(spark, scratch, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, block int, term string")
    result = [tuple(r) for r in source_audit.audit_sources(docs, f"{scratch}/audit").collect()]
    assert len(result) == len(set(result)) and set(result) == plain_audit(rows)


def test_level_products_in_several_column_blocks(monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_COLUMNS", 7)
    shares = np.random.default_rng(1).integers(1, 10**9, size=(40, 5))
    shares[:, 2] = shares[:, 1]
    plain = [[sum((int(p) - int(q)) ** 2 // int(p + q) for p, q in zip(shares[:, a], shares[:, b])) for b in range(5)] for a in range(5)]
    assert source_audit.level_products(shares).tolist() == plain


def test_very_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(source_audit, "SPLIT_BYTES", 5)
    monkeypatch.setattr(source_audit, "COUNTED_TERMS", 3)
    text = "enormously long words, a b c d e f g h, enormously"
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 2), pa.array(["s"] * 2), pa.array([text, "a b"])], names=["lang", "source", "text"])
    counts, documents = Counter(), Counter()
    for part in source_audit._count_terms(iter([batch])):
        for r in part.to_pylist():
            counts[r["term"].decode()] += r["occurrences"]
            documents[r["term"].decode()] += r["documents"]
    assert counts == Counter(re.findall("[a-z]+", text + " a b"))
    assert documents["enormously"] == 1 and documents["a"] == 2
