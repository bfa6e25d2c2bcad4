"""How far the sources of a language differ in their words: a divergence per pair of sources, and the words behind it.

Every source gives each word of its language a share (in billionths) that depends only on how often the
word occurs there. So for two sources it is enough to know how many words have one level in the
first and another in the second. These joint tables come from matrix products: words are rows, each
level of each source is a column that holds a one for the words at that level, and the product of the
matrix's transpose with the matrix counts the words for every two levels. Blocks of words are
multiplied in separate tasks, their counts are priced there, and Spark adds up the prices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DOCUMENTS, SHOWN_TERMS, BILLION = 10, 10, 1_000_000_000
#: Words of one matrix block, and columns of one product.
BLOCK_TERMS, BLOCK_COLUMNS = 1024, 2048
#: Distinct words that a task counts before it hands its counts on, and text bytes that it splits at once.
COUNTED_TERMS, SPLIT_BYTES = 300_000, 4_000_000

#: Bytes of words: ASCII letters, lower-cased, and all of other characters. Anything else separates words.
_WORD_BYTES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("occurrences", pa.int64()), ("documents", pa.int64())])


def _split(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of a bounded size."""
    text, at = text.translate(_WORD_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word in each group, added up as far as memory allows."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in groups.items():
            n, terms = len(documents), list(documents)
            columns = [[lang] * n, [source] * n, terms, [occurrences[t] for t in terms], list(documents.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)
        groups.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
            occurrences, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            before, own = len(documents), set()
            for words in _split(text.as_py()):
                occurrences.update(words)
                own.update(words)
            documents.update(own)
            size += len(documents) - before
            if size > COUNTED_TERMS:
                yield from counted()
                size = 0
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A word's smoothed share of all words, in billionths and from 1 on, exactly."""
    return (F.lit(1) + F.call_function("div", F.lit(BILLION).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)"), (total + 2 * terms).cast("decimal(19,0)"))).cast("long")


def _difference(p: Column, q: Column) -> Column:
    """What a word with shares p and q adds to the divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def level_products(shares: np.ndarray) -> np.ndarray:
    """The summed differences of all pairs of columns of ``shares`` (words by sources).

    Each entry counts once in the matrix of indicator columns, one for each level of each source. Products of
    such columns are whole numbers up to the number of words, which floats hold exactly.
    """
    terms, sources = shares.shape
    levels, column = np.unique((np.arange(sources, dtype=np.int64) << 32) | shares, return_inverse=True)
    column = column.reshape(terms, sources)
    owner, price = levels >> 32, levels & 0xFFFFFFFF
    result = np.zeros((sources, sources), np.int64)

    def indicators(first: int) -> tuple[np.ndarray, slice]:
        own = slice(first, min(first + BLOCK_COLUMNS, len(levels)))
        ones = np.zeros((terms, own.stop - first), np.float32)
        row, source = np.nonzero((column >= first) & (column < own.stop))
        ones[row, column[row, source] - first] = 1
        return ones, own

    for first in range(0, len(levels), BLOCK_COLUMNS):
        left, a = indicators(first)
        for second in range(first, len(levels), BLOCK_COLUMNS):
            right, b = (left, a) if second == first else indicators(second)
            together = left.T @ right
            i, j = np.nonzero(together)
            p, q = price[a][i], price[b][j]
            value = together[i, j].astype(np.int64) * ((p - q) ** 2 // (p + q))
            np.add.at(result, (owner[a][i], owner[b][j]), value)
            if second != first:
                np.add.at(result, (owner[b][j], owner[a][i]), value)
    return result


def _priced_block(key: tuple, counted: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over one block of its words."""
    lang, sources = key[0].as_py(), groups["source"].combine_chunks()
    term = counted["term"].combine_chunks().dictionary_encode()
    shares = np.tile(groups["absent"].to_numpy(), (len(term.dictionary), 1))
    place = {s: i for i, s in enumerate(sources.to_pylist())}
    shares[term.indices.to_numpy(), [place[s] for s in counted["source"].to_pylist()]] = counted["share"].to_numpy()
    values = level_products(shares)
    one, other = np.divmod(np.arange(values.size), len(sources))
    return pa.table({"lang": pa.array([lang] * values.size, pa.string()), "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": values.ravel()})


def audit_sources(docs: DataFrame, folder: str) -> DataFrame:
    """How each (``lang``, ``source``) group of ``docs`` (with ``text``) differs from the others of its language.

    Words are runs of letters, where every character beyond ASCII is a letter and only A-Z is
    lower-cased; those in fewer than 10 documents of a language are left out. Null texts, languages and sources
    count as empty. A word's share in a group is ``1 + floor(10**9 * (count + 2) / (N + 2 * V))`` for N occurrences of V words,
    and shares p and q differ by ``floor((p - q)**2 / (p + q))``; all sums are exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by falling value, then item): part ``pair``
    has one row for each other source of the language, part ``term`` the ten words that are most
    overrepresented against the whole language. Repeated rows count each time. ``folder`` is a new shared folder for the counts.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term binary, occurrences long, documents long")
    counts.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    # Words of each language with their block: as many blocks as it takes, of words that are about equally frequent.
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    terms = terms.withColumn("class", F.floor(F.log2("lang_n")).cast("int"))
    classes = terms.groupBy("lang", "class").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("blocks"))
    terms = terms.join(classes, ["lang", "class"]).select("lang", "term", "lang_n", "class", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    counts.drop("documents").join(terms, ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    priced = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    blocks = spark.read.parquet(f"{folder}/kept").select("lang", "class", "block").distinct()
    absent = groups.where("terms > 0").withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))).join(blocks, "lang")
    key = ["lang", "class", "block"]
    sums = priced.select(*key, "term", "source", "share").groupBy(*key).cogroup(absent.select(*key, "source", "absent").groupBy(*key)).applyInArrow(
        _priced_block, "lang string, source string, item string, value long"
    )
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sources = groups.select("lang", "source")
    pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    p, q = F.col("share"), F.col("lang_share")
    over = priced.withColumn("lang_share", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where(p > q)
    over = over.select("lang", "source", F.col("term").cast("string").alias("item"), _difference(p, q).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").union(ranked(over, "term").where(F.col("rank") <= SHOWN_TERMS))
