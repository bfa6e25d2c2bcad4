"""Removing repeated lines across documents, also long ones that differ by one word.

One word may differ only where it is at most a tenth of the longer line. In shorter lines, such as
headings, list items and numbers, one word makes another line, so they repeat only when equal.

Two lines are within one word of each other (a word added, removed or replaced) exactly when
leaving out at most one word of each gives the same text. So each line gives a hashed key for every
such variant, and equal keys name the lines to compare. All lines that lose the same word place to
one variant are near each other, so the earliest of them stands for all; no pairs are formed.

Only long lines that share their first or last half with another line can have a near partner; others
give no variants. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.operators.key_filter import matches, possible_matches

#: Words that the longer of two lines has at least if they may differ by one.
LEAST_WORDS = 10


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with words in them: their document, place, and text with single spaces."""
    # White space is replaced before the cut: after it, the filter would have each line's done twice.
    text = F.coalesce(F.col("text"), F.lit(""))
    # Most texts have single spaces only. Looking for others is several times faster than the pattern.
    uneven = reduce(or_, [F.contains(text, F.lit(s)) for s in ("  ", "\t", "\x0B", "\f", "\r")])
    text = F.when(uneven, F.regexp_replace(text, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")).otherwise(text)
    cut = docs.select(F.col("doc_id").alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "raw"))
    return cut.select("doc", "line", F.trim("raw").alias("words")).where("words != ''")


def _identity(words: Column) -> Column:
    """128 bits that stand for a line's text."""
    return F.struct(F.xxhash64(words).alias("a"), F.xxhash64(F.lit("line"), words).alias("b"))


def _half_keys(words: Column) -> Column:
    """Hashes of a line's first and last half, for partners of its own length and one word longer.

    Of two lines within one word, the longer one having n words, (n - 1) // 2 words at the start or
    at the end are the same. There are no keys for partners that would both be too short to differ.
    """
    n = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1
    keys = []
    for longest in (n, n + 1):
        half = F.floor((longest - 1) / 2).cast("int")
        keys += [F.xxhash64(longest, F.lit("first"), F.call_function("substring_index", words, F.lit(" "), half)),
                 F.xxhash64(longest, F.lit("last"), F.call_function("substring_index", words, F.lit(" "), -half))]
    needed = F.when(n >= LEAST_WORDS, 4).when(n == LEAST_WORDS - 1, 2).otherwise(0)
    return F.slice(F.array(*keys), 5 - needed, needed)


def _variants(texts: DataFrame) -> DataFrame:
    """A key for each line as it is (``cut`` 0) and, if it is long enough, without each of its words (``cut`` from 1).

    A key combines the hashes of the words that are left with their places, so it costs the same for
    every variant, however long the line is.
    """
    line = Window.partitionBy("doc", "line").orderBy("cut")
    words = texts.select("doc", "line", F.posexplode(F.split("words", " ")).alias("at", "word")).select(
        "doc", "line", (F.col("at") + 1).alias("cut"), F.xxhash64("word", F.col("at") + 1).alias("stays"), F.xxhash64("word", "at").alias("moves")
    )
    before = F.coalesce(F.bit_xor("stays").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.coalesce(F.bit_xor("moves").over(line.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    n = F.count("*").over(Window.partitionBy("doc", "line"))
    place = F.struct("doc", "line")
    without = words.withColumn("n", n).select(place.alias("place"), "cut", "n", F.xxhash64(F.col("n") - 1, before.bitwiseXOR(after)).alias("key"))
    without = without.where(F.col("n") >= LEAST_WORDS).drop("n")
    whole = words.groupBy("doc", "line").agg(F.bit_xor("stays").alias("all"), F.count("*").alias("n"))
    return without.unionByName(whole.select(place.alias("place"), F.lit(0).alias("cut"), F.xxhash64("n", "all").alias("key")))


def _nearest(variants: DataFrame) -> DataFrame:
    """For each line the earliest one that shares a variant with it: ``place``, ``cut``, ``first``, ``first_cut``.

    Lines that give a key by losing their word at the same place differ in that word alone. Any other
    match within one word is between a line as it is and one that loses a word.
    """
    by_cut = variants.groupBy("key", "cut").agg(F.min("place").alias("least"), F.count("*").alias("n"))
    whole = F.struct("least", "cut")
    by_key = by_cut.groupBy("key").agg(F.min(whole).alias("any"), F.min(F.when(F.col("cut") == 0, whole)).alias("whole"), F.sum("n").alias("n")).where("n > 1")
    same_cut = by_cut.join(by_key.drop("n"), "key").select(
        "key", "cut", F.when(F.col("cut") == 0, F.col("any")).otherwise(F.least(whole, "whole")).alias("match")
    )
    found = variants.join(same_cut, ["key", "cut"]).where("match.least < place")
    best = found.groupBy("place").agg(F.min(F.struct("match", "cut")).alias("best"))
    return best.select("place", "best.cut", F.col("best.match.least").alias("first"), F.col("best.match.cut").alias("first_cut"))


def _confirmed(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Matches whose lines really are equal without the words that they lose."""
    places = near.select("place").union(near.select("first")).distinct()
    own = possible_matches(texts.select(F.struct("doc", "line").alias("place"), F.col("words").alias("own")), places, "place")
    first = own.select(F.col("place").alias("first"), F.col("own").alias("other"))
    left = lambda words, cut: F.when(cut == 0, words).otherwise(F.concat(F.slice(words, 1, F.greatest(cut - 1, F.lit(0))), F.slice(words, cut + 1, F.size(words))))
    both = near.join(own, "place").join(first, "first")
    return both.where(left(F.split("own", " "), F.col("cut")) == left(F.split("other", " "), F.col("first_cut"))).select("place", "first")


def repeated_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Lines to leave out: ``doc_id``, ``line`` (from 0), and the earlier line that they repeat.

    Lines are in order of (doc_id, line). A line is left out if an earlier one has the same words, or
    if the longer of the two has at least ten words and one word added, removed or replaced makes them
    equal: ``first_doc_id`` and ``first_line`` name the earliest line found so, ``edits`` is 0 or 1. Lines without words always stay; a null text has none, and a null
    doc_id comes first. Rows that share a doc_id, or have none, count as one document: lines at the same place in them are not told apart. ``folder`` is a new shared folder for intermediate tables.
    """
    spark = docs.sparkSession
    place = F.struct("doc", "line")

    # Each line's place and hashes, without its text.
    seen = _lines(docs).select(place.alias("place"), _identity(F.col("words")).alias("same"), _half_keys(F.col("words")).alias("halves"))
    seen.write.parquet(f"{folder}/seen")
    seen = spark.read.schema(seen.schema).parquet(f"{folder}/seen")

    # One row per distinct line: where it first occurs, how often, and its half keys.
    seen.groupBy("same").agg(F.min("place").alias("place"), F.count("*").alias("n"), F.min("halves").alias("halves")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    # Distinct lines that share a half with another one, with their text.
    halves = distinct.select("place", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    halves.join(shared, "half", "left_semi").select("place").distinct().write.parquet(f"{folder}/places")
    partners = spark.read.parquet(f"{folder}/places")
    matches(_lines(docs).withColumn("place", place), partners, "place").drop("place").write.parquet(f"{folder}/partners")
    texts = spark.read.parquet(f"{folder}/partners")

    _variants(texts).write.parquet(f"{folder}/variants")
    _nearest(spark.read.parquet(f"{folder}/variants")).write.parquet(f"{folder}/nearest")
    near = _confirmed(spark.read.parquet(f"{folder}/nearest"), texts)

    # Every occurrence of a line that has an earlier one like it.
    repeated = distinct.drop("halves").join(near, "place", "left").where("n > 1 or first is not null")
    found = seen.select(F.col("place").alias("at"), "same").join(repeated, "same").where("at != place or first is not null")
    first = F.coalesce("first", "place")
    return found.select(
        F.col("at.doc").alias("doc_id"), F.col("at.line").alias("line"), first["doc"].alias("first_doc_id"), first["line"].alias("first_line"), F.col("first").isNotNull().cast("int").alias("edits")
    )


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` found taken out of their texts."""
    docs = docs.drop("_doc", "_drop")
    drop = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_drop"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_drop", i))
    joined = docs.join(drop, docs["doc_id"].eqNullSafe(drop["_doc"]), "left")
    return joined.withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).select(*docs.columns)
