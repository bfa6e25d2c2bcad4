"""Sampling documents so that sources, languages and topics get their target shares of the words.

Iterative proportional fitting ("raking") scales the words of each combination of source, language
and topic until the sums match all three targets. What is left of a combination, divided by what
there is, is the probability with which each of its documents is drawn. Every source, language and topic
has its own target, however many there are: the combinations stay a table, and Spark forms the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.llm.words import hashed_texts

DIMENSIONS = ("source", "lang", "topic")
#: A target share is the present share to this power, which lifts small values and lowers large ones.
EVENNESS = 0.8
#: Share of all words that the mix keeps.
WORDS_KEPT = 0.9
#: Topics (a power of two), hash classes of words in a document's profile, and steps that move the topics after each split.
TOPICS, PROFILE, STEPS = 8, 64, 4
#: Rounds of raking. Sums are then within a few percent of their targets. Where words run short more rounds bring them
#: no closer, but starve some combinations for others. Each job runs so many rounds.
ROUNDS, ROUNDS_OF_A_JOB = 8, 2


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of texts, and unit profiles: how often words of each of 64 hash classes occur."""
    counts, profiles = [np.empty(0, np.int64)], [np.empty((0, PROFILE), np.float32)]
    for _, words, at in hashed_texts([pa.RecordBatch.from_arrays([texts, texts], names=["id", "text"])]):
        n = len(at) - 1
        cell = np.repeat(np.arange(n), np.diff(at)) * PROFILE + (words % np.uint64(PROFILE)).astype(np.int64)
        profile = np.sqrt(np.bincount(cell, minlength=n * PROFILE).reshape(n, PROFILE))
        profiles.append((profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)).astype(np.float32))
        counts.append(np.diff(at))
    return np.concatenate(counts), np.concatenate(profiles)


def _nearest(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The topic of each profile."""
    return (profiles.astype(float) @ centres.T).argmax(axis=1)


def _described(texts: pa.Array) -> pa.Array:
    counts, profiles = _profiles(texts)
    return pa.StructArray.from_arrays([pa.array(counts), pa.array([p.tobytes() for p in profiles], pa.binary())], names=["words", "profile"])


def _unpacked(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.float32).reshape(-1, PROFILE)


def _centre_sums(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The sum of all profiles nearest to each centre; each task adds up its own, and only sums reach the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape)
        for batch in batches:
            rows = _unpacked(batch.column(0))
            np.add.at(total, _nearest(rows, centres), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    total = np.zeros(centres.size)
    for row in profiles.select("profile").mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[row["cell"]] = row["total"]
    return total.reshape(centres.shape)


def fit_topics(profiles: DataFrame) -> np.ndarray:
    """Centres of lexical topics, fitted on the profiles of all documents.

    One centre is split in two along fixed directions, and again, until there are enough; after each
    split the centres move to the mean of the documents nearest to them.
    """
    unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    centres = unit(_centre_sums(profiles, np.ones((1, PROFILE))))
    while len(centres) < TOPICS:
        lean = np.random.default_rng(len(centres)).choice([-0.05, 0.05], PROFILE)
        centres = unit(np.vstack([centres * (1 + lean), centres * (1 - lean)]))
        for _ in range(STEPS):
            sums = _centre_sums(profiles, centres)
            centres = np.where(sums.any(axis=1, keepdims=True), unit(sums), centres)
    return centres


def _topic_of(centres: np.ndarray) -> Callable[[Column], Column]:
    """A column function: the number of the topic nearest to a profile."""

    @F.arrow_udf("int")
    def topic(profiles: pa.Array) -> pa.Array:
        return pa.array(_nearest(_unpacked(profiles), centres).astype(np.int32))

    return topic


def _even_factors(cells: DataFrame, evenness: float, kept: float) -> list[float]:
    """For each dimension the factor that makes the targets add up to the share ``kept`` of all words.

    A value of present share s has the target ``min(s, factor * s ** evenness)``. Four passes over the table narrow the factor down.
    """
    low, width, tried = [0.0] * len(DIMENSIONS), 1.0, 32  # shares are at most 1, so their power is no smaller: factors lie in 0 to 1
    present = F.array(*[F.struct(F.lit(i).alias("dimension"), F.col(f"_{d}").alias("present")) for i, d in enumerate(DIMENSIONS)])
    values = cells.select("weight", F.inline(present)).groupBy("dimension", "present").agg((F.sum("weight") / F.col("present")).alias("count"))
    for _ in range(4):
        width /= tried
        factor = F.get(F.array(*map(F.lit, low)), F.col("dimension")) + F.col("step") * width
        with_factor = values.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(tried - 1)))).withColumn("target", F.col("count") * _target(F.col("present"), factor, evenness))
        short = with_factor.groupBy("dimension", "step").agg(F.sum("target").alias("sum")).where(F.col("sum") < kept)
        steps = {r["dimension"]: r["step"] for r in short.groupBy("dimension").agg(F.max("step").alias("step")).collect()}
        low = [at + steps.get(i, 0) * width for i, at in enumerate(low)]
    return [at + width for at in low]


def _target(present: Column, factor: Column, evenness: float) -> Column:
    return F.least(present, factor * F.pow(present, F.lit(evenness)))


def rake(cells: DataFrame, folder: str, evenness: float = EVENNESS, kept: float = WORDS_KEPT) -> DataFrame:
    """The part of each combination's ``words`` that a mix keeps: ``source``, ``lang``, ``topic``, ``part`` (0 to 1).

    Target shares are ``min(s, factor * s ** evenness)`` for a present share s, with a factor for each dimension that
    keeps the share ``kept`` of all words. No combination is raised, so where words run short
    the result is as close as the rounds bring it. Combinations without words are left out. ``folder`` is a new shared folder.
    """
    spark, total = cells.sparkSession, max(cells.agg(F.sum("words")).first()[0] or 0, 1)
    over = {d: Window.partitionBy(d) for d in DIMENSIONS}
    cells = cells.where("words > 0").withColumn("weight", F.col("words") / total)
    cells = cells.select(*DIMENSIONS, "weight", *[F.sum("weight").over(w).alias(f"_{d}") for d, w in over.items()])
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    factors = _even_factors(cells, evenness, kept)
    cells = cells.select(*DIMENSIONS, "weight", *[_target(F.col(f"_{d}"), F.lit(f), evenness).alias(f"_{d}") for d, f in zip(DIMENSIONS, factors)], F.col("weight").alias("left"))
    for done in range(0, ROUNDS, ROUNDS_OF_A_JOB):
        for _ in range(ROUNDS_OF_A_JOB):
            for d, w in over.items():
                cells = cells.withColumn("left", F.least("weight", F.col("left") * F.col(f"_{d}") / F.sum("left").over(w)))
        cells.write.parquet(f"{folder}/rounds={done}")
        cells = spark.read.schema(cells.schema).parquet(f"{folder}/rounds={done}")
    return cells.select(*DIMENSIONS, (F.col("left") / F.col("weight")).alias("part"))


def mixed_documents(docs: DataFrame, folder: str, seed: int = 1) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``, ``lang``, others) with how each fares in the mix.

    Adds ``words``, ``topic``, ``probability`` and ``kept``, replacing such columns. Targets follow ``rake``; a null
    value is a value like any other. A document's draw depends only on its id, so repeated rows are drawn alike.
    Texts without words, null ones too, have topic -1 and are always kept. ``folder`` is a new shared folder for
    profiles (256 bytes for each document) and sums.
    """
    spark = docs.sparkSession
    docs = docs.drop("words", "topic", "probability", "kept", "_text", "_part", *[f"_{d}" for d in DIMENSIONS])
    described = F.arrow_udf(_described, "words long, profile binary")
    profiles = docs.select("source", "lang", described("text").alias("_text")).select("source", "lang", "_text.words", "_text.profile")
    profiles.write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(profiles.schema).parquet(f"{folder}/profiles").where("words > 0")
    topic_of = _topic_of(fit_topics(profiles))
    cells = profiles.withColumn("topic", topic_of("profile")).groupBy(*DIMENSIONS).agg(F.sum("words").alias("words"))
    parts = rake(cells, folder).select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], F.col("part").alias("_part"))

    keyed = docs.withColumn("_text", described("text")).withColumns({"words": F.col("_text.words"), "topic": F.when(F.col("_text.words") > 0, topic_of("_text.profile")).otherwise(-1)})
    same = [keyed[d].eqNullSafe(parts[f"_{d}"]) for d in DIMENSIONS]
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit("mix"), F.col("doc_id")), F.lit(2**52)) / 2.0**52
    joined = keyed.join(parts, same, "left").withColumn("probability", F.coalesce("_part", F.lit(1.0)))
    return joined.withColumn("kept", drawn < F.col("probability")).drop("_text", "_part", *[f"_{d}" for d in DIMENSIONS])
