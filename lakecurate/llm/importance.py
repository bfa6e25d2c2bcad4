"""Choosing documents that resemble a target, by importance resampling over hashed n-grams.

Two models give each hashed word and word pair a probability: one from target documents, one from
the whole corpus. A document's weight is the mean log ratio of the two over its n-grams. Adding
Gumbel noise and keeping the largest sums draws documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.words import combined, hashed_texts

BUCKET_BITS = 14
#: Target documents that are used to fit and to size the selection, at most.
FITTED_DOCUMENTS = 20_000
#: Share of those that the selection is sized to keep, and how much noise counts against weight.
TARGET_KEPT, TEMPERATURE = 0.999, 0.001


def _ngrams(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of some texts, and which text each is from."""
    text, shift = np.repeat(np.arange(len(at) - 1), np.diff(at)), np.uint64(64 - BUCKET_BITS)
    inside = np.flatnonzero(text[1:] == text[:-1])
    pairs = combined(np.column_stack([words[inside], words[inside + 1]]))
    return (np.append(words, pairs) >> shift).astype(np.int64), np.append(text, text[inside])


def fit_log_ratios(docs: DataFrame, target: Column) -> np.ndarray:
    """Log ratio of target to corpus probability for each bucket; ``target`` marks target documents.

    Counts cover every document. Each task adds up its own; the driver gets one row per bucket.
    """
    buckets = 2**BUCKET_BITS

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for marks, words, at in hashed_texts(batches):
            grams, text = _ngrams(words, at)
            total[0] += np.bincount(grams[marks.to_numpy(zero_copy_only=False)[text]], minlength=buckets)
            total[1] += np.bincount(grams, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), *map(pa.array, total)], names=["bucket", "target", "corpus"])

    marked = docs.select(F.coalesce(target, F.lit(False)).alias("target"), "text")
    sums = marked.mapInArrow(counts, "bucket long, target long, corpus long").groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))
    total = np.zeros((2, buckets))
    for row in sums.collect():
        total[:, row["bucket"]] = row["target"], row["corpus"]
    share = np.log((total + 1) / (total.sum(axis=1, keepdims=True) + buckets))
    return share[0] - share[1]


def importance(log_ratios: np.ndarray) -> Callable[[Column], Column]:
    """A column function: the weight of a text, 0 for one without words."""

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        means = []
        for _, words, at in hashed_texts([pa.RecordBatch.from_arrays([texts, texts], names=["id", "text"])]):
            grams, text = _ngrams(words, at)
            n = np.bincount(text, minlength=len(at) - 1)
            means.append(np.bincount(text, log_ratios[grams], minlength=len(at) - 1) / np.maximum(n, 1))
        return pa.array(np.concatenate([np.empty(0), *means]))

    return weight


def resample(docs: DataFrame, target_ids: DataFrame, folder: str, seed: int = 1) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with ``weight`` and ``kept``, replacing such columns.

    ``target_ids`` names target documents (``doc_id``); the target model is fitted on at most 20,000
    of them, in order of a hash: on one half, while the other half sets the size of the selection. As
    many documents are kept as reach the weight that 99.9% of that half reach (to within one in
    100,000). Rows that repeat an id and text are drawn alike. Null texts count as empty and weigh 0. Without target documents every document is kept. ``folder`` is a new shared
    folder for the weights of the first pass.
    """
    spark, docs = docs.sparkSession, docs.drop("weight", "kept")
    fitted = target_ids.select(F.col("doc_id").alias("_target")).where("_target is not null").distinct().orderBy(F.xxhash64("_target"), "_target").limit(FITTED_DOCUMENTS)
    marked = docs.select("doc_id", "text").join(F.broadcast(fitted), F.col("doc_id") == F.col("_target"), "left")
    # Half of the target documents fit the model; the others, new to it, show what such documents weigh.
    half, named = F.pmod(F.xxhash64("_target", F.lit(seed)), F.lit(2)), F.col("_target").isNotNull()
    weight = importance(fit_log_ratios(marked, named & (half == 0)))

    even = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(2**52)) + 0.5) / 2.0**52
    drawn = F.col("weight") - TEMPERATURE * F.log(-F.log(even))
    scored = marked.select((named & (half == 1)).alias("target"), weight("text").alias("weight"), "doc_id").select("target", "weight", drawn.alias("drawn"))
    scored.write.parquet(f"{folder}/weights")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/weights")
    least = scored.where("target").agg(F.percentile_approx("weight", 1 - TARGET_KEPT, 100_000)).first()[0]
    result = docs.withColumn("weight", weight("text"))
    if least is None:
        return result.withColumn("kept", F.lit(True))
    rejected = scored.agg(F.avg((F.col("weight") < least).cast("double"))).first()[0]
    bound = scored.agg(F.percentile_approx("drawn", rejected, 100_000)).first()[0] if rejected else float("-inf")
    return result.withColumn("kept", drawn >= bound)
