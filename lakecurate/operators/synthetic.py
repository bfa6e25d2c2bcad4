"""Reproducible fault injection, for exercising the pipeline at scale.

Every random choice is a draw from the md5 of (seed, field, row id), so the same seed gives the
same rows under any number of partitions. Row ids must identify rows
independently of how they are stored and split: ``with_row_id`` makes them from the rows' content.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.operators.approx import kth_smallest, seeded_uniform_bits

_BITS = 60
_SCALE = float(2**_BITS)


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A reproducible draw in [0, 1) per row."""
    return seeded_uniform_bits(seed, field, row_id) / F.lit(_SCALE)


def with_row_id(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """Adds an identity to each row: a hash of its content and its number among equal rows.

    It does not depend on how the rows are stored or split into partitions.
    """
    same = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}))
    hashed = df.withColumn("_same", same)
    number = F.row_number().over(Window.partitionBy("_same").orderBy(F.lit(1)))
    return hashed.withColumn(name, F.concat_ws(":", "_same", number.cast("string"))).drop("_same")


def _bucketed(df: DataFrame, key: Column, shift: int) -> DataFrame:
    return df.withColumn("_key", key).withColumn("_b", F.shiftright(F.col("_key"), shift))


def inject_duplicates(
    df: DataFrame, row_id: Column, rate: float = 0.05, seed: int = 42, shift: int = 40, mark: str | None = None
) -> DataFrame:
    """Append exactly floor(n * rate) exact copies of rows drawn with replacement.

    The copies are spread over hash buckets of the rows by one multinomial draw over the bucket
    sizes (a histogram with at most 2^(60 - shift) entries), then each bucket's copies pick rows
    by their rank inside the bucket. No step sees more than one bucket's rows. With ``mark``,
    a text column of that name tells copies apart: '' for originals, a unique tag per copy.
    """
    spark = df.sparkSession
    keyed = _bucketed(df.withColumn("_rid", row_id), seeded_uniform_bits(seed, "duplicate", F.col("_rid")), shift)
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size")).orderBy("_b").collect()
    n = sum(r["_size"] for r in sizes)
    k = int(np.floor(n * rate))
    if k == 0:
        return df.withColumn(mark, F.lit("")) if mark else df
    rng = np.random.default_rng(seed)
    counts = rng.multinomial(k, [r["_size"] / n for r in sizes])
    plan = spark.createDataFrame(
        [(int(r["_b"]), int(r["_size"]), int(c)) for r, c in zip(sizes, counts) if c > 0], "_b long, _size long, _copies long"
    )
    darts = plan.select(
        "_b", "_size", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_dart")
    ).withColumn(
        "_rank",
        (seeded_uniform_bits(seed, "dart", F.concat_ws(":", F.col("_b"), F.col("_dart"))) / F.lit(_SCALE) * F.col("_size")).cast("long") + 1,
    )
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_b").orderBy("_key", "_rid"))
    )
    copies = ranked.join(darts.select("_b", "_rank", "_dart"), ["_b", "_rank"])
    if mark:
        tag = F.concat_ws(":", F.col("_b").cast("string"), F.col("_dart").cast("string"))
        return df.withColumn(mark, F.lit("")).unionByName(copies.select(*df.columns, tag.alias(mark)))
    return df.unionByName(copies.select(*df.columns))


def inject_null_keys(df: DataFrame, row_id: Column, rate: float = 0.02, seed: int = 42, key: str = orders.KEY, time_col: str = orders.TIME) -> DataFrame:
    """Each row independently, with probability ``rate``, loses its key or its time (even odds)."""
    hit = uniform(seed, "null_key", row_id) < F.lit(rate)
    which = uniform(seed, "null_which", row_id) < F.lit(0.5)
    return df.withColumns(
        {
            key: F.when(hit & which, F.lit(None)).otherwise(F.col(key)),
            time_col: F.when(hit & ~which, F.lit(None)).otherwise(F.col(time_col)),
        }
    ).select(*df.columns)


def inject_violations(df: DataFrame, row_id: Column, rate: float = 0.03, seed: int = 42, shift: int = 40) -> DataFrame:
    """Alter exactly max(1, floor(n * rate)) distinct rows: amount := -abs(amount) or category := 'UNKNOWN'.

    The rows with the smallest seeded keys are altered; the threshold key is found exactly with
    a two-pass histogram (see ``kth_smallest``), ties at the threshold broken by row id.
    """
    keyed = df.withColumn("_rid", row_id).withColumn("_key", seeded_uniform_bits(seed, "violation", F.col("_rid")))
    n = keyed.count()
    if n == 0:
        return df
    m = max(1, int(np.floor(n * rate)))
    ranks = keyed.sparkSession.createDataFrame([("all", 1.0, m)], "_g string, q double, k long")
    threshold = kth_smallest(keyed.withColumn("_g", F.lit("all")), ["_g"], "_key", ranks, shift).first()["value_at"]
    below = keyed.where(F.col("_key") < threshold).count()
    at = (
        keyed.where(F.col("_key") == threshold)
        .withColumn("_n", F.row_number().over(Window.orderBy("_rid")))
        .where(F.col("_n") <= m - below)
        .select("_rid")
    )
    chosen = (F.col("_key") < threshold) | F.col("_at")
    marked = keyed.join(at.withColumn("_at", F.lit(True)), "_rid", "left").withColumn("_at", F.coalesce("_at", F.lit(False)))
    negative = uniform(seed, "violation_kind", F.col("_rid")) < F.lit(0.5)
    return marked.withColumns(
        {
            "amount": F.when(chosen & negative, -F.abs(F.col("amount"))).otherwise(F.col("amount")),
            "category": F.when(chosen & ~negative, F.lit("UNKNOWN")).otherwise(F.col("category")),
        }
    ).select(*df.columns)
