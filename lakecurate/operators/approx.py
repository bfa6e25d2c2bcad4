"""Approximate and exact distribution statistics that scale to very large groups.

Approximate distinct counts use HyperLogLog++ and approximate quantiles use Greenwald-Khanna
summaries; both merge partial results, so no group is ever collected in one place.

Exact order statistics (nearest-rank percentiles, k-th smallest) use two passes of counting:
first histogram buckets of the value's high bits, then the exact values inside only the
buckets that hold the wanted ranks. Each pass is an aggregation with map-side combine, and the
windows run over bucket counts, whose number is bounded by the bucket width, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.functions.times import utc_date


def approx_distinct_per_day(raw: DataFrame, value: str, time_col: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HLL++ estimate of distinct non-null ``value`` per UTC day of ``time_col``."""
    return raw.groupBy(utc_date(F.col(time_col)).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, rsd).alias("approx_customers"),
    )


def approx_duplicate_ratio(raw: DataFrame, key: str = "order_id", rsd: float = 0.004) -> DataFrame:
    """Exact keyed rows, estimated distinct keys, and the implied share of repeated rows."""
    keyed = raw.where(F.col(key).isNotNull())
    est = keyed.agg(
        F.count(F.lit(1)).alias("rows_with_id"),
        F.approx_count_distinct(key, rsd).alias("approx_distinct_ids"),
    )
    return est.withColumn(
        "approx_duplicate_ratio",
        F.when(F.col("rows_with_id") > 0, 1 - F.col("approx_distinct_ids") / F.col("rows_with_id")),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact group sizes and GK-summary quantiles (rank error about 1/accuracy of n)."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(qs), accuracy).alias("_q"),
    )
    return agg.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def kth_smallest(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: DataFrame,
    shift: int = 20,
) -> DataFrame:
    """The value at a given 1-based rank per group, exactly, without sorting whole groups.

    ``df`` holds ``groups`` and a non-null bigint ``value``. ``ranks`` holds ``groups``, a label
    column ``q`` and the wanted rank ``k`` (1 <= k <= group size). Returns groups, q, k and
    ``value_at`` = the smallest value with at least k values <= it.
    """
    g = list(groups)
    bucket = F.shiftright(F.col(value), shift)
    hist = df.groupBy(*g, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_hi", F.sum("_n").over(w)).withColumn("_lo", F.col("_hi") - F.col("_n"))
    # The bucket holding rank k, and the rank left to find inside it.
    target = cum.join(ranks, g).where((F.col("_lo") < F.col("k")) & (F.col("k") <= F.col("_hi")))
    target = target.select(*g, "q", "k", "_b", (F.col("k") - F.col("_lo")).alias("_r"))
    inside = (
        df.withColumn("_b", bucket)
        .join(target.select(*g, "_b").distinct(), [*g, "_b"], "left_semi")
        .groupBy(*g, "_b", value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w2 = Window.partitionBy(*g, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_hi", F.sum("_n").over(w2)).withColumn("_lo", F.col("_hi") - F.col("_n"))
    hit = inside.join(target, [*g, "_b"]).where((F.col("_lo") < F.col("_r")) & (F.col("_r") <= F.col("_hi")))
    return hit.select(*g, "q", "k", F.col(value).alias("value_at"))


def nearest_rank_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], shift: int = 20
) -> DataFrame:
    """Exact nearest-rank percentiles of a bigint value per group: one row per group and q.

    The q-th percentile is the smallest value with at least ceil(q * n) values <= it.
    """
    g = list(groups)
    sizes = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_size"))
    qcol = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    # ceil(q * n) in integer arithmetic, with q taken to six decimals.
    q_millionths = F.round(F.col("q") * F.lit(1_000_000)).cast("bigint")
    k = F.call_function("div", q_millionths * F.col("_size") + F.lit(999_999), F.lit(1_000_000))
    ranks = sizes.select(*g, "_size", qcol).withColumn("k", F.greatest(F.lit(1), k).cast("bigint"))
    return kth_smallest(df, g, value, ranks.drop("_size"), shift)


def seeded_uniform_bits(seed: int, field: str, row_id: Column) -> Column:
    """A reproducible 60-bit draw per row from the md5 of seed, field name and row id."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
