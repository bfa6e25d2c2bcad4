"""Exact deduplication by partitioning texts on successive bytes, most significant first.

Each round groups the texts that still agree by their next bytes. A text alone in its group is
unique and leaves; a group whose texts have no bytes left holds equal texts and leaves too. Rounds
take more bytes each time, so even very long texts need few, and after the first round only texts
that share their beginning with another travel on. Equality rests on the bytes, not on a digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that the first round looks at, and how many times as many each later round takes.
FIRST_BYTES, GROWTH = 64, 32


def one_spaced(text: Column) -> Column:
    """A text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, value: Column, folder: str, id_col: str = "doc_id", drop: Sequence[str] = ()) -> DataFrame:
    """Rows of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Rows are equal when ``value``, a text computed from their columns, has the same bytes. Of equal
    rows the one with the smallest id is kept; of rows that repeat an id, any one; a null id counts
    as the largest. Columns in ``drop`` come out null: they are only carried as long as a row's
    group is open. Columns of ``docs`` that have the name of a result are replaced. ``folder`` is a new shared folder for the rounds' results.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "_next", "_n", "_row", "_group", "_open", "_first")
    spark, columns = docs.sparkSession, docs.columns
    data = F.coalesce(value, F.lit("")).cast("binary")
    head = F.substring(data, 1, FIRST_BYTES)
    shared = docs.groupBy(head.alias("_next")).agg(F.count("*").alias("_n")).where("_n > 1")
    rows = docs.withColumn("_next", head).join(shared, "_next", "left").select(
        *columns, F.monotonically_increasing_id().alias("_row"), F.col("_next").alias("_group"),
        F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.col("_n").isNotNull().alias("_open"),
    )
    settled, at, width, level = [], 1, FIRST_BYTES, 0
    while True:
        done, left = _written(spark, rows, f"{folder}/round={level}", drop)
        settled.append(done.select(*columns, "keep_id", "group_size", "kept"))
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        at, width, level = at + width, width * GROWTH, level + 1
        left = left.withColumn("_next", F.substring(data, at, width))
        first = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("_row").alias("row"))).alias("_first")
        groups = left.groupBy("_group", "_next").agg(F.count("*").alias("_n"), first)
        rows = left.drop("keep_id", "group_size", "kept", "_open").join(groups, ["_group", "_next"]).select(
            *columns, "_row", F.col("_first.row").cast("string").cast("binary").alias("_group"),
            F.col("_first.id").alias("keep_id"), F.col("_n").alias("group_size"), (F.col("_first.row") == F.col("_row")).alias("kept"),
            ((F.col("_n") > 1) & (F.octet_length("_next") == width)).alias("_open"),
        )


def _written(spark: SparkSession, rows: DataFrame, folder: str, drop: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Write a round's rows once; returns those that are settled and those whose group is open."""
    rows = rows.withColumns({c: F.when(F.col("_open"), F.col(c)) for c in drop})
    rows.write.partitionBy("_open").parquet(folder)
    read = spark.read.schema(rows.schema).parquet(folder)
    return read.where("not _open"), read.where("_open")
