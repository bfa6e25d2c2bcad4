"""Connected components of links between rows, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stars(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Write links (``low`` < ``high``), each once, and read them back."""
    links.where("low < high").distinct().write.parquet(folder)
    return spark.read.schema("low long, high long").parquet(folder)


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from each linked id: ``id``, ``component``.

    ``links`` has two long columns ``low`` and ``high``. Rounds alternately attach an id's larger and
    smaller neighbours to its smallest one, until every component is a star; the number of links
    never grows, and the number of rounds with the logarithm of a component's longest path.
    Ids without links to others do not appear. ``folder`` is a new shared folder for the rounds.
    """
    spark = links.sparkSession
    links = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
    now, level = _stars(spark, links, f"{folder}/links=0"), 0
    while True:
        level += 1
        # Larger neighbours: both directions of each link, and the smallest id around each end.
        both = now.select(F.col("low").alias("a"), F.col("high").alias("b")).union(now.select("high", "low"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("low"), F.col("b").alias("high"))
        # Smaller neighbours, and the id itself, to the smallest of them.
        large = _stars(spark, large, f"{folder}/large={level}")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("least").alias("low"), F.col("low").alias("high"))
        after = _stars(spark, small.union(least.select(F.col("least").alias("low"), "high")), f"{folder}/links={level}")
        if after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty():
            return now.select(F.col("high").alias("id"), F.col("low").alias("component"))
        now = after
