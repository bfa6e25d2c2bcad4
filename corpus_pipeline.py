"""From raw documents to packed training sequences, as five stages that each read what the last one wrote.

Every stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the folder of tables that
``docs`` comes from. All but the last return documents with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm import exact_text, mixing, near_text, queries
from lakecurate.sources.workspace import new_workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good; the others go."""
    return queries.weigh_quality(spark, docs.select(DOCUMENT_COLUMNS), sf_dir).where("kept").select(DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    text = exact_text.one_spaced(F.col("text"))
    return exact_text.exact_duplicates(docs.select(DOCUMENT_COLUMNS), text, new_workspace(spark, "exact-copies")).where("kept").select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_text.without_near_duplicates(docs.select(DOCUMENT_COLUMNS), new_workspace(spark, "near-copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics are more even."""
    return mixing.mixed_documents(docs.select(DOCUMENT_COLUMNS), new_workspace(spark, "mixed-sources")).where("kept").select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return queries.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_workspace(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/stage={number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/stage={number}")
    return docs
