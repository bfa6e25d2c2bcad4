"""The operators of this package over a folder of tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding, label) as Parquet. Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names. Files that a query writes on its way lie in a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm import (
    chat_format, exact_text, fill_middle, importance, mixing, near_lines, near_text, near_vectors, packing, separator_scan, shards, source_audit,
    token_files,
)
from lakecurate.sources.workspace import new_workspace

SEQUENCE_TOKENS = 4096


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, packed best-fit decreasing."""
    return pack_documents(spark, _documents(spark, tables_dir))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 tokens; returns each piece's place and checksum."""
    pieces = packing.cut_documents(docs, _tokenizer(), end_id=1, capacity=SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "part", "rank")
    folder = new_workspace(spark, "pieces")
    pieces.write.parquet(folder)
    return packing.pack(spark.read.schema(pieces.schema).parquet(folder), SEQUENCE_TOKENS)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files in ascending id order, and describe each as read back."""
    folder = new_workspace(spark, "token-files")
    docs = token_files.in_document_order(_documents(spark, tables_dir), _partitions(spark))
    token_files.write_token_files(docs, folder, _tokenizer(), end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, found by searching flat token files for the end-of-text id."""
    folder = new_workspace(spark, "token-scan")
    end_of_text = 49407
    token_files.write_token_files(_documents(spark, tables_dir), folder, _tokenizer(), end_of_text, index=False, special_as_text=True)
    return separator_scan.document_lengths(spark, folder, end_of_text, f"{folder}/blocks")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts (runs of white space count as one space) and the one kept."""
    text = exact_text.one_spaced(F.col("text"))
    docs = _documents(spark, tables_dir).select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    groups = exact_text.exact_duplicates(docs, text, new_workspace(spark, "exact-copies"), drop=["text"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier line of any document, exactly or, if long, but for one word."""
    return near_lines.repeated_lines(_documents(spark, tables_dir), new_workspace(spark, "repeated-lines"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one that stays."""
    classes = near_text.near_duplicates(_documents(spark, tables_dir), new_workspace(spark, "near-copies"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text; one message a row) and describe what the output says."""
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    chats = chat_format.formatted(chat_format.final_messages(events))
    turns, learned = chat_format.turns_text(F.col("formatted")), chat_format.learned_text(F.col("segments"))
    read = chats.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id", chat_format.turn_count(F.col("formatted")).alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates of its label, its component, and whether it stays."""
    return near_vectors.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), new_workspace(spark, "linked-vectors"))


def quality_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight as one like those labelled good, and whether resampling keeps it."""
    return weigh_quality(spark, _documents(spark, tables_dir).select("doc_id", "text"), tables_dir).select("doc_id", "weight", "kept")


def weigh_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Resample documents towards those of ``labels`` that are of good quality and not toxic."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    return importance.resample(docs, good, new_workspace(spark, "quality-weights"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance in a mix with more even sources, languages and topics, and its draw."""
    docs = _documents(spark, tables_dir).select("doc_id", "source", "lang", "text")
    return mixing.mixed_documents(docs, new_workspace(spark, "mixed-sources")).select("doc_id", "source", "lang", "topic", "words", "probability", "kept")


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a span of lines moved to its end, and checksums of that text and of the one restored from it."""
    docs = fill_middle.fill_in_middle(_documents(spark, tables_dir).select("doc_id", "text"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return docs.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language, and the words most typical of it."""
    return source_audit.audit_sources(_documents(spark, tables_dir), new_workspace(spark, "source-audit"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 40 shards of nearly equal size (text bytes and 16 for each document), equal texts side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _documents(spark, tables_dir).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"))
    placed = shards.place_in_shards(rows, "size", "same", 40, new_workspace(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
