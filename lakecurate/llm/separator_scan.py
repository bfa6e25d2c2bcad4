"""Token counts of documents in flat token files that have no index.

Files are searched for the end-of-document id in blocks, each by a task of its own, whatever the
size of a file. A document may run over several blocks: a prefix scan over the blocks' summaries
tells each block how many documents end before it and where the last of them ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.token_files import NO_ID, manifest, read_numbers

BLOCK_TOKENS = 4 * 1024 * 1024


def _ends(folder: str, file: dict, end_id: int, block_tokens: int) -> np.ndarray:
    """Where documents end in a block of a file; the end of the file ends an open document too."""
    start = file["block"] * block_tokens
    count = min(block_tokens, file["tokens"] - start)
    found = np.flatnonzero(read_numbers(folder, f"{file['name']}.bin", f"<u{file['width']}", start, count) == end_id) + start + 1
    if start + count == file["tokens"] and (not len(found) or found[-1] != file["tokens"]):
        found = np.append(found, file["tokens"])
    return found


def document_lengths(spark: SparkSession, folder: str, end_id: int, scratch: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id``, ``n_tokens`` with the end id.

    ``scratch`` is a new shared folder for what each block's search found. Ids after a file's last
    separator count as one more document, whose id is null if the file names none for it. An empty
    folder gives no rows.
    """
    files = manifest(spark, folder).where("tokens > 0")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"int((tokens - 1) div {block_tokens})"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            ends = _ends(folder, block, end_id, block_tokens)
            yield pa.RecordBatch.from_pylist([{"name": block["name"], "documents": block["documents"], "block": block["block"], "ends": ends}], schema=_FOUND_ARROW)

    found_kind = "name string, documents long, block int, ends array<long>"
    spread = blocks.repartition(max(1, blocks.count()))
    spread.mapInArrow(search, found_kind).write.parquet(scratch)
    found = spark.read.schema(found_kind).parquet(scratch)

    before = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("name", "block", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    stitched = summary.select("name", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.coalesce(F.max("last").over(before), F.lit(0)).alias("open"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            ends = np.array(block["ends"], dtype=np.int64)
            named = max(0, min(len(ends), block["documents"] - block["first"]))
            ids = read_numbers(folder, f"{block['name']}.ids", "<i8", block["first"], named) if named else np.empty(0, np.int64)
            ids = np.concatenate([ids, np.full(len(ends) - named, NO_ID, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(ends, prepend=block["open"]))], names=["doc_id", "n_tokens"])

    return found.join(stitched, ["name", "block"]).mapInArrow(count, "doc_id long, n_tokens long")


_FOUND_ARROW = pa.schema([("name", pa.string()), ("documents", pa.int64()), ("block", pa.int32()), ("ends", pa.list_(pa.int64()))])
