"""Flat binary token files: written by Spark tasks, memory-mapped when read.

A folder holds, for each task that wrote, ``NAME.bin`` (token ids, unsigned 16- or 32-bit, little
endian, one document after the other), ``NAME.ids`` (64-bit document ids in the same order) and,
unless left out, ``NAME.idx`` (64-bit offsets: where each document starts in the file, and the
file's end). ``manifest`` is a Parquet table with one row per file. A file's place in the whole
corpus is the sum of the tokens of all files before it, so no task waits for another.

Only files of tasks that succeeded are in the manifest; those that a lost executor leaves behind
have names of their own and are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.encoding import encoder_for, read_spec, texts_of

#: Stands for a null document id in the files.
NO_ID = -(2**63)
MANIFEST = "part int, name string, width int, documents long, tokens long"
_READ = 8 * 1024 * 1024


def _located(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a folder and its path there; a plain path is a local or mounted one."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return arrow_fs.FileSystem.from_uri(os.path.abspath(folder) if "://" not in folder else folder)


def _opened(system: arrow_fs.FileSystem, path: str) -> pa.NativeFile:
    """A file for random access, memory-mapped where the file system allows it."""
    if isinstance(system, arrow_fs.LocalFileSystem) and os.path.getsize(path):
        return pa.memory_map(path)
    return system.open_input_file(path)


def read_numbers(folder: str, name: str, kind: type, start: int, count: int) -> np.ndarray:
    """``count`` numbers of a flat file from position ``start`` on."""
    system, path = _located(folder)
    with _opened(system, f"{path}/{name}") as f:
        size = np.dtype(kind).itemsize
        f.seek(start * size)
        return np.frombuffer(f.read_buffer(count * size), dtype=kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, index: bool = True, special_as_text: bool = False) -> None:
    """Encode whole documents (``doc_id``, ``text``) and write their ids, ``end_id`` after each.

    Documents keep the order and partitions of ``docs``. A null text counts as empty: its document
    is the end id alone. A null document id is written as the smallest 64-bit number. Repeated rows are written as often as they occur. An empty table gives no files.
    ``folder`` must be new and visible to all executors.
    """
    spec, end = read_spec(tokenizer_file), np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(spec, special_as_text), TaskContext.get().partitionId()
        width = 2 if max(encoder.highest_id, end_id) < 2**16 else 4
        system, path = _located(folder)
        name, tokens, documents = f"part-{part:06d}-{uuid.uuid4().hex[:8]}", 0, 0
        files: dict[str, pa.NativeFile] = {}
        for ids, texts in texts_of(batches):
            if not files:
                system.create_dir(path, recursive=True)
                files = {kind: system.open_output_stream(f"{path}/{name}.{kind}") for kind in ("bin", "ids") + ("idx",) * index}
            encoded = [encoder.encode(text) + end for text in texts]
            lengths = np.array([len(e) // 4 for e in encoded], dtype="<i8")
            files["bin"].write(np.frombuffer(b"".join(encoded), dtype="<u4").astype(f"<u{width}").tobytes())
            files["ids"].write(np.array([NO_ID if i is None else i for i in ids], dtype="<i8").tobytes())
            if index:
                files["idx"].write((tokens + np.cumsum(lengths) - lengths).astype("<i8").tobytes())
            tokens, documents = tokens + int(lengths.sum()), documents + len(ids)
        if files:
            if index:
                files["idx"].write(np.array([tokens], dtype="<i8").tobytes())
            for f in files.values():
                f.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": width, "documents": documents, "tokens": tokens}], schema=_MANIFEST_ARROW)

    docs.select("doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


_MANIFEST_ARROW = pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])


def in_document_order(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents dealt out by ranges of ``doc_id``, ascending within and across partitions."""
    return docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file, with ``base``: the number of tokens in all files before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (tokens before it in the corpus), ``tokens``.

    ``tokens`` is binary: little-endian unsigned 32-bit ids with the end id. Each task maps one
    file at a time and reads it in parts of a few megabytes, or one document where that is larger.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            name, n = file["name"], file["documents"]
            offsets = read_numbers(folder, f"{name}.idx", "<i8", 0, n + 1)
            ids = read_numbers(folder, f"{name}.ids", "<i8", 0, n)
            at = 0
            while at < n:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _READ // 4, side="right")) - 1)
                own = offsets[at : to + 1] - offsets[at]
                tokens = read_numbers(folder, f"{name}.bin", f"<u{file['width']}", int(offsets[at]), int(own[-1])).astype("<u4")
                values = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer((4 * own).astype("<i4").tobytes()), pa.py_buffer(tokens.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(ids[at:to], mask=ids[at:to] == NO_ID), pa.array(offsets[at:to] + file["base"]), values], names=["doc_id", "start", "tokens"])
                at = to

    files = manifest(spark, folder)
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, tokens binary")
