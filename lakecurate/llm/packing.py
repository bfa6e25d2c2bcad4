"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Piece lengths are whole numbers up to the capacity, so best-fit decreasing needs no list of
pieces: the plan is made from the number of pieces of each length. It places equal pieces many at
a time, each into the tightest open sequence, which a segment tree over the remaining capacities
finds in logarithmic time. The plan's size depends on the capacity and not on the corpus; tasks
look up the place of each piece by its length and its number among pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.llm.encoding import encoder_for, read_spec, texts_of

PIECES = "doc_id long, piece int, start long, length long, tokens binary, part int, rank long"


class _OpenSequences:
    """Runs of open sequences by remaining capacity, with a segment tree to find the tightest."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, remaining: int, value: bool) -> None:
        node = remaining + self._leaves
        self._any[node] = value
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def add(self, remaining: int, first: int, count: int) -> None:
        """Open ``count`` sequences numbered from ``first`` with the same remaining capacity."""
        if count and remaining:
            self._runs[remaining].append((first, count))
            self._mark(remaining, True)

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of at least ``size`` that an open sequence has."""
        node = size + self._leaves
        while not self._any[node]:
            while node & 1:  # a right child: go up until a right neighbour exists
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._leaves

    def take(self, remaining: int) -> tuple[int, int]:
        """Remove and return one run of sequences with this remaining capacity."""
        run = self._runs[remaining].pop()
        if not self._runs[remaining]:
            self._mark(remaining, False)
        return run


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[size]`` pieces of each size: rows of (size, rank, sequence, offset).

    A row holds for pieces of its size from its rank up to the next row's: each following piece
    lies in the following sequence, at the same offset.
    """
    if any(not 0 < size <= capacity for size in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    free, rows, sequences = _OpenSequences(capacity), [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            remaining = free.tightest(size)
            if remaining is None:
                remaining, first, run = capacity, sequences, -(-left // (capacity // size))
                sequences += run
            else:
                first, run = free.take(remaining)
            # The tightest sequence stays the tightest until the next piece no longer fits in it.
            each = min(remaining // size, left)
            used = min(run, left // each)
            for layer in range(each):
                rows.append((size, rank, first, capacity - remaining + layer * size))
                rank += used
            left -= used * each
            free.add(remaining - each * size, first, used)
            free.add(remaining, first + used, run - used)
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of whole documents (``doc_id``, ``text``); only longer ones are cut.

    Each document's ids end with ``end_id``; a null text counts as empty, so it has that id alone.
    ``tokens`` holds little-endian unsigned 32-bit ids. ``part`` and ``rank`` number the pieces of each
    length within a task.
    """
    spec, end = read_spec(tokenizer_file), np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = encoder_for(spec), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for ids, texts in texts_of(batches):
            rows = []
            for doc_id, text in zip(ids, texts):
                tokens = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    own = tokens[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, own, part, seen[length]))
                    seen[length] += 1
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to written pieces that have ``length``, ``part`` and ``rank``.

    The pieces must come from files (or a checkpoint): ``part`` and ``rank`` name a place that is
    handed out once, so they may not change between the two reads. An empty table gives no rows.
    Each sequence is filled from 0 without gaps and holds at most ``capacity`` tokens.
    """
    per_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    key = (plan[:, 0] << 44) + plan[:, 1]

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = per_task.select("part", "length", F.coalesce(before, F.lit(0)).alias("_base"))
    numbered = pieces.join(bases, ["part", "length"]).withColumn("_number", F.col("_base") + F.col("rank"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = sizes.to_numpy(), numbers.to_numpy()
        row = np.searchsorted(key, (size << 44) + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(plan[row, 2] + number - plan[row, 1]), pa.array(plan[row, 3])], names=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "rank")], "_place.sequence_id", "_place.offset")
