"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are sorted by their grid cells on the leading principal dimensions, with cells
as wide as the largest distance that two linked vectors may have. Intervals of this order are then
joined with each other: first those of whole partitions, then blocks, then halves of blocks. Two
intervals whose bounding boxes are further apart than that distance cannot hold a link and are
skipped. The grid only decides what is skipped; each link rests on the cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.components import components

GRID_DIMENSIONS, BLOCK_VECTORS, LEAF_VECTORS = 6, 1024, 128
_LOW, _HIGH = ([f"{side}{i}" for i in range(GRID_DIMENSIONS)] for side in ("low", "high"))
_BLOCK = "label int, size int, part int, block int, " + ", ".join(f"{c} double" for c in _LOW + _HIGH) + ", ids array<long>, weights array<long>, vectors binary"


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column that all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows of a batch by the length of their vector (column ``size``)."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.take(pa.array(np.flatnonzero(sizes == size)))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal axes of all unit vectors (``vector``, ``size``), for each vector length.

    Tasks add up products of components; only their sums, as many as a vector has component pairs,
    reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for size, rows in (part for batch in batches for part in _by_size(batch)):
            unit = _unit(_matrix(rows.column("vector")))
            sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, size, np.int32)), pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["size", "cell", "total"])

    sums = vectors.select("vector", "size").mapInArrow(products, "size int, cell long, total double").groupBy("size", "cell").agg(F.sum("total").alias("total"))
    axes: dict[int, np.ndarray] = {}
    for row in sums.collect():
        axes.setdefault(row["size"], np.zeros(row["size"] ** 2))[row["cell"]] = row["total"]
    return {size: np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :GRID_DIMENSIONS] for size, total in axes.items()}


def _apart(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the bounding boxes of two sets of points are further apart than ``reach``."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return bool((gap * gap).sum() > reach * reach)


def _linked(a: np.ndarray, b: np.ndarray, grid: np.ndarray, other: np.ndarray, least: float, reach: float, at: tuple[int, int] = (0, 0)) -> Iterator[np.ndarray]:
    """Index pairs of linked unit vectors of two intervals with their grid coordinates."""
    if _apart(grid, other, reach):
        return
    if max(len(a), len(b)) <= LEAF_VECTORS:
        yield np.argwhere(a @ b.T >= least) + at
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from _linked(a[:half], b, grid[:half], other, least, reach, at)
        yield from _linked(a[half:], b, grid[half:], other, least, reach, (at[0] + half, at[1]))
    else:
        half = len(b) // 2
        yield from _linked(a, b[:half], grid, other[:half], least, reach, at)
        yield from _linked(a, b[half:], grid, other[half:], least, reach, (at[0], at[1] + half))


def _joined(row: dict, axes: dict[int, np.ndarray], least: float, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of two blocks that have links: their ids, links, and smallest id connected here."""
    same = row["own_block"] == row["block"]
    sides = [(np.array(row[p + "ids"]), np.array(row[p + "weights"]), _unit(np.frombuffer(row[p + "vectors"], "<f4").reshape(-1, row["size"]))) for p in ("own_", "")]
    (ids, weights, a), (other_ids, other_weights, b) = sides
    pairs = np.concatenate([np.empty((0, 2), np.int64), *_linked(a, b, a @ axes[row["size"]], b @ axes[row["size"]], least, reach)])
    if same:
        pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        all_ids, all_weights, i, j = ids, weights, pairs[:, 0], pairs[:, 1]
    else:
        all_ids, all_weights, i, j = np.append(ids, other_ids), np.append(weights, other_weights), pairs[:, 0], pairs[:, 1] + len(ids)
    links = np.zeros(len(all_ids), np.int64)
    np.add.at(links, i, all_weights[j])
    np.add.at(links, j, all_weights[i])
    least_id, before = all_ids.copy(), None
    while before is None or (least_id != before).any():
        before = least_id.copy()
        np.minimum.at(least_id, i, before[j])
        np.minimum.at(least_id, j, before[i])
    found = links > 0
    return all_ids[found], links[found], least_id[found]


def near_vectors(vectors: DataFrame, folder: str, least: float = 0.98) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``, ``label``) of one label.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors whose cosine with it is at
    least ``least``), ``component_id`` (the smallest id that links lead to, itself included) and
    ``kept`` (whether that is its own). A vector links with nothing if it or its label is null, if it
    is empty or zero, or if a component is null or not finite; vectors of different length never
    link. Equal vectors are compared once and counted as often as they occur. ``folder`` is a new
    shared folder for intermediate tables.
    """
    spark, reach = vectors.sparkSession, math.sqrt(2 - 2 * least) + 1e-9
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding").cast("array<float>")).alias("vector"))
    groups = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    groups.withColumn("size", F.size("vector")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("label int, vector array<float>, id long, weight long, size int").parquet(f"{folder}/distinct")
    axes = principal_axes(distinct)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in (part for batch in batches for part in _by_size(batch)):
            cell = np.floor(_unit(_matrix(part.column("vector"))) @ axes[size] / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cell), pa.list_(pa.int32()))], names=[*part.schema.names, "cells"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            kind = np.column_stack([batch.column("label").to_numpy(), batch.column("size").to_numpy()])
            starts = np.append(np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]).any(axis=1))), len(kind))
            for start, end in ((at, min(at + BLOCK_VECTORS, b)) for a, b in zip(starts, starts[1:]) for at in range(a, b, BLOCK_VECTORS)):
                own, (label, size) = batch.slice(start, end - start), kind[start].tolist()
                matrix = _matrix(own.column("vector")).astype("<f4")
                grid = np.zeros((end - start, GRID_DIMENSIONS))
                grid[:, : axes[size].shape[1]] = _unit(matrix) @ axes[size]
                row = {"label": label, "size": size, "part": task, "block": number} | dict(zip(_LOW + _HIGH, [*grid.min(axis=0), *grid.max(axis=0)]))
                yield pa.RecordBatch.from_pylist([row | {"ids": own.column("id").to_pylist(), "weights": own.column("weight").to_pylist(), "vectors": matrix.tobytes()}], schema=_BLOCK_ARROW)
                number += 1

    in_order = ["label", "size", "cells", "id"]
    gridded = distinct.mapInArrow(cells, "label int, vector array<float>, id long, weight long, size int, cells array<int>")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    gridded.repartitionByRange(parts, *in_order).sortWithinPartitions(*in_order).mapInArrow(blocks, _BLOCK).write.parquet(f"{folder}/blocks")
    stored = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks").withColumn("block", F.col("part").cast("long") * 2**32 + F.col("block"))

    # Intervals of whole partitions first, then the blocks of those that may hold links.
    near = " and ".join(f"own_{a} - {b} <= {reach} and {a} - own_{b} <= {reach}" for a, b in zip(_LOW, _HIGH))
    own = lambda df, *keep: df.select(*keep, *[F.col(c).alias(f"own_{c}") for c in df.columns if c not in keep])
    boxes = stored.select("label", "size", "part", "block", *_LOW, *_HIGH)
    spans = boxes.groupBy("label", "size", "part").agg(*[F.min(c).alias(c) for c in _LOW], *[F.max(c).alias(c) for c in _HIGH])
    spans = own(spans, "label", "size").join(spans, ["label", "size"]).where(f"own_part <= part and {near}").select("label", "size", "own_part", "part")
    pairs = spans.join(own(boxes, "label", "size"), ["label", "size", "own_part"]).join(boxes, ["label", "size", "part"]).where(f"own_block <= block and {near}").select("own_block", "block")
    content = stored.select("block", "size", "ids", "weights", "vectors")
    full = pairs.join(own(content.drop("size")), "own_block").join(content, "block")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _joined(row, axes, least, reach)], names=["id", "links", "low"])

    full.mapInArrow(join, "id long, links long, low long").write.parquet(f"{folder}/links")
    links = spark.read.schema("id long, links long, low long").parquet(f"{folder}/links")
    classes = components(links.select("low", F.col("id").alias("high")), f"{folder}/components").withColumnRenamed("id", "member")
    counted = distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(classes, F.col("id") == F.col("member"), "left")
    counted = counted.select("label", "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = rows.join(counted, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


_BLOCK_ARROW = pa.schema(
    [("label", pa.int32()), ("size", pa.int32()), ("part", pa.int32()), ("block", pa.int32()), *[(c, pa.float64()) for c in _LOW + _HIGH], ("ids", pa.list_(pa.int64())), ("weights", pa.list_(pa.int64())), ("vectors", pa.binary())]
)
