"""Dealing rows out to shards of nearly equal size, by ranges between sampled splitters.

Every row has a 64-bit key; rows of one group have neighbouring keys. Keys are sampled in proportion to row
sizes, their quantiles cut the keys into ranges, and ranges that still turn out too full are cut
again. Running sums within each range and over the ranges before it then give every row its exact
place among all bytes, and with it its shard. The few rows that are large against a shard are dealt
out before, largest first, and the others fill what they leave. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from heapq import heapify, heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges are sorted by one task each: at least so many for each shard, and rows in each on average at most.
RANGES_PER_SHARD, ROWS_PER_RANGE = 4, 1_000_000
#: Keys that are sampled for each range, and how many times its even part a range may hold.
SAMPLES, OVERFULL = 32, 2
#: Rows of more than this part of a shard are dealt out one by one; there are fewer than 64 for each shard.
LARGE_ROW = 1 / 64


def _constant(values: list[int]) -> Column:
    """An array of whole numbers as a constant."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` a key has reached, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [2**i for i in reversed(range(len(bounds).bit_length()))]
    reached = lambda n, step: F.when(F.get(_constant(bounds), n + step - 1) <= key, n + step).otherwise(n)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), reached)


def _splitters(rows: DataFrame, weight: Column, per_unit: float, parts: dict[int, int]) -> list[int]:
    """Keys that cut each range of ``parts`` into so many parts of about the same weight.

    A row is drawn ``weight * per_unit`` times on average; about 32 keys for each part reach the driver.
    """
    even = F.pmod(F.xxhash64("_row", F.lit(len(parts))), F.lit(2**40)) / 2.0**40
    drawn = rows.select("_range", "_key", F.floor(weight * per_unit + even).alias("times")).where("times > 0")
    samples: dict[int, list[tuple[int, int]]] = {}
    for r in drawn.where(F.col("_range").isin(list(parts))).collect():
        samples.setdefault(r["_range"], []).append((r["_key"], r["times"]))
    chosen = set()
    for number, keys in samples.items():
        keys.sort()
        sums, at = list(accumulate(times for _, times in keys)), 0
        for part in range(1, parts[number]):
            while sums[at] * parts[number] <= part * sums[-1]:
                at += 1
            chosen.add(keys[at][0])
    return sorted(chosen)


def _largest_first(large: list[tuple[int, int]], small: int, shards: int) -> tuple[dict[int, tuple[int, int]], list[int], list[int]]:
    """Deal (row, size) pairs to the emptiest shard each, largest first.

    Returns each row's shard and slot, the number of such rows of each shard, and how far into the
    ``small`` bytes of all other rows each shard reaches if those even the shards out.
    """
    loads, slots, counts = [(0, s) for s in range(shards)], {}, [0] * shards
    heapify(loads)
    for row, size in sorted(large, key=lambda r: (-r[1], r[0])):
        load, shard = loads[0]
        slots[row], counts[shard] = (shard, counts[shard]), counts[shard] + 1
        heapreplace(loads, (load + size, shard))
    loads.sort()
    level = 0.0
    for filled, (load, _) in enumerate(loads, start=1):  # raise the emptiest shards together until the bytes are used up
        level = (small + sum(l for l, _ in loads[:filled])) / filled
        if filled == shards or level <= loads[filled][0]:
            break
    room = {shard: max(level - load, 0) for load, shard in loads}
    return slots, counts, [int(end) for end in accumulate(room[s] for s in range(shards))]


def place_in_shards(rows: DataFrame, size: str, together: str, shards: int, folder: str) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0), replacing such columns.

    The sums of ``size``, a column of whole numbers (null: 0), differ between shards by about a
    64th, or by the size of the largest row if that is more. Rows with the same hash in the column ``together``
    (null is a value) lie side by side: in one shard, or in successive ones where a shard is full; only
    rows of more than a 64th of a shard are dealt out one by one. Repeated rows are rows like any others. An
    empty table gives no rows; of very few rows some shards stay empty. ``rows`` are written to ``folder``, a new
    shared folder, on the way, so texts are better left out and joined to the result.
    """
    spark, rows = rows.sparkSession, rows.drop("shard", "slot", "_row", "_size", "_key", "_range", "_index", "_start")
    numbered = rows.withColumns({"_row": F.monotonically_increasing_id(), "_size": F.coalesce(F.col(size).cast("long"), F.lit(0))})
    group = F.shiftleft(F.shiftright(F.xxhash64(together), 24), 24)
    numbered.withColumn("_key", group.bitwiseOR(F.xxhash64("_row").bitwiseAND(F.lit(2**24 - 1)))).write.parquet(f"{folder}/rows")
    keyed = spark.read.parquet(f"{folder}/rows")

    all_bytes = keyed.agg(F.sum("_size")).first()[0] or 0
    large = F.col("_size") > int(all_bytes / shards * LARGE_ROW)
    single = [(r["_row"], r["_size"]) for r in keyed.where(large).select("_row", "_size").collect()]
    slots, dealt, ends = _largest_first(single, all_bytes - sum(n for _, n in single), shards)
    row_ids = sorted(slots)
    place = _range_of(F.col("_row"), row_ids) - 1
    own = [F.get(_constant([slots[r][i] for r in row_ids] or [0]), place) for i in (0, 1)]
    singles = keyed.where(large).select(*rows.columns, own[0].cast("int").alias("shard"), own[1].alias("slot"))

    # The middle of a row decides, so that rows on a boundary go where most of them lies.
    shard = F.least(_range_of(F.col("_start") + F.shiftright("_size", 1), ends), F.lit(shards - 1))
    placed = _running_sums(keyed.where(~large), shards).select(*rows.columns, shard.alias("shard"), "_index")
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("_index").alias("first")).collect()}
    before = _constant([first.get(s, 0) - dealt[s] for s in range(shards)])
    return placed.withColumn("slot", F.col("_index") - F.get(before, F.col("shard"))).drop("_index").unionByName(singles)


def _running_sums(keyed: DataFrame, shards: int) -> DataFrame:
    """``keyed`` with the number (``_index``) and the bytes (``_start``) of all rows before each, in order of ``_key``."""
    total = keyed.agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).first()
    size_sum, count = max(total["bytes"] or 0, 1), max(total["rows"], 1)
    ranges = max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE)
    bounds = _splitters(keyed.withColumn("_range", F.lit(0)), F.col("_size"), ranges * SAMPLES / size_sum, {0: ranges})
    while True:
        ranged = keyed.withColumn("_range", _range_of(F.col("_key"), bounds))
        held = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"), (F.min("_key") < F.max("_key")).alias("divisible")).collect()
        # A range's part of all bytes or rows, against an even part. A range of one key can't be cut.
        parts = {r["_range"]: max(r["bytes"] / size_sum, r["rows"] / count) * ranges for r in held if r["divisible"]}
        overfull = {number: int(part) + 1 for number, part in parts.items() if part > OVERFULL}
        weight = F.col("_size") / size_sum + F.lit(1 / count)
        more = set(_splitters(ranged, weight, ranges * SAMPLES, overfull)) - set(bounds) if overfull else set()
        if not more:
            break
        bounds = sorted(more.union(bounds))
    bytes_of, rows_of = [0] * (len(bounds) + 1), [0] * (len(bounds) + 1)
    for r in held:
        bytes_of[r["_range"]], rows_of[r["_range"]] = r["bytes"], r["rows"]
    bytes_before, rows_before = (_constant([0, *accumulate(own)]) for own in (bytes_of, rows_of))
    order = Window.partitionBy("_range").orderBy("_key", "_row")
    return ranged.withColumns({
        "_start": F.get(bytes_before, F.col("_range")) + F.sum("_size").over(order) - F.col("_size"),
        "_index": F.get(rows_before, F.col("_range")) + F.row_number().over(order) - 1,
    })


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write placed rows as Parquet: one folder, and one file, for each shard, with its rows in order of ``slot``."""
    shards = placed.select(F.max("shard")).first()[0] or 0
    dealt = placed.repartitionByRange(shards + 1, "shard").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(folder)
