"""Near-duplicate documents by order-sensitive min-hashing, confirmed by alignment.

A document is its sequence of five-word shingles. For each of 32 random orders, the sketch takes
the eight smallest shingles, numbered where they occur more than once, and hashes them in text
order. Of few shingles, eight are too large a part to be the same in a near copy, so shorter texts
also give sketches of five and of three. Documents that agree on a sketch value are compared: a banded alignment gives the number m
of shingles that both have in the same order, and the similarity is m / (a + b - m) for a and b
shingles, which equals the Jaccard similarity unless text was moved around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate.llm.components import components
from lakecurate.llm.words import combined, hashed_texts, mixed, shingles

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Random orders, and shingles taken in each by texts of up to so many shingles.
#: At similarity 0.8 a pair is missed at most once in 220 times, and once in 10,000 if both have up to 100 shingles.
ORDERS, TAKEN = 32, {8: float("inf"), 5: 100, 3: 12}
#: Documents of a block, and their words, on average, when those of one bucket are compared with each other.
BLOCK_MEMBERS, BLOCK_WORDS = 200, 1_000_000
_ORDERS = mixed(np.arange(101, 101 + ORDERS, dtype=np.uint64)) | np.uint64(1)


def labelled(sequence: np.ndarray) -> np.ndarray:
    """The shingles of a sequence, the second and later occurrence of one told apart from the first."""
    by_value = np.argsort(sequence, kind="stable")
    values = sequence[by_value].astype(np.uint64)
    place = np.arange(len(values))
    first = np.maximum.accumulate(np.where(np.append(True, values[1:] != values[:-1]), place, 0))
    result = np.empty_like(values)
    result[by_value] = mixed(values + (place - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return result


def sketch(sequence: np.ndarray) -> np.ndarray:
    """One value for each random order of a shingle sequence, for each number of shingles taken."""
    shingled, values = labelled(sequence), []
    for n in [n for n, longest in TAKEN.items() if len(shingled) <= longest]:
        if len(shingled) > n:
            least = np.argpartition(shingled * _ORDERS[:, None], n - 1, axis=1)[:, :n]
            taken = shingled[np.sort(least, axis=1)]
        else:
            taken = np.broadcast_to(shingled, (ORDERS, len(shingled)))
        values.append(combined(np.column_stack([_ORDERS, taken])))
    return np.concatenate(values)


def _keys(sequences: list[np.ndarray]) -> list[np.ndarray]:
    return [sketch(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sequences]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words, at in hashed_texts(batches):
        rows = [words[a:b] for a, b in zip(at, at[1:])]
        # Two sums with place-dependent factors stand for the whole word sequence.
        same = [np.array([combined(r), combined(mixed(r))]).view(np.int64) if len(r) else np.zeros(2, np.int64) for r in rows]
        keys = _keys([shingles(r, SHINGLE_WORDS) for r in rows])
        same = np.array(same).reshape(-1, 2)
        columns = [ids, pa.array(same[:, 0]), pa.array(same[:, 1]), pa.array(np.diff(at)), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc", "a", "b", "words", "keys"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words, at in hashed_texts(batches):
        rows = [shingles(words[a:b], SHINGLE_WORDS) for a, b in zip(at, at[1:])]
        values = [(r >> np.uint64(32)).astype("<u4").tobytes() for r in rows]
        yield pa.RecordBatch.from_arrays([ids, pa.array(_keys(rows), pa.list_(pa.int64())), pa.array(values, pa.binary())], names=["doc", "keys", "sequence"])


def _common_in_band(a: list[int], b: list[int], band: int) -> int:
    """Elements that two sequences have in common in the same order, at places no more than ``band`` apart.

    Each step handles one element of ``b`` against the part of ``a`` within the band, as bits of one
    integer: a bit is set as long as its element is not matched. Only the band's bits are kept.
    """
    places: dict[int, tuple[int, int]] = {}  # where each value lies in the band: bits, and the place of the first bit
    free, first, entered, common = 0, 0, 0, 0

    def matching(x: int) -> int:
        bits, since = places.get(x, (0, first))
        return bits >> (first - since)

    for j, x in enumerate(b):
        if j > band:
            if first < entered:
                common += 1 - (free & 1)
            free, first = free >> 1, first + 1
        while entered < min(len(a), j + band + 1):
            own = 1 << (entered - first)
            places[a[entered]] = (matching(a[entered]) | own, first)
            free, entered = free | own, entered + 1
        match = free & matching(x)
        if match:
            free = ((free + match) | (free - match)) & ((1 << (entered - first)) - 1)
    return common + max(entered - first, 0) - free.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of elements that two sequences have in common in the same order; 0 if below ``least``.

    The band of places that are matched starts narrow and doubles until the alignment is proven best or
    the band is as wide as the insertions and deletions that ``least`` allows.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    needed = int(np.ceil(total * least / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed or _common_in_any_order(a, b) < needed:
        return 0.0
    widest = total - 2 * needed + 1
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b, n = a[head:], b[head:], n - head
    differ = np.flatnonzero(a[len(a) - n :][::-1] != b[len(b) - n :][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    common, band = 0, 64
    while a and b:
        common = _common_in_band(a, b, min(band, widest))
        # An alignment with d insertions and deletions leaves no band of d places.
        if band >= widest or len(a) + len(b) - 2 * common <= band:
            break
        band *= 4
    common += head + tail
    similarity = common / (total - common)
    return similarity if similarity >= least else 0.0


def _common_in_any_order(a: np.ndarray, b: np.ndarray) -> int:
    """Elements that two sequences have in common, wherever they stand."""
    values, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    return int(np.minimum(counts[i], other_counts[j]).sum())


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("low_sequence"), batch.column("high_sequence"))
        alike = [aligned_similarity(*(np.frombuffer(s.as_buffer(), dtype="<u4") for s in pair)) > 0 for pair in pairs]
        yield batch.select(["low", "high"]).filter(pa.array(alike, pa.bool_()))


def _confirmed(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Pairs of documents (``low``, ``high``) whose similarity is high enough."""
    low = sequences.select(F.col("doc").alias("low"), F.col("sequence").alias("low_sequence"))
    high = sequences.select(F.col("doc").alias("high"), F.col("sequence").alias("high_sequence"))
    return pairs.join(low, "low").join(high, "high").mapInArrow(_alike, "low long, high long")


def _unconnected(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Members (``key``, ``doc``, ``class``) of buckets with several classes.

    ``main`` marks the members of the bucket's largest class, ``blocks`` is a number of blocks that
    keeps each small.
    """
    known = buckets.join(classes, buckets["doc"] == classes["id"], "left").select("key", "doc", "words", F.coalesce("component", "doc").alias("class"))
    sizes = known.groupBy("key", "class").agg(F.count("*").alias("n"), F.sum("words").alias("words"))
    blocks = F.greatest(F.ceil(F.sum("n") / BLOCK_MEMBERS), F.ceil(F.sum("words") / BLOCK_WORDS))
    several = sizes.groupBy("key").agg(F.count("*").alias("classes"), F.max(F.struct("n", "class")).alias("most"), blocks.alias("blocks"))
    several = several.where("classes > 1").select("key", "blocks", F.col("most.class").alias("largest"))
    return known.join(several, "key").select("key", "doc", "class", "blocks", (F.col("class") == F.col("largest")).alias("main"))


def _links_in_blocks(members: DataFrame, sequences: DataFrame) -> DataFrame:
    """Links between members of one bucket in different classes, found block against block.

    The largest class is not compared with itself. A pair that shares several buckets is compared
    only in the one of its first common order, and aligned only if it has enough shingles in common.
    """
    member = F.struct("doc", "class", "keys", "sequence")
    grouped = members.join(sequences, "doc").groupBy("key", "main", F.pmod(F.xxhash64("doc"), "blocks").alias("block"))
    blocks = grouped.agg(F.collect_list(member).alias("members"))
    own = blocks.where("not main").select("key", F.col("block").alias("own_block"), F.col("members").alias("own"))
    return own.join(blocks, "key").where("main or own_block <= block").select("key", "own", "members").mapInArrow(_between, "low long, high long")


def _in_common(own: list[np.ndarray], others: list[np.ndarray], at_once: int = 20_000) -> np.ndarray:
    """How many shingles each sequence of one block has in common with each of the other, in any order."""
    sequences = [labelled(s) for s in own + others]
    row = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    _, column = np.unique(np.concatenate(sequences), return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column, total = row[order], column[order], np.zeros((len(own), len(others)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    at_once = min(at_once, width)
    for start in range(0, width, at_once or 1):
        part = slice(*np.searchsorted(column, [start, start + at_once]))
        has = np.zeros((len(sequences), at_once), np.float32)
        has[row[part], column[part] - start] = 1
        total += has[: len(own)] @ has[len(own) :].T
    return total


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, own, others in (row.values() for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
        joined: dict[int, int] = {}

        def root(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        # Longer texts have fewer keys; what fills their rows differs between the two blocks.
        most = ORDERS * len(TAKEN)
        keys = [np.array([m["keys"] + [filler] * (most - len(m["keys"])) for m in block]) for filler, block in enumerate((own, others))]
        equal = keys[0][:, None] == keys[1]
        in_turn = equal.any(axis=2) & (keys[0][np.arange(len(own))[:, None], equal.argmax(axis=2)] == key)
        texts = [[np.frombuffer(m["sequence"], "<u4") for m in block] for block in (own, others)]
        common, sizes = _in_common(*texts), [np.array([len(s) for s in block]) for block in texts]
        close = common >= SIMILARITY * (sizes[0][:, None] + sizes[1] - common)
        links = []
        for i, j in np.argwhere(in_turn & close):
            a, b = own[i], others[j]
            x, y = root(a["class"]), root(b["class"])
            if x != y and aligned_similarity(texts[0][i], texts[1][j]):
                joined[x] = y
                links.append((min(a["doc"], b["doc"]), max(a["doc"], b["doc"])))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()) for ids in zip(*links)], names=["low", "high"])


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """The class of each document (``doc_id``, ``text``): ``doc_id``, ``class_id``.

    Documents are in one class if links of similarity 0.8 or more connect them; ``class_id`` is the
    smallest id in it. Texts with the same words are equal, so all texts without words (null ones
    too) form one class; texts under five words are near only when equal. Rows that repeat an id are
    one document. Rows with a null id get a null class. ``folder`` is a new shared folder.

    Of texts with the same words only one is compared. Documents that share a sketch value are first
    compared with one of them, which connects most of a large group of near copies at a cost that
    grows with its size. The pairs that are still unconnected are then compared block by block.
    """
    spark, texts = docs.sparkSession, docs.select(F.col("doc_id").alias("doc"), "text").where("doc_id is not null")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    sketches = kept(texts.mapInArrow(_sketches, "doc long, a long, b long, words long, keys array<long>"), "sketches")
    firsts = sketches.groupBy("a", "b").agg(F.min("doc").alias("first"))
    copies = sketches.join(firsts, ["a", "b"])

    entries = copies.where("doc = first").select("doc", "words", F.explode("keys").alias("key")).groupBy("doc", "key").agg(F.max("words").alias("words"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = kept(entries.join(shared, "key", "left_semi"), "buckets")
    sequences = kept(texts.join(buckets.select("doc").distinct(), "doc", "left_semi").mapInArrow(_sequences, "doc long, keys array<long>, sequence binary"), "sequences")

    pivots = buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "doc"), "doc"))["doc"].alias("pivot"))
    pairs = buckets.join(pivots, "key").where("doc != pivot").select(F.least("doc", "pivot").alias("low"), F.greatest("doc", "pivot").alias("high"))
    links = kept(_confirmed(pairs.distinct(), sequences), "links-to-pivots")
    members = _unconnected(buckets, components(links, f"{folder}/first-classes"))
    links = links.union(kept(_links_in_blocks(members, sequences), "other-links"))
    classes = components(links, f"{folder}/classes")

    found = copies.select(F.col("doc").alias("doc_id"), "first").join(classes, F.col("first") == classes["id"], "left")
    found = found.select("doc_id", F.coalesce("component", "first").alias("class_id"))
    return found.union(docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long")))


def without_near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest id.

    Of rows that repeat an id, one stays for each different text. Rows with a null id all stay.
    """
    classes = near_duplicates(docs, folder).where("doc_id != class_id").select("doc_id").distinct()
    left = docs.drop("_again").join(classes, "doc_id", "left_anti")
    again = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    return left.withColumn("_again", F.row_number().over(again)).where("_again = 1 or doc_id is null").drop("_again")
