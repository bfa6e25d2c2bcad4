"""Fill-in-the-middle texts: whole lines are moved behind what follows them, and can be moved back.

A model that reads such texts learns to write what is missing between a given beginning and end.
Cuts lie between lines. Line feeds are found eight bytes at a time: the UTF-8 bytes are viewed as
64-bit words, arithmetic marks the matching bytes of each word, and running sums of the marks name
the word that holds the wanted line feed. Python sees each text once and returns only three
numbers; the new text is put together by Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS, _LINE_FEEDS = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)
#: Texts whose bytes are searched at once.
_TEXTS = 256


class Markers(NamedTuple):
    """Strings that begin the three parts. None may begin with the end of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class _LineFeeds:
    """Counts and finds the line feeds of some bytes without looking at single bytes."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 1) * 8, dtype=np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8") ^ _LINE_FEEDS
        # A byte is zero exactly if neither it nor its low bits plus 0x7F have the high bit.
        self._marks = ~(((words & _LOW_BITS) + _LOW_BITS) | words | _LOW_BITS)
        self._until = np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many line feeds lie before each byte position."""
        word, earlier = at >> 3, (_ONE << (at & 7).astype(np.uint64) * np.uint64(8)) - _ONE
        return self._until[word] - np.bitwise_count(self._marks[word] & ~earlier)

    def position(self, number: np.ndarray) -> np.ndarray:
        """Byte positions of line feeds, which are numbered from 0."""
        word = np.searchsorted(self._until, number, side="right")
        marks = self._marks[word]
        skip = number - self._until[word] + np.bitwise_count(marks)
        for _ in range(7):  # drop the lowest mark until the wanted one is the lowest
            marks = np.where(skip > 0, marks & (marks - _ONE), marks)
            skip = skip - 1
        return word * 8 + (np.bitwise_count((marks & (~marks + _ONE)) - _ONE) >> 3)


def line_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of lines of each text, and the bytes before its two cuts in ascending order.

    A text of n lines is cut after ``first`` and ``second`` lines, both taken modulo n + 1. A line
    ends after its line feed or at the end of the text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    feeds = _LineFeeds(data)
    earlier = feeds.before(starts)
    closed = feeds.before(ends) - earlier
    open_end = ends > starts
    open_end[open_end] = data[ends[open_end] - 1] != ord("\n")
    lines = closed + open_end
    cuts = []
    for after in np.sort([first % (lines + 1), second % (lines + 1)], axis=0):
        at = np.where(after > closed, ends - starts, 0)
        inside = (after > 0) & (after <= closed)
        at[inside] = feeds.position((earlier + after - 1)[inside]) + 1 - starts[inside]
        cuts.append(at)
    return lines, cuts[0], cuts[1]


def _cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """``line_cuts`` of a whole column, a few hundred texts at a time."""
    found = [np.empty((3, 0), np.int64)]
    for at in range(0, len(texts), _TEXTS):
        draws = (d.slice(at, _TEXTS).to_numpy(zero_copy_only=False) for d in (first, second))
        found.append(np.array(line_cuts(texts.slice(at, _TEXTS), *draws)))
    return pa.StructArray.from_arrays([pa.array(row) for row in np.concatenate(found, axis=1)], names=["lines", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, markers: Markers = Markers()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, others) with a span of lines moved to the end of each text.

    Adds ``lines`` (their number), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``,
    replacing such columns. Of all texts ``percent`` are changed, and of those ``suffix_first``
    percent give the suffix first (form ``spm``), the others the prefix first (``psm``). Empty and
    null texts and those that hold a marker stay as they are (``plain``, with null lengths). Draws depend on
    ``seed`` and ``doc_id`` only, so repeated rows are cut alike; a null id draws like an empty one. Texts
    of any length are cut over their whole length.
    """
    docs = docs.drop("lines", "form", "prefix_chars", "middle_chars", "output", "_digest", "_cut", "_text")
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    text, data = F.col("_text"), F.col("_text").cast("binary")
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix = F.substring(data, F.lit(1), first).cast("string")
    middle = F.substring(data, first + 1, second - first).cast("string")
    suffix = F.substring(data, second + 1, F.octet_length(text)).cast("string")
    as_is = (text == "") | F.contains(text, F.lit(markers.prefix)) | F.contains(text, F.lit(markers.suffix)) | F.contains(text, F.lit(markers.middle))
    p, s, m = map(F.lit, markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    cuts = F.arrow_udf(_cut, "lines long, first long, second long")
    cut = docs.withColumns({"_digest": digest, "_text": F.coalesce("text", F.lit(""))}).withColumn("_cut", cuts("_text", draw(0), draw(1)))
    formed = cut.withColumn("form", F.when(as_is | (draw(2) % 100 >= percent), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    changed = F.col("form") != "plain"
    return formed.select(
        *docs.columns, F.col("_cut.lines").alias("lines"), "form",
        F.when(changed, F.length(prefix)).cast("long").alias("prefix_chars"), F.when(changed, F.length(middle)).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text).alias("output"),
    )


def restored_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made an output of; only null texts come back as empty ones."""
    p, s, m = map(F.lit, markers)
    part = lambda text, marker, number: F.split_part(text, marker, F.lit(number))
    middle = part(output, m, 2)
    prefix_first = F.concat(part(part(output, s, 1), p, 2), middle, part(part(output, s, 2), m, 1))
    suffix_first = F.concat(part(part(output, p, 2), m, 1), middle, part(part(output, p, 1), s, 2))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
