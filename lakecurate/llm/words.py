"""Hashes of the words of many texts at once, computed on whole Arrow columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Text bytes that are hashed at once; one larger text is hashed alone.
_SLICE_BYTES = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that each bit of the result depends on all bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD1342543DE82EF95)


def combined(parts: np.ndarray) -> np.ndarray:
    """One hash for each row of hashes, which depends on their order."""
    places = mixed(np.arange(1, parts.shape[-1] + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((parts * places).sum(axis=-1, dtype=np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts, and where each text's words start (and the end).

    Words are lower-cased and lie between ASCII white space; a null text has none.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACES[data]
    begins = np.append(True, space[:-1])
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(place.max() + 1, _STEP))
    terms = np.where(space, np.uint64(0), _BYTE[data] * powers[place])
    return mixed(np.add.reduceat(terms, starts)), np.searchsorted(starts, offsets)


def hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids (first column), word hashes and word offsets of the texts (second column), slice by slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + _SLICE_BYTES, side="right")))
            part = batch.slice(at, to - at)
            yield part.column(0), *word_hashes(part.column(1))
            at = to
    # Workers live on between tasks, and would keep the memory of the largest batch.
    pa.default_memory_pool().release_unused()


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    return combined(np.lib.stride_tricks.sliding_window_view(words, min(length, len(words))))
