"""Turning whole texts into token ids with a tokenizer file, quickly, inside Spark tasks.

Token ids travel as binary: each id is one little-endian unsigned 32-bit integer. Spark's own
``crc32``, ``octet_length``, ``substring`` and ``concat`` then work on them without Python.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

#: Bytes that a worker's memory of plain texts' pieces and that of other texts' words may take, each.
REMEMBERED_BYTES = 60_000_000
#: Longer words, such as whole sentences in scripts without spaces, hardly come back and are not remembered.
REMEMBERED_LENGTH = 32
#: What a remembered word takes beside its characters and ids: two objects and their place in the dictionary.
_ENTRY_BYTES = 200
#: Printable Latin-1 characters, dashes, quotes and the like. Composing and lower-casing them depends on no neighbour.
_PLAIN = [chr(c) for c in [*range(32, 127), *range(0xA1, 0xAD), *range(0xAE, 0x100), *range(0x2010, 0x2028), 0x20AC]]
_PLAIN_TEXT = re.compile(f"[{re.escape(''.join(_PLAIN))}]*")


class _Remembered(dict):
    """A dictionary that computes missing values, and keeps those that are soon asked for again.

    New values wait in a part of their own, so that the many words that never come back push out no
    others. Each part forgets everything once it is full.
    """

    def __init__(self, compute):
        super().__init__()
        self._compute, self._bytes = compute, 0
        self._new, self._new_bytes = {}, 0

    def __missing__(self, key):
        value = self._new.pop(key, None)
        again = value is not None
        if not again:
            value = self._compute(key)
            if len(key) > REMEMBERED_LENGTH:
                return value
        size = _ENTRY_BYTES + 4 * len(key) + len(value)
        if again:
            self._new_bytes -= size
            self._bytes += size
            if self._bytes > REMEMBERED_BYTES * 3 // 4:
                self.clear()
                self._bytes = size
            self[key] = value
        else:
            self._new_bytes += size
            if self._new_bytes > REMEMBERED_BYTES // 4:
                self._new.clear()
                self._new_bytes = size
            self._new[key] = value
        return value


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Tokenizers that drop white space encode a text as the concatenation of its words, so each
    distinct word is encoded once and remembered. If the tokenizer also cuts words at punctuation,
    plain texts are cut so at once, and their pieces are remembered, which are far fewer.
    Other tokenizers encode each text as a whole.
    """

    def __init__(self, spec: str, special_as_text: bool = False):
        """``spec`` is the content of a tokenizer's JSON file.

        With ``special_as_text``, the strings of special tokens inside a text are ordinary text,
        so that no text holds a special token's id.
        """
        self._whole = Tokenizer.from_str(spec)
        self._whole.encode_special_tokens = special_as_text
        self.highest_id = self._whole.get_vocab_size(with_added_tokens=True) - 1
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        self._words = _Remembered(self._piece_ids)
        self._other_words = _Remembered(self._word_ids)
        ids = lambda text: self._whole.encode(text, add_special_tokens=False).ids
        self._by_word = (
            self._whole.normalizer is not None
            and self._whole.pre_tokenizer is not None
            and self._whole.truncation is None
            and not any(c.isspace() for s in self._special for c in s)
            and ids("Aa b.\n ca ") == ids("Aa") + ids("b.") + ids("ca")
        )

        self._split = self._plain_split(json.loads(spec)) if self._by_word else None
        if self._split:
            shown = {c: self._whole.pre_tokenizer.pre_tokenize_str(c) for c in _PLAIN if c != " "}
            self._shown = {ord(c): "".join(p for p, _ in parts) for c, parts in shown.items() if parts}

    @staticmethod
    def _plain_split(spec: dict) -> re.Pattern | None:
        """The pattern that cuts plain texts into pieces, if the file only lower-cases and splits by one.

        Letters and numbers are spelled out in it, as Python's own patterns have no classes for them.
        """
        kinds = lambda part, key: [p["type"] for p in part.get(key, [part])]
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        if kinds(spec["normalizer"], "normalizers") != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in steps] != ["Split", "ByteLevel"]:
            return None
        split, to_bytes = steps
        if (split["behavior"], split["invert"], to_bytes["use_regex"], to_bytes["add_prefix_space"]) != ("Removed", True, False, False):
            return None
        spelled = lambda kind: "".join(c for c in _PLAIN if unicodedata.category(c)[0] == kind)
        pattern = re.sub(r"\[[^\[\]]*\]", lambda s: s[0].replace(r"\p{L}", spelled("L")).replace(r"\p{N}", spelled("N")), split["pattern"].get("Regex", r"\p"))
        return None if r"\p" in pattern.lower() else re.compile(pattern)

    def _piece_ids(self, piece: str) -> bytes:
        return array("I", [t.id for t in self._whole.model.tokenize(piece if piece.isascii() else piece.translate(self._shown))]).tobytes()

    def _is_plain(self, text: str) -> bool:
        return self._split is not None and _PLAIN_TEXT.fullmatch(text) is not None and not any(s in text for s in self._special)

    def _word_ids(self, word: str) -> bytes:
        if self._is_plain(word):
            return b"".join([self._words[p] for p in self._split.findall(word.lower())])
        if any(s in word for s in self._special):
            return self._text_ids(word)
        parts = self._whole.pre_tokenizer.pre_tokenize_str(self._whole.normalizer.normalize_str(word))
        return array("I", [t.id for p, _ in parts for t in self._whole.model.tokenize(p)]).tobytes()

    def _text_ids(self, text: str) -> bytes:
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null counts as empty."""
        if not text:
            return b""
        if not self._by_word:
            return self._text_ids(text)
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        if self._is_plain(text):
            return b"".join(map(self._words.__getitem__, self._split.findall(text.lower())))
        return b"".join(map(self._other_words.__getitem__, text.split(" ")))


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def encoder_for(spec: str, special_as_text: bool = False) -> TextEncoder:
    """The worker process's encoder for a tokenizer; made once and kept between tasks."""
    key = (spec, special_as_text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(spec, special_as_text)
    return _encoders[key]


def read_spec(tokenizer_file: str) -> str:
    """The content of a tokenizer's JSON file (read where the job starts, then sent to the tasks)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def texts_of(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[list, list]]:
    """Ids and texts (the first two columns) of Arrow batches, a few hundred rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()
    # Workers live on between tasks, and would keep the memory of the largest batch.
    pa.default_memory_pool().release_unused()
