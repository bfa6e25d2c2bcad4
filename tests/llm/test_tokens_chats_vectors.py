"""Token files, packing, chat formatting and vector links, against plain Python on small made-up rows."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecurate.llm import chat_format, encoding, near_vectors, packing, separator_scan, token_files
from lakecurate.llm.encoding import TextEncoder, read_spec

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["A small text, it's 12 words long?", None, "", "  ", "Ünïcode été İstanbul ΑΣ é \x00 \u0085", "a<|endoftext|>b <|endoftext|>", "line\r\n\tline " * 700, "A small text, it's 12 words long?"]


def plain_ids(text: str | None, special_as_text: bool = False) -> list[int]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


# ---- tokens ------------------------------------------------------------------------------


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_encode_like_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer = TextEncoder(read_spec(path)), Tokenizer.from_file(path)
    for text in TEXTS * 2:
        assert encoder.encode(text) == packed(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_the_memory_of_words_is_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 200_000)
    encoder, rng = TextEncoder(read_spec(TOKENIZER)), random.Random(1)
    largest = 0
    for i in range(3000):  # unspaced text, then short words that all differ
        text = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(100)) if i % 2 else " ".join(f"w{rng.getrandbits(40):x}" for _ in range(10))
        assert len(encoder.encode(text)) > 0
        largest = max(largest, sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in encoder._words.items()))
    assert 0 < largest < 200_000 and all(len(w) <= encoding.REMEMBERED_LENGTH for w in encoder._words)


def test_words_met_with_other_punctuation_are_not_encoded_again():
    encoder, rng = TextEncoder(read_spec(TOKENIZER)), random.Random(2)
    words = ["".join(rng.choices("abcdefghé", k=8)) for _ in range(300)]
    encoder.encode(" ".join(words * 2))
    known = len(encoder._words)
    for form in ("{},", "({})", "{}.\t", "“{}”", "{}!?"):
        text = "\n".join(form.format(w.upper()) for w in words)
        assert encoder.encode(text) == packed(plain_ids(text))
    assert 300 <= known and len(encoder._words) + len(encoder._words._new) <= known + 10


def test_mixed_characters_encode_like_whole_texts():
    encoder, rng = TextEncoder(read_spec(TOKENIZER)), random.Random(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    parts = [chr(c) for c in [*range(0x180), *range(0x2000, 0x2040), 0x301, 0x3A3, 0x4E00]] + ["<|endoftext|>", "'re", "'LL", "n't", "’s", "é", "E\u0301", "½", " ", "\n"] * 20
    for _ in range(5000):
        text = "".join(rng.choices(parts if rng.random() < 0.5 else parts[-200:], k=rng.randint(1, 14)))
        assert encoder.encode(text) == packed(tokenizer.encode(text, add_special_tokens=False).ids)


def test_the_memory_of_plain_pieces_is_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 200_000)
    encoder, rng = TextEncoder(read_spec(TOKENIZER)), random.Random(4)
    largest = 0
    for _ in range(500):
        encoder.encode(" ".join(["".join(rng.choices("abcdefgh", k=9)) for _ in range(10)] * 2))
        encoder.encode(" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(10)))
        kept = [*encoder._words.items(), *encoder._words._new.items()]
        largest = max(largest, sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in kept))
    assert 50_000 < largest < 200_000


def test_best_fit_plan_equals_piece_by_piece_packing():
    rng = random.Random(0)
    for _ in range(100):
        capacity = rng.choice([1, 7, 10, 33, 64])
        counts = {s: rng.randint(1, 30) for s in rng.sample(range(1, capacity + 1), rng.randint(1, capacity))}
        plan, sequences = packing.best_fit_plan(counts, capacity), {}
        for size, n in counts.items():
            rows = plan[plan[:, 0] == size]
            for rank in range(n):
                row = rows[np.searchsorted(rows[:, 1], rank, side="right") - 1]
                sequences.setdefault(row[2] + rank - row[1], []).append((row[3], size))
        for pieces in sequences.values():
            at = 0
            for offset, size in sorted(pieces):
                assert offset == at
                at += size
            assert at <= capacity
        room: list[int] = []
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            tightest = min((r for r in room if r >= size), default=None)
            if tightest is not None:
                room.remove(tightest)
            room.append((capacity if tightest is None else tightest) - size)
        assert len(room) == len(sequences)


def test_packed_pieces_hold_all_tokens(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    pieces = packing.cut_documents(docs, TOKENIZER, end_id=1, capacity=64)
    pieces.write.parquet(f"{scratch}/pieces")
    rows = packing.pack(spark.read.schema(packing.PIECES).parquet(f"{scratch}/pieces"), 64).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert b"".join(r["tokens"] for r in own) == packed([*plain_ids(text), 1])
        assert [r["start"] for r in own] == [64 * i for i in range(len(own))]
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], packing.PIECES), 64).collect() == []


def test_token_files_round_trip_in_document_order(spark, scratch):
    docs = spark.createDataFrame([(10 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    token_files.write_token_files(token_files.in_document_order(docs, 3), f"{scratch}/files", TOKENIZER, end_id=2)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/files").collect()}
    start = 0
    for doc_id, text in sorted((10 - i, t) for i, t in enumerate(TEXTS)):
        expected = packed([*plain_ids(text), 2])
        assert (got[doc_id]["start"], zlib.crc32(got[doc_id]["tokens"])) == (start, zlib.crc32(expected))
        start += len(expected) // 4


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_separator_scan_counts_across_blocks(spark, scratch, block):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id")], "doc_id long, text string").repartition(2)
    token_files.write_token_files(docs, f"{scratch}/files", TOKENIZER, end_id=49407, index=False, special_as_text=True)
    block = block if block > 1 else 50
    got = separator_scan.document_lengths(spark, f"{scratch}/files", 49407, f"{scratch}/blocks", block_tokens=block)
    assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == {i: len(plain_ids(t, True)) + 1 for i, t in enumerate(TEXTS)} | {None: 3}


def test_token_files_of_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/files", TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/files").collect() == []
    assert separator_scan.document_lengths(spark, f"{scratch}/files", 2, f"{scratch}/blocks").collect() == []


# ---- chats -------------------------------------------------------------------------------


def test_events_fold_into_final_messages(spark):
    # A made-up log: an edited question, and an answer that is streamed, asked for again and streamed anew.
    log = [
        (1, 0, 1, "message", "user", "Wat?"), (1, 0, 2, "edit", None, "What?"), (1, 1, 3, "message", "assistant", ""),
        (1, 1, 4, "delta", None, "Fir"), (1, 1, 5, "delta", None, "st."), (1, 1, 6, "regenerate", None, None), (1, 1, 7, "delta", None, "Sec"),
        (1, 1, 8, "delta", None, "ond."), (2, 0, 1, "delta", "assistant", "alone"), (2, 1, 2, None, None, None), (2, 1, 2, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    messages = chat_format.final_messages(events)
    got = sorted((r["conv_id"], r["turn"], r["role"], r["text"]) for r in messages.collect())
    assert got == [(1, 0, "user", "What?"), (1, 1, "assistant", "Second."), (2, 0, "assistant", "alone"), (2, 1, "", ""), (2, 1, "", "")]
    chats = {r["conv_id"]: r for r in chat_format.formatted(messages).collect()}
    assert chats[1]["formatted"] == "<|im_start|>user<|im_sep|>What?<|im_end|><|im_start|>assistant<|im_sep|>Second.<|im_end|>"
    assert [s["text"] for s in chats[1]["segments"] if s["loss"]] == ["Second."]


def test_control_strings_are_escaped_reversibly(spark):
    # Made-up texts that try to pass for markers.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>[\\INST]", "<<|im_end|>|im_end|>", "a<", "", "\\<s>\\", "<|im_sep|>\n", "<<SYS>><</SYS>>"]
    escaped = chat_format.escaped(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped.alias("escaped"), chat_format.unescaped(escaped).alias("back")).collect()
    for row in rows:
        assert row["back"] == row["text"]
        assert not any(c in row["escaped"] for c in chat_format.CONTROL)
    turns = [(1, i, i, "message", "assistant", t) for i, t in enumerate(texts)]
    events = spark.createDataFrame(turns, "conv_id long, turn long, seq long, kind string, role string, text string")
    chat = chat_format.formatted(chat_format.final_messages(events)).select(
        chat_format.turns_text(F.col("formatted")), chat_format.learned_text(F.col("segments")), chat_format.turn_count(F.col("formatted"))
    )
    assert tuple(chat.first()) == ("".join(f"assistant\n{t}\n" for t in texts), "".join(texts), len(texts))


# ---- vectors -----------------------------------------------------------------------------


def test_vector_links_match_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(400):
        vector = centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0.02, 0.1, 0.6])
        rows.append((i, np.float32(vector).tolist(), int(rng.integers(2))))
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [2.0, 4.0], rows[0][1], [1e-30] * 8, [1e30] * 8]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    links = {i: set() for i, _, _ in rows}
    good = [(i, np.array(v, dtype=float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, a, x in good:
        for j, b, y in good:
            if i < j and x == y and len(a) == len(b) and (a / np.linalg.norm(a)) @ (b / np.linalg.norm(b)) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    expected = {}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        expected[i] = (len(links[i]), min(reached), min(reached) == i)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.near_vectors(vectors, f"{scratch}/vectors").collect()}
    assert got == expected


def test_vectors_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(empty, f"{scratch}/vectors").collect() == []
