"""Token ids, their stored planes and their packing, as exact round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm.packing import pack, plan_sequences
from carelake.llm.token_planes import pack_block, read_token_planes, unpack_block, write_token_planes
from carelake.llm.tokens import Encoder
from carelake.session import run_folder

PARTS = [" ", "  ", "\n", "\t", "a", "b'", "'s", "é", "Σ", "1", "23", ",", " ", "\x1c", "<|endoftext|>", "word", "中", "😀", "İ", "ß", ".", "\0", "ǅ"]


def spec(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def odd_rows(n: int) -> list[tuple]:
    rng = random.Random(3)
    texts = [None, "", " ", "word " * 9000] + ["".join(rng.choices(PARTS, k=rng.randint(0, 300))) for _ in range(n)]
    rows = [(i * 7 % 1009, t, "clash", 1) for i, t in enumerate(texts)]
    return rows + rows[5:8] + [(None, "no key", "x", 2)]


def expected(name: str, rows: list[tuple], end_id: int) -> dict:
    tokenizer = Tokenizer.from_str(spec(name))
    return {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, end_id] for r in rows}


@pytest.mark.parametrize("bits", [False, True])
def test_stored_planes_give_back_all_ids(spark, bits):
    rows = odd_rows(200)
    path = run_folder(spark, "test")
    write_token_planes(spark.createDataFrame(rows, "doc_id long, text string, ids string, start int"), path, spec("byte_bpe_50k.json"), 0, bits=bits)
    got = sorted(read_token_planes(spark, path).collect(), key=lambda r: r.start)
    want, start = expected("byte_bpe_50k.json", rows, 0), 0
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(want[r.doc_id]))
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        start += r.n_tokens


def test_blocks_of_any_length():
    rng = np.random.default_rng(0)
    for dtype in ("<u2", "<u4"):
        for n in (1, 7, 8, 1000):
            ids = rng.integers(0, 65_000, n).astype(dtype)
            for bits in (False, True):
                assert (unpack_block(pack_block(ids, bits), n, bits) == ids).all()


def test_plan_places_every_item_once():
    rng = random.Random(5)
    for size in (8, 64, 2048):
        for _ in range(20):
            counts = {rng.randint(1, size - 1): rng.randint(1, 5000) for _ in range(rng.randint(0, 60))}
            total = sum(k * n for k, n in counts.items())
            used = np.zeros((max(1, -(-total // size)), size), bool) if total < 5e6 else None
            covered = 0
            for length, lo, hi, pieces in plan_sequences(counts, size):
                assert sum(p[1] for p in pieces) == length and [p[0] for p in pieces] == list(np.cumsum([0, *[p[1] for p in pieces[:-1]]]))
                covered += (hi - lo) * length
                if used is not None:
                    for _, part, sequence, offset in pieces:
                        block = used[sequence : sequence + hi - lo, offset : offset + part]
                        assert block.shape == (hi - lo, part) and not block.any()
                        block[:] = True
            assert covered == total


def test_packed_pieces_give_back_all_ids(spark):
    rows = odd_rows(300)
    table = spark.createDataFrame(rows, "doc_id long, text string, rank string, n int").repartition(3)
    got = pack(table, spec("word_bpe_49k.json"), 1, 256).collect()
    want = expected("word_bpe_49k.json", rows, 1)
    repeats = {k: sum(r[0] == k for r in rows) for k in want}
    sequences, lengths = {}, {}
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(want[r.doc_id]) and r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    assert lengths == {k: len(v) * repeats[k] for k, v in want.items()}
    assert sorted(sequences) == list(range(-(-sum(lengths.values()) // 256)))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert pack(table.where("false"), spec("word_bpe_49k.json"), 1, 256).count() == 0


def test_new_words_are_normalized_together():
    found = Encoder(spec("word_bpe_49k.json"))
    normalizer, calls = found.normalizer, []

    class Counting:
        def normalize_str(self, text: str) -> str:
            calls.append(text)
            return normalizer.normalize_str(text)

    found.normalizer = Counting()
    text = " ".join(f"É{a}{b}ß" for a in "abcdefghij" for b in "abcdefghij")
    want = [*found.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert np.frombuffer(found.encode([text], 1)[0], found.dtype).tolist() == want
    assert len(calls) < 10


def test_words_that_came_again_stay_for_the_next_task():
    found = Encoder(spec("byte_bpe_50k.json"))
    texts = ["a often once", "b often"]
    want = [found.encode([t], 0) for t in texts]
    found.forget()
    assert "often" in found.known and "once" not in found.known
    assert [found.encode([t], 0) for t in texts] == want


def test_a_word_is_looked_up_once_however_often_it_comes():
    class Counting(dict):
        lookups = 0

        def get(self, word, default=None):
            self.lookups += 1
            return super().get(word, default)

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    found = Encoder(spec("word_bpe_49k.json"))
    found.known = Counting(found.known)
    text = "to be, or not " * 1000
    want = [*found.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert np.frombuffer(found.encode([text], 1)[0], found.dtype).tolist() == want
    assert found.known.lookups < 100


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_with_any_white_space_are_encoded_as_a_whole_would_be(name):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    # Made up for the test, control characters included.
    texts = [t for s in ["\1", "\n ", " \n", "  ", *spaces] for t in (f"a b{s}c d", f"{s}a, b", f"a b.{s}", s, f"é{s} ß", f"\n{s}É1 b")]
    found = Encoder(spec(name))
    want = [[*found.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [np.frombuffer(x, found.dtype).tolist() for x in found.encode(texts, 1)] == want
