"""Texts taken from a batch part by part."""

from __future__ import annotations

import pyarrow as pa

from carelake.llm.text_arrays import slices


def test_parts_are_small_and_hold_every_text_once():
    texts = ["a" * 100_000] * 30 + ["b" * 3_000_000, None, ""] + ["c"] * 5
    parts = list(slices(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]), "text"))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(len(p) == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 1 << 20 for p in parts)


def test_binary_data_is_cut_into_parts_too():
    values = [b"\xff" * 600, None, b"\xfe" * 600, b"", b"\xfd" * 5000]
    batch = pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["ids"])
    parts = [part.column("ids").to_pylist() for part in slices(batch, "ids", 1000)]
    assert parts == [values[:2], values[2:4], values[4:]]
