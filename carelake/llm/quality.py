"""Quality rules on how much of a text repeats itself.

Rolling hashes of word n-grams of several lengths find the passages that
occur again within a text, and the share of its characters that lies in them
decides, as does the share in repeated lines.  All texts of a slice are hashed
together in numpy; a longer n-gram is looked for only where a shorter one
already recurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text_arrays import BASE, per_text, powers, range_hashes, slices, utf8, words

#: Bytes of text measured at once; measuring takes about 60 times as many.
SLICE = 1 << 20
WINDOW = 5
#: Largest share of a text's characters in n-grams (by words) that occurred earlier in it.
REPEATED_NGRAMS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for lines.
REPEATED_LINES = 0.20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key occurs more than once, in order, and whether each has an earlier one."""
    slot = (keys >> np.uint64(43)).astype(np.int64)
    shared = np.flatnonzero(np.bincount(slot, minlength=1)[slot] > 1) if len(keys) else np.zeros(0, np.int64)
    order = shared[np.argsort(keys[shared], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    later = np.concatenate([[False], same]) if len(order) else np.zeros(0, bool)
    member = later | np.concatenate([same, [False]]) if len(order) else later
    places, later = order[member], later[member]
    back = np.argsort(places)
    return places[back], later[back]


def _covered(places: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in the n-grams that start at ``places``."""
    edge = np.zeros(total + n + 1, np.int64)
    np.add.at(edge, places, 1)
    np.add.at(edge, places + n, -1)
    return np.cumsum(edge)[:total] > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures of each text, and ``repetitive``: whether a share is over its limit."""
    data, offsets = utf8(texts)
    w = words(data, offsets)
    n_words = np.diff(w.first)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.concatenate([[0], np.cumsum(chars[w.end] - chars[w.start])])
    text_chars = np.diff(word_chars[w.first])
    of_text = np.repeat(np.arange(len(texts)), n_words)
    apart = np.arange(len(texts)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    # Lines that hold a word: each runs from the end of the line before to its own line feed or the text's end.
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    line_start, line_end = cuts[:-1], cuts[1:].copy()
    if len(line_start):
        line_end -= data[line_end - 1] == 10
    filled = np.searchsorted(w.start, line_end) > np.searchsorted(w.start, line_start)
    line_start, line_end = line_start[filled], line_end[filled]

    hashes = range_hashes(data, np.concatenate([w.start, line_start]), np.concatenate([w.end, line_end]))
    word_hash, line_hash = hashes[: len(w.start)], hashes[len(w.start) :]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    places, later = _repeats((line_hash + apart[line_text]) * np.uint64(BASE))
    again = places[later]
    dup_lines = np.bincount(line_text[again], minlength=len(texts))
    dup_line_chars = np.bincount(
        line_text[again],
        weights=word_chars[np.searchsorted(w.start, line_end[again])] - word_chars[np.searchsorted(w.start, line_start[again])],
        minlength=len(texts),
    )
    repetitive = dup_line_chars > REPEATED_LINES * text_chars

    rank = np.arange(len(w.start)) - w.first[of_text]
    candidates, n_repeat = np.arange(len(w.start)), np.zeros(len(texts), np.int64)
    length_factor = powers(BASE, max(REPEATED_NGRAMS) + 1)
    for n, limit in REPEATED_NGRAMS.items():
        candidates = candidates[rank[candidates] + n <= n_words[of_text[candidates]]]
        rolled = apart[of_text[candidates]].copy()
        for j in range(n):
            rolled += word_hash[candidates + j] * length_factor[j + 1]
        places, later = _repeats((rolled ^ (rolled >> np.uint64(31))) * np.uint64(BASE))
        if n == WINDOW:
            n_repeat = per_text(_covered(candidates[places], n, len(w.start)), w.first)
        inside = _covered(candidates[places[later]], n, len(w.start))
        in_chars = np.concatenate([[0], np.cumsum((chars[w.end] - chars[w.start]) * inside)])
        repetitive |= np.diff(in_chars[w.first]) > limit * text_chars
        candidates = candidates[places]
    return {
        "n_words": n_words, "word_chars": text_chars, "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines, "n_repeat_words": n_repeat, "repetitive": repetitive,
    }


def repetition(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Figures and verdict of each row.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines equal to an earlier one, ``n_repeat_words`` the words in five-word
    windows found twice or more.  ``base_failed`` marks texts of under ten
    words or with over a fifth of their words in such windows; ``kept`` also
    asks that no share of repeated characters is over its limit.  A NULL text
    has no words.  Memory: about 60 times the longest text, 60 MB at least.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *[pa.array(found[c].astype(np.int64)) for c in FIGURES], pa.array(found["repetitive"])],
                    ["key", *FIGURES, "repetitive"],
                )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    found = rows.mapInArrow(run, f"key {kind}, {', '.join(f'{c} long' for c in FIGURES)}, repetitive boolean")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        F.col("key").alias(key), *FIGURES, failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept")
    )
