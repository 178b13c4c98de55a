"""Finding benchmark items in documents, verbatim or reworded.

Documents and items are compared as passages of a few dozen words.  A
distributed randomised SVD of the corpus passages' TF-IDF vectors gives a latent
space of few dimensions; document passages near an item's passage there are
candidates.  A candidate counts if the item's words occur in order: most of
them, or, for a looser match, also those of its last sentence, which holds the
answer.

Only words that occur in the benchmark can matter to any of this, so the corpus
is reduced to their numbers once, and the later passes read that.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text_arrays import IS_SPACE, range_hashes, slices, utf8, words
from carelake.store import keep

WIDTH, STRIDE = 32, 16
DIMENSIONS = 96
#: Terms in a larger share of documents carry no weight, but for the ``RAREST`` of each item, however often it was copied.
COMMON, RAREST = 0.1, 5
#: Least cosine of candidates: reworded items are often below 0.5, the more so the larger the benchmark.
NEAR = 0.33
#: Share of an item's words found in order: enough alone, and enough with half of the last sentence.
VERBATIM, REWORDED = 0.8, 0.6
#: Items of fewer words must be verbatim, with their words side by side: a few common words are soon found in order.
SHORT = 12
#: Items compared in one pass over the corpus; more take more passes.
ITEMS = 5000
#: Terms are told apart by this many remainders where it is enough to know how many may be shared.
BINS = 2048

PARTING = IS_SPACE.copy()
PARTING[[b for b in range(33, 128) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the first word of each text."""
    data, offsets = utf8(texts)
    w = words(data, offsets, PARTING)
    return range_hashes(LOWER[data], w.start, w.end), w.first


class Terms:
    """Numbers of the words that occur in the benchmark."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.bits = max(16, int(len(self.hashes)).bit_length() + 6)
        self.slots = np.searchsorted(self.hashes, np.arange((1 << self.bits) + 1, dtype=np.uint64) << np.uint64(64 - self.bits))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        slot = hashes >> np.uint64(64 - self.bits)
        low, high = self.slots[slot], self.slots[slot + np.uint64(1)]
        open_ = np.flatnonzero(low < high)
        low, high, wanted = low[open_], high[open_], hashes[open_]
        while len(open_):
            hit = self.hashes[low] == wanted
            out[open_[hit]] = low[hit]
            low += 1
            more = ~hit & (low < high)
            open_, low, high, wanted = open_[more], low[more], high[more], wanted[more]
        return out


def _reduced(docs: DataFrame, terms: Terms, key: str, text: str) -> DataFrame:
    """Each row's number of words, which of them are terms, and the terms' numbers."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = _word_hashes(part.column("text"))
                found = terms.numbers(hashes)
                rows = [found[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"), pa.array([len(r) for r in rows], pa.int32()),
                        pa.array([np.packbits(r >= 0).tobytes() for r in rows], pa.binary()),
                        pa.array([r[r >= 0].astype("<u4" if len(terms.hashes) > 1 << 16 else "<u2").tobytes() for r in rows], pa.binary()),
                    ],
                    ["key", "n", "marks", "terms"],
                )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, n int, marks binary, terms binary")


def _sequences(batch: pa.RecordBatch, dtype: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a reduced batch: term numbers, their places, and where each text's places begin.

    Texts lie ``2 * WIDTH`` places apart or more, so that no passage has words of two.
    """
    counts, marks, found = (batch.column(c).to_pylist() for c in ("n", "marks", "terms"))
    for i in range(0, len(counts), 500):
        n = np.array(counts[i : i + 500], np.int64)
        begin = np.concatenate([[0], np.cumsum((n // WIDTH + 3) * WIDTH)])
        at = [np.flatnonzero(np.unpackbits(np.frombuffer(m, np.uint8), count=k)) + b for m, k, b in zip(marks[i : i + 500], n.tolist(), begin.tolist())]
        yield np.frombuffer(b"".join(found[i : i + 500]), dtype).astype(np.int64), np.concatenate(at), begin


def _passages(terms: np.ndarray, at: np.ndarray, space: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where passages with weighty terms begin, and their unit vectors in ``space`` (a row for each term)."""
    weighty = np.flatnonzero(space.any(axis=1)[terms])
    terms, at = terms[weighty], at[weighty]
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros((0, space.shape[1]), np.float32)
    # Sums over blocks of one stride; a passage is as many blocks as it is wide.
    block, first = np.unique(at // stride, return_index=True)
    sums = np.add.reduceat(space[terms], first, axis=0)
    per = WIDTH // stride
    starts = np.unique(np.concatenate([block - k for k in range(per)]))
    vectors = np.zeros((len(starts), space.shape[1]), np.float32)
    for k in range(per):
        i = np.searchsorted(block, starts + k)
        there = np.flatnonzero((i < len(block)) & (block[np.minimum(i, len(block) - 1)] == starts + k))
        vectors[there] += sums[i[there]]
    norms = np.linalg.norm(vectors, axis=1)
    some = norms > 0
    return starts[some] * stride, vectors[some] / norms[some, None]


def _latent_space(reduced: DataFrame, dtype: str, n_terms: int, items: list[np.ndarray]) -> np.ndarray:
    """The weight of each term in each latent dimension, from all passages of the corpus.

    One pass sums ``A' A R`` over the passages' TF-IDF matrix ``A`` for a random
    ``R``; its factors give the leading right singular vectors.  What reaches the
    driver is bounded by the number of benchmark terms.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            for found in batch.column("terms").to_pylist():
                total[np.unique(np.frombuffer(found, dtype))] += 1
            total[-1] += len(batch)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    df = np.zeros(n_terms + 1)
    for r in reduced.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        df[r.term] = r.n
    share = df[:-1] / max(1, df[-1])
    weighty = share <= COMMON
    for item in items:
        weighty[np.unique(item)[np.argsort(share[np.unique(item)], kind="stable")[:RAREST]]] = True
    idf = np.where((share > 0) & weighty, 1 - np.log(np.maximum(share, 1e-12)), 0)
    directions = np.random.default_rng(11).standard_normal((n_terms, DIMENSIONS)).astype(np.float32)
    mixed = (directions * idf[:, None]).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, DIMENSIONS))
        for batch in batches:
            for terms, at, _ in _sequences(batch, dtype):
                weighty = np.flatnonzero(idf[terms])
                terms, at = terms[weighty], at[weighty]
                if len(terms):
                    passage, first = np.unique(at // WIDTH, return_index=True)
                    sums = np.add.reduceat(mixed[terms], first, axis=0)
                    back = np.repeat(sums, np.diff([*first, len(terms)]), axis=0)
                    order = np.argsort(terms, kind="stable")
                    which, first = np.unique(terms[order], return_index=True)
                    total[which] += np.add.reduceat(back[order], first, axis=0) * idf[which, None]
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].tolist(), pa.list_(pa.float64()))], ["term", "v"])

    parts = reduced.mapInArrow(sketch, "term long, v array<double>")
    sums = parts.groupBy("term").agg(F.array(*[F.sum(F.col("v")[i]) for i in range(DIMENSIONS)]).alias("v"))
    image = np.zeros((n_terms, DIMENSIONS))
    for r in sums.collect():
        image[r.term] = r.v
    basis, scale, _ = np.linalg.svd(image, full_matrices=False)
    some = scale > 1e-9 * scale[0]
    return (basis[:, some] * idf[:, None]).astype(np.float32)


def _in_order(masks: dict[int, int], length: int, found: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has the places of each term in the item as bits."""
    full = (1 << length) - 1
    row = full
    for t in found:
        if hit := row & masks.get(t, 0):
            row = (row + hit | row - hit) & full
    return length - row.bit_count()


def _at_most_shared(holds: np.ndarray, item: np.ndarray, found: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At least as many as the words in ``found[a:b]`` that an item has, whatever their order, for each ``item, a, b``.

    ``holds`` has a row for each item: which of ``BINS`` remainders its terms leave.
    """
    size = b - a
    begin = np.cumsum(size) - size
    places = np.arange(size.sum()) + np.repeat(a - begin, size)
    hits = np.concatenate([[0], np.cumsum(holds.ravel()[np.repeat(item * BINS, size) + found[places] % BINS], dtype=np.int64)])
    return hits[begin + size] - hits[begin]


def _in_place(masks: dict[int, int], length: int, found: list[int], at: list[int]) -> int:
    """``_in_order`` of a short item, whose words must stand together; ``at`` is the place of each word found."""
    width = length + length // 8
    return max((_in_order(masks, length, found[k : bisect_left(at, at[k] + width)]) for k in range(len(found))), default=0)


def _masks(terms: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, t in enumerate(terms):
        out[t] = out.get(t, 0) | 1 << i
    return out


def _find(docs: DataFrame, items: list[tuple], key: str, text: str) -> DataFrame:
    """``benchmark_matches`` for one block of items, ``(id, text)`` each."""
    hashes, first = _word_hashes(pa.array([t for _, t in items], pa.string()))
    terms = Terms(hashes)
    numbers = terms.numbers(hashes)
    rows = [numbers[a:b] for a, b in zip(first, first[1:])]
    last, cut = _word_hashes(pa.array([(t or "").rstrip(" .!?\n").replace("\n", ". ").rpartition(". ")[2] for _, t in items], pa.string()))
    answers = [terms.numbers(last[a:b]).tolist() for a, b in zip(cut, cut[1:])]
    dtype = "<u4" if len(terms.hashes) > 1 << 16 else "<u2"
    reduced = keep(_reduced(docs, terms, key, text), "decontaminate")
    space = _latent_space(reduced, dtype, len(terms.hashes), rows)

    # Passages of the items: the last one ends with the item.
    owner, inside, vectors = [], [], []
    for i, row in enumerate(rows):
        for s in sorted({*range(0, len(row) - WIDTH, STRIDE), max(0, len(row) - WIDTH)}):
            v = space[row[s : s + WIDTH]].sum(axis=0)
            if norm := np.linalg.norm(v):
                owner.append(i), inside.append(s), vectors.append(v / norm)
    wanted = np.array(vectors, np.float32).reshape(len(vectors), space.shape[1]).T
    masks, answer_masks = [_masks(r.tolist()) for r in rows], [_masks(a) for a in answers]
    ids = [i for i, _ in items]
    item_of, place_of, lengths = np.array(owner, np.int64), np.array(inside, np.int64), np.array([len(r) for r in rows])
    holds = np.zeros((len(rows), BINS), bool)
    for i, row in enumerate(rows):
        holds[i, row % BINS] = True
    key_type, item_type = docs.schema[key].dataType.simpleString(), "long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, out, done = batch.column("key"), [], 0
            for found, at, begin in _sequences(batch, dtype):
                best: dict[tuple[int, int], tuple[float, float]] = {}
                starts, passages = _passages(found, at, space, STRIDE)
                for j in range(0, len(starts), 4096):
                    near = passages[j : j + 4096] @ wanted
                    p, q = np.nonzero(near >= NEAR)
                    i, s = item_of[q], starts[j + p]
                    doc = np.searchsorted(begin, np.maximum(s, 0) + WIDTH - 1, "right") - 1
                    length, s = lengths[i], s - place_of[q]
                    a = np.searchsorted(at, np.maximum(s - STRIDE, begin[doc]))
                    b = np.searchsorted(at, np.minimum(s + length + 2 * STRIDE, begin[doc + 1]))
                    # Each place once, and only where there are enough words.
                    enough = np.flatnonzero((b - a) / length >= REWORDED)
                    place = ((i * len(begin) + doc) * (len(at) + 1) + a) * (int(lengths.max(initial=0)) + 4 * WIDTH) + b - a
                    enough = enough[np.sort(np.unique(place[enough], return_index=True)[1])]
                    shared = _at_most_shared(holds, i[enough], found, a[enough], b[enough])
                    enough = enough[shared / length[enough] >= REWORDED]
                    for p, q, i, doc, length, a, b in np.stack([p, q, i, doc, length, a, b])[:, enough].T.tolist():
                        region = found[a:b].tolist()
                        share = _in_order(masks[i], length, region) / length
                        if length < SHORT and share >= VERBATIM:
                            share = _in_place(masks[i], length, region, at[a:b].tolist()) / length
                        if share >= (REWORDED if length >= SHORT else VERBATIM) and share > best.get((doc, i), (0,))[0]:
                            tail = len(answers[i])
                            if share >= VERBATIM or 2 * _in_order(answer_masks[i], tail, region) >= tail:
                                best[doc, i] = share, float(near[p, q])
                out += [(done + d, ids[i], share, near) for (d, i), (share, near) in sorted(best.items())]
                done += len(begin) - 1
            where, item, share, near = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(where, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(near, pa.float64())],
                ["key", "item_id", "in_order", "cosine"],
            )

    return reduced.mapInArrow(search, f"key {key_type}, item_id {item_type}, in_order double, cosine double").withColumnRenamed("key", key)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, item_id, in_order, cosine`` of each benchmark item that a row holds.

    ``benchmark`` has ``item_id`` and ``text``; NULL or wordless items match nothing.
    ``in_order`` is the share of the item's words found in order.  Items are
    taken in blocks of ``ITEMS``, each a pass over all rows; the driver holds one
    block at a time.  Repeated rows each get their own matches.
    """
    items = keep(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text rlike '[^\\\\s]'").distinct(), "decontaminate")
    blocks = -(-items.count() // ITEMS)
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        rows = [r for r in map(tuple, rows) if len(_word_hashes(pa.array([r[1]]))[0])]
        if rows:
            part = _find(docs, rows, key, text)
            found = part if found is None else found.unionByName(part)
    if found is None:
        kind = docs.schema[key].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"`{key}` {kind}, item_id long, in_order double, cosine double")
    return found
