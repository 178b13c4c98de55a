"""Token ids of a corpus in compressed byte or bit planes, with an index.

Each stored row is a chunk of whole documents.  Its ids are cut into blocks of
fixed size; a block's ids are transposed, so that all first bytes (or bits) lie
side by side, then all second ones, and each plane is compressed with
zstandard.  Planes of one kind compress better than mixed ids, and a reader can
fetch one block alone: ``planes`` holds the length of every plane in ``data``,
``keys`` and ``counts`` name the documents and how many ids each has, and
``shard`` and ``start`` order the chunks.  The container is Parquet, so chunks
are written and committed by Spark on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.text_arrays import slices
from carelake.llm.tokens import encode, forget_words
from carelake.store import keep

BLOCK = 1 << 16


def pack_block(ids: np.ndarray, bits: bool, level: int = 1) -> list[bytes]:
    """The compressed planes of one block, least significant first."""
    table = ids.view(np.uint8).reshape(len(ids), -1)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        planes = np.packbits(table.T, axis=1, bitorder="little")
    else:
        planes = np.ascontiguousarray(table.T)
    compressor = zstandard.ZstdCompressor(level=level)
    return [compressor.compress(p.tobytes()) for p in planes]


def unpack_block(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The ``n`` ids of one block."""
    rows = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    table = np.stack(rows)
    if bits:
        table = np.packbits(np.unpackbits(table, axis=1, count=n, bitorder="little").T, axis=1, bitorder="little")
    else:
        table = table.T
    return np.ascontiguousarray(table).view(f"<u{table.shape[1]}").ravel()


def write_token_planes(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", bits: bool = False
) -> None:
    """Encode every text, add ``end_id`` to it, and write the ids to ``path`` in ascending order of ``key``.

    ``tokenizer`` is the content of a tokenizer file.  A NULL text counts as
    empty; rows of equal keys are ordered by text; NULL keys come first.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                found, dtype = encode(part.column("text"), tokenizer, end_id)
                ids = np.frombuffer(b"".join(found), dtype)
                planes = [p for i in range(0, len(ids), BLOCK) for p in pack_block(ids[i : i + BLOCK], bits)]
                counts = [len(x) // dtype.itemsize for x in found]
                row = [shard, start, len(ids), bits, part.column("key").to_pylist(), counts, [len(p) for p in planes], b"".join(planes)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                start += len(ids)
        forget_words(tokenizer)

    spark_schema = StructType.fromDDL(
        f"shard int, start long, n_ids long, bits boolean, keys array<{kind}>, counts array<long>, planes array<int>, data binary"
    )
    schema = to_arrow_schema(spark_schema)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(run, spark_schema).write.option("compression", "none").parquet(path)


def read_token_planes(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key, start, n_tokens, ids`` of each document; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    chunks = spark.read.parquet(path)
    kind = chunks.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cuts, blocks = np.concatenate([[0], np.cumsum(row["planes"])]).tolist(), []
                n_blocks = -(-row["n_ids"] // BLOCK)
                per = len(row["planes"]) // n_blocks
                for b in range(n_blocks):
                    planes = [row["data"][cuts[i] : cuts[i + 1]] for i in range(b * per, (b + 1) * per)]
                    blocks.append(unpack_block(planes, min(BLOCK, row["n_ids"] - b * BLOCK), row["bits"]))
                ids = np.concatenate(blocks).astype("<u4").tobytes()
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["keys"], batch.column("keys").type.value_type),
                        pa.array(starts + row["start"]), pa.array(row["counts"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["shard", "key", "start", "n_tokens", "ids"],
                )

    found = chunks.mapInArrow(run, f"shard int, key {kind}, start long, n_tokens long, ids binary")
    # One row for each written partition.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = keep(shards.select("shard", before.alias("base")), "token-planes")
    return found.join(F.broadcast(bases), "shard").select(
        F.col("key").alias(key), (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"
    )
