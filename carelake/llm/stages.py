"""Stages of the corpus pipeline: ``(spark, docs, data_dir) -> DataFrame`` over documents with ``doc_id`` and ``text``.

Every stage takes NULL and empty texts, repeated rows, empty tables and extra
columns, and returns the columns it was given; only packing has its own.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontaminate, packing, pii, quality, simhash
from carelake.store import keep

KEY_SETTING = "spark.carelake.pseudonym.keyEnv"


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in the environment variable that the setting names, or a new one for this run."""
    name = spark.conf.get(KEY_SETTING, None)
    return os.environ[name].encode() if name else secrets.token_bytes(32)


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, stored so that it stays, and its column; ``doc_id`` may be NULL or repeated."""
    row = _free(docs, "_row")
    return keep(docs.withColumn(row, F.monotonically_increasing_id()), "stages"), row


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, row = _numbered(docs)
    rejected = keep(quality.repetition(rows, key=row).where("not kept").select(row), "stages")
    return rows.join(rejected, row, "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``, or any if none has one."""
    rows, row = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows, key=row, shingle=3, distance=3)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    members = keep(groups.join(rows.select(row, "doc_id"), row).select("component_id", order.alias("member")), "stages")
    first = members.groupBy("component_id").agg(F.min("member").alias("first"), F.count("*").alias("n")).where("n > 1")
    # The few that go are looked up, not the many that stay, so that the texts needn't be shuffled.
    gone = members.join(first, "component_id").where("member.row != first.row").select(F.col("member.row").alias(row))
    return rows.join(keep(gone, "stages"), row, "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    rows, row = _numbered(docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = keep(decontaminate.benchmark_matches(rows, benchmark, key=row).select(row).distinct(), "stages")
    return rows.join(found, row, "left_anti").select(*docs.columns)


def pseudonymized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pii.pseudonymize(docs, pseudonym_key(spark), spans=_free(docs, "replaced")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=2048)
