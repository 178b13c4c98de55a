"""From raw documents to packed training sequences, stage by stage.

    run(spark, "/data/corpus")

Each stage reads what the one before it stored and returns all rows it keeps.
Stages but the last return the columns of ``documents``; the last returns the
pieces of packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import stages
from carelake.store import keep

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", stages.good_texts),
    ("near duplicates", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark),
    ("personal data", stages.pseudonymized),
    ("packing", stages.packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
