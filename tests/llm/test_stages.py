"""The pipeline's stages over small tables with odd rows."""

from __future__ import annotations

import pytest

from carelake.llm import stages


def fresh(i: int, n: int = 60) -> str:
    return " ".join(f"w{i}x{k * k}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, fresh(i), "en", "s", 1, "extra") for i in range(1, 9)]
    rows += [(20, fresh(3) + " end", "en", "s", 1, None), (21, fresh(3), None, None, None, None), (5, fresh(5), "en", "s", 1, "again")]
    rows += [(30, "", "en", "s", 0, ""), (31, None, "en", "s", None, ""), (32, "same words " * 50, "en", "s", 0, ""), (None, fresh(40), "en", "s", 0, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")


def test_quality_stage_drops_only_bad_texts(spark, docs):
    got = stages.good_texts(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in got.collect()) == sorted([0, *range(1, 9), 5, 20, 21])


def test_duplicate_stage_keeps_the_smallest_of_each_group(spark, docs):
    got = stages.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    kept = sorted(r.doc_id or 0 for r in got.collect())
    assert set(kept) >= {0, *range(1, 9), 30, 32} and 31 not in kept and 21 not in kept and len(kept) == len(set(kept))


def test_rows_without_an_id_or_with_the_same_one_are_judged_alone(spark, tmp_path):
    item = fresh(70, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = [(None, fresh(50)), (None, fresh(51)), (7, fresh(52)), (7, fresh(53))]
    texts = lambda stage, rows: sorted(r.text for r in stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect())
    want = sorted(t for _, t in good)
    assert texts(stages.good_texts, [*good, (None, "too short"), (7, "too short")]) == want
    assert texts(stages.without_benchmark, [*good, (None, f"{fresh(54)} {item}"), (7, f"{fresh(55)} {item}")]) == want
    long = fresh(56, 2000)
    assert texts(stages.one_of_each_group, [*good, (None, f"{long} end"), (9, long), (None, f"{long} End")]) == sorted([*want, long])


def test_columns_with_the_names_of_working_columns_come_through(spark, tmp_path):
    spark.createDataFrame([(1, fresh(70, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"{fresh(i)} call 4111 1111 1111 1111", f"own {i}", i * 1.5) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, Replaced double")
    for stage in (stages.good_texts, stages.one_of_each_group, stages.without_benchmark, stages.pseudonymized):
        got = stage(spark, docs, str(tmp_path))
        assert got.schema == docs.schema
        assert sorted((r.doc_id, r._row, r.Replaced) for r in got.collect()) == [(a, c, d) for a, _, c, d in rows]


def test_stages_take_an_empty_table(spark, docs):
    empty = docs.where("false")
    for stage in (stages.good_texts, stages.one_of_each_group, stages.pseudonymized, stages.packed):
        assert stage(spark, empty, "").count() == 0
