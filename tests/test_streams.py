"""Stream jobs end with the rows of their batch analyses, even when stopped and
restarted from their checkpoint part-way through the input."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carelake import jobs


def _stage(source_dir: str, target_dir: str, table: str, parts: int, upto: int) -> None:
    """Copy ``table`` into ``target_dir`` as ``parts`` files, the first ``upto`` of them so far,
    and link the other tables unchanged."""
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    folder = f"{target_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    base = time.time() - 10_000
    for i in range(upto):
        path = f"{folder}/part-{i:04d}.parquet"
        if not os.path.exists(path):
            pq.write_table(data.slice(i * step, step), path)
            os.utime(path, (base + i, base + i))
    for name in os.listdir(source_dir):
        link = f"{target_dir}/{name}"
        if name.endswith(".parquet") and name != f"{table}.parquet" and not os.path.exists(link):
            os.symlink(f"{source_dir}/{name}", link)


CASES = {
    "event_stream_ingest": ("alert_events", jobs.event_ingest),
    "streaming_briefings": ("alert_events", jobs.route_alerts),
    "streaming_alerts": ("encounters", jobs.high_risk_alerts),
    "streaming_volume": ("encounters", jobs.patient_volume),
    "streaming_encounter_upsert": ("csv_landing", jobs.merge_encounters),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_matches_batch(spark, tiny_dir, tmp_path, name):
    table, batch = CASES[name]
    source = str(tmp_path / "tables")
    state = str(tmp_path / "state")
    _stage(tiny_dir, source, table, parts=6, upto=3)
    getattr(jobs, name)(spark, source, state=state, max_files=1)
    _stage(tiny_dir, source, table, parts=6, upto=6)
    streamed = getattr(jobs, name)(spark, source, state=state, max_files=2)
    expected = batch(spark, tiny_dir)
    streamed = streamed.select(*expected.columns)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0
    assert expected.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("restarted", [False, True])
def test_utilization_windows_match_brute_force(spark, tiny_dir, tmp_path, restarted):
    """Every closed 30-day window, slid by one day, counted directly from the table."""
    from pyspark.sql import functions as F

    if restarted:  # in order of time, so that no row comes too late to count
        source, state = str(tmp_path / "tables"), str(tmp_path / "state")
        os.makedirs(f"{tmp_path}/sorted")
        pq.write_table(pq.read_table(f"{tiny_dir}/encounters.parquet").sort_by("START"), f"{tmp_path}/sorted/encounters.parquet")
        for upto in (2, 4):
            _stage(f"{tmp_path}/sorted", source, "encounters", parts=4, upto=upto)
            windows = jobs.streaming_utilization(spark, source, state=state, max_files=1)
    else:
        windows = jobs.streaming_utilization(spark, tiny_dir)
    assert windows.columns == ["PATIENT", "window_start", "window_end", "count"]
    enc = spark.read.parquet(f"{tiny_dir}/encounters.parquet")
    latest = enc.agg(F.max("START")).first()[0]
    day = F.to_date("START")
    brute = (
        enc.where(F.col("PATIENT").isNotNull())
        .select(F.lower(F.rtrim("PATIENT")).alias("PATIENT"),
                F.explode(F.sequence(F.date_sub(day, 29), day)).alias("d"))
        .select("PATIENT", F.to_utc_timestamp(F.col("d").cast("timestamp"), "UTC").alias("window_start"))
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 30 DAYS"))
        .where(F.col("window_end").cast("timestamp_ntz") <= F.lit(latest) - F.expr("INTERVAL 2 DAYS"))
        .groupBy("PATIENT", "window_start", "window_end").count()
    )
    assert windows.exceptAll(brute).count() == 0
    assert brute.exceptAll(windows).count() == 0


def test_utilization_stores_no_row_for_each_window(spark, tiny_dir, tmp_path):
    """An encounter lies in thirty windows; stored are at most its day and the mark of how far days are closed."""
    state = tmp_path / "state"
    windows = jobs.streaming_utilization(spark, tiny_dir, state=str(state)).count()
    stored = sum(pq.read_metadata(f).num_rows for f in state.rglob("*.parquet"))
    assert 0 < stored <= 2 * pq.read_metadata(f"{tiny_dir}/encounters.parquet").num_rows < windows
