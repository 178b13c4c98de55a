"""Alerts that no receiver accepted in time, from the alert feed and the delivery log as two streams.

Each stream stores what later questions need under its batch ids, so a restart
neither loses nor repeats rows, and a late row counts whenever it comes.  A
batch's work depends on the batch alone; the answer is read from both stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import alerting
from carelake.sources import alerts
from carelake.streaming.feeds import for_each_batch, read_batches, run_available, write_batch

ACCEPTED = 200


def follow(events: DataFrame, attempts: DataFrame, state: str) -> None:
    """Take in what both streams have now: triaged alerts to ``<state>/alerts``, attempts to ``<state>/attempts``."""

    def take_alerts(batch: DataFrame, batch_id: int) -> None:
        valid = alerts.parse_events(batch).where("_valid")
        triaged = alerting.triage(alerting.validate_vitals(valid))
        rows = triaged.select("event_offset", "received_at", "patient_id", "alert_reason", F.sha2("body", 256).alias("event_key"))
        write_batch(rows, f"{state}/alerts", batch_id)

    def take_attempts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("event_key", "attempted_at", "status_code"), f"{state}/attempts", batch_id)

    run_available(for_each_batch(events, take_alerts), f"{state}/alerts-progress")
    run_available(for_each_batch(attempts, take_attempts), f"{state}/attempts-progress")


def _hour(c: str) -> Column:
    return F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c))


def missed(spark: SparkSession, state: str, hours: int = 1) -> DataFrame:
    """Alerts without an accepted attempt within ``hours``, once the delivery log has gone past their deadline."""
    sent = read_batches(spark, f"{state}/attempts").drop("batch_id")
    now = sent.agg(F.max("attempted_at")).first()[0]
    due = read_batches(spark, f"{state}/alerts").drop("batch_id")
    due = due.withColumn("deadline", F.timestamp_add("HOUR", F.lit(hours), F.col("received_at"))).where(F.col("deadline") < F.lit(now).cast("timestamp_ntz"))
    # Attempts are looked for in the hours in question only, as one body may have very many.
    spans = due.select("event_offset", "event_key", "received_at", "deadline", F.explode(F.sequence(_hour("received_at"), _hour("deadline"))).alias("hour"))
    met = spans.join(sent.withColumn("hour", _hour("attempted_at")), ["event_key", "hour"]).where("attempted_at between received_at and deadline")
    tried = met.groupBy("event_offset").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status_code") == ACCEPTED).alias("accepted")
    )
    return due.join(tried, "event_offset", "left").where("coalesce(accepted, 0) = 0").select(
        "event_offset", "patient_id", "alert_reason", "deadline", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")
    )
