"""Delivering alert bodies to a webhook receiver and classifying the receipts.

``deliver`` posts one JSON body per row from the executors (``mapInPandas``),
with a timeout and no retry, and returns one receipt per attempt.  Because a
task retry can post again, delivery is at least once; the body's SHA-256 is
sent as an idempotency key so the receiver can drop repeats.  Receipts are
written once and read back, so later actions never re-send.

``deliver_unsent`` keeps the receipts of all runs in a ledger and posts only
bodies without one, in commits of limited size.  After a stop, no more than the
bodies of one commit can be posted again.
"""

from __future__ import annotations

import hashlib
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import run_folder

OUTCOMES = ("success", "warning", "http_error", "network_error")
RECEIPT_SCHEMA = "event_key string, status_code int, reason string, response_body string"


def outcome_of(status_code: str = "status_code"):
    c = F.col(status_code)
    return (
        F.when(c.isNull(), F.lit("network_error"))
        .when(c == 200, F.lit("success"))
        .when((c >= 200) & (c <= 299), F.lit("warning"))
        .otherwise(F.lit("http_error"))
    )


def delivery_outcomes(delivery_log: DataFrame, alert_events: DataFrame) -> DataFrame:
    """Each attempt's outcome, and whether its key is the content key of a known body."""
    keys = alert_events.select(F.sha2(F.col("body"), 256).alias("_k")).distinct().withColumn("_m", F.lit(True))
    j = delivery_log.join(keys, delivery_log["event_key"] == keys["_k"], "left")
    return j.select(
        "attempt_id", "event_key", "attempted_at", outcome_of().alias("outcome"),
        F.coalesce(F.col("_m"), F.lit(False)).alias("matched"),
    )


def delivery_summary(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """Attempts per outcome and keys whose latest attempt ended in it; all four outcomes listed."""
    attempts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("attempts"))
    last = F.struct("attempted_at", "attempt_id", "outcome").alias("_l")
    final = (
        outcomes.groupBy("event_key").agg(F.max(last).alias("_l"))
        .groupBy(F.col("_l.outcome").alias("outcome")).agg(F.count(F.lit(1)).alias("keys_final"))
    )
    axis = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    j = axis.join(attempts, "outcome", "left").join(final, "outcome", "left")
    return j.select(
        "outcome", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("keys_final", F.lit(0)).alias("keys_final")
    )


Transport = Callable[[str, bytes, dict, float], tuple[int | None, str, str | None]]


def http_transport(url: str, data: bytes, headers: dict, timeout: float) -> tuple[int | None, str, str | None]:
    """POST ``data`` to ``url``; returns (status, reason, body) or (None, error, None) when no reply arrives."""
    req = urllib.request.Request(url, data=data, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.reason or "", resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        try:
            body = e.read().decode("utf-8", "replace") if e.fp is not None else None
        except (OSError, http.client.HTTPException):  # the error page was cut off; the status still counts
            body = None
        return e.code, str(e.reason), body
    except (OSError, http.client.HTTPException) as e:
        return None, str(getattr(e, "reason", None) or e or type(e).__name__), None


def _sender(url: str, transport: Transport, timeout: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for body in pdf["body"]:
                data = body.encode("utf-8")
                key = hashlib.sha256(data).hexdigest()
                headers = {
                    "Content-Type": "application/json",
                    "User-Agent": "carelake-alerts/1.0",
                    "Idempotency-Key": key,
                }
                status, reason, text = transport(url, data, headers, timeout)
                rows.append((key, status, reason, text))
            yield pd.DataFrame(rows, columns=["event_key", "status_code", "reason", "response_body"]).astype(
                {"status_code": "Int32"}
            )
    return send


def deliver(
    bodies: DataFrame,
    url: str,
    receipts_path: str,
    transport: Transport | None = None,
    timeout: float = 10.0,
    concurrency: int | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """POST every ``body`` to ``url`` and store one receipt per attempt at ``receipts_path``.

    A ``url`` that isn't HTTP names an outbox folder, where bodies are left for a collector.
    ``concurrency`` caps the number of tasks posting at once; ``mode`` is the
    write mode of the receipts ('overwrite' when a replayed batch rewrites
    its own receipts).  Returns the stored receipts.
    """
    src = bodies.select("body")
    if not transport and not url.lower().startswith(("http://", "https://")):
        return _leave_in_outbox(src, url, receipts_path, mode)
    if concurrency:
        src = src.repartition(concurrency)
    receipts = src.mapInPandas(_sender(url, transport or http_transport, timeout), RECEIPT_SCHEMA)
    receipts.write.mode(mode).parquet(receipts_path)
    return bodies.sparkSession.read.parquet(receipts_path)


def ledger_receipts(spark: SparkSession, ledger: str) -> DataFrame | None:
    """All receipts in ``ledger``, those of a commit that was stopped while it was written included; ``None`` if there is no ledger yet."""
    try:
        found = spark.read.schema(RECEIPT_SCHEMA).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return found.select("event_key", "status_code", "reason", "response_body")


def deliver_unsent(
    bodies: DataFrame, url: str, ledger: str, transport: Transport | None = None, timeout: float = 10.0, commit: int = 10_000
) -> DataFrame:
    """POST each different ``body`` that has no receipt in ``ledger`` yet, and return all receipts there.

    About ``commit`` bodies are posted before their receipts are stored, so a
    repeated task or run posts at most those again.  Any receipt counts, also one
    of a failure; a NULL body is nothing to post.
    """
    spark = bodies.sparkSession
    due = bodies.where("body is not null").select("body").distinct().withColumn("event_key", F.sha2("body", 256))
    sent = ledger_receipts(spark, ledger)
    if sent is not None:
        due = due.join(sent.select("event_key"), "event_key", "left_anti")
    # An empty first commit makes the ledger.
    commits = max(-(-due.count() // commit), int(sent is None))
    if commits:
        part, folder = F.pmod(F.xxhash64("event_key"), F.lit(commits)).alias("part"), run_folder(spark, "unsent")
        due.select("body", part).write.partitionBy("part").parquet(folder)
        stored = spark.read.schema("body string, part int").parquet(folder)
        for i in range(commits):
            deliver(stored.where(F.col("part") == i), url, f"{ledger}/commit={time.time_ns()}", transport, timeout)
    return ledger_receipts(spark, ledger)


def _leave_in_outbox(bodies: DataFrame, folder: str, receipts_path: str, mode: str) -> DataFrame:
    """Store ``bodies`` under ``folder`` for a collector, and a receipt for each once they are there.

    Spark writes them, so the folder can be on any file system that all
    executors share.  Each receipts path has its own part of the outbox, which a
    replay overwrites.
    """
    spark, key = bodies.sparkSession, F.sha2("body", 256)
    place = f"{folder.rstrip('/')}/{hashlib.sha256(receipts_path.encode()).hexdigest()[:16]}"
    bodies.select(key.alias("event_key"), "body").write.mode(mode).json(place)
    stored = spark.read.schema("event_key string, body string").json(place)
    receipts = stored.select(
        "event_key", F.lit(201).alias("status_code"), F.lit("Created").alias("reason"),
        F.to_json(F.struct(F.col("event_key").alias("stored"))).alias("response_body"),
    )
    receipts.write.mode(mode).parquet(receipts_path)
    return spark.read.parquet(receipts_path)
