"""Deliveries that stop half-way and are taken up again; bodies are made up for the tests."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from carelake.plans.delivery import deliver_unsent


def receiver(log: Path, breaks_at: int | None = None):
    """A stand-in for HTTP that notes each body, and ends the task at the body numbered ``breaks_at``."""

    def post(url, data, headers, timeout):
        with log.open("ab") as f:
            f.write(data + b"\n")
        if breaks_at is not None and len(log.read_bytes().splitlines()) >= breaks_at:
            raise RuntimeError("the executor is lost")
        return (500, "Busy", None) if data == b"body 7" else (200, "OK", "")

    return post


def test_only_bodies_without_a_receipt_are_posted_after_a_stop(spark, tmp_path):
    log, ledger = tmp_path / "posts", str(tmp_path / "ledger")
    bodies = spark.createDataFrame([(f"body {i}",) for i in range(100)] + [("body 1",), (None,)], "body string")
    with pytest.raises(Exception, match="executor is lost"):
        deliver_unsent(bodies, "http://receiver.example", ledger, receiver(log, breaks_at=60), commit=10)
    receipts = deliver_unsent(bodies, "http://receiver.example", ledger, receiver(log), commit=10)
    assert receipts.count() == receipts.select("event_key").distinct().count() == 100
    posts = Counter(log.read_text().splitlines())
    assert len(posts) == 100 and max(posts.values()) <= 2
    assert sum(posts.values()) <= 100 + 25  # hashing makes commits of ten bodies on average
    assert receipts.where("status_code = 500").count() == 1

    more = bodies.union(spark.createDataFrame([("new",)], "body string"))
    assert deliver_unsent(more, "http://receiver.example", ledger, receiver(log)).count() == 101
    assert log.read_text().splitlines()[sum(posts.values()) :] == ["new"]


def test_an_empty_delivery_has_an_empty_ledger(spark, tmp_path):
    none = spark.createDataFrame([], "body string")
    for _ in range(2):
        assert deliver_unsent(none, str(tmp_path / "outbox"), str(tmp_path / "ledger")).count() == 0
