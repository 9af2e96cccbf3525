"""Delivery sessions over a stream that stops and starts again.

All delivery lines are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from cadenza.schemas import LINE_SCHEMA
from cadenza.streaming.sessions import DeliverySessions

START = datetime(2026, 1, 1)


def _lines(name, hours, n):
    return [(name, k, START + timedelta(hours=hours), "") for k in range(n)]


def test_sessions_do_not_depend_on_batches(spark, tmp_path):
    rows = (_lines("in/01/a", 0, 3) + _lines("in/01/b", 23, 2) + _lines("in/02/c", 24, 1) + _lines("in/01/a", 46.5, 3)
            + _lines("in/01/a", 71, 3) + _lines("bare", 80, 2) + _lines("in/01/b", 200, 1))
    at = lambda h: START + timedelta(hours=h)
    want = {("in/01", at(0), at(46.5), 3, 8), ("in/01", at(71), at(71), 1, 3), ("in/01", at(200), at(200), 1, 1),
            ("in/02", at(24), at(24), 1, 1), ("", at(80), at(80), 1, 2)}
    for size in (4, len(rows)):  # batches that cut through deliveries, and one batch
        landing, state = str(tmp_path / f"landing-{size}"), str(tmp_path / f"state-{size}")
        for k in range(0, len(rows), size):
            stream = DeliverySessions(spark, state)
            part = spark.createDataFrame(rows[k:k + size], LINE_SCHEMA).coalesce(1)
            part.write.parquet(f"{landing}/part-{k:03d}")
            stream.drain(f"{landing}/*")
        assert {tuple(r) for r in stream.sessions().collect()} == want
    stream.process_batch(part, 0)  # a batch run again after a failure
    assert {tuple(r) for r in stream.sessions().collect()} == want
