"""The log of device states: same events however the input is cut."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetscope.streaming.states import STREAM_STATE_CHANGES_SQL, stream_state_changes
from tests.oracle import assert_same

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _land(folder: str, number: int, table: pa.Table) -> None:
    path = os.path.join(folder, f"part-{number:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def _beats(*rows) -> pa.Table:
    """Made-up heartbeats: (heartbeat_id, device_id, hours since the start, state)."""
    return pa.table({
        "heartbeat_id": pa.array([r[0] for r in rows], pa.int64()),
        "device_id": pa.array([r[1] for r in rows], pa.int64()),
        "ts": pa.array([START + dt.timedelta(hours=r[2]) for r in rows], pa.timestamp("us", "UTC")),
        "state": [r[3] for r in rows]})


def _run(spark, folder, landing, per_trigger=None):
    rows = stream_state_changes(spark, landing, folder=folder, source=landing,
                                max_files_per_trigger=per_trigger).collect()
    return sorted((r.device_id, round((r.changed_at.astimezone(dt.timezone.utc) - START).total_seconds() / 3600, 3),
                   r.old_state, r.new_state) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stop_and_resume_matches_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    beats = pq.read_table(os.path.join(tables, "heartbeats.parquet")).sort_by(
        [("ts", "ascending"), ("heartbeat_id", "ascending")])
    folder, landing = (tempfile.mkdtemp(prefix="fleetscope-states-") for _ in range(2))
    step = -(-beats.num_rows // 5)
    for i in range(5):
        _land(landing, i, beats.slice(i * step, step))
        if i in (1, 4):
            result = stream_state_changes(spark, tables, folder=folder, source=landing,
                                          max_files_per_trigger=1)
    assert_same(result, tables, STREAM_STATE_CHANGES_SQL)


def test_changes_at_the_edges_of_batches(spark):
    parts = [
        _beats((1, 7, 0, "online"), (2, 8, 0, " Online"), (3, 7, 1, "fault")),
        # The same instant again with a greater id, which counts instead.
        _beats((4, 7, 1, "online"), (5, 8, 2, "online")),
        # Device 7 has been silent for over three hours, device 8 for three exactly.
        _beats((6, 8, 5, "low_battery")),
        # A repeat of an old heartbeat, and device 7 is back.
        _beats((2, 8, 0, " Online"), (7, 7, 6, "online")),
    ]
    expected = [
        [(7, 0, None, "online"), (7, 1, "online", "fault"), (8, 0, None, "online")],
        [(7, 0, None, "online"), (8, 0, None, "online")],
        [(7, 0, None, "online"), (7, 4, "online", "no_contact"), (8, 0, None, "online"),
         (8, 5, "online", "low_battery")],
        [(7, 0, None, "online"), (7, 4, "online", "no_contact"), (7, 6, "no_contact", "online"),
         (8, 0, None, "online"), (8, 5, "online", "low_battery")],
    ]
    folder, landing = (tempfile.mkdtemp(prefix="fleetscope-states-") for _ in range(2))
    for i, part in enumerate(parts):
        _land(landing, i, part)
        assert _run(spark, folder, landing) == expected[i]
    at_once = tempfile.mkdtemp(prefix="fleetscope-states-")
    assert _run(spark, at_once, landing) == expected[-1]


def test_an_earlier_heartbeat_stops_the_stream(spark):
    folder, landing = (tempfile.mkdtemp(prefix="fleetscope-states-") for _ in range(2))
    _land(landing, 0, _beats((5, 7, 4, "online")))
    _land(landing, 1, _beats((6, 7, 3, "fault")))
    with pytest.raises(StreamingQueryException, match="part-001.parquet"):
        _run(spark, folder, landing, per_trigger=1)
