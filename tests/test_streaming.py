"""Streaming jobs: the result must not depend on how the input is cut into
micro-batches or where the stream is stopped and resumed, and must equal
the per-record rules evaluated over the whole input by DuckDB."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetscope.streaming import gateway, jobs
from tests.oracle import assert_same

N_FILES = 6


def _landing(scale: str):
    """Split a readings table into files in arrival order, oldest first."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(os.path.join(src, "readings.parquet"))
    table = table.sort_by([(c, "ascending") for c in (
        "received_at", "reading_id", "ts", "device_id", "metric", "value", "payload")])
    root = tempfile.mkdtemp(prefix="fleetscope-landing-")
    tables = os.path.join(root, "tables")
    os.makedirs(tables)
    pq.write_table(table, os.path.join(tables, "readings.parquet"))
    shutil.copy(os.path.join(src, "metric_limits.parquet"), tables)
    files = []
    step = -(-table.num_rows // N_FILES)
    for i in range(N_FILES):
        path = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return tables, files


def _run(spark, job, tables, files, upto, folder, per_trigger):
    source = os.path.join(folder, "landing")
    os.makedirs(source, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(source, os.path.basename(path))
        if not os.path.exists(target):
            shutil.copy2(path, target)
    return job(spark, tables, folder=folder, source=source,
               max_files_per_trigger=per_trigger)


STREAMS = {
    "stream_ingest_readings": (jobs.stream_ingest_readings, jobs.STREAM_INGEST_READINGS_SQL),
    "stream_downsample": (jobs.stream_downsample, jobs.STREAM_DOWNSAMPLE_SQL),
    "stream_offline_alerts": (jobs.stream_offline_alerts, jobs.STREAM_OFFLINE_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def landing_small():
    return _landing("sf0.001")


@pytest.fixture(scope="module")
def landing_odd():
    return _landing("odd")


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_one_batch_per_file_matches_sql(spark, landing_small, name):
    tables, files = landing_small
    job, sql = STREAMS[name]
    folder = tempfile.mkdtemp(prefix="fleetscope-stream-")
    result = _run(spark, job, tables, files, len(files), folder, per_trigger=1)
    assert_same(result, tables, sql)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stop_and_resume_matches_sql(spark, landing_odd, name):
    tables, files = landing_odd
    job, sql = STREAMS[name]
    folder = tempfile.mkdtemp(prefix="fleetscope-stream-")
    _run(spark, job, tables, files, 2, folder, per_trigger=1)
    _run(spark, job, tables, files, 4, folder, per_trigger=2)
    result = _run(spark, job, tables, files, len(files), folder, per_trigger=None)
    assert_same(result, tables, sql)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_files_out_of_order_give_the_same_rows_or_an_error(spark, landing_small, name):
    tables, files = landing_small
    job, sql = STREAMS[name]
    turned = []
    for i, path in enumerate(reversed(files)):
        turned.append(os.path.join(tempfile.mkdtemp(prefix="fleetscope-turned-"), f"turned-{i}.parquet"))
        shutil.copy(path, turned[-1])
        os.utime(turned[-1], (1_700_000_000 + i, 1_700_000_000 + i))
    together = _run(spark, job, tables, turned, len(turned),
                    tempfile.mkdtemp(prefix="fleetscope-stream-"), per_trigger=None)
    assert_same(together, tables, sql)
    with pytest.raises(StreamingQueryException, match="turned-1.parquet"):
        _run(spark, job, tables, turned, len(turned),
             tempfile.mkdtemp(prefix="fleetscope-stream-"), per_trigger=1)


def test_a_file_that_lands_again_changes_nothing(spark, landing_small):
    tables, files = landing_small
    again = os.path.join(tempfile.mkdtemp(prefix="fleetscope-again-"), "part-900.parquet")
    shutil.copy(files[1], again)
    os.utime(again, (1_700_000_900, 1_700_000_900))
    for name, (job, sql) in STREAMS.items():
        result = _run(spark, job, tables, [*files, again], len(files) + 1,
                      tempfile.mkdtemp(prefix="fleetscope-stream-"), per_trigger=2)
        assert_same(result, tables, sql)


def test_rerun_without_new_files_changes_nothing(spark, landing_small):
    tables, files = landing_small
    folder = tempfile.mkdtemp(prefix="fleetscope-stream-")
    first = _run(spark, jobs.stream_ingest_readings, tables, files, len(files), folder, 3)
    n = first.count()
    again = _run(spark, jobs.stream_ingest_readings, tables, files, len(files), folder, 3)
    assert again.count() == n
    assert again.select("reading_id").distinct().count() == n


def _gateway_landing(scale: str):
    """Split gateway batches into files in arrival order; repeats of a batch
    can fall into different files."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(os.path.join(src, "gateway_batches.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("batch_id", "ascending")])
    root = tempfile.mkdtemp(prefix="fleetscope-gw-landing-")
    tables = os.path.join(root, "tables")
    os.makedirs(tables)
    pq.write_table(table, os.path.join(tables, "gateway_batches.parquet"))
    shutil.copy(os.path.join(src, "metric_limits.parquet"), tables)
    files = []
    step = -(-table.num_rows // N_FILES)
    for i in range(N_FILES):
        path = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return tables, files


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gateway_stream_batches_and_resume_match_sql(spark, scale):
    tables, files = _gateway_landing(scale)
    one_each = tempfile.mkdtemp(prefix="fleetscope-stream-")
    result = _run(spark, gateway.stream_gateway_readings, tables, files, len(files),
                  one_each, per_trigger=1)
    assert_same(result, tables, gateway.STREAM_GATEWAY_READINGS_SQL)
    resumed = tempfile.mkdtemp(prefix="fleetscope-stream-")
    _run(spark, gateway.stream_gateway_readings, tables, files, 2, resumed, per_trigger=1)
    _run(spark, gateway.stream_gateway_readings, tables, files, 4, resumed, per_trigger=2)
    result = _run(spark, gateway.stream_gateway_readings, tables, files, len(files), resumed,
                  per_trigger=None)
    assert_same(result, tables, gateway.STREAM_GATEWAY_READINGS_SQL)


def test_offline_alerts_sort_each_batch_by_arrival_once(spark, tables_small, scratch, monkeypatch):
    kept, scan = [], jobs.prior_max

    def watched(df, *args):
        kept.append(df.storageLevel.useDisk)
        return scan(df, *args)

    monkeypatch.setattr(jobs, "prior_max", watched)
    jobs.stream_offline_alerts(spark, tables_small, folder=scratch)
    assert kept == [True]
