"""The daily summary kept current as files land: same rows as summarising
everything at once, and days without new readings are left alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetscope.sources.schemas import METRIC_LIMITS, READINGS
from fleetscope.streaming.daily import incremental_daily_summary
from tests.oracle import assert_same
from tests.test_streaming import _landing, _run
from fleetscope.plans.summaries import CLEAN_DAILY_SUMMARY_SQL


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_files_in_any_order_give_the_summary_of_all(spark, scratch, scale):
    tables, files = _landing(scale)
    late_first = files[3:] + files[:3]
    _run(spark, incremental_daily_summary, tables, late_first, 2, scratch, per_trigger=1)
    _run(spark, incremental_daily_summary, tables, late_first, 4, scratch, per_trigger=None)
    result = _run(spark, incremental_daily_summary, tables, late_first, 6, scratch, per_trigger=1)
    assert_same(result, tables, CLEAN_DAILY_SUMMARY_SQL)


def _reading(reading_id, day, value, device=1):
    ts = dt.datetime(2026, 3, day, 12)
    return reading_id, device, "temperature", ts, value, None, ts


def _stored_files(folder, day):
    return sorted(os.listdir(os.path.join(folder, "summary", f"day=2026-03-{day:02d}")))


def test_only_days_with_new_readings_are_summarised_again(spark, scratch):
    tables, source = os.path.join(scratch, "tables"), os.path.join(scratch, "landing")
    limit = [("temperature", "°C", -40.0, 85.0, 30.0)]
    spark.createDataFrame(limit, METRIC_LIMITS).write.parquet(f"{tables}/metric_limits.parquet")

    def land(rows):
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(source)
        result = incremental_daily_summary(spark, tables, folder=scratch, source=source)
        return {r["day"].day: tuple(r)[2:] for r in result.collect()}

    assert land([]) == {}
    assert land([_reading(1, 2, 999.0)]) == {}
    assert land([_reading(5, 2, 20.0), _reading(6, 3, 21.0)]) == {
        2: (1, 1, 20.0, 20.0, 20.0), 3: (1, 1, 21.0, 21.0, 21.0)}
    before = [_stored_files(scratch, day) for day in (2, 3)]
    # A resent reading with a lower id replaces the one that landed first.
    assert land([_reading(4, 2, 18.0), _reading(7, 2, 22.0, device=2), _reading(8, 3, None)]) == {
        2: (2, 2, 18.0, 22.0, 40.0), 3: (1, 1, 21.0, 21.0, 21.0)}
    assert _stored_files(scratch, 2) != before[0]
    assert _stored_files(scratch, 3) == before[1]
