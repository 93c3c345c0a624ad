"""Hand-made rows for medians, trends, level shifts, common silences and
mergeable summaries."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import duckdb
import pytest
from fleetscope.operators.sweep import open_spans
from fleetscope.plans.outages import common_silences
from fleetscope.plans.quantiles import SKETCHES, metric_quantiles, store_daily_sketches
from fleetscope.sources.store import read_partitioned
from fleetscope.sources.schemas import READINGS

NOW = "2026-03-16 00:00:00"


def at(day, hour=12.0):
    return dt.datetime(2026, 3, day) + dt.timedelta(hours=hour)


def test_open_spans_equal_brute_force(spark):
    rng = random.Random(7)
    minute = 60_000_000
    rows = [(rng.randrange(2), a, a + rng.choice([0, 1, minute // 2, 5 * minute])) for a in (
        rng.randrange(-4, 30) * minute // 2 for _ in range(60))]
    got = open_spans(spark.createDataFrame(rows, "k int, from_us long, to_us long"), ["k"]).collect()
    for k in (0, 1):
        pieces = sorted((r["from_us"], r["to_us"], r["n_open"]) for r in got if r["k"] == k)
        for t in sorted({x + d for r in rows for x in r[1:] for d in (-1, 0, 1)}):
            is_open = sum(a <= t < b for j, a, b in rows if j == k)
            assert [n for a, b, n in pieces if a <= t < b] == ([is_open] if is_open else [])


def test_common_silence_of_a_site(spark):
    # Three devices; all are quiet on the 3rd from 06:00 to 12:00, one to the end.
    rows = [(d, at(day, h)) for d in (1, 2, 3) for day in range(2, 16) for h in range(24)
            if not (day == 3 and 6 < h < 12) and not (d == 3 and (day, h) > (3, 6))]
    site_of = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 8)], "device_id long, site_id long")
    found = common_silences(spark.createDataFrame(rows, "device_id long, ts timestamp"), site_of,
                            "2026-03-02 00:00:00", NOW).collect()
    got = {r["day"].day: (r["n_devices"], r["max_silent"], r["peak_start"], r["majority_silent_s"])
           for r in found}
    assert len(found) == 14 and got[2] == (3, 0, None, 0.0)
    assert got[3] == (3, 3, at(3, 6), 6 * 3600.0) and got[9] == (3, 1, at(9, 0), 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_and_devices_keep_their_error_bounds(spark, scale, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"""CREATE TABLE a AS SELECT r.*, CAST(timezone('UTC', ts) AS DATE) AS day
        FROM read_parquet('{tables}/readings.parquet') r JOIN read_parquet('{tables}/metric_limits.parquet') l
        USING (metric) WHERE isfinite(value) AND value >= coalesce(min_value, value)
        AND value <= coalesce(max_value, value)""")
    exact = {(p, s, m): (sorted(v), d) for p, s, m, v, d in con.execute("""
        SELECT 'day', day, metric, list(value), count(DISTINCT device_id) FROM a GROUP BY ALL
        UNION ALL SELECT 'week', date_trunc('week', day)::DATE, metric, list(value),
        count(DISTINCT device_id) FROM a GROUP BY ALL""").fetchall()}
    got = metric_quantiles(spark, tables, f"{scratch}/daily").collect()
    assert len(got) == len(exact)
    for r in got:
        values, devices = exact[r["period"], r["start"], r["metric"]]
        assert r["n_readings"] == len(values) and abs(r["n_devices"] - devices) <= 0.05 * devices
        for q, found in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            assert found in values
            assert sum(v < found for v in values) / len(values) <= q + 0.01
            assert sum(v <= found for v in values) / len(values) >= q - 0.01


def test_stored_summaries_replace_only_their_days(spark, scratch):
    def readings(*days):
        return spark.createDataFrame([(1, 1, "co2", at(d), 500.0, None, at(d)) for d in days], READINGS)

    store_daily_sketches(readings(3, 3, 4), scratch)
    store_daily_sketches(readings(4, 4, 4), scratch)
    got = read_partitioned(spark, scratch, SKETCHES).collect()
    assert sorted((r["day"].day, r["n_readings"]) for r in got) == [(3, 2), (4, 3)]
