"""Silences that the devices of a site share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, micros, utc_instant
from fleetscope.operators.series import gaps
from fleetscope.operators.sweep import open_spans
from fleetscope.plans.common import load
from fleetscope.plans.ingest import INGEST_GATEWAY_BATCHES_SQL
from fleetscope.plans.monitoring import report_days, split_by_day
from fleetscope.sources.gateway import unpack_batches

# The span that is looked at, and the shortest silence that counts.
SPAN_FROM, SPAN_TO = "2026-03-02 00:00:00", "2026-03-16 00:00:00"
SILENCE_US = 3 * MICROS_PER_HOUR


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """device_id and ts of everything that devices sent, by whatever way."""
    sent, _ = unpack_batches(load(spark, tables, "gateway_batches"))
    for name in ("readings", "heartbeats", "probe_samples"):
        sent = sent.select("device_id", "ts").unionByName(
            load(spark, tables, name).select("device_id", "ts"))
    return sent.filter("device_id is not null and ts is not null")


def common_silences(sent: DataFrame, site_of: DataFrame, start: str, end: str) -> DataFrame:
    """Per site and UTC day: how many devices were silent together.

    `sent` has device_id and ts, `site_of` device_id and site_id. A device is
    silent from a message to its next one, or to `end` after its last one, if
    that takes over three hours.
    """
    inside = sent.filter((F.col("ts") >= utc_instant(start)) & (F.col("ts") < utc_instant(end)))
    last = inside.groupBy("device_id").agg(micros(F.max("ts")).alias("from_us")).join(site_of, "device_id")
    to_end = last.withColumn("to_us", micros(utc_instant(end))).filter(
        F.col("to_us") - F.col("from_us") > SILENCE_US)
    between = (gaps(inside, ["device_id"], SILENCE_US).join(site_of, "device_id")
               .select("site_id", micros("gap_start").alias("from_us"), micros("gap_end").alias("to_us")))
    silent = split_by_day(open_spans(
        between.unionByName(to_end.select("site_id", "from_us", "to_us")), ["site_id"]))
    sites = last.groupBy("site_id").agg(F.count("*").alias("n_devices"))
    days = sites.select("site_id", "n_devices", report_days().alias("day"))
    length = F.when(2 * F.col("n_open") > F.col("n_devices"), F.col("to_us") - F.col("from_us"))
    peak = F.max(F.struct("n_open", (-F.col("from_us")).alias("since")))
    return (days.join(silent, ["site_id", "day"], "left").groupBy("site_id", "day", "n_devices")
            .agg(peak.alias("peak"), F.coalesce(F.sum(length), F.lit(0)).alias("us"))
            .select("site_id", "day", "n_devices",
                    F.coalesce("peak.n_open", F.lit(0)).cast("long").alias("max_silent"),
                    F.timestamp_micros(-F.col("peak.since")).alias("peak_start"),
                    (F.col("us") / MICROS_PER_SECOND).alias("majority_silent_s")))


def site_common_outages(spark: SparkSession, tables: str) -> DataFrame:
    """When and how long the devices of each site were silent together, to tell
    a failure of power or network from single broken devices."""
    site_of = load(spark, tables, "devices").filter("site_id is not null").select("device_id", "site_id")
    return common_silences(messages(spark, tables), site_of, SPAN_FROM, SPAN_TO)


SITE_COMMON_OUTAGES_SQL = f"""
WITH g AS ({INGEST_GATEWAY_BATCHES_SQL}),
m AS (
  SELECT device_id, ts FROM readings UNION SELECT device_id, ts FROM heartbeats
  UNION SELECT device_id, ts FROM probe_samples UNION SELECT device_id, timezone('UTC', ts) FROM g
), i AS (
  SELECT site_id, device_id, epoch_us(ts) AS t FROM m JOIN devices USING (device_id)
  WHERE site_id IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
    AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'
), n AS (
  SELECT site_id, device_id, t, coalesce(lead(t) OVER (PARTITION BY device_id ORDER BY t),
                                         epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00')) AS u FROM i
), s AS (SELECT * FROM n WHERE u - t > 10800000000),
c AS (SELECT site_id, count(DISTINCT device_id) AS n_devices FROM i GROUP BY 1),
d AS (
  SELECT site_id, n_devices, DATE '2026-03-02' + CAST(k AS INTEGER) AS day,
         epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + k * 86400000000 AS a FROM c, range(14) r(k)
), e AS (
  SELECT site_id, day, a AS t FROM d
  UNION SELECT site_id, day, a + 86400000000 FROM d
  UNION SELECT d.site_id, day, unnest([greatest(t, a), least(u, a + 86400000000)])
        FROM d JOIN s ON s.site_id = d.site_id AND t < a + 86400000000 AND u > a
), p AS (
  SELECT site_id, day, t, lead(t) OVER (PARTITION BY site_id, day ORDER BY t) AS u FROM e
), o AS (
  SELECT p.site_id, p.day, p.t, p.u, count(s.t) AS n
  FROM p LEFT JOIN s ON s.site_id = p.site_id AND s.t <= p.t AND s.u > p.t
  WHERE p.u IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT site_id, day, n_devices, max(n) AS max_silent,
       CASE WHEN max(n) > 0 THEN make_timestamp(arg_max(t, (n, -t))) END AS peak_start,
       coalesce(sum(u - t) FILTER (WHERE 2 * n > n_devices), 0) / 1e6 AS majority_silent_s
FROM o JOIN d USING (site_id, day) GROUP BY 1, 2, 3
"""
