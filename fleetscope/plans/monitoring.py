"""Fleet monitoring jobs: lost messages, stuck sensors, clocks, availability,
coverage of sites and agreement of the registry with the traffic.

Jobs that need a neighbouring message use the bucketed prefix scan, and the
exact median works on counts, so one busy device is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.payload import with_payload_fields
from fleetscope.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, bucket_number, micros, micros_bucket,
    utc_day, utc_instant,
)
from fleetscope.functions.values import is_usable
from fleetscope.operators.quality import accepted
from fleetscope.operators.scan import prior_max
from fleetscope.operators.series import SERIES, time_buckets
from fleetscope.plans.common import load
from fleetscope.plans.health import CLOCK_SET_FROM
from fleetscope.plans.ingest import INGEST_GATEWAY_BATCHES_SQL
from fleetscope.sources.gateway import unpack_batches

# Days that the daily reports cover.
FIRST_DAY, LAST_DAY = "2026-03-02", "2026-03-15"
# A value that stays the same for longer than this is a stuck sensor's.
FLATLINE_US = 6 * MICROS_PER_HOUR
# A state reported by a heartbeat holds for this long at most.
STATE_HOLDS_US = 3 * MICROS_PER_HOUR
NO_CONTACT = "no_contact"


def report_days():
    """One row per report day, as an array of dates to explode."""
    return F.explode(F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")))


def day_start_us(day) -> Column:
    """UTC midnight that starts a date, in microseconds since the epoch."""
    return F.unix_date(day).cast("long") * MICROS_PER_DAY


def split_by_day(spans: DataFrame) -> DataFrame:
    """Cut spans (from_us, to_us) at UTC midnights; adds `day`. Empty spans go."""
    last = micros_bucket(F.col("to_us") - 1, MICROS_PER_DAY)
    days = F.sequence(micros_bucket(F.col("from_us"), MICROS_PER_DAY), last)
    parts = spans.filter("to_us > from_us").withColumn("_d", F.explode(days))
    start = F.col("_d") * MICROS_PER_DAY
    return (parts.withColumn("from_us", F.greatest("from_us", start))
            .withColumn("to_us", F.least("to_us", start + MICROS_PER_DAY))
            .withColumn("day", F.date_from_unix_date(F.col("_d").cast("int"))).drop("_d"))


def lost_messages(readings: DataFrame) -> DataFrame:
    """Messages, lost messages and restarts per device and day.

    Every metric of a device numbers its messages with the payload's `seq`.
    Numbers skipped between two messages are lost, less the messages in
    between whose payload is broken; a lower number is a restart. Messages
    of an unset clock are placed at their arrival.
    """
    sent = (with_payload_fields(readings)
            .groupBy("device_id", F.lower(F.trim("metric")).alias("metric"), "ts", "seq")
            .agg(F.min("received_at").alias("arrival")))
    at = F.when(F.col("ts") >= utc_instant(CLOCK_SET_FROM), F.col("ts")).otherwise(F.col("arrival"))
    messages = sent.select("device_id", "metric", at.alias("at"), "seq")
    numbered = F.when(F.col("seq").isNotNull(), F.struct("at", "seq"))
    # All messages up to the next numbered one share the same `_since`.
    scanned = prior_max(messages, numbered, "_since", SERIES, [F.col("at"), F.col("seq")],
                        time_buckets("at"))
    steps = (scanned.filter("_since is not null").groupBy(*SERIES, "_since")
             .agg(F.max(numbered).alias("_next"), F.count_if(F.col("seq").isNull()).alias("_broken"))
             .filter("_next is not null"))
    step = F.try_subtract(F.col("_next.seq"), F.col("_since.seq"))
    none = F.lit(0).cast("long")
    changes = steps.select(
        "device_id", utc_day("_next.at").alias("day"), none.alias("n_messages"),
        F.greatest(step - 1 - F.col("_broken"), none).alias("n_lost"),
        (F.col("_next.seq") < F.col("_since.seq")).cast("long").alias("n_restarts"))
    seen = messages.select("device_id", utc_day("at").alias("day"), F.lit(1).alias("n_messages"),
                           none.alias("n_lost"), none.alias("n_restarts"))
    return seen.unionByName(changes).groupBy("device_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("n_messages", "n_lost", "n_restarts")])


def payload_seq_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Messages lost and restarts per device and day, by payload counters."""
    return lost_messages(load(spark, tables, "readings")
                         .select("device_id", "metric", "ts", "payload", "received_at"))


PAYLOAD_SEQ_LOSS_SQL = """
WITH p AS (
  SELECT device_id, lower(trim(metric)) AS metric, ts, received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               AND json_type(payload, '$.seq') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(payload, '$.seq') AS BIGINT) END AS seq
  FROM readings
), m AS (
  SELECT device_id, metric, seq,
         CASE WHEN ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN ts
              ELSE min(received_at) END AS sent_at
  FROM p GROUP BY device_id, metric, ts, seq
), n AS (
  SELECT *, count(*) FILTER (WHERE seq IS NULL) OVER w AS broken,
         last_value(seq IGNORE NULLS) OVER (PARTITION BY device_id, metric
           ORDER BY sent_at, seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m WINDOW w AS (PARTITION BY device_id, metric ORDER BY sent_at, seq NULLS FIRST
                      ROWS UNBOUNDED PRECEDING)
), s AS (
  SELECT *, CASE WHEN seq IS NOT NULL THEN broken - lag(broken) OVER (
              PARTITION BY device_id, metric, seq IS NULL ORDER BY sent_at, seq) END AS between_them
  FROM n
)
SELECT device_id, CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS n_messages,
       CAST(sum(CASE WHEN seq > prev THEN greatest(seq - prev - 1 - between_them, 0) ELSE 0 END)
            AS BIGINT) AS n_lost,
       count(*) FILTER (WHERE seq < prev) AS n_restarts
FROM s GROUP BY 1, 2
"""


def flatlines(samples: DataFrame, longer_than_us: int) -> DataFrame:
    """Runs of instants at which a series has one and the same value, from
    first to last longer than `longer_than_us`.

    An instant with another value, or with several, ends a run. Values that
    are not usable and instants of unset clocks play no part.

    Time is cut into stretches of that length. A run inside one stretch is too
    short, so only the first and the last run of each stretch leave it, and
    runs that meet at the edge of two stretches are put together.
    """
    stretch = [*SERIES, "_stretch"]
    instants = (samples.filter(is_usable("value") & (F.col("ts") >= utc_instant(CLOCK_SET_FROM)))
                .select(*SERIES, "ts", "value", bucket_number("ts", longer_than_us).alias("_stretch"))
                .repartition(*stretch)
                .groupBy(*stretch, "ts").agg(F.min("value").alias("value"), F.max("value").alias("_most"))
                .withColumn("_one", F.col("value") == F.col("_most")))

    def numbered(rows: DataFrame, keys, order: str, may_go_on: Column) -> DataFrame:
        """Add `_run`, which rises with every row that does not continue the one before."""
        w = Window.partitionBy(*keys).orderBy(order)
        goes_on = (may_go_on & F.col("_one") & F.lag("_one").over(w)
                   & (F.col("value") == F.lag("value").over(w)))
        return (rows.withColumn("_new", ~F.coalesce(goes_on, F.lit(False)))
                .withColumn("_run", F.count_if("_new").over(w)))

    within = Window.partitionBy(*stretch).orderBy("_run")
    edges = (numbered(instants, stretch, "ts", F.lit(True)).groupBy(*stretch, "_run")
             .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min("value").alias("value"),
                  F.count("*").alias("n_instants"), F.min("_one").alias("_one"))
             .withColumn("_next", F.lead("_run").over(within))
             .filter((F.col("_run") == 1) | F.col("_next").isNull()).drop("_run", "_next"))
    series = Window.partitionBy(*SERIES).orderBy("start_ts")
    other_stretch = F.col("_stretch") != F.lag("_stretch").over(series)
    return (numbered(edges, SERIES, "start_ts", other_stretch).filter("_one").groupBy(*SERIES, "_run")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.min("value").alias("value"), F.sum("n_instants").alias("n_instants"))
            .filter(micros("end_ts") - micros("start_ts") > longer_than_us).drop("_run"))


def sensor_flatline_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Series that repeat exactly one value for over six hours."""
    columns = [*SERIES, "ts", "value"]
    samples = load(spark, tables, "readings").select(columns).unionByName(
        load(spark, tables, "probe_samples").select(columns))
    return flatlines(samples, FLATLINE_US)


SENSOR_FLATLINE_RUNS_SQL = """
WITH s AS (
  SELECT device_id, metric, ts, value FROM readings
  UNION ALL SELECT device_id, metric, ts, value FROM probe_samples
), i AS (
  SELECT device_id, metric, ts, min(value) AS value, min(value) = max(value) AS one
  FROM s WHERE value IS NOT NULL AND isfinite(value)
    AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
  GROUP BY ALL
), f AS (
  SELECT *, CASE WHEN one AND lag(one) OVER w AND value = lag(value) OVER w
                 THEN 0 ELSE 1 END AS starts
  FROM i WINDOW w AS (PARTITION BY device_id, metric ORDER BY ts)
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id, metric ORDER BY ts) AS run FROM f
)
SELECT device_id, metric, min(ts) AS start_ts, max(ts) AS end_ts, min(value) AS value,
       count(*) AS n_instants
FROM r WHERE one GROUP BY device_id, metric, run
HAVING epoch_us(max(ts)) - epoch_us(min(ts)) > 21600000000
"""


def clock_offsets(readings: DataFrame) -> DataFrame:
    """Median and smallest delay from a message's ts to its first arrival, per
    device and UTC day of arrival.

    The median is exact. It is found by counting: first the second that holds
    the middle message, then the microsecond within it, so no task sorts more
    than the distinct delays of one second.
    """
    key = ["device_id", "day"]
    first = readings.groupBy(*SERIES, "ts").agg(F.min("received_at").alias("arrival"))
    counts = (first.groupBy("device_id", utc_day("arrival").alias("day"),
                            (micros("arrival") - micros("ts")).alias("us"))
              .agg(F.count("*").alias("n"),
                   F.count_if(F.col("ts") < utc_instant(CLOCK_SET_FROM)).alias("unset"))
              .withColumn("second", micros_bucket(F.col("us"), MICROS_PER_SECOND)))
    seconds = counts.groupBy(*key, "second").agg(
        F.sum("n").alias("n"), F.min("us").alias("least"), F.sum("unset").alias("unset"))
    day = Window.partitionBy(*key)
    placed = (seconds.withColumn("total", F.sum("n").over(day))
              .withColumn("before", F.sum("n").over(day.orderBy("second")) - F.col("n")))

    def holds(rank) -> Column:
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))

    lower, upper = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = placed.filter(holds(lower) | holds(upper)).select(
        *key, "second", "total", F.col("before").alias("earlier"))
    within = Window.partitionBy(*key, "second").orderBy("us")
    ranked = (counts.join(middle, [*key, "second"])
              .withColumn("before", F.col("earlier") + F.sum("n").over(within) - F.col("n")))
    medians = ranked.groupBy(*key).agg(
        ((F.max(F.when(holds(lower), F.col("us"))) + F.max(F.when(holds(upper), F.col("us"))))
         / 2 / MICROS_PER_SECOND).alias("median_offset_s"))
    totals = seconds.groupBy(*key).agg(
        F.sum("n").alias("n_messages"), F.min("least").alias("least"),
        F.sum("unset").alias("n_unset"))
    return totals.join(medians, key).select(
        *key, "n_messages", "median_offset_s",
        (F.col("least") / MICROS_PER_SECOND).alias("min_offset_s"), "n_unset")


def device_clock_offset(spark: SparkSession, tables: str) -> DataFrame:
    """How far each device's clock is off, per day: drifted and unset clocks."""
    return clock_offsets(load(spark, tables, "readings").select(*SERIES, "ts", "received_at"))


DEVICE_CLOCK_OFFSET_SQL = """
WITH m AS (
  SELECT device_id, ts, min(received_at) AS arrival FROM readings GROUP BY device_id, metric, ts
), o AS (
  SELECT device_id, CAST(timezone('UTC', arrival) AS DATE) AS day, ts,
         (epoch_us(arrival) - epoch_us(ts)) / 1e6 AS s FROM m
)
SELECT device_id, day, count(*) AS n_messages, median(s) AS median_offset_s,
       min(s) AS min_offset_s,
       count(*) FILTER (WHERE ts < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS n_unset
FROM o GROUP BY 1, 2
"""


def all_readings(spark: SparkSession, tables: str) -> DataFrame:
    """device_id, metric, ts and value of direct and gateway readings."""
    columns = [*SERIES, "ts", "value"]
    unpacked, _ = unpack_batches(load(spark, tables, "gateway_batches"))
    return load(spark, tables, "readings").select(columns).unionByName(unpacked.select(columns))


def site_reporting_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Share of a site's devices in service that sent an accepted reading, per
    UTC day. Days on which none reported are listed with coverage 0."""
    inside = ((F.col("ts") >= utc_instant(f"{FIRST_DAY} 00:00:00"))
              & (utc_day("ts") <= F.lit(LAST_DAY).cast("date")))
    heard = (accepted(all_readings(spark, tables).filter(inside),
                      load(spark, tables, "metric_limits"))
             .select("device_id", utc_day("ts").alias("day")).distinct()
             .withColumn("heard", F.lit(True)))
    days = (load(spark, tables, "devices").filter("site_id is not null")
            .select("device_id", "site_id", "installed_at", "retired_at", report_days().alias("day")))
    start = day_start_us("day")
    due = days.filter((micros("installed_at") < start + MICROS_PER_DAY)
                      & (F.col("retired_at").isNull() | (micros("retired_at") > start)))
    return (due.join(heard, ["device_id", "day"], "left").groupBy("site_id", "day")
            .agg(F.count("*").alias("n_devices"), F.count("heard").alias("n_reporting"))
            .withColumn("coverage", F.col("n_reporting") / F.col("n_devices")))


SITE_REPORTING_COVERAGE_SQL = f"""
WITH g AS ({INGEST_GATEWAY_BATCHES_SQL}),
a AS (
  SELECT device_id, metric, ts, value FROM readings
  UNION ALL SELECT device_id, metric, ts, value FROM g
), h AS (
  SELECT DISTINCT device_id, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM a JOIN metric_limits l USING (metric)
  WHERE isfinite(value) AND value >= coalesce(min_value, value)
    AND value <= coalesce(max_value, value)
), d AS (
  SELECT device_id, site_id, CAST(day AS DATE) AS day
  FROM devices, range(DATE '2026-03-02', DATE '2026-03-16', INTERVAL 1 DAY) r(day)
  WHERE site_id IS NOT NULL AND timezone('UTC', installed_at) < day + INTERVAL 1 DAY
    AND (retired_at IS NULL OR timezone('UTC', retired_at) > day)
)
SELECT site_id, d.day, count(*) AS n_devices, count(h.day) AS n_reporting,
       count(h.day) / count(*) AS coverage
FROM d LEFT JOIN h ON d.device_id = h.device_id AND d.day = h.day GROUP BY 1, 2
"""


def state_times(heartbeats: DataFrame) -> DataFrame:
    """Seconds that each device spent in each state on every report day.

    A state holds until the next heartbeat, for three hours at most; all other
    time is without contact. The seconds of a device and day add up to a day.
    """
    beats = (heartbeats.groupBy("device_id", "ts")
             .agg(F.max(F.struct("heartbeat_id", "state")).alias("_last"))
             .select("device_id", "ts", F.lower(F.trim("_last.state")).alias("state")))
    beat = F.struct("ts", "state")
    ended = (prior_max(beats, beat, "_held", ["device_id"], [F.col("ts")], time_buckets())
             .filter("_held is not null").select("device_id", "_held", micros("ts").alias("_next")))
    latest = (beats.groupBy("device_id").agg(F.max(beat).alias("_held"))
              .withColumn("_next", F.lit(None).cast("long")))
    since = micros("_held.ts")
    spans = ended.unionByName(latest).select(
        "device_id", F.col("_held.state").alias("state"), since.alias("from_us"),
        F.least(since + STATE_HOLDS_US, "_next").alias("to_us"))
    inside = F.col("day").between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    held = (split_by_day(spans).filter(inside).groupBy("device_id", "day", "state")
            .agg(F.sum(F.col("to_us") - F.col("from_us")).alias("us")))
    # A whole day without contact, less the time that a heartbeat covers.
    whole = heartbeats.select("device_id").distinct().select(
        "device_id", report_days().alias("day"), F.lit(NO_CONTACT).alias("state"),
        F.lit(MICROS_PER_DAY).alias("us"))
    covered = held.select("device_id", "day", F.lit(NO_CONTACT).alias("state"),
                          (-F.col("us")).alias("us"))
    return (held.unionByName(whole).unionByName(covered).groupBy("device_id", "day", "state")
            .agg(F.sum("us").alias("us")).filter("us > 0")
            .select("device_id", "day", "state", (F.col("us") / MICROS_PER_SECOND).alias("seconds")))


def device_state_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Availability of each device: time per state and UTC day."""
    return state_times(load(spark, tables, "heartbeats")
                       .select("heartbeat_id", "device_id", "ts", "state"))


DEVICE_STATE_DAILY_SQL = """
WITH b AS (
  SELECT device_id, ts, lower(trim(arg_max(state, heartbeat_id))) AS state
  FROM heartbeats GROUP BY device_id, ts
), s AS (
  SELECT device_id, state, epoch_us(ts) AS a,
         least(epoch_us(ts) + 10800000000,
               epoch_us(lead(ts) OVER (PARTITION BY device_id ORDER BY ts))) AS b
  FROM b
), days AS (
  SELECT CAST(day AS DATE) AS day, epoch_us(day) AS a, epoch_us(day) + 86400000000 AS b
  FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-16', INTERVAL 1 DAY) r(day)
), h AS (
  SELECT device_id, day, state, least(s.b, days.b) - greatest(s.a, days.a) AS us
  FROM s JOIN days ON s.a < days.b AND s.b > days.a
), u AS (
  SELECT * FROM h
  UNION ALL
  SELECT device_id, day, 'no_contact', -us FROM h
  UNION ALL
  SELECT device_id, day, 'no_contact', 86400000000
  FROM (SELECT DISTINCT device_id FROM heartbeats), days
)
SELECT device_id, day, state, sum(us) / 1e6 AS seconds FROM u GROUP BY 1, 2, 3 HAVING sum(us) > 0
"""


def registry_issues(devices: DataFrame, sites: DataFrame, messages: DataFrame) -> DataFrame:
    """Where the device registry and the traffic (device_id, ts) disagree: one
    row per device and issue, with the time of the device's last message."""
    heard = messages.groupBy("device_id").agg(F.max("ts").alias("last_heard"))
    serial = F.lower(F.trim("serial"))
    shared = (devices.groupBy(serial.alias("_serial")).count().filter("count > 1")
              .select("_serial", F.lit(True).alias("_shared")))
    known = sites.select("site_id", F.lit(True).alias("_site"))
    registered = (devices.select("device_id", "site_id", "retired_at", serial.alias("_serial"),
                                 F.lit(True).alias("_registered"))
                  .join(shared, "_serial", "left").join(known, "site_id", "left"))
    listed = F.col("_registered").isNotNull()
    issues = {
        "unregistered": ~listed,
        "never_heard": listed & F.col("retired_at").isNull() & F.col("last_heard").isNull(),
        "heard_after_retirement": F.col("last_heard") > F.col("retired_at"),
        "shared_serial": F.col("_shared"),
        "no_site": listed & F.col("_site").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(rule, F.lit(k)) for k, rule in issues.items()]))
    return registered.join(heard, "device_id", "full").select(
        "device_id", F.explode(found).alias("issue"), "last_heard")


def registry_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Unregistered senders, silent devices, traffic after retirement, shared
    serial numbers and missing sites."""
    messages = all_readings(spark, tables).select("device_id", "ts").filter(
        "device_id is not null and ts is not null")
    for name in ("heartbeats", "probe_samples"):
        messages = messages.unionByName(load(spark, tables, name).select("device_id", "ts"))
    return registry_issues(load(spark, tables, "devices"), load(spark, tables, "sites"), messages)


REGISTRY_AUDIT_SQL = f"""
WITH g AS ({INGEST_GATEWAY_BATCHES_SQL}),
m AS (
  SELECT device_id, ts FROM readings UNION ALL SELECT device_id, ts FROM heartbeats
  UNION ALL SELECT device_id, ts FROM probe_samples
  UNION ALL SELECT device_id, ts FROM g WHERE device_id IS NOT NULL AND ts IS NOT NULL
), h AS (SELECT device_id, max(ts) AS last_heard FROM m GROUP BY 1),
d AS (SELECT * FROM devices LEFT JOIN h USING (device_id))
SELECT device_id, 'unregistered' AS issue, last_heard FROM h
WHERE device_id NOT IN (SELECT device_id FROM devices)
UNION ALL SELECT device_id, 'never_heard', NULL FROM d
WHERE retired_at IS NULL AND last_heard IS NULL
UNION ALL SELECT device_id, 'heard_after_retirement', last_heard FROM d
WHERE last_heard > retired_at
UNION ALL SELECT device_id, 'shared_serial', last_heard FROM d
WHERE lower(trim(serial)) IN (
  SELECT lower(trim(serial)) FROM devices GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT device_id, 'no_site', last_heard FROM d
WHERE site_id IS NULL OR site_id NOT IN (SELECT site_id FROM sites)
"""
