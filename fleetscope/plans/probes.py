"""Wired probes compared with the device's own sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import MICROS_PER_MINUTE, bucket_number, utc_instant
from fleetscope.operators.median import medians
from fleetscope.operators.quality import accepted
from fleetscope.operators.series import SERIES
from fleetscope.plans.common import load
from fleetscope.plans.health import CLOCK_SET_FROM

# Which sensor measures the same as each probe.
SENSOR_OF_PROBE = {
    "probe_temperature": "temperature",
    "probe_humidity": "humidity",
    "probe_pressure": "pressure",
    "probe_level": "water_level",
}
# Values that devices send in place of a measurement.
ERROR_CODES = (-999, 9999, 32767, 65535)
# Series are compared in steps of half an hour, up to six hours apart, and only
# where at least a day's worth of steps has both.
STEP_MINUTES, MAX_STEPS, COMMON_STEPS = 30, 12, 48


def best_lags(probes: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per series, the shift in time at which two sources agree best.

    Both have device_id, metric, ts and value. lag_minutes is how much later
    `sensors` shows what `probes` shows, correlation how well they agree then,
    correlation_unshifted how well without a shift (null if it can't be told)
    and n_steps the half hours compared. Of shifts that agree equally well, the
    shortest counts, then the negative one. Series that are constant or share
    too few steps at every shift are left out.
    """
    step = bucket_number("ts", STEP_MINUTES * MICROS_PER_MINUTE).alias("step")
    sides = [medians(side.select(*SERIES, "ts", "value").distinct().select(*SERIES, step, "value"),
                     [*SERIES, "step"], "value", name)
             for side, name in ((probes, "probe"), (sensors, "sensor"))]
    # A series has 48 steps a day however often it reports, so the windows stay
    # small, and the correlations need no further shuffle.
    steps = sides[0].join(sides[1], [*SERIES, "step"], "full")
    near = Window.partitionBy(*SERIES).orderBy("step").rangeBetween(-MAX_STEPS, MAX_STEPS)
    sensed = F.when(F.col("sensor").isNotNull(), F.struct("step", "sensor"))
    pairs = (steps.withColumn("near", F.collect_list(sensed).over(near)).filter("probe is not null")
             .select(*SERIES, "step", "probe", F.explode("near").alias("other"))
             .withColumn("lag", F.col("other.step") - F.col("step")))
    # corr() fails on constant values.
    correlation = F.try_divide(F.covar_pop("probe", "other.sensor"),
                               F.stddev_pop("probe") * F.stddev_pop("other.sensor"))
    lags = (pairs.groupBy(*SERIES, "lag").agg(correlation.alias("r"), F.count("*").alias("n"))
            .filter((F.col("n") >= COMMON_STEPS) & F.col("r").isNotNull()))
    # Correlations that differ by rounding alone are equal.
    rank = F.struct(F.round("r", 9), -F.abs("lag"), -F.col("lag"))
    return (lags.groupBy(*SERIES)
            .agg(F.max_by(F.struct("lag", "r", "n"), rank).alias("best"),
                 F.max(F.when(F.col("lag") == 0, F.col("r"))).alias("correlation_unshifted"))
            .select(*SERIES, (F.col("best.lag") * STEP_MINUTES).alias("lag_minutes"),
                    F.col("best.r").alias("correlation"), "correlation_unshifted",
                    F.col("best.n").alias("n_steps")))


def probe_clock_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far the readings of a device run behind its wired probe: a lag shows
    readings that are stamped when sent rather than when measured, or a probe
    that hangs in another place than the sensor."""
    limits = load(spark, tables, "metric_limits")
    sensor = F.create_map(*[F.lit(x) for pair in SENSOR_OF_PROBE.items() for x in pair])
    samples = load(spark, tables, "probe_samples").withColumn("metric", sensor[F.col("metric")])
    readings = load(spark, tables, "readings").filter(F.col("metric").isin(*SENSOR_OF_PROBE.values()))
    measured = [accepted(df.select(*SERIES, "ts", "value"), limits)
                .filter((F.col("ts") >= utc_instant(CLOCK_SET_FROM)) & ~F.col("value").isin(*ERROR_CODES))
                for df in (samples, readings)]
    return best_lags(*measured)


PROBE_CLOCK_LAG_SQL = """
WITH m(probe, metric) AS (
  VALUES ('probe_temperature', 'temperature'), ('probe_humidity', 'humidity'),
         ('probe_pressure', 'pressure'), ('probe_level', 'water_level')
), v AS (
  SELECT 'p' AS side, device_id, m.metric, ts, value FROM probe_samples s JOIN m ON s.metric = m.probe
  UNION SELECT 's', device_id, metric, ts, value FROM readings JOIN m USING (metric)
), b AS (
  SELECT side, device_id, metric, epoch_us(ts) // 1800000000 AS step, median(value) AS v
  FROM v JOIN metric_limits USING (metric)
  WHERE isfinite(value) AND value >= coalesce(min_value, value) AND value <= coalesce(max_value, value)
    AND value NOT IN (-999, 9999, 32767, 65535) AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
  GROUP BY ALL
), c AS (
  SELECT p.device_id, p.metric, s.step - p.step AS lag, corr(p.v, s.v) AS r, count(*) AS n
  FROM b p JOIN b s ON p.side = 'p' AND s.side = 's' AND p.device_id = s.device_id
    AND p.metric = s.metric AND s.step BETWEEN p.step - 12 AND p.step + 12
  GROUP BY ALL HAVING count(*) >= 48 AND isfinite(corr(p.v, s.v))
), o AS (
  SELECT *, max(r) FILTER (WHERE lag = 0) OVER (PARTITION BY device_id, metric) AS unshifted FROM c
)
SELECT device_id, metric, lag * 30 AS lag_minutes, r AS correlation,
       unshifted AS correlation_unshifted, n AS n_steps
FROM o
QUALIFY row_number() OVER (PARTITION BY device_id, metric
                           ORDER BY round(r, 9) DESC, abs(lag), lag) = 1
"""
