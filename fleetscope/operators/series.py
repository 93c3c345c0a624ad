"""Operations along each series, ordered by time.

A series is (device_id, metric). Operations that need neighbouring rows use
the bucketed prefix scan (`operators.scan`) or bucket-level tables, so one
very busy series is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, bucket_number, ceil_to, floor_to,
    micros, seconds_between, utc_instant,
)
from fleetscope.functions.values import is_usable
from fleetscope.operators.scan import prior_max

SERIES = ("device_id", "metric")


def time_buckets(ts: str = "ts"):
    """Hour, then second, of `ts`: the nesting used to scan a time order."""
    return [floor_to(ts, MICROS_PER_HOUR), floor_to(ts, MICROS_PER_SECOND)]


def with_rate(readings: DataFrame, keys=SERIES) -> DataFrame:
    """Add `rate`: change per second against the immediately preceding row.

    Rows are ordered by (ts, reading_id); rows equal in both are further
    ordered by value (null first), so the result does not depend on the
    order rows arrive in. The rate is null for a series' first row, when no
    time elapsed, or when either value is not usable.
    """
    prev = F.struct(F.col("ts").alias("p_ts"), F.col("reading_id").alias("p_id"),
                    F.col("value").alias("p_value"))
    scanned = prior_max(readings, prev, "_prev", keys,
                        [F.col("ts"), F.col("reading_id"), F.col("value")], time_buckets())
    elapsed = seconds_between(F.col("_prev.p_ts"), F.col("ts"))
    raw = F.try_divide(F.col("value") - F.col("_prev.p_value"), elapsed)
    ok = (F.col("_prev").isNotNull() & (elapsed != 0) & is_usable("value")
          & is_usable(F.col("_prev.p_value")))
    return scanned.withColumn("rate", F.when(ok & is_usable(raw), raw)).drop("_prev")


def _merge_moments(a: dict, b: dict) -> dict:
    """Count, mean, sum of squared deviations (M2), min and max of the union
    of two disjoint sets, from those of each set (pairwise update of Chan,
    Golub and LeVeque). An empty set has n = 0 and null statistics."""
    n = a["n"] + b["n"]
    ma, mb = F.coalesce(a["mean"], F.lit(0.0)), F.coalesce(b["mean"], F.lit(0.0))
    delta = mb - ma
    mean = F.when(n > 0, ma + delta * b["n"] / n)
    m2 = F.when(n > 0, F.coalesce(a["m2"], F.lit(0.0)) + F.coalesce(b["m2"], F.lit(0.0))
                + F.when((a["n"] > 0) & (b["n"] > 0), delta * delta * a["n"] * b["n"] / n)
                .otherwise(F.lit(0.0)))
    return {"n": n, "mean": mean, "m2": m2,
            "lo": F.least(a["lo"], b["lo"]), "hi": F.greatest(a["hi"], b["hi"])}


def _moments(prefix: str) -> dict:
    return {k: F.col(f"{prefix}_{k}") for k in ("n", "mean", "m2", "lo", "hi")}


def with_rolling_zscore(readings: DataFrame, span_us: int, keys=SERIES,
                        bucket_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Add `zscore` against the usable values of the series in [ts - span, ts).

    Readings at the same instant as the row (the row included) are left out.
    The score is null for an unusable value, fewer than two reference
    values, or a reference set whose values are all equal.

    No task holds more than one `bucket_us` bucket of a series' rows, however
    busy the series. The reference set of instant t is split at bucket
    boundaries into three disjoint parts:

    - the full buckets strictly between the bucket of t - span and that of t,
      from a range window over per-bucket partials (count, mean, M2, min,
      max), which has one row per series and bucket;
    - the rows of t's own bucket before t, and the rows of the bucket of
      t - span from t - span on, both from one window per (series, bucket):
      each reading adds a row without a value at t - span; the running frame of
      the reading and the trailing frame of that row give those parts.

    The parts are merged with the pairwise mean and M2 update, so the
    deviation is computed from centred sums, never from a raw sum of squares.
    """
    if span_us % bucket_us:
        raise ValueError("span must be a whole number of buckets")
    keys = list(keys)
    k = span_us // bucket_us
    usable = readings.filter(is_usable("value")).select(*keys, "ts", "value")
    t = micros("ts")
    # A reading marks its own instant; a second row without a value marks the
    # start of its span. Repeated instants give equal parts, merged below.
    marks = F.explode(F.array(
        F.struct(F.lit(2).alias("_kind"), t.alias("_t"), F.col("value").alias("_v")),
        F.struct(F.lit(1).alias("_kind"), (t - span_us).alias("_t"),
                 F.lit(None).cast("double").alias("_v"))))
    rows = (usable.select(*keys, t.alias("_target"), marks.alias("_p")).select(*keys, "_target", "_p.*")
            .withColumn("_b", ((F.col("_t") - F.pmod("_t", F.lit(bucket_us)))
                               / F.lit(bucket_us)).cast("long")))

    within = Window.partitionBy(*keys, "_b").orderBy("_t")
    before = within.rangeBetween(Window.unboundedPreceding, -1)
    # Read backwards, so that the frame grows instead of being summed anew.
    after = (Window.partitionBy(*keys, "_b").orderBy(F.col("_t").desc())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col("_v")
    frame = F.when(F.col("_kind") == 2, 0).otherwise(1)
    stats = {"n": lambda w: F.count(v).over(w), "mean": lambda w: F.avg(v).over(w),
             "m2": lambda w: F.var_pop(v).over(w) * F.count(v).over(w),
             "lo": lambda w: F.min(v).over(w), "hi": lambda w: F.max(v).over(w)}
    scanned = rows.select(
        *keys, "_b", "_kind", "_target",
        *[F.when(frame == 0, agg(before)).otherwise(agg(after)).alias(f"_e_{n}")
          for n, agg in stats.items()])

    # Full buckets between the two edge buckets, per bucket of t.
    per_bucket = usable.groupBy(*keys, bucket_number("ts", bucket_us).alias("_b")).agg(
        F.count("value").alias("_bn"), F.avg("value").alias("_bmean"),
        (F.var_pop("value") * F.count("value")).alias("_bm2"),
        F.min("value").alias("_blo"), F.max("value").alias("_bhi"))
    between = Window.partitionBy(*keys).orderBy("_b").rangeBetween(-(k - 1), -1)
    # At most k - 1 partials, merged pairwise like all other parts: a raw sum
    # of squares would lose the deviation of a series that shifts its level.
    partials = F.collect_list(F.struct(
        F.col("_bn").cast("double").alias("n"), F.col("_bmean").alias("mean"),
        F.col("_bm2").alias("m2"))).over(between)

    def merge(total, part):
        n = total["n"] + part["n"]
        delta = part["mean"] - total["mean"]
        return F.struct(n.alias("n"), (total["mean"] + delta * part["n"] / n).alias("mean"),
                        (total["m2"] + part["m2"] + delta * delta * total["n"] * part["n"] / n)
                        .alias("m2"))

    nothing = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "mean", "m2")])
    merged = per_bucket.select(
        *keys, "_b", partials.alias("_partials"),
        F.min("_blo").over(between).alias("_m_lo"), F.max("_bhi").over(between).alias("_m_hi"))
    merged = merged.withColumn("_m", F.aggregate("_partials", nothing, merge))
    some = F.col("_m.n") > 0
    middle = merged.select(
        *keys, "_b", F.col("_m.n").cast("long").alias("_m_n"),
        F.when(some, F.col("_m.mean")).alias("_m_mean"),
        F.when(some, F.col("_m.m2")).alias("_m_m2"), "_m_lo", "_m_hi")

    # One row per instant: the start-bucket part from its kind-1 probe, the
    # own-bucket part and the full buckets from its kind-2 probe.
    attached = (scanned.join(middle, [*keys, "_b"], "left")
                .withColumn("_m_n", F.coalesce("_m_n", F.lit(0).cast("long"))))
    own = F.col("_kind") == 2
    # Merged before the shuffle, which then carries one part less.
    recent = _merge_moments(_moments("_m"), _moments("_e"))
    attached = attached.select(*keys, "_target", "_kind", *[
        F.when(own, recent[n]).otherwise(F.col(f"_e_{n}")).alias(f"_e_{n}") for n in stats])

    def pick(kind_is_own, name: str, out: str):
        return F.max(F.when(kind_is_own, F.col(name))).alias(out)

    parts = attached.groupBy(*keys, "_target").agg(
        *[pick(~own, f"_e_{n}", f"_a_{n}") for n in stats],
        *[pick(own, f"_e_{n}", f"_c_{n}") for n in stats])
    total = _merge_moments(_moments("_a"), _moments("_c"))
    scores = parts.select(
        *[F.col(c).alias(f"_z_{c}") for c in keys], "_target",
        total["n"].alias("_n"), total["mean"].alias("_mean"),
        F.sqrt(F.when(total["n"] >= 2, total["m2"] / (total["n"] - 1))).alias("_sd"),
        total["lo"].alias("_lo"), total["hi"].alias("_hi"))

    cond = [F.col(c) == F.col(f"_z_{c}") for c in keys] + [micros("ts") == F.col("_target")]
    joined = readings.join(scores, cond, "left")
    z = F.try_divide(F.col("value") - F.col("_mean"), F.col("_sd"))
    ok = (is_usable("value") & (F.col("_n") >= 2) & (F.col("_lo") != F.col("_hi"))
          & (F.col("_sd") > 0))
    return (joined.withColumn("zscore", F.when(ok, z))
            .drop(*[f"_z_{c}" for c in keys], "_target", "_n", "_mean", "_sd", "_lo", "_hi"))


def gaps(df: DataFrame, keys, min_gap_us: int, ts: str = "ts") -> DataFrame:
    """Silences longer than `min_gap_us` between consecutive instants per key.

    A gap longer than the bucket width cannot lie inside one bucket, so the
    rows are reduced to the first and last instant of each key and bucket of
    `min_gap_us` (partial aggregation), and consecutive non-empty buckets are
    compared. The window runs over bucket rows only.
    """
    b = bucket_number(ts, min_gap_us)
    spans = (df.groupBy(*keys, b.alias("_b"))
             .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last")))
    w = Window.partitionBy(*keys).orderBy("_b")
    nxt = spans.withColumn("gap_end", F.lead("_first").over(w))
    gap = seconds_between(F.col("_last"), F.col("gap_end"))
    return (nxt.filter(F.col("gap_end").isNotNull()
                       & ((micros("gap_end") - micros("_last")) > min_gap_us))
            .select(*keys, F.col("_last").alias("gap_start"), "gap_end",
                    gap.alias("gap_seconds")))


def resample_last(readings: DataFrame, start: str, end: str, step_us: int,
                  keys=SERIES) -> DataFrame:
    """Regular grid [start, end) per series, carrying the latest usable row.

    For grid point g the carried row has the greatest (ts, reading_id) among
    usable rows with ts <= g; points before a series' first usable row are
    not emitted. Rows are first reduced to the best row per series and the
    grid point that it first serves (partial aggregation), then each such
    row is spread over the grid points up to the next one that has its own.
    """
    g0 = utc_instant(start)
    g_end = utc_instant(end)
    last_us = micros(g_end) - step_us
    usable = readings.filter(is_usable("value") & (micros("ts") <= last_us))
    first_point = F.greatest(ceil_to("ts", step_us), g0)
    best = (usable.groupBy(*keys, first_point.alias("_g"))
            .agg(F.max(F.struct("ts", "reading_id", "value")).alias("_row"))
            .select(*keys, "_g", F.col("_row.value").alias("value"),
                    F.col("_row.ts").alias("source_ts")))
    w = Window.partitionBy(*keys).orderBy("_g")
    with_next = best.withColumn("_next", F.lead("_g").over(w))
    upto_us = F.coalesce(micros("_next") - step_us, last_us)
    spread = with_next.select(
        *keys, "value", "source_ts",
        F.explode(F.sequence(micros("_g"), upto_us, F.lit(step_us))).alias("_p"))
    return spread.select(*keys, F.timestamp_micros("_p").alias("ts"), "value", "source_ts")


def runs_above(considered: DataFrame, threshold: str, keys=SERIES) -> DataFrame:
    """Maximal runs of consecutive rows with value above `threshold`.

    Rows are ordered by (ts, reading_id, value). A run is identified by the
    last row at or below the threshold before it (a prefix max of that row's
    order key), so runs are found with the bucketed scan and then aggregated.
    """
    above = F.col("value") > F.col(threshold)
    order = F.struct("ts", "reading_id", "value")
    breaker = F.when(~above, order)
    scanned = prior_max(considered, breaker, "_since", keys,
                        [F.col("ts"), F.col("reading_id"), F.col("value")], time_buckets())
    last = considered.groupBy(*keys).agg(F.max(order).alias("_series_last"))
    runs = (scanned.filter(above)
            .groupBy(*keys, "_since")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.max("value").alias("peak_value"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.max(order).alias("_run_last")))
    return (runs.join(last, list(keys), "left")
            .select(*keys, "start_ts", "end_ts", "peak_value", "n_readings",
                    (F.col("_run_last") == F.col("_series_last")).alias("is_open")))


def events_in_gaps(found_gaps: DataFrame, marks: DataFrame, events: DataFrame,
                   keys, ts: str = "ts") -> DataFrame:
    """Add `n_inside`: events of the same keys strictly inside each gap.

    `found_gaps` holds gaps found by `gaps` over `marks`, so each gap_start
    and gap_end are consecutive instants of `marks`. An event lies strictly
    inside a gap exactly when the latest mark at or before it is the gap's
    start and the event is later than that mark. Each event is therefore
    tagged with its latest mark by the bucketed prefix scan (marks sort
    first at equal instants) and events are counted per (keys, mark): no
    range join, and no event is paired with more than one gap.
    """
    keys = list(keys)
    merged = (marks.select(*keys, ts, F.lit(0).alias("_side"))
              .unionByName(events.select(*keys, ts, F.lit(1).alias("_side"))))
    mark = F.when(F.col("_side") == 0, F.col(ts))
    tagged = prior_max(merged, mark, "_mark", keys, [F.col(ts), F.col("_side")],
                       time_buckets(ts))
    inside = (tagged.filter((F.col("_side") == 1) & (F.col(ts) > F.col("_mark")))
              .groupBy(*keys, F.col("_mark").alias("gap_start"))
              .agg(F.count(F.lit(1)).alias("n_inside")))
    return (found_gaps.join(inside, [*keys, "gap_start"], "left")
            .withColumn("n_inside", F.coalesce("n_inside", F.lit(0).cast("long"))))
