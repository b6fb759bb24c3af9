"""Resampling jobs: fixed periods, calendar periods, per request, per site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    PERIOD_MICROS,
    floor_to,
    from_micros,
    to_micros,
)
from sensorweave.operators.resample import (
    month_start,
    resample,
    resample_by_method,
    resample_cells,
    seven_day_bucket,
    week_ending_sunday,
)
from sensorweave.plans.cells import CELLS_CTE, cells_of
from sensorweave.session import store
from sensorweave.sources.tables import read_table


def _bucket_sql(period_us: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us(ts) / {period_us}) AS BIGINT) * {period_us})"


def _resample_sql(period_us: int, aggs: str, outs: str) -> str:
    """Reference SQL of a fixed-period resample; ``aggs`` over known cells."""
    return CELLS_CTE + f"""
, per AS (SELECT device_id, {_bucket_sql(period_us)} AS bucket_start, channel,
                 count(*) AS n, {aggs}
          FROM cells WHERE value IS NOT NULL GROUP BY ALL),
bk AS (SELECT device_id, bucket_start, max(n) AS observation_count FROM per GROUP BY ALL),
ch AS (SELECT DISTINCT device_id, channel FROM cells)
SELECT bk.device_id, bk.bucket_start, ch.channel, {outs}, bk.observation_count
FROM bk JOIN ch USING (device_id)
LEFT JOIN per p ON p.device_id = bk.device_id AND p.bucket_start = bk.bucket_start
                AND p.channel = ch.channel
"""


RESAMPLE_HOURLY_MEAN_SQL = _resample_sql(MICROS_PER_HOUR, "avg(value) AS v", "p.v AS value")


def resample_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means per device channel with observation counts."""
    return resample(cells_of(spark, folder), "1h", "mean")


RESAMPLE_DAILY_MEDIAN_SQL = _resample_sql(MICROS_PER_DAY, "quantile_cont(value, 0.5) AS v", "p.v AS value")


def resample_daily_median(spark: SparkSession, folder: str) -> DataFrame:
    """Daily exact medians per device channel."""
    return resample(cells_of(spark, folder), "1d", "median")


RESAMPLE_SUM_15MIN_SQL = _resample_sql(
    15 * 60 * 1_000_000, "sum(value) AS v", "coalesce(p.v, 0.0) AS value"
)


def resample_sum_15min(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute sums per device channel; a channel without values sums to 0."""
    return resample(cells_of(spark, folder), "15min", "sum")


RESAMPLE_MIN_MAX_6H_SQL = _resample_sql(
    6 * MICROS_PER_HOUR, "min(value) AS lo, max(value) AS hi", "p.lo AS min_value, p.hi AS max_value"
)


def resample_min_max_6h(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour minimum and maximum per device channel."""
    return resample_cells(
        cells_of(spark, folder),
        floor_to("ts", 6 * MICROS_PER_HOUR),
        {"min_value": F.min("value"), "max_value": F.max("value")},
    )


RESAMPLE_HOURLY_STD_SQL = _resample_sql(MICROS_PER_HOUR, "stddev_samp(value) AS v", "p.v AS value")


def resample_hourly_std(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sample standard deviation per device channel."""
    return resample(cells_of(spark, folder), "1h", "std")


RESAMPLE_FIRST_LAST_SQL = _resample_sql(
    MICROS_PER_HOUR,
    "arg_min(value, ts) AS fv, arg_max(value, ts) AS lv",
    "p.fv AS first_value, p.lv AS last_value",
)


def resample_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading per device channel in every hour."""
    return resample_cells(
        cells_of(spark, folder),
        floor_to("ts", MICROS_PER_HOUR),
        {"first_value": F.min_by("value", "ts"), "last_value": F.max_by("value", "ts")},
    )


def calendar_resample(cells: DataFrame) -> DataFrame:
    """Means over 7-day (from each device's first day), weekly (Sunday
    ending) and month-start periods, all three kinds in one result."""
    seven = resample_cells(seven_day_bucket(cells), F.col("bucket_start"), {"value": F.avg("value")})
    weekly = resample_cells(cells, week_ending_sunday(), {"value": F.avg("value")})
    monthly = resample_cells(cells, month_start(), {"value": F.avg("value")})
    parts = [(seven, "7D"), (weekly, "1W"), (monthly, "1MS")]
    return reduce(
        DataFrame.unionByName,
        [
            df.select(
                "device_id",
                F.lit(kind).alias("period"),
                F.col("bucket_start").alias("bucket_label"),
                "channel",
                "value",
                "observation_count",
            )
            for df, kind in parts
        ],
    )


RESAMPLE_CALENDAR_PERIODS_SQL = CELLS_CTE + """
, d0 AS (SELECT device_id, CAST(floor(epoch_us(min(ts)) / 86400000000) AS BIGINT) * 86400000000 AS o
         FROM cells GROUP BY device_id),
lab AS (
  SELECT c.device_id, c.channel, c.value, '7D' AS period,
         make_timestamp(d0.o + CAST(floor((epoch_us(c.ts) - d0.o) / 604800000000) AS BIGINT) * 604800000000) AS bl
  FROM cells c JOIN d0 USING (device_id)
  UNION ALL
  SELECT device_id, channel, value, '1W', date_trunc('week', ts) + INTERVAL 6 DAY FROM cells
  UNION ALL
  SELECT device_id, channel, value, '1MS', date_trunc('month', ts) FROM cells
), per AS (SELECT device_id, period, CAST(bl AS TIMESTAMP) AS bl, channel, count(*) AS n, avg(value) AS v
           FROM lab WHERE value IS NOT NULL GROUP BY ALL),
bk AS (SELECT device_id, period, bl, max(n) AS observation_count FROM per GROUP BY ALL),
ch AS (SELECT DISTINCT device_id, channel FROM cells)
SELECT bk.device_id, bk.period, bk.bl AS bucket_label, ch.channel, p.v AS value, bk.observation_count
FROM bk JOIN ch USING (device_id)
LEFT JOIN per p ON p.device_id = bk.device_id AND p.period = bk.period AND p.bl = bk.bl AND p.channel = ch.channel
"""


def resample_calendar_periods(spark: SparkSession, folder: str) -> DataFrame:
    """7-day, Sunday-ending weekly and month-start means per device channel."""
    return calendar_resample(cells_of(spark, folder))


def resample_requests(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Resample each device's cells by the period and method of each request.

    Requests are few and name a handful of (period, method) pairs.  Each
    run's cells are tagged with the bucket length of its period (a join on
    device with the small request table), so one plan handles every period.
    """
    req = runs.where(F.col("period").isNotNull()).select(
        "run_id",
        "device_id",
        F.lower(F.trim("period")).alias("_period"),
        F.lower(F.trim("agg_method")).alias("_method"),
    )
    lengths = F.create_map(*[x for k, v in PERIOD_MICROS.items() for x in (F.lit(k), F.lit(v))])
    req = req.withColumn("_len", F.try_element_at(lengths, F.col("_period"))).where(F.col("_len").isNotNull())
    # Stored once for the channel lists and the values.
    cells = store(cells.select("device_id", "channel", "ts", "value"))
    tagged = cells.join(F.broadcast(req), "device_id")
    start = from_micros(F.floor(to_micros("ts") / F.col("_len")).cast("long") * F.col("_len"))
    return resample_by_method(tagged.select("run_id", "_method", "channel", "ts", "value", "_len"), start)


RESAMPLE_BY_REQUEST_SQL = CELLS_CTE + """
, req AS (
  SELECT run_id, device_id, lower(trim(agg_method)) AS m,
         CASE lower(trim(period)) WHEN '1min' THEN 60000000 WHEN '5min' THEN 300000000
              WHEN '10min' THEN 600000000 WHEN '15min' THEN 900000000 WHEN '30min' THEN 1800000000
              WHEN '1h' THEN 3600000000 WHEN '2h' THEN 7200000000 WHEN '3h' THEN 10800000000
              WHEN '6h' THEN 21600000000 WHEN '12h' THEN 43200000000 WHEN '1d' THEN 86400000000 END AS len
  FROM run_settings WHERE period IS NOT NULL
), per AS (
  SELECT r.run_id, r.m, make_timestamp(CAST(floor(epoch_us(c.ts) / r.len) AS BIGINT) * r.len) AS bucket_start,
         c.channel, count(*) AS n,
         CASE r.m WHEN 'mean' THEN avg(c.value) WHEN 'median' THEN quantile_cont(c.value, 0.5)
                  WHEN 'sum' THEN sum(c.value) WHEN 'min' THEN min(c.value) WHEN 'max' THEN max(c.value)
                  WHEN 'std' THEN stddev_samp(c.value) END AS v
  FROM cells c JOIN req r ON r.device_id = c.device_id
  WHERE c.value IS NOT NULL AND r.len IS NOT NULL GROUP BY r.run_id, r.m, bucket_start, c.channel
), bk AS (SELECT run_id, m, bucket_start, max(n) AS observation_count FROM per GROUP BY ALL),
ch AS (SELECT DISTINCT r.run_id, c.channel FROM req r JOIN cells c ON c.device_id = r.device_id)
SELECT bk.run_id, bk.bucket_start, ch.channel,
       CASE WHEN bk.m = 'sum' THEN coalesce(p.v, 0.0) ELSE p.v END AS value, bk.observation_count
FROM bk JOIN ch USING (run_id)
LEFT JOIN per p ON p.run_id = bk.run_id AND p.bucket_start = bk.bucket_start AND p.channel = ch.channel
"""


def resample_by_request(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each device frame by the period and method each request names."""
    return resample_requests(cells_of(spark, folder), read_table(spark, folder, "run_settings"))


PERIOD_TREND_STATISTICS_SQL = CELLS_CTE + """
SELECT device_id, channel, make_timestamp(CAST(floor(epoch_us(ts) / 86400000000) AS BIGINT) * 86400000000) AS day,
       count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max,
       stddev_samp(value) AS std,
       CASE WHEN count(*) >= 2 AND var_pop(epoch_us(ts) / 3600000000.0) > 0
            THEN regr_slope(value, epoch_us(ts) / 3600000000.0) END AS slope_per_hour
FROM cells WHERE value IS NOT NULL GROUP BY ALL
"""


def period_trend_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, channel and day: count, mean, extremes, spread and trend per hour.

    The trend is the least-squares slope against hours since the start of
    the day (the slope does not depend on the time origin; a local origin
    keeps the sums well conditioned).
    """
    cells = cells_of(spark, folder).where(F.col("value").isNotNull())
    day = floor_to("ts", MICROS_PER_DAY)
    hours = (to_micros("ts") - to_micros(day)) / F.lit(float(MICROS_PER_HOUR))
    g = cells.withColumn("day", day).withColumn("_h", hours).groupBy("device_id", "channel", "day")
    return g.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.min("_h") < F.max("_h")), F.regr_slope("value", "_h")
        ).alias("slope_per_hour"),
    )


SITE_HOURLY_MEAN_SQL = CELLS_CTE + f"""
SELECT d.site_id, c.channel, {_bucket_sql(MICROS_PER_HOUR)} AS bucket_start,
       avg(c.value) AS mean, count(*) AS n_cells, count(DISTINCT c.device_id) AS n_devices
FROM cells c JOIN devices d ON d.device_id = c.device_id
WHERE c.value IS NOT NULL GROUP BY ALL
"""


def site_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means per site and channel name across all devices of the site.

    Cells are first reduced per (device, channel, hour), so the site-level
    group-by (a site may hold a large share of all readings) only sees one
    partial row per device and hour.
    """
    cells = cells_of(spark, folder).where(F.col("value").isNotNull())
    devices = read_table(spark, folder, "devices").select("device_id", "site_id")
    per_device = (
        cells.withColumn("bucket_start", floor_to("ts", MICROS_PER_HOUR))
        .groupBy("device_id", "channel", "bucket_start")
        .agg(F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_device.join(devices, "device_id")
        .groupBy("site_id", "channel", "bucket_start")
        .agg(
            (F.sum("_s") / F.sum("_n")).alias("mean"),
            F.sum("_n").alias("n_cells"),
            F.count(F.lit(1)).alias("n_devices"),
        )
    )
