"""Time-bucket resampling of long-form cells.

A device's frame is resampled per bucket: every channel of the device gets
one row per kept bucket, ``observation_count`` is the largest number of
non-null cells any channel has in the bucket, and buckets where no channel
has a value are dropped (a group-by never creates gap buckets, and buckets
holding only NULL cells disappear because only known cells are grouped).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.timecols import (
    MICROS_PER_DAY,
    floor_to,
    from_micros,
    period_micros,
    to_micros,
)
from sensorweave.operators.frame import device_channels

# Aggregations of the resampling step, applied to the known cells of a
# channel in a bucket.  "sum" of a channel without values is 0 (filled later).
AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "median": F.median,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
}


def resample_cells(
    cells: DataFrame,
    bucket: Column,
    aggs: dict[str, Column],
    fill: dict[str, Column] | None = None,
    keys: tuple[str, ...] = ("device_id",),
    bucket_name: str = "bucket_start",
) -> DataFrame:
    """Resample ``cells`` (keys, channel, ts, value) into ``bucket``.

    ``aggs`` maps output names to aggregate expressions over ``value``;
    ``fill`` maps output names to expressions replacing them for channels
    with no value in a kept bucket.  Returns keys, bucket, channel, the
    aggregate columns and ``observation_count``.
    """
    names = list(aggs)
    known = cells.where(F.col("value").isNotNull()).withColumn(bucket_name, bucket)
    per_channel = known.groupBy(*keys, bucket_name, "channel").agg(
        F.count(F.lit(1)).alias("_n"), *[expr.alias(n) for n, expr in aggs.items()]
    )
    per_bucket = per_channel.groupBy(*keys, bucket_name).agg(
        F.max("_n").alias("observation_count"),
        F.map_from_entries(
            F.collect_list(F.struct("channel", F.struct(*names).alias("_a")))
        ).alias("_vals"),
    )
    channels = device_channels(cells, keys[0]) if len(keys) == 1 else None
    if channels is None:
        channels = cells.groupBy(*keys).agg(F.array_sort(F.collect_set("channel")).alias("channels"))
    expanded = per_bucket.join(F.broadcast(channels), list(keys)).select(
        *keys,
        bucket_name,
        "observation_count",
        "_vals",
        F.explode("channels").alias("channel"),
    )
    got = F.try_element_at("_vals", F.col("channel"))
    fill = fill or {}
    out_cols = []
    for n in names:
        c = got.getField(n)
        if n in fill:
            c = F.coalesce(c, fill[n])
        out_cols.append(c.alias(n))
    return expanded.select(*keys, bucket_name, "channel", *out_cols, "observation_count")


def resample_by_method(cells: DataFrame, bucket: Column) -> DataFrame:
    """Resample ``cells`` (run_id, _method, channel, ts, value, ...) with the method that each run names.

    Medians gather the values of a bucket. They are computed apart, so that the other methods,
    which only keep running totals, don't pay for it.
    """
    parts, is_median = [], F.col("_method").eqNullSafe("median")
    for chosen, runs in ((["median"], is_median), ([m for m in AGGREGATIONS if m != "median"], ~is_median)):
        # Each run's values only enter the aggregate that it names.
        aggs = {m: AGGREGATIONS[m](F.when(F.col("_method") == m, F.col("value"))) for m in chosen}
        fill = {"sum": F.lit(0.0)} if "sum" in chosen else None
        out = resample_cells(cells.where(runs), bucket, aggs, fill, keys=("run_id", "_method"))
        value = F.coalesce(*[F.when(F.col("_method") == m, F.col(m)) for m in chosen])
        parts.append(out.select("run_id", "bucket_start", "channel", value.alias("value"), "observation_count"))
    return parts[0].unionByName(parts[1])


def resample(cells: DataFrame, period: str, method: str = "mean") -> DataFrame:
    """Resample to a fixed period (1min .. 1D, midnight aligned) with one method.

    Returns (device_id, bucket_start, channel, value, observation_count).
    """
    method = method.strip().lower()
    if method not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation method: {method!r}")
    fill = {"value": F.lit(0.0)} if method == "sum" else None
    return resample_cells(
        cells,
        floor_to("ts", period_micros(period)),
        {"value": AGGREGATIONS[method](F.col("value"))},
        fill,
    )


def seven_day_bucket(cells: DataFrame) -> DataFrame:
    """Add ``bucket_start`` of 7-day buckets starting at each device's first day."""
    first_day = cells.groupBy("device_id").agg(
        F.floor(F.min(to_micros("ts")) / F.lit(MICROS_PER_DAY)).alias("_d0")
    )
    week = 7 * MICROS_PER_DAY
    origin = F.col("_d0") * F.lit(MICROS_PER_DAY)
    start = origin + F.floor((to_micros("ts") - origin) / F.lit(week)) * F.lit(week)
    return cells.join(first_day, "device_id").withColumn("bucket_start", from_micros(start)).drop("_d0")


def week_ending_sunday(ts: str = "ts") -> Column:
    """Label of the Monday-to-Sunday week holding ``ts``: its Sunday at 00:00."""
    monday = F.date_trunc("week", F.col(ts)).cast("timestamp_ntz")
    return monday + F.expr("INTERVAL 6 DAYS")


def month_start(ts: str = "ts") -> Column:
    """First day of the calendar month at 00:00."""
    return F.date_trunc("month", F.col(ts)).cast("timestamp_ntz")
