"""Data behind plots of single channels, channel pairs, gaps and whole sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorweave.functions.names import quantity_of
from sensorweave.functions.timecols import MICROS_PER_HOUR, floor_to, from_micros, to_micros
from sensorweave.operators.compare import pairs, regression_table
from sensorweave.operators.frame import dense_frame, device_channels
from sensorweave.operators.ordered import with_neighbours
from sensorweave.operators.series import min_max_scale, rolling_mean_by
from sensorweave.plans.cells import CELLS_CTE, cells_of
from sensorweave.plans.comparison import PAIRS_CTE
from sensorweave.session import store
from sensorweave.sources.tables import read_table


def plotted_rows(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Frame rows of the channels each plot request chose, with the request's settings.

    ``position`` counts the chosen channels from 1, ``_chosen`` is their number.
    """
    known = device_channels(cells).withColumnRenamed("channels", "_known")
    chosen = F.array_distinct(F.filter("channels", lambda c: F.array_contains("_known", c)))
    plots = (
        requests.join(known, "device_id")
        .withColumn("_names", chosen)
        .select(
            "plot_id", "device_id", "plot_kind", "normalize", "rolling_window",
            F.size("_names").alias("_chosen"), F.posexplode("_names").alias("_pos", "channel"),
        )
        .withColumn("position", F.col("_pos") + 1)
    )
    wanted = plots.groupBy("device_id").agg(F.collect_set("channel").alias("channels"))
    return dense_frame(cells, channels=wanted).join(plots, ["device_id", "channel"])


TIMESERIES_PLOT_DATA_SQL = CELLS_CTE + """
, fr AS (SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) - 1 AS row_no
         FROM (SELECT DISTINCT device_id, ts FROM cells)),
named AS (SELECT plot_id, device_id, unnest(channels) AS channel, unnest(range(len(channels))) AS place
          FROM plot_requests WHERE plot_kind = 'Time Series'),
chosen AS (SELECT plot_id, device_id, channel, min(place) AS place FROM named
           WHERE (device_id, channel) IN (SELECT device_id, channel FROM cells) GROUP BY ALL)
SELECT p.plot_id, p.channel, CAST(p.position AS INTEGER) AS position, fr.ts, fr.row_no, c.value
FROM (SELECT *, row_number() OVER (PARTITION BY plot_id ORDER BY place) AS position FROM chosen) p
JOIN fr USING (device_id)
LEFT JOIN cells c ON c.device_id = fr.device_id AND c.ts = fr.ts AND c.channel = p.channel
"""


def timeseries_plot_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen channels of every time-series plot against time and row number.

    Names that the device lacks are ignored, and a repeated name counts once.
    """
    requests = read_table(spark, folder, "plot_requests").where("plot_kind = 'Time Series'")
    return plotted_rows(cells_of(spark, folder), requests).select(
        "plot_id", "channel", "position", "ts", F.col("idx").cast("long").alias("row_no"), "value"
    )


def reduce_lines(rows: DataFrame, pixels: int = 1000) -> DataFrame:
    """The few rows of each line that draw the same line on a plot ``pixels`` wide.

    ``rows`` are those of ``timeseries_plot_data``. Each pixel column keeps the first, last, lowest
    and highest known value. ``gap_before`` breaks the line where the row before the column's
    first value is missing.
    """
    spans = rows.groupBy("plot_id").agg(F.min(to_micros("ts")).alias("_t0"), F.max(to_micros("ts")).alias("_t1"))
    # Whole numbers, so that no row slips over a border.
    place = F.expr(f"CASE WHEN _t1 = _t0 THEN 0 ELSE least((_t - _t0) * {int(pixels)}L div (_t1 - _t0), {int(pixels) - 1}) END")
    placed = rows.join(spans, "plot_id").withColumn("_t", to_micros("ts")).withColumn("pixel", place.cast("int"))
    known = F.col("value").isNotNull()
    point = lambda t, v: F.struct(t.alias("ts"), v.alias("value"))
    columns = placed.groupBy("plot_id", "channel", "position", "pixel").agg(
        F.min("ts").alias("_start"),
        F.max(F.struct("ts", F.col("value").isNull().alias("gap")))["gap"].alias("_ends_in_gap"),
        F.min(F.when(known, F.struct("ts", "value"))).alias("_first"),
        F.max(F.when(known, F.struct("ts", "value"))).alias("_last"),
        F.min(F.when(known, F.struct("value", "ts"))).alias("_low"),
        F.min(F.when(known, F.struct((-F.col("value")).alias("less"), "ts"))).alias("_high"),
    )
    # At most one row per pixel column here.
    earlier = F.lag("_ends_in_gap", 1, False).over(Window.partitionBy("plot_id", "channel").orderBy("pixel"))
    gap = (F.col("_first.ts") > F.col("_start")) | earlier
    low, high = point(F.col("_low.ts"), F.col("_low.value")), point(F.col("_high.ts"), -F.col("_high.less"))
    kept = columns.withColumn("_gap", gap).where("_first is not null").select(
        "plot_id", "channel", "position", "pixel", "_gap", "_first", F.explode(F.array_distinct(F.array("_first", "_last", low, high))).alias("p")
    )
    return kept.select("plot_id", "channel", "position", "p.ts", "pixel", "p.value", (F.col("_gap") & (F.col("p.ts") == F.col("_first.ts"))).alias("gap_before"))


def reduced_plot_data(spark: SparkSession, folder: str) -> DataFrame:
    """Time-series plots of any length, reduced to what 1000 pixels can show."""
    return reduce_lines(timeseries_plot_data(spark, folder))


AXIS_PLOT_DATA_SQL = CELLS_CTE + """
, fr AS (SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) - 1 AS i
         FROM (SELECT DISTINCT device_id, ts FROM cells)),
req AS (SELECT * FROM plot_requests WHERE plot_kind IN ('Separate Subplots', 'Single Plot', 'Dual Y-Axis')),
named AS (SELECT plot_id, device_id, unnest(channels) AS channel, unnest(range(len(channels))) AS place FROM req),
chosen AS (SELECT plot_id, device_id, channel, min(place) AS place FROM named
           WHERE (device_id, channel) IN (SELECT device_id, channel FROM cells) GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY plot_id ORDER BY place) AS position,
             count(*) OVER (PARTITION BY plot_id) AS n FROM chosen),
d AS (SELECT p.plot_id, p.channel, p.position, p.n, fr.i, fr.ts, c.value AS raw, req.plot_kind, req.normalize,
             req.rolling_window AS w
      FROM p JOIN req USING (plot_id) JOIN fr ON fr.device_id = p.device_id
      LEFT JOIN cells c ON c.device_id = fr.device_id AND c.ts = fr.ts AND c.channel = p.channel),
m AS (SELECT a.plot_id, a.channel, a.i,
             CASE WHEN count(b.raw) = a.w THEN CASE WHEN min(b.raw) = max(b.raw) THEN min(b.raw) ELSE avg(b.raw) END END AS v
      FROM d a JOIN d b ON a.plot_id = b.plot_id AND a.channel = b.channel
                       AND b.i BETWEEN a.i - a.w // 2 AND a.i - a.w // 2 + a.w - 1
      WHERE a.w >= 2 GROUP BY a.plot_id, a.channel, a.i, a.w),
s AS (SELECT d.*, CASE WHEN d.w >= 2 THEN m.v ELSE d.raw END AS v FROM d LEFT JOIN m USING (plot_id, channel, i)),
r AS (SELECT *, min(v) OVER c AS lo, max(v) OVER c AS hi FROM s WINDOW c AS (PARTITION BY plot_id, channel))
SELECT plot_id, channel, CAST(position AS INTEGER) AS position,
       CASE WHEN plot_kind = 'Dual Y-Axis' AND position > (n + 1) // 2 THEN 'right' ELSE 'left' END AS axis, ts, raw,
       CASE WHEN NOT normalize THEN v WHEN hi > lo THEN (v - lo) / (hi - lo) END AS value
FROM r
"""


def axis_plot_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen channels of subplot, single-axis and dual-axis plots, smoothed and scaled as requested.

    A dual-axis plot draws the first half of its channels on the left axis.
    """
    kinds = ["Separate Subplots", "Single Plot", "Dual Y-Axis"]
    requests = read_table(spark, folder, "plot_requests").where(F.col("plot_kind").isin(kinds))
    keys = ["plot_id", "channel"]
    rows = store(plotted_rows(cells_of(spark, folder), requests))
    smoothed = rolling_mean_by(rows.where("rolling_window >= 2"), keys, "rolling_window")
    values = rows.join(smoothed, [*keys, "idx"], "left").withColumn(
        "_value", F.when(F.col("rolling_window") >= 2, F.col("smoothed")).otherwise(F.col("value"))
    )
    right = (F.col("plot_kind") == "Dual Y-Axis") & (F.col("position") > F.ceil(F.col("_chosen") / 2))
    return min_max_scale(values, "_value", "_scaled", keys).select(
        *keys,
        "position",
        F.when(right, "right").otherwise("left").alias("axis"),
        "ts",
        F.col("value").alias("raw"),
        F.when(F.col("normalize"), F.col("_scaled")).otherwise(F.col("_value")).alias("value"),
    )


REFERENCE_SCATTER_PAIRS_SQL = PAIRS_CTE + """
, reg AS (SELECT device_id, channel, count(*) AS n, min(x) < max(x) AS varies,
                 regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
          FROM pairs GROUP BY device_id, channel)
SELECT device_id, channel, ts, x, y, CASE WHEN varies THEN slope * x + intercept END AS y_fit
FROM pairs JOIN reg USING (device_id, channel) WHERE n >= 2
"""


def reference_scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (reference, channel) pair with the channel's fitted line at that point."""
    paired = pairs(cells_of(spark, folder), read_table(spark, folder, "devices"))
    lines = regression_table(paired).select("device_id", "channel", "slope", "intercept")
    return paired.join(lines, ["device_id", "channel"]).select(
        "device_id",
        "channel",
        "ts",
        F.col("ref").alias("x"),
        F.col("value").alias("y"),
        (F.col("slope") * F.col("ref") + F.col("intercept")).alias("y_fit"),
    )


MISSING_DATA_GAPS_SQL = CELLS_CTE + """
, fr AS (SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) AS i,
                count(*) OVER (PARTITION BY device_id) AS n FROM (SELECT DISTINCT device_id, ts FROM cells)),
d AS (SELECT fr.device_id, k.channel, fr.ts, fr.i, fr.n, c.value
      FROM fr JOIN (SELECT DISTINCT device_id, channel FROM cells) k USING (device_id)
      LEFT JOIN cells c ON c.device_id = fr.device_id AND c.channel = k.channel AND c.ts = fr.ts),
g AS (SELECT *, i - row_number() OVER (PARTITION BY device_id, channel ORDER BY i) AS run FROM d WHERE value IS NULL)
SELECT device_id, channel, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       CASE WHEN count(*) = max(n) THEN 'empty' WHEN min(i) = 1 THEN 'leading'
            WHEN max(i) = max(n) THEN 'trailing' ELSE 'inner' END AS kind
FROM g GROUP BY device_id, channel, run
"""


def missing_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of missing readings per channel, with its start, end and length.

    The rows of a gap share the known readings before and after it.
    """
    keys = ["device_id", "channel"]
    rows = with_neighbours(dense_frame(cells_of(spark, folder)), keys, "idx", "value").where(F.col("value").isNull())
    before, after = F.col("prev.idx").isNull(), F.col("next.idx").isNull()
    kind = (
        F.when(before & after, "empty").when(before, "leading").when(after, "trailing").otherwise("inner")
    )
    return (
        rows.groupBy(*keys, F.col("prev.idx").alias("_from"), F.col("next.idx").alias("_to"), kind.alias("kind"))
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_rows"))
        .select(*keys, "start_ts", "end_ts", "n_rows", "kind")
    )


SITE_SENSOR_BIAS_SQL = CELLS_CTE + """
, q AS (SELECT d.site_id, c.device_id, c.channel, date_trunc('hour', c.ts) AS h, avg(c.value) AS m,
               CASE WHEN contains(lower(c.channel), 'temp') THEN 'temperature'
                    WHEN contains(lower(c.channel), 'press') THEN 'pressure'
                    WHEN contains(lower(c.channel), 'humid') THEN 'humidity' END AS quantity
        FROM cells c JOIN devices d USING (device_id) WHERE c.value IS NOT NULL GROUP BY ALL),
s AS (SELECT site_id, quantity, h, avg(m) AS site_mean FROM q WHERE quantity IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 2),
b AS (SELECT site_id, quantity, device_id, channel, count(*) AS n_hours, avg(m - site_mean) AS mean_dev,
             stddev_samp(m - site_mean) AS std_dev FROM q JOIN s USING (site_id, quantity, h) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY site_id, quantity ORDER BY mean_dev, device_id, channel) AS INTEGER) AS rank
FROM b
"""


def site_sensor_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Mean deviation of every sensor from all sensors of its site and quantity, hour by hour."""
    sites = read_table(spark, folder, "devices").select("device_id", "site_id")
    hourly = (
        cells_of(spark, folder)
        .where(F.col("value").isNotNull())
        .groupBy("device_id", "channel", floor_to("ts", MICROS_PER_HOUR).alias("hour"))
        .agg(F.avg("value").alias("mean"))
        .withColumn("quantity", quantity_of("channel"))
        .where("quantity <> ''")
        .join(sites, "device_id")
    )
    group = ["site_id", "quantity", "hour"]
    site = hourly.groupBy(*group).agg(F.avg("mean").alias("site_mean"), F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    dev = F.col("mean") - F.col("site_mean")
    sensors = hourly.join(site, group).groupBy("site_id", "quantity", "device_id", "channel").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(dev).alias("mean_dev"), F.stddev_samp(dev).alias("std_dev")
    )
    # One row per sensor by now, so a site's ranking is small.
    order = Window.partitionBy("site_id", "quantity").orderBy("mean_dev", "device_id", "channel")
    return sensors.withColumn("rank", F.row_number().over(order))


PERIODS = {"45min": 45 * 60, "7H": 7 * 3600, "36H": 36 * 3600, "10D": 10 * 86400}

RESAMPLE_CUSTOM_OFFSETS_SQL = CELLS_CTE + """
, p(period, len) AS (VALUES ('45min', 2700::BIGINT), ('7H', 25200), ('36H', 129600), ('10D', 864000)),
o AS (SELECT device_id, date_trunc('day', min(ts)) AS origin FROM cells GROUP BY device_id),
b AS (SELECT c.device_id, p.period, c.channel, c.value,
             make_timestamp(epoch_us(o.origin) + CAST(floor((epoch_us(c.ts) - epoch_us(o.origin)) / (p.len * 1000000)) AS BIGINT)
                            * p.len * 1000000) AS bucket_start
      FROM cells c JOIN o USING (device_id) CROSS JOIN p),
a AS (SELECT device_id, period, bucket_start, channel, avg(value) AS value, count(value) AS n FROM b GROUP BY ALL),
k AS (SELECT device_id, period, bucket_start, max(n) AS observation_count FROM a GROUP BY ALL HAVING max(n) > 0)
SELECT k.device_id, k.period, k.bucket_start, c.channel, a.value, k.observation_count
FROM k JOIN (SELECT DISTINCT device_id, channel FROM cells) c USING (device_id)
LEFT JOIN a ON a.device_id = k.device_id AND a.period = k.period AND a.bucket_start = k.bucket_start AND a.channel = c.channel
"""


def resample_custom_offsets(spark: SparkSession, folder: str, periods: dict[str, int] = PERIODS) -> DataFrame:
    """Means over periods of any length (name -> seconds), counted from midnight of a device's first day."""
    cells = cells_of(spark, folder)
    origin = cells.groupBy("device_id").agg(to_micros(F.date_trunc("day", F.min("ts"))).alias("_origin"))
    lengths = F.create_map(*[F.lit(x) for name, s in periods.items() for x in (name, s * 1_000_000)])
    rows = cells.join(origin, "device_id").select("*", F.explode(lengths).alias("period", "_len"))
    start = F.col("_origin") + F.floor((to_micros("ts") - F.col("_origin")) / F.col("_len")) * F.col("_len")
    means = rows.groupBy("device_id", "period", from_micros(start).alias("bucket_start"), "channel").agg(
        F.avg("value").alias("value"), F.count("value").alias("_n")
    )
    # A bucket holds one row per channel of its device here.
    buckets = means.groupBy("device_id", "period", "bucket_start").agg(
        F.max("_n").alias("observation_count"),
        F.map_from_entries(F.collect_list(F.struct("channel", "value"))).alias("_values"),
    )
    return (
        buckets.where("observation_count > 0")
        .join(device_channels(cells), "device_id")
        .select("*", F.explode("channels").alias("channel"))
        .select(
            "device_id", "period", "bucket_start", "channel", F.try_element_at("_values", F.col("channel")).alias("value"), "observation_count"
        )
    )
