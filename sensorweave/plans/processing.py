"""The processing job: timeframe, sigma outliers, gap filling, resampling.

``process`` runs the default settings on every device; ``runs``
executes each stored processing request with its own settings.  Requests
are few per device, so a request's cells are tagged with its run_id and the
run takes the place of the device key in every operator: all requests are
processed by one plan.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.timecols import PERIOD_MICROS, floor_to, from_micros, period_micros, to_micros
from sensorweave.operators.frame import dense_frame
from sensorweave.operators.interpolate import interpolate, interpolate_by
from sensorweave.operators.quality import outlier_flag, remove_outliers, sigma_bounds
from sensorweave.operators.resample import AGGREGATIONS, resample_by_method, resample_cells
from sensorweave.operators.splines import interpolate_cubic
from sensorweave.plans.cells import cells_of, missing_summary
from sensorweave.plans.ingest import build_ingest, run_ingest
from sensorweave.plans.quality import DENSE_CTE
from sensorweave.session import output_folder, store, write_by_device
from sensorweave.sources.tables import read_table

OUT_COLUMNS = ["device_id", "bucket_start", "channel", "value", "observation_count"]


def processed_frame(cells: DataFrame, sigma: float | None = 3.0, method: str | None = "linear") -> DataFrame:
    """Dense frame after outlier removal and gap filling (default settings)."""
    dense = dense_frame(cells)
    if sigma is not None:
        dense = remove_outliers(dense, sigma)
    if method is None:
        return dense
    if method == "cubic":
        return interpolate_cubic(dense)
    return interpolate(dense, method)


def process(cells: DataFrame, sigma: float | None = 3.0, method: str | None = "linear", period: str = "1h") -> DataFrame:
    """Default processing to hourly means with observation counts."""
    return resample_frame(processed_frame(cells, sigma, method), period)


def resample_frame(filled: DataFrame, period: str = "1h") -> DataFrame:
    """Means per period of a processed frame, with observation counts."""
    return resample_cells(
        filled.select("device_id", "channel", "ts", "value"),
        floor_to("ts", period_micros(period)),
        {"value": F.avg("value")},
    ).select(*OUT_COLUMNS)


PROCESS_DEFAULT_HOURLY_SQL = DENSE_CTE.replace(
    "dense AS (SELECT fr.device_id, ch.channel, fr.ts, fr.idx, c.value",
    "dense AS (SELECT fr.device_id, ch.channel, fr.ts, fr.idx, o.value",
).replace(
    "LEFT JOIN cells c ON c.device_id = fr.device_id AND c.channel = ch.channel AND c.ts = fr.ts),",
    """LEFT JOIN o ON o.device_id = fr.device_id AND o.channel = ch.channel AND o.ts = fr.ts),""",
).replace(
    "ch AS (SELECT DISTINCT device_id, channel FROM cells),",
    """ch AS (SELECT DISTINCT device_id, channel FROM cells),
st AS (SELECT device_id, channel, avg(value) AS mean, stddev_samp(value) AS std FROM cells GROUP BY ALL),
o AS (SELECT c.device_id, c.channel, c.ts,
             CASE WHEN st.std > 0 AND (c.value < st.mean - 3 * st.std OR c.value > st.mean + 3 * st.std)
                  THEN NULL ELSE c.value END AS value
      FROM cells c JOIN st USING (device_id, channel)),""",
) + """
, filled AS (SELECT device_id, channel, ts,
                    coalesce(value, CASE WHEN pi IS NOT NULL AND ni IS NOT NULL THEN pv + (nv - pv) * (idx - pi) / (ni - pi)
                                         WHEN pi IS NOT NULL THEN pv END) AS value
             FROM nb),
per AS (SELECT device_id, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS bucket_start,
               channel, count(value) AS n, avg(value) AS v FROM filled GROUP BY ALL),
bk AS (SELECT device_id, bucket_start, max(n) AS observation_count FROM per GROUP BY ALL HAVING max(n) > 0)
SELECT per.device_id, per.bucket_start, per.channel, per.v AS value, bk.observation_count
FROM per JOIN bk USING (device_id, bucket_start)
"""


def process_default_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Default processing of every device: sigma-3 outliers, linear filling, hourly means, as stored."""
    return run_process(cells_of(spark, folder), output_folder(spark, "processed-hourly"))


def run_process(cells: DataFrame, out_dir: str) -> DataFrame:
    """Process with the default settings, write the result and return it.

    ``processed_hourly`` has one folder per device; ``missing_report`` holds the share of
    missing cells that filling left per device, with its flags.
    """
    # Stored once for the table and the report.
    filled = store(processed_frame(cells).select("device_id", "channel", "ts", "value"))
    missing_summary(filled).write.mode("errorifexists").parquet(os.path.join(out_dir, "missing_report"))
    return write_by_device(resample_frame(filled), os.path.join(out_dir, "processed_hourly"))


def process_csv_default_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Registered CSV files to hourly processed frames with the default settings, as stored with the ingest reports."""
    out_dir = output_folder(spark, "csv-processed-hourly")
    typed = run_ingest(build_ingest(spark, folder, stored=True), out_dir)
    cells = typed.select("device_id", F.col("column_name").alias("channel"), "ts", "value")
    return run_process(cells, out_dir).select(
        "device_id", "bucket_start", F.col("channel").alias("column_name"), "value", "observation_count"
    )


RUN_STATUS_COLUMNS = ["run_id", "device_id", "status"]


def request_status(runs: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request: ok, or why it stops (empty timeframe, unsupported option)."""
    frame = cells.select("device_id", "ts").distinct()
    windowed_rows = (
        frame.join(F.broadcast(runs.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())), "device_id")
        .where(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("_inside"))
    )
    has_window = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    method = F.lower(F.col("interp_method"))
    period_ok = F.col("period").isNull() | F.lower(F.trim("period")).isin(*PERIOD_MICROS)
    agg_ok = F.lower(F.trim("agg_method")).isin(*AGGREGATIONS)
    status = (
        F.when(has_window & (F.coalesce("_inside", F.lit(0)) == 0), F.lit("error: empty timeframe"))
        .when(method == "spline", F.lit("error: spline interpolation needs an order"))
        .when(method.isNotNull() & ~method.isin("linear", "time", "nearest", "cubic"), F.lit("error: unknown interpolation"))
        .when(~period_ok, F.lit("error: unknown period"))
        .when(F.col("period").isNotNull() & ~agg_ok, F.lit("error: unknown aggregation"))
        .otherwise(F.lit("ok"))
    )
    return runs.join(windowed_rows, "run_id", "left").select("run_id", "device_id", status.alias("status"))


def run_requests(cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Process every request with status ok.

    Returns (run_id, device_id, bucket_start, channel, value,
    observation_count); without resampling ``bucket_start`` is the row time
    and the count is 1 for rows with a value.
    """
    cells = store(cells.select("device_id", "channel", "ts", "value"))
    status = request_status(runs, cells).where(F.col("status") == "ok").select("run_id")
    # One small row per request, sent to every task: cells stay where they are, and no task gets a whole device.
    req = store(runs.join(status, "run_id", "left_semi"))
    # The run takes the device's place as series key.
    tagged = cells.join(F.broadcast(req.select("run_id", "device_id", "start_ts", "end_ts", "outlier_sigma")), "device_id")
    has_window = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    tagged = tagged.where(~has_window | F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
    per_run = tagged.select(F.col("run_id").alias("device_id"), "channel", "ts", "value", "outlier_sigma")
    bounds = sigma_bounds(per_run)
    cleaned = (
        per_run.join(F.broadcast(bounds), ["device_id", "channel"], "left")
        .withColumn("value", F.when(F.col("outlier_sigma").isNull() | ~outlier_flag("outlier_sigma"), F.col("value")))
        .select("device_id", "channel", "ts", "value")
    )
    methods = req.select(F.col("run_id").alias("device_id"), F.lower("interp_method").alias("_m"))
    # The cleaned frame feeds several branches (methods, raw and resampled
    # output): cut the lineage once instead of recomputing it per branch.
    cleaned = store(cleaned)
    # Stored with its gaps: both ways of filling read it several times.
    dense = store(dense_frame(cleaned).join(F.broadcast(methods), "device_id"))
    is_cubic = F.coalesce(F.col("_m") == "cubic", F.lit(False))
    parts = [
        interpolate_by(dense.where(~is_cubic), "_m"),
        interpolate_cubic(dense.where(is_cubic).drop("_m")),
    ]
    filled = store(
        reduce(DataFrame.unionByName, [p.select("device_id", "channel", "ts", "value") for p in parts])
    )
    plan = req.select(
        F.col("run_id").alias("device_id"),
        F.lower(F.trim("period")).alias("_p"),
        F.lower(F.trim("agg_method")).alias("_method"),
    )
    lengths = F.create_map(*[x for k, v in PERIOD_MICROS.items() for x in (F.lit(k), F.lit(v))])
    plan = plan.withColumn("_len", F.try_element_at(lengths, F.col("_p")))
    with_plan = filled.join(F.broadcast(plan), "device_id")
    raw = with_plan.where(F.col("_len").isNull()).select(
        F.col("device_id").alias("run_id"),
        F.col("ts").alias("bucket_start"),
        "channel",
        "value",
        F.lit(1).cast("long").alias("observation_count"),
    )
    start = from_micros(F.floor(to_micros("ts") / F.col("_len")).cast("long") * F.col("_len"))
    resampled = resample_by_method(
        with_plan.where(F.col("_len").isNotNull()).select(
            F.col("device_id").alias("run_id"), "_method", "_len", "channel", "ts", "value"
        ),
        start,
    )
    devices = runs.select("run_id", "device_id")
    return raw.unionByName(resampled).join(F.broadcast(devices), "run_id").select(
        "run_id", "device_id", "bucket_start", "channel", "value", "observation_count"
    )


def process_device_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored processing request run with its own settings."""
    cells = cells_of(spark, folder)
    return run_requests(cells, read_table(spark, folder, "run_settings"))


def process_device_runs_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: ok or the reason the request stops."""
    return request_status(read_table(spark, folder, "run_settings"), cells_of(spark, folder))




def processed_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-cell share per device after default outlier removal and filling (flag above 30 %)."""
    filled = processed_frame(cells_of(spark, folder))
    return missing_summary(filled.select("device_id", "channel", "ts", "value"))
