"""Jobs over the clean cell view of the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorweave.functions.display import fixed
from sensorweave.operators.cells import clean_cells
from sensorweave.operators.frame import dense_frame, device_channels, with_row_index
from sensorweave.operators.ranking import global_rank
from sensorweave.sources.tables import read_table

# DuckDB text shared by the reference SQL of the jobs: the clean cells of
# the ``readings`` view.
CELLS_CTE = """
WITH dr AS (
  SELECT DISTINCT device_id, channel, ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, seq, received_at
  FROM readings
), cells AS (
  SELECT device_id, channel, ts, avg(value) AS value, count(*) AS n_rows,
         coalesce(min(value) <> max(value), false) AS conflicting
  FROM dr GROUP BY device_id, channel, ts
)
"""


def cells_of(spark: SparkSession, folder: str) -> DataFrame:
    """Clean cells of the readings table in ``folder``."""
    return clean_cells(read_table(spark, folder, "readings"))


CLEAN_CELLS_SQL = CELLS_CTE + "SELECT * FROM cells"


def clean_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """One clean value per device, channel and time (the view plots read)."""
    return cells_of(spark, folder)


DATASET_SUMMARY_SQL = """
SELECT device_id, count(DISTINCT ts) AS records, count(DISTINCT channel) AS n_channels,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM readings GROUP BY device_id
"""


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: time rows, channels, first and last time (all rows count)."""
    r = read_table(spark, folder, "readings")
    # Distinct counts are pre-aggregated per (device, ts) and (device, channel)
    # so that a hot device is reduced on the map side before the shuffle.
    per_ts = r.groupBy("device_id", "ts").agg(F.lit(1).alias("_one"))
    times = per_ts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    chans = r.groupBy("device_id", "channel").agg(F.lit(1).alias("_one")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_channels")
    )
    return times.join(chans, "device_id").select(
        "device_id", "records", "n_channels", "first_ts", "last_ts"
    )


MISSING_VALUE_SUMMARY_SQL = CELLS_CTE + """
, fr AS (SELECT device_id, count(DISTINCT ts) AS records, count(DISTINCT channel) AS n_channels,
                count(value) AS known FROM cells GROUP BY device_id)
SELECT device_id, records, n_channels, records * n_channels - known AS missing_cells,
       100.0 * (records * n_channels - known) / (records * n_channels) AS missing_pct,
       100.0 * (records * n_channels - known) / (records * n_channels) > 30 AS flag_30,
       100.0 * (records * n_channels - known) / (records * n_channels) > 50 AS flag_50
FROM fr
"""


def missing_summary(cells: DataFrame) -> DataFrame:
    """Per device: records, channels, missing cells and share, warning flags.

    Absent cells are counted without building the dense frame: missing =
    records * channels - known cells.
    """
    per_ts = cells.groupBy("device_id", "ts").agg(F.count("value").alias("_known"))
    rows = per_ts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_known").alias("_known")
    )
    chans = cells.groupBy("device_id", "channel").agg(F.lit(1).alias("_one")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_channels")
    )
    missing = F.col("records") * F.col("n_channels") - F.col("_known")
    pct = F.lit(100.0) * missing / (F.col("records") * F.col("n_channels"))
    return (
        rows.join(chans, "device_id")
        .select("device_id", "records", "n_channels", missing.alias("missing_cells"), pct.alias("missing_pct"))
        .withColumn("flag_30", F.col("missing_pct") > 30)
        .withColumn("flag_50", F.col("missing_pct") > 50)
    )


def missing_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing cells per device frame, flagged above 30 % and 50 %."""
    return missing_summary(cells_of(spark, folder))


MISSING_PER_CHANNEL_SQL = CELLS_CTE + """
, rec AS (SELECT device_id, count(DISTINCT ts) AS records FROM cells GROUP BY device_id),
kn AS (SELECT device_id, channel, count(value) AS known FROM cells GROUP BY device_id, channel)
SELECT kn.device_id, kn.channel, rec.records, rec.records - kn.known AS missing,
       100.0 * (rec.records - kn.known) / rec.records AS missing_pct
FROM kn JOIN rec USING (device_id)
"""


def missing_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells of every device channel and their share of the frame rows."""
    cells = cells_of(spark, folder)
    rec = cells.groupBy("device_id", "ts").agg(F.lit(1).alias("_one")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    kn = cells.groupBy("device_id", "channel").agg(F.count("value").alias("_known"))
    missing = F.col("records") - F.col("_known")
    return kn.join(rec, "device_id").select(
        "device_id",
        "channel",
        "records",
        missing.alias("missing"),
        (F.lit(100.0) * missing / F.col("records")).alias("missing_pct"),
    )


PREVIEW_FIRST_ROWS_SQL = CELLS_CTE + """
, fr AS (SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) AS row_no
         FROM (SELECT DISTINCT device_id, ts FROM cells)),
ch AS (SELECT DISTINCT device_id, channel FROM cells)
SELECT fr.device_id, CAST(fr.row_no AS INTEGER) AS row_no, fr.ts, ch.channel,
       CASE WHEN c.value IS NULL THEN 'NaN' ELSE printf('%.4f', c.value) END AS text
FROM fr JOIN ch USING (device_id)
LEFT JOIN cells c ON c.device_id = fr.device_id AND c.ts = fr.ts AND c.channel = ch.channel
WHERE fr.row_no <= 1000
"""


def preview(cells: DataFrame, n: int = 1000) -> DataFrame:
    """First ``n`` frame rows of each device as display text (4 decimals, NaN).

    Only the first time blocks of each device are numbered in full; the
    row index is computed blockwise, so the limit per device is a filter on
    positions rather than a sort of the whole device.
    """
    frame = with_row_index(cells.select("device_id", "ts").distinct())
    head = frame.where(F.col("idx") < n)
    head_cells = cells.join(head, ["device_id", "ts"])
    dense = dense_frame(head_cells, with_idx=False, channels=device_channels(cells), index=head)
    text = fixed("value", 4, missing="NaN")
    return dense.select(
        "device_id", (F.col("idx") + 1).cast("int").alias("row_no"), "ts", "channel", text.alias("text")
    )


def preview_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1000 time rows of each device's clean frame as display text."""
    return preview(cells_of(spark, folder))


SORT_BY_REFERENCE_VALUE_SQL = CELLS_CTE + """
, fr AS (SELECT DISTINCT c.device_id, c.ts FROM cells c
         JOIN devices d ON d.device_id = c.device_id WHERE d.reference_channel IS NOT NULL)
SELECT fr.device_id,
       row_number() OVER (PARTITION BY fr.device_id ORDER BY c.value ASC NULLS LAST, fr.ts) AS rank,
       fr.ts, c.value
FROM fr JOIN devices d ON d.device_id = fr.device_id
LEFT JOIN cells c ON c.device_id = fr.device_id AND c.ts = fr.ts AND c.channel = d.reference_channel
"""


def sort_by_reference_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's time rows ranked by its reference channel's reading.

    The rank is a global sort position per device.  A range-partitioned
    sort on (device, value, ts) spreads even a hot device over many tasks;
    positions are then counted per task and offset by the rows of earlier
    tasks (``zipWithIndex`` style, done with partition ids and a small
    count table).
    """
    cells = cells_of(spark, folder)
    devices = read_table(spark, folder, "devices").where(F.col("reference_channel").isNotNull())
    frame = cells.select("device_id", "ts").distinct().join(
        devices.select("device_id", "reference_channel"), "device_id"
    )
    ref = cells.select("device_id", F.col("channel").alias("reference_channel"), "ts", "value")
    rows = frame.join(ref, ["device_id", "reference_channel", "ts"], "left").select(
        "device_id", "ts", "value", F.col("value").isNull().alias("_null")
    )
    return global_rank(rows, "device_id", ["_null", "value", "ts"]).select("device_id", "rank", "ts", "value")


TRANSFORM_LOG_EXP_SQL = CELLS_CTE + """
SELECT device_id, channel, ts,
       CASE WHEN value > 0 THEN ln(value) END AS ln_value,
       CASE WHEN value <= 709 THEN exp(value) END AS exp_value
FROM cells
"""


def transform_log_exp(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log (positive values) and exponential (no overflow) of every cell."""
    v = F.col("value")
    return cells_of(spark, folder).select(
        "device_id",
        "channel",
        "ts",
        F.when(v > 0, F.ln(v)).alias("ln_value"),
        F.when(v <= 709, F.exp(v)).alias("exp_value"),
    )

