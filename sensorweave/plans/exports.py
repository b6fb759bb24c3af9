"""Export of device frames as CSV files (one per device)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.frame import device_channels
from sensorweave.plans.cells import cells_of
from sensorweave.session import output_folder, store

TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def quote_name(name: Column) -> Column:
    """CSV header field: quoted (inner quotes doubled) when it holds a comma or quote."""
    needs = name.contains(",") | name.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(name)


def device_csv_lines(cells: DataFrame, last: str | None = None) -> DataFrame:
    """(device_id, _k, ts, line): header (_k = 0) and one line per frame row.

    ``last`` names a column of ``cells``, equal in all cells of a row, to write last.

    Values are written with Java's shortest round-trip double text, so the
    files read back to the same doubles; a missing cell is an empty field.
    """
    extra = [last] if last else []
    chans = device_channels(cells)
    header = chans.select(
        "device_id",
        F.lit(0).alias("_k"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.concat_ws(",", F.lit("ts"), F.concat_ws(",", F.transform("channels", quote_name)), *[F.lit(c) for c in extra]).alias("line"),
    )
    per_ts = cells.groupBy("device_id", "ts").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "value"))).alias("_v"),
        *[F.max(c).cast("string").alias(c) for c in extra],
    )
    values = F.transform(
        "channels", lambda c: F.coalesce(F.try_element_at("_v", c).cast("string"), F.lit(""))
    )
    rows = per_ts.join(chans, "device_id").select(
        "device_id",
        F.lit(1).alias("_k"),
        "ts",
        F.concat_ws(",", F.date_format("ts", TS_TEXT), F.concat_ws(",", values), *extra).alias("line"),
    )
    return header.unionByName(rows)


def csv_summary(cells: DataFrame) -> DataFrame:
    """(device_id, rows_written, n_columns) of the files ``write_device_csv`` writes."""
    rows = cells.groupBy("device_id", "ts").agg(F.lit(1).alias("_one")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    return rows.join(device_channels(cells), "device_id").select(
        "device_id", "rows_written", (F.size("channels") + 1).cast("int").alias("n_columns")
    )


def write_device_csv(cells: DataFrame, out_dir: str, last: str | None = None) -> DataFrame:
    """Write ``device_id=<id>/part-*.txt`` under ``out_dir``: one CSV file per device.

    A file must be written in order by one writer, so each device's lines
    go to one task (sorted there with a spilling external sort).  Returns
    the summary rows.
    """
    lines = device_csv_lines(cells, last)
    (
        lines.repartition("device_id")
        .sortWithinPartitions("device_id", "_k", "ts")
        .select("device_id", "line")
        .write.mode("errorifexists")
        .partitionBy("device_id")
        .text(out_dir)
    )
    return csv_summary(cells)


def export_device_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each device's CSV file (ts first, then channels); its rows and columns."""
    return write_device_csv(store(cells_of(spark, folder)), output_folder(spark, "device-csv"))


EXPORT_DEVICE_CSV_SQL = """
WITH dr AS (SELECT DISTINCT device_id, channel, ts FROM readings)
SELECT device_id, count(DISTINCT ts) AS rows_written, CAST(count(DISTINCT channel) + 1 AS INTEGER) AS n_columns
FROM dr GROUP BY device_id
"""
