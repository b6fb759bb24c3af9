"""Registered CSV files held as text lines: typing, time detection, ingest.

Logger exports are registered in ``source_files`` and their raw text sits in
``csv_lines`` (one row per file and line, line 0 the header).  Loading
runs as Spark plans over lines and over (line, column) cells:

1. files: one per distinct path (lowest file_id), ordered per device by
   (added_at, file_id);
2. typing: a column is numeric when every non-missing field is a number;
3. time column detection on sampled values (first ten non-missing values
   per column, taken with a per-group limit that Spark applies before the
   shuffle);
4. time per line: date + clock, Unix seconds, or the detected column,
   parsed with the file's setting and a per-file fallback to automatic
   parsing;
5. de-duplication of times within a file, averaging across files.

Lines are split into fields once and stored. Tables with a few rows per file are sent to every
task, so that lines stay where they are and a long file never has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.functions.csvtext import is_missing, is_number, split_fields, to_double
from sensorweave.functions.timecols import MICROS_PER_SECOND, from_micros
from sensorweave.functions.timeparse import AUTO_SETTINGS, parse_auto, parse_setting
from sensorweave.session import store

DATE, CLOCK, UNIX = "date", "clock", "unix_s"
SAMPLE = 10
SCAN_LINES = 100


def registered_files(source_files: DataFrame) -> DataFrame:
    """Every registered file with ``primary`` (lowest file_id of its path) and
    ``file_ord`` (1-based order of primary files per device by added_at, file_id)."""
    rep = source_files.groupBy("path").agg(F.min("file_id").alias("file_id")).withColumn("primary", F.lit(True))
    files = source_files.join(rep, ["path", "file_id"], "left").withColumn(
        "primary", F.coalesce("primary", F.lit(False))
    )
    # One row per file: the order window holds a device's file list only.
    w = Window.partitionBy("device_id", "primary").orderBy("added_at", "file_id")
    return files.withColumn("file_ord", F.when(F.col("primary"), F.row_number().over(w)))


def distinct_lines(csv_lines: DataFrame) -> DataFrame:
    """Rows equal in (file_id, line_no) are copies: keep one."""
    return csv_lines.dropDuplicates(["file_id", "line_no"])


def parsed_lines(csv_lines: DataFrame) -> DataFrame:
    """(file_id, line_no, fields) of the header and the non-empty lines after it."""
    used = (F.col("line_no") == 0) | ((F.col("line_no") > 0) & (F.length("line") > 0))
    return distinct_lines(csv_lines).where(used).select("file_id", "line_no", split_fields("line").alias("fields"))


def csv_cells(data: DataFrame, head: DataFrame) -> DataFrame:
    """(file_id, line_no, pos, column_name, field); short lines give NULL fields."""
    return data.join(F.broadcast(head), "file_id").select(
        "file_id",
        "line_no",
        F.posexplode("names").alias("pos", "column_name"),
        "fields",
    ).select(
        "file_id",
        "line_no",
        F.col("pos").cast("int").alias("pos"),
        "column_name",
        F.try_element_at("fields", (F.col("pos") + 1).cast("int")).alias("field"),
    )


def infer_numeric(cells: DataFrame, head: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, position, column_name, is_numeric, device_numeric, n_missing)."""
    per_col = cells.groupBy("file_id", "pos").agg(
        F.count(F.when(~is_missing("field") & ~is_number("field"), 1)).alias("_bad"),
        F.count(F.when(is_missing("field"), 1)).alias("n_missing"),
    )
    cols = head.select("file_id", F.posexplode("names").alias("pos", "column_name")).withColumn(
        "pos", F.col("pos").cast("int")
    )
    typed = cols.join(per_col, ["file_id", "pos"], "left").select(
        "file_id",
        "pos",
        "column_name",
        (F.coalesce("_bad", F.lit(0)) == 0).alias("is_numeric"),
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
    )
    with_dev = typed.join(files.select("file_id", "device_id"), "file_id")
    dev = with_dev.groupBy("device_id", "column_name").agg(F.min(F.col("is_numeric").cast("int")).alias("_dn"))
    return with_dev.join(dev, ["device_id", "column_name"]).select(
        "file_id",
        F.col("pos").alias("position"),
        "column_name",
        "is_numeric",
        (F.col("_dn") == 1).alias("device_numeric"),
        "n_missing",
        "device_id",
    )


def _first_hits(values: DataFrame, min_hits: int) -> DataFrame:
    """First column (by position) per file whose first ten values have at
    least ``min_hits`` automatic parses."""
    w = Window.partitionBy("file_id", "pos").orderBy("line_no")
    first = values.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= SAMPLE)
    hits = first.groupBy("file_id", "pos", "column_name").agg(
        F.count(parse_auto(F.col("field"))).alias("_hits")
    )
    return hits.where(F.col("_hits") >= min_hits).groupBy("file_id").agg(
        F.min_by("column_name", "pos").alias("column")
    )


def detect_time_columns(cells: DataFrame, typed: DataFrame, head: DataFrame) -> DataFrame:
    """(file_id, process_column, scan_column) of every file with a header."""
    cand = typed.where(~F.col("is_numeric")).select("file_id", F.col("position").alias("pos"))
    values = cells.join(F.broadcast(cand), ["file_id", "pos"], "left_semi").where(~is_missing("field"))
    process = _first_hits(values, 1).withColumnRenamed("column", "process_column")
    scan = _first_hits(values.where(F.col("line_no") <= SCAN_LINES), SAMPLE // 2 + 1).withColumnRenamed(
        "column", "scan_column"
    )
    return (
        head.select("file_id")
        .join(process, "file_id", "left")
        .join(scan, "file_id", "left")
        .select("file_id", "process_column", "scan_column")
    )


@dataclass
class Formats:
    """Distinct datetime settings and custom texts present (a handful)."""

    settings: list[str]
    customs: list[str]

    @staticmethod
    def of(source_files: DataFrame) -> "Formats":
        rows = source_files.select("ts_format", "custom_format").distinct().collect()
        return Formats(
            sorted({r["ts_format"] for r in rows if r["ts_format"] is not None}),
            sorted({r["custom_format"] for r in rows if r["custom_format"]}),
        )


def device_time_column(files: DataFrame, detected: DataFrame) -> DataFrame:
    """(device_id, time_column): process column of each device's first file."""
    first = files.where(F.col("file_ord") == 1).select("device_id", "file_id")
    return first.join(detected, "file_id", "left").select(
        "device_id", F.col("process_column").alias("time_column")
    )


def time_modes(files: DataFrame, head: DataFrame, dev_col: DataFrame) -> DataFrame:
    """Per file: how its time is read (split, unix, column, none) and where."""
    names = F.col("names")

    def has(n: str) -> Column:
        return F.array_contains(names, F.lit(n))

    mode = (
        F.when(has(DATE) & has(CLOCK), F.lit("split"))
        .when(has(UNIX), F.lit("unix"))
        .when(F.col("time_column").isNotNull() & F.array_contains(names, F.col("time_column")), F.lit("column"))
        .otherwise(F.lit("none"))
    )
    return (
        files.join(head, "file_id", "left")
        .join(dev_col, "device_id", "left")
        .withColumn("names", F.coalesce(names, F.array().cast("array<string>")))
        .withColumn("mode", mode)
    )


def _field(name: Column) -> Column:
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))


def line_times(data: DataFrame, modes: DataFrame, formats: Formats) -> DataFrame:
    """Data lines with ``ts`` (UTC, NULL when invalid) and ``fallback``.

    The setting's parse is used for the whole file if at least one line
    matches it; otherwise every line is parsed automatically (fallback).
    """
    m = modes.select("file_id", "device_id", "names", "mode", "time_column", "ts_format", "custom_format")
    lines = data.join(F.broadcast(m), "file_id")
    text = (
        F.when(F.col("mode") == "split", F.concat(_field(F.lit(DATE)), F.lit(" "), _field(F.lit(CLOCK))))
        .when(F.col("mode") == "column", _field(F.col("time_column")))
    )
    unix_text = F.trim(_field(F.lit(UNIX)))
    unix_ts = F.when(
        unix_text.rlike(r"^[+-]?\d+$"),
        from_micros(F.try_multiply(unix_text.try_cast("long"), F.lit(MICROS_PER_SECOND))),
    )
    lines = lines.withColumn("_text", text).withColumn(
        "_set", parse_setting(F.col("_text"), F.col("ts_format"), F.col("custom_format"), formats.settings, formats.customs)
    )
    per_file = lines.groupBy("file_id").agg(F.count("_set").alias("_matched"))
    auto_setting = F.col("ts_format").isin(*AUTO_SETTINGS)
    use_fallback = (F.col("mode") != "unix") & ~auto_setting & (F.coalesce("_matched", F.lit(0)) == 0)
    return (
        lines.join(F.broadcast(per_file), "file_id", "left")
        .withColumn("fallback", use_fallback)
        .withColumn(
            "ts",
            F.when(F.col("mode") == "unix", unix_ts)
            .when(F.col("fallback"), parse_auto(F.col("_text")))
            .otherwise(F.col("_set")),
        )
        .drop("_text", "_set", "_matched")
    )


def file_report(files: DataFrame, times: DataFrame, modes: DataFrame) -> DataFrame:
    """Per registered file: lines, valid times, range, rejected, no time column."""
    stats = times.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("ts").alias("valid_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    total = F.coalesce("total_rows", F.lit(0)).cast("long")
    valid = F.coalesce("valid_rows", F.lit(0)).cast("long")
    return (
        files.select("file_id", "device_id")
        .join(stats, "file_id", "left")
        .join(modes.select("file_id", "mode"), "file_id", "left")
        .select(
            "file_id",
            "device_id",
            total.alias("total_rows"),
            valid.alias("valid_rows"),
            "min_ts",
            "max_ts",
            ((total > 0) & (valid == 0)).alias("rejected"),
            (F.coalesce(F.col("mode"), F.lit("none")) == "none").alias("no_time_column"),
        )
    )


def left_out_devices(report: DataFrame, files: DataFrame) -> DataFrame:
    """(device_id, reason) of devices a primary file stops."""
    prim = report.join(files.where("primary").select("file_id"), "file_id", "left_semi")
    reasons = prim.select(
        "device_id",
        F.when(F.col("no_time_column"), F.lit("file lacks the time column"))
        .when(F.col("rejected"), F.lit("file has no valid timestamp"))
        .alias("reason"),
        "file_id",
    ).where(F.col("reason").isNotNull())
    return reasons.groupBy("device_id").agg(
        F.min_by(F.concat(F.col("reason"), F.lit(" (file "), F.col("file_id").cast("string"), F.lit(")")), "file_id").alias("reason")
    )


def first_in_file(times: DataFrame) -> DataFrame:
    """Lines whose ts is the first (lowest line_no) occurrence in their file,
    with ``n_lines`` = lines sharing that ts.  Groups are (file, ts): a
    repeated timestamp, never a whole file."""
    w = Window.partitionBy("file_id", "ts")
    return (
        times.where(F.col("ts").isNotNull())
        .withColumn("_first", F.min("line_no").over(w))
        .withColumn("n_lines", F.count(F.lit(1)).over(w))
        .where(F.col("line_no") == F.col("_first"))
        .drop("_first")
    )


def time_column_names(modes: DataFrame) -> Column:
    """Names that hold time, not values: date, clock, unix_s, the detected column."""
    return F.array(F.lit(DATE), F.lit(CLOCK), F.lit(UNIX), F.coalesce(F.col("time_column"), F.lit(DATE)))


@dataclass
class CsvIngest:
    """All intermediate views of one ingest run."""

    files: DataFrame
    head: DataFrame
    data: DataFrame
    cells: DataFrame
    typed: DataFrame
    detected: DataFrame
    modes: DataFrame
    times: DataFrame
    report: DataFrame
    left_out: DataFrame

    @staticmethod
    def build(
        source_files: DataFrame,
        csv_lines: DataFrame,
        choose: Callable[[DataFrame], DataFrame] | None = None,
        stored: bool = False,
    ) -> "CsvIngest":
        """All views over ``source_files`` and their lines.

        ``choose`` turns the columns detected in these files into the time column of each device
        (device_id, time_column). By default a device's first file here decides. The views are
        lazy; runs that read several of them set ``stored``, so that times are parsed once for all.
        """
        keep = store if stored else lambda view: view
        files = registered_files(source_files)
        lines = store(parsed_lines(csv_lines))
        head = lines.where("line_no = 0").select("file_id", F.col("fields").alias("names"))
        data = lines.where("line_no > 0")
        cells = csv_cells(data, head)
        typed = keep(infer_numeric(cells, head, files))
        detected = keep(detect_time_columns(cells, typed, head))
        dev_col = choose(detected) if choose else device_time_column(files, detected)
        modes = keep(time_modes(files, head, dev_col))
        times = keep(line_times(data, modes, Formats.of(source_files)))
        report = keep(file_report(files, times, modes))
        left_out = left_out_devices(report, files)
        return CsvIngest(files, head, data, cells, typed, detected, modes, times, report, left_out)

    def primary_times(self) -> DataFrame:
        return self.times.join(F.broadcast(self.files.where("primary").select("file_id")), "file_id", "left_semi")

    def value_columns(self) -> DataFrame:
        """(device_id, column_name) numeric in every file of the device, time columns excluded."""
        tcols = self.modes.select("device_id", "time_column").distinct()
        dn = self.typed.where("device_numeric").select("device_id", "column_name").distinct()
        return dn.join(tcols, "device_id", "left").where(
            ~F.array_contains(time_column_names(self.modes), F.col("column_name"))
        ).select("device_id", "column_name")

    def file_values(self, times: DataFrame | None = None) -> DataFrame:
        """(device_id, file_id, ts, column_name, value) of first-in-file lines
        for the device's numeric value columns (missing values as NULL)."""
        lines = times if times is not None else self.primary_times()
        # Column names are added afterwards: they would make up most of what is moved.
        kept = first_in_file(lines.select("device_id", "file_id", "line_no", "ts", "fields"))
        long = kept.join(F.broadcast(self.modes.select("file_id", "names")), "file_id").select(
            "device_id",
            "file_id",
            "ts",
            F.posexplode("names").alias("_pos", "column_name"),
            "fields",
        ).select(
            "device_id",
            "file_id",
            "ts",
            "column_name",
            to_double(F.try_element_at("fields", (F.col("_pos") + 1).cast("int"))).alias("value"),
        )
        return long.join(F.broadcast(self.value_columns()), ["device_id", "column_name"], "left_semi")

    def ingested(self) -> DataFrame:
        """The typed long table: (device_id, ts, column_name, value)."""
        vals = self.file_values().join(F.broadcast(self.left_out), "device_id", "left_anti")
        return (
            vals.where(F.col("value").isNotNull())
            .groupBy("device_id", "ts", "column_name")
            .agg(F.avg("value").alias("value"))
        )
