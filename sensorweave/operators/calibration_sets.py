"""Hand edits of calibration sets before export.

A set is a DataFrame (device_id, column_name, method, slope, offset, gain,
temp_column, temp_coeff, ref_temp, correction_factor, status).  Edits are
DataFrames too, applied in a fixed phase order: clear devices, remove
entries, add entries (refused when the column already has one), change
numeric parameters (the new value must parse as a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.sources.calibration_docs import NUMERIC_PARAMS, PARAM_ORDER

#: A decimal number as text, spaces around it allowed.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

SET_COLUMNS = ["device_id", "column_name", *PARAM_ORDER]


def edit_set(
    sets: DataFrame,
    clear: DataFrame | None = None,
    remove: DataFrame | None = None,
    add: DataFrame | None = None,
    change: DataFrame | None = None,
) -> DataFrame:
    """Apply edits; returns the edited set. Edits that do not apply change nothing (``edit_log`` tells why).

    clear: (device_id); remove: (device_id, column_name); add: (device_id,
    column_name) — new entries get gain 1 and offset 0; change: (device_id,
    column_name, param, value STRING) with param one of the numeric params.
    """
    out = sets.select(*SET_COLUMNS)
    if clear is not None:
        out = out.join(clear.select("device_id").distinct(), "device_id", "left_anti")
    if remove is not None:
        out = out.join(remove.select("device_id", "column_name"), ["device_id", "column_name"], "left_anti")
    if add is not None:
        fresh = add.select("device_id", "column_name").distinct().join(
            out.select("device_id", "column_name"), ["device_id", "column_name"], "left_anti"
        )
        new_rows = fresh.select(
            "device_id",
            "column_name",
            *[
                (F.lit(1.0) if p == "gain" else F.lit(0.0) if p == "offset" else F.lit(None))
                .cast("double" if p in NUMERIC_PARAMS else "string")
                .alias(p)
                for p in PARAM_ORDER
            ],
        )
        out = out.unionByName(new_rows)
    if change is not None:
        valid = change.where(F.col("param").isin(*NUMERIC_PARAMS)).withColumn(
            "_v", F.trim("value").try_cast("double")
        ).where(F.col("_v").isNotNull())
        pivot = valid.groupBy("device_id", "column_name").pivot("param", list(NUMERIC_PARAMS)).agg(F.last("_v"))
        renamed = pivot.select(
            "device_id", "column_name", *[F.col(p).alias(f"_new_{p}") for p in NUMERIC_PARAMS]
        )
        out = out.join(renamed, ["device_id", "column_name"], "left").select(
            "device_id",
            "column_name",
            *[
                F.coalesce(F.col(f"_new_{p}"), F.col(p)).alias(p) if p in NUMERIC_PARAMS else F.col(p)
                for p in PARAM_ORDER
            ],
        )
    return out


#: Values that an edit may change.
EDITED = ("slope", "offset", "gain")


def edit_log(edits: DataFrame) -> DataFrame:
    """Apply edits in order and tell for each whether it was done or why it was refused.

    ``edits`` has ``device_id, edit_no, column_name, action`` and ``changes``, a map from slope,
    offset or gain to the new value as text. Actions: ``add`` gives gain 1 and offset 0 and is
    refused as ``duplicate`` if the column is there; ``remove`` and ``change`` are refused as
    ``unknown`` if it is not; ``change`` as ``not a number`` if any value is null or no number.
    Adds ``outcome`` and the column's values after the edit.
    """
    # Edits of different columns never meet, so each column's edits are followed by themselves.
    until = Window.partitionBy("device_id", "column_name").orderBy("edit_no")
    before = until.rowsBetween(Window.unboundedPreceding, -1)
    # After an add the column is there, and after a remove it is not, done or refused.
    present = F.coalesce(F.last(F.when(F.col("action") != "change", F.col("action") == "add"), True).over(before), F.lit(False))
    is_number = lambda _, v: v.isNotNull() & F.coalesce(v.rlike(NUMBER_TEXT), F.lit(False))
    numbers = F.size(F.map_filter("changes", is_number)) == F.size("changes")
    outcome = (
        F.when((F.col("action") == "add") & F.col("_present"), "duplicate")
        .when((F.col("action") != "add") & ~F.col("_present"), "unknown")
        .when((F.col("action") == "change") & ~F.coalesce(numbers, F.lit(True)), "not a number")
        .otherwise("done")
    )
    done = edits.withColumn("_present", present).withColumn("outcome", outcome).drop("_present")

    def value_after(name: str) -> Column:
        given = F.try_element_at("changes", F.lit(name))
        fresh = {"gain": F.lit(1.0), "offset": F.lit(0.0)}.get(name, F.lit(None).cast("double"))
        # A struct tells "set to null" from "not set".
        event = (
            F.when(F.col("outcome") != "done", None)
            .when(F.col("action") == "add", F.struct(fresh.alias("v")))
            .when(F.col("action") == "remove", F.struct(F.lit(None).cast("double").alias("v")))
            .when(F.map_contains_key("changes", name), F.struct(F.trim(given).try_cast("double").alias("v")))
        )
        return F.last(event, True).over(until)["v"]

    return done.withColumns({name: value_after(name) for name in EDITED})


def sets_after(log: DataFrame) -> DataFrame:
    """Each device's set after its last edit: ``device_id, column_name, slope, offset, gain``."""
    last = log.groupBy("device_id", "column_name").agg(
        F.max_by(F.struct(*EDITED), "edit_no").alias("_v"),
        F.max(F.when(F.col("action") != "change", F.struct("edit_no", "action"))).alias("_last"),
    )
    return last.where(F.col("_last.action") == "add").select("device_id", "column_name", "_v.*")
