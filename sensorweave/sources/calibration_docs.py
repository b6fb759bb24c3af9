"""Calibration documents: ``{column: {param: value}}`` JSON text.

A document is accepted only if it is valid JSON whose top level is an
object and every member value is an object (the rule for importing a
saved calibration file).  Validation and normalisation of one document
is a small per-row helper (Python's strict JSON parser, batched through
Arrow); everything around it — ordering, upserts, exports, joins with the
readings — is Spark.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parameters read as numbers (DOUBLE) and as text.
NUMERIC_PARAMS = ("slope", "offset", "gain", "temp_coeff", "ref_temp", "correction_factor")
TEXT_PARAMS = ("method", "temp_column", "status")
PARAM_ORDER = ("method", "slope", "offset", "gain", "temp_column", "temp_coeff", "ref_temp", "correction_factor", "status")

ENTRY_SCHEMA = (
    "array<struct<column_name:string,method:string,slope:double,offset:double,gain:double,"
    "temp_column:string,temp_coeff:double,ref_temp:double,correction_factor:double,status:string>>"
)

_NUMBER = re.compile(r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|inf|infinity)\s*$", re.IGNORECASE)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _double(value: int | float) -> float:
    """A JSON number as a double; integers beyond its range are infinite, as 1e999 is."""
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def number_of(value) -> float | None:
    """A JSON number as is, numeric text as its number, anything else None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        v = _double(value)
        return None if math.isnan(v) else v
    if isinstance(value, str) and _NUMBER.match(value):
        v = float(value.strip())
        return None if math.isnan(v) else v
    return None


def text_of(value) -> str | None:
    """Text parameters as stored; non-text JSON values as their JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def normalize_doc(doc: str | None) -> tuple[bool, str | None, str | None]:
    """(accepted, reason, entries as JSON array text) of one document."""
    if doc is None:
        return False, "missing document", None
    try:
        obj = json.loads(doc, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as exc:
        return False, f"invalid JSON: {exc.__class__.__name__}", None
    if not isinstance(obj, dict):
        return False, f"top level is {type(obj).__name__}, not an object", None
    entries = []
    for column, params in obj.items():
        if not isinstance(params, dict):
            return False, f"entry {column!r} is {type(params).__name__}, not an object", None
        entry = {"column_name": column}
        for p in NUMERIC_PARAMS:
            entry[p] = number_of(params.get(p))
        for p in TEXT_PARAMS:
            entry[p] = text_of(params.get(p))
        entries.append(entry)
    return True, None, json.dumps(entries)


@F.pandas_udf(
    T.StructType(
        [
            T.StructField("accepted", T.BooleanType()),
            T.StructField("reason", T.StringType()),
            T.StructField("entries", T.StringType()),
        ]
    )
)
def _normalize(docs: pd.Series) -> pd.DataFrame:
    out = [normalize_doc(None if pd.isna(d) else d) for d in docs]
    return pd.DataFrame(out, columns=["accepted", "reason", "entries"])


def parse_docs(calibrations: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``entries`` (typed array) to each document."""
    parsed = calibrations.withColumn("_p", _normalize(F.col("doc")))
    return parsed.select(
        *calibrations.columns,
        F.col("_p.accepted").alias("accepted"),
        F.col("_p.reason").alias("reason"),
        F.from_json(F.col("_p.entries"), ENTRY_SCHEMA).alias("entries"),
    )


def rejected_docs(parsed: DataFrame) -> DataFrame:
    """Quarantine view: cal_id, device_id, saved_at and the rejection reason."""
    return parsed.where(~F.col("accepted")).select("cal_id", "device_id", "saved_at", "reason")


def current_sets(parsed: DataFrame) -> DataFrame:
    """Upsert accepted documents in (saved_at, cal_id) order per device.

    Each column's entry comes from the latest accepted document holding
    that column (whole entries replace, parameters are not merged).
    """
    entries = parsed.where(F.col("accepted")).select(
        "device_id", "cal_id", "saved_at", F.explode("entries").alias("e")
    )
    latest = entries.groupBy("device_id", F.col("e.column_name").alias("column_name")).agg(
        F.max_by(F.struct("e", F.col("cal_id").alias("source_cal_id")), F.struct("saved_at", "cal_id")).alias("_w")
    )
    return latest.select(
        "device_id",
        "column_name",
        *[F.col(f"_w.e.{p}").alias(p) for p in PARAM_ORDER],
        F.col("_w.source_cal_id").alias("source_cal_id"),
    )


def set_documents(sets: DataFrame, names: Sequence[str] = PARAM_ORDER) -> DataFrame:
    """(device_id, doc, n_entries): each device's set as one JSON object.

    ``names`` are the parameters written.  Null parameters are left out of the member objects.  A device's entries
    are gathered into one row; a calibration set is bounded by the device's
    channel count.
    """
    params = F.struct(*[F.col(p) for p in names])
    grouped = sets.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", params))).alias("_m"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return grouped.select("device_id", F.to_json("_m").alias("doc"), "n_entries")


def applicable(sets: DataFrame) -> DataFrame:
    """(device_id, channel, slope, offset) of entries a loaded set applies:
    slope and offset both set, else gain and offset both set."""
    slope = F.when(F.col("slope").isNotNull() & F.col("offset").isNotNull(), F.col("slope")).when(
        F.col("gain").isNotNull() & F.col("offset").isNotNull(), F.col("gain")
    )
    return sets.select(
        "device_id", F.col("column_name").alias("channel"), slope.alias("slope"), F.col("offset")
    ).where(F.col("slope").isNotNull())


def is_applicable() -> Column:
    return (F.col("slope").isNotNull() & F.col("offset").isNotNull()) | (
        F.col("gain").isNotNull() & F.col("offset").isNotNull()
    )
