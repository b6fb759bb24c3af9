"""Channel-name rules: quantity, sensor family, calibrated marker, unit.

Loggers name channels freely (``ch_zero_bme_temperature``,
``Sensor0_BME_Temp``, ``rh``, ``pressure_hpa``).  These column expressions
classify a name without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantity -> lower-case text a channel name must contain.
QUANTITY_MARKERS = {"temperature": "temp", "pressure": "press", "humidity": "humid"}

# Quantity -> display unit.
UNITS = {"temperature": "°C", "pressure": "hPa", "humidity": "%RH"}


def _name(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_name(col: Column | str) -> Column:
    return F.lower(_name(col))


def matches_quantity(col: Column | str, quantity: str) -> Column:
    """Name contains the quantity's marker, or any other text as it stands (case ignored)."""
    return lower_name(col).contains(F.lower(F.lit(QUANTITY_MARKERS.get(quantity, quantity))))


def is_calibrated_name(col: Column | str) -> Column:
    return lower_name(col).contains("cal")


def in_family(col: Column | str, family: str) -> Column:
    """``_fam_`` inside the lower-case name or the name starting with ``fam_``."""
    n = lower_name(col)
    fam = family.lower()
    return n.contains(f"_{fam}_") | n.startswith(f"{fam}_")


def is_humidity_name(col: Column | str) -> Column:
    """Contains ``humid``, or has ``rh`` as a whole word (split on non-letters)."""
    n = lower_name(col)
    return n.contains("humid") | n.rlike(r"(^|[^\p{L}])rh([^\p{L}]|$)")


def is_pressure_name(col: Column | str) -> Column:
    """Contains ``press``, or is exactly ``p [hpa]`` (case ignored)."""
    n = lower_name(col)
    return n.contains("press") | (n == F.lit("p [hpa]"))


def is_wind_name(col: Column | str) -> Column:
    return lower_name(col).contains("wind")


def quantity_of(col: Column | str) -> Column:
    """temperature, pressure, humidity (first marker found, in that order) or ''."""
    n = lower_name(col)
    return (
        F.when(n.contains("temp"), F.lit("temperature"))
        .when(n.contains("press"), F.lit("pressure"))
        .when(n.contains("humid"), F.lit("humidity"))
        .otherwise(F.lit(""))
    )


def unit_of(quantity: Column) -> Column:
    return (
        F.when(quantity == "temperature", F.lit(UNITS["temperature"]))
        .when(quantity == "pressure", F.lit(UNITS["pressure"]))
        .when(quantity == "humidity", F.lit(UNITS["humidity"]))
        .otherwise(F.lit(""))
    )


def channel_number_and_family(col: Column | str) -> tuple[Column, Column]:
    """Split a channel name into (channel number, sensor family).

    ``ch_<no>_<family>_...`` (at least three parts) -> (parts[1], lower parts[2]);
    names containing ``sensor`` with at least two parts -> (digits of parts[0],
    lower parts[1]); other names with at least two parts -> (parts[1],
    parts[2] or ''); a single part -> (name, '').
    """
    name = _name(col)
    parts = F.split(name, "_")
    size = F.size(parts)
    low = F.lower(name)
    third = F.coalesce(F.try_element_at(parts, F.lit(3)), F.lit(""))
    number = (
        F.when(low.startswith("ch_") & (size >= 3), parts[1])
        .when(low.contains("sensor") & (size >= 2), F.regexp_replace(parts[0], "[^0-9]", ""))
        .when(size >= 2, parts[1])
        .otherwise(name)
    )
    family = (
        F.when(low.startswith("ch_") & (size >= 3), F.lower(parts[2]))
        .when(low.contains("sensor") & (size >= 2), F.lower(parts[1]))
        .when(size >= 2, third)
        .otherwise(F.lit(""))
    )
    return number, family
