"""CSV text rules as column expressions: fields, missing tokens, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "missing" (exact, case-sensitive), as pandas reads CSV.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
)

# A decimal or exponent number with optional sign, or inf / infinity in any
# case, surrounding spaces allowed.
NUMBER_PATTERN = r"^\s*[+-]?(((\d+\.?\d*)|(\.\d+))([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"

# Split on commas outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(field: Column) -> Column:
    """Strip one pair of surrounding double quotes and undouble inner quotes."""
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """ARRAY<STRING> of the fields of one CSV line (double-quote quoting)."""
    return F.transform(F.split(_col(line), _FIELD_SPLIT, -1), unquote)


def is_missing(field: Column | str) -> Column:
    """NULL (absent field) or one of the missing tokens."""
    f = _col(field)
    return f.isNull() | f.isin(*MISSING_TOKENS)


def is_number(field: Column | str) -> Column:
    return _col(field).rlike(NUMBER_PATTERN)


def to_double(field: Column | str) -> Column:
    """The number in a field, NULL for missing or non-numeric text."""
    f = _col(field)
    t = F.lower(F.trim(f))
    inf = F.when(t.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf"))).when(
        t.isin("-inf", "-infinity"), F.lit(float("-inf"))
    )
    return F.when(~is_missing(f) & is_number(f), F.coalesce(inf, F.trim(f).try_cast("double")))
