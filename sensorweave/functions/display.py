"""Display formatting of numbers.

Fixed-decimal text must be rounded on the exact binary value of the double
(half to even), which Java's formatter does not do: it rounds the shortest
decimal representation instead (7.53905 -> 7.5391 although the stored
double is slightly below the midpoint).  Python's formatter rounds the exact
value, so the text is produced by an Arrow-batched pandas UDF; it only runs
on display-sized outputs (previews, report tables).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _formatter(decimals: int):
    spec = f"{{:.{decimals}f}}"

    @F.pandas_udf(T.StringType())
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else spec.format(v))

    return fmt


_FORMATTERS: dict[int, object] = {}


def fixed(col: Column | str, decimals: int, missing: str | None = None) -> Column:
    """``col`` as text with exactly ``decimals`` decimals; NULL -> ``missing``."""
    if decimals not in _FORMATTERS:
        _FORMATTERS[decimals] = _formatter(decimals)
    c = F.col(col) if isinstance(col, str) else col
    text = _FORMATTERS[decimals](c)
    return F.coalesce(text, F.lit(missing)) if missing is not None else text
