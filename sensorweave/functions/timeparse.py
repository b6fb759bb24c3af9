"""Timestamp text parsing as column expressions.

Two rules:

* automatic: each value on its own, trying in order
  ``yyyy-MM-dd[ T]HH:mm:ss[.f{1,6}][offset]``, ``yyyy-MM-dd``,
  ``MM/dd/yyyy HH:mm:ss`` and, when month-first is no valid date,
  ``dd/MM/yyyy HH:mm:ss``; spaces around the value are ignored;
* a strftime format (``%Y %m %d %H %M %S %f %z %y``) that must match the
  whole field.

Offsets (``Z``, ``+HHMM``, ``+HH:MM``) convert the time to UTC; the result
is a naive UTC TIMESTAMP_NTZ.  Text is matched with regular expressions and
the calendar check (30 February, hour 25, ...) is left to
``try_to_timestamp``, so invalid values become NULL instead of failing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.functions.timecols import MICROS_PER_MINUTE, from_micros, to_micros

_CANON = "yyyy-MM-dd HH:mm:ss.SSSSSS"

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?$"
DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"
SLASH_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def offset_minutes(offset: Column) -> Column:
    """Minutes east of UTC of ``Z``, ``+HHMM`` or ``+HH:MM`` (NULL/empty -> 0)."""
    digits = F.regexp_replace(offset, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(digits, 2, 2).cast("int")
    mm = F.substring(digits, 4, 2).cast("int")
    return F.when(offset.isNull() | (offset == "") | (offset == "Z"), F.lit(0)).otherwise(sign * (hh * 60 + mm))


def assemble(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
    fraction: Column | None = None,
    offset: Column | None = None,
) -> Column:
    """TIMESTAMP_NTZ (UTC) from text parts; NULL for an impossible time."""
    frac = F.rpad(F.coalesce(fraction, F.lit("")) if fraction is not None else F.lit(""), 6, "0")
    text = F.concat_ws("", year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour, F.lit(":"), minute,
                       F.lit(":"), second, F.lit("."), frac)
    local = F.try_to_timestamp(text, F.lit(_CANON))
    if offset is None:
        return local.cast("timestamp_ntz")
    return from_micros(to_micros(local) - offset_minutes(offset).cast("long") * F.lit(MICROS_PER_MINUTE))


def _g(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i)


def parse_auto(text: Column | str) -> Column:
    """The automatic rule; NULL when no shape fits or the date is impossible."""
    t = F.col(text) if isinstance(text, str) else text
    s = F.trim(t)
    iso = assemble(*[_g(s, ISO_PATTERN, i) for i in range(1, 7)], _g(s, ISO_PATTERN, 7), _g(s, ISO_PATTERN, 8))
    date_only = assemble(_g(s, DATE_PATTERN, 1), _g(s, DATE_PATTERN, 2), _g(s, DATE_PATTERN, 3),
                         F.lit("00"), F.lit("00"), F.lit("00"))
    a, b, y = (_g(s, SLASH_PATTERN, i) for i in (1, 2, 3))
    hms = [_g(s, SLASH_PATTERN, i) for i in (4, 5, 6)]
    month_first = assemble(y, a, b, *hms)
    day_first = assemble(y, b, a, *hms)
    return (
        F.when(s.rlike(ISO_PATTERN), iso)
        .when(s.rlike(DATE_PATTERN), date_only)
        .when(s.rlike(SLASH_PATTERN), F.coalesce(month_first, day_first))
    )


# strftime directive -> (regex, part name)
_DIRECTIVES = {
    "Y": (r"(\d{4})", "year"),
    "y": (r"(\d{2})", "year2"),
    "m": (r"(\d{2})", "month"),
    "d": (r"(\d{2})", "day"),
    "H": (r"(\d{2})", "hour"),
    "M": (r"(\d{2})", "minute"),
    "S": (r"(\d{2})", "second"),
    "f": (r"(\d{1,6})", "fraction"),
    "z": (r"(Z|[+-]\d{2}:?\d{2})", "offset"),
}


def strftime_regex(fmt: str) -> tuple[str, list[str]] | None:
    """Anchored regex and part names of a strftime format; None if unsupported."""
    out, parts, i = ["^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%":
            if i + 1 >= len(fmt):
                return None
            d = fmt[i + 1]
            if d == "%":
                out.append("%")
            elif d in _DIRECTIVES:
                rx, name = _DIRECTIVES[d]
                out.append(rx)
                parts.append(name)
            else:
                return None
            i += 2
        else:
            out.append(re.escape(ch))
            i += 1
    out.append("$")
    return "".join(out), parts


def parse_strftime(text: Column | str, fmt: str | None) -> Column:
    """Parse with one strftime format matching the whole field; NULL otherwise.

    An empty or unsupported format never matches.
    """
    t = F.col(text) if isinstance(text, str) else text
    spec = strftime_regex(fmt) if fmt else None
    if not spec or not spec[1]:
        return F.lit(None).cast("timestamp_ntz")
    rx, names = spec

    def part(name: str, default: str) -> Column:
        if name in names:
            return F.regexp_extract(t, rx, names.index(name) + 1)
        return F.lit(default)

    if "year" in names:
        year = part("year", "1900")
    elif "year2" in names:
        yy = part("year2", "00").cast("int")
        year = F.lpad(F.when(yy < 69, yy + 2000).otherwise(yy + 1900).cast("string"), 4, "0")
    else:
        year = F.lit("1900")
    ts = assemble(
        year,
        part("month", "01"),
        part("day", "01"),
        part("hour", "00"),
        part("minute", "00"),
        part("second", "00"),
        part("fraction", "") if "fraction" in names else None,
        part("offset", "") if "offset" in names else None,
    )
    return F.when(t.rlike(rx), ts)


AUTO_SETTINGS = ("Auto-detect", "ISO8601")
CUSTOM_SETTING = "Custom..."


def parse_setting(text: Column, setting: Column, custom: Column, formats: list[str], customs: list[str]) -> Column:
    """Parse with the user's setting: automatic for Auto-detect / ISO8601,
    the custom strftime text for Custom..., else the setting as strftime.

    ``formats`` and ``customs`` list the distinct settings and custom texts
    present (a handful); each becomes one branch of a CASE expression.
    """
    branch = F.when(setting.isin(*AUTO_SETTINGS), parse_auto(text))
    custom_expr = F.lit(None).cast("timestamp_ntz")
    for c in customs:
        custom_expr = F.when(custom == F.lit(c), parse_strftime(text, c)).otherwise(custom_expr)
    branch = branch.when(setting == F.lit(CUSTOM_SETTING), custom_expr)
    for f in formats:
        if f in AUTO_SETTINGS or f == CUSTOM_SETTING:
            continue
        branch = branch.when(setting == F.lit(f), parse_strftime(text, f))
    return branch
