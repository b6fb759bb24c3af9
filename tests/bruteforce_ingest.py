"""Plain-Python version of the CSV ingest rules, used to check the Spark plans.

Reads the tables with pandas and applies the rules line by line with the
standard ``csv`` and ``datetime`` modules; only suitable for small tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pandas as pd

MISSING = {"", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA"}
NUM = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf|infinity)\s*$", re.IGNORECASE)
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?$")
DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
SLASH = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$")


def fields(line):
    return next(csv.reader([line])) if line else []


def missing(v):
    return v is None or v in MISSING


def number(v):
    return v is not None and bool(NUM.match(v))


def _mk(y, mo, d, h, mi, s, frac="", off=None):
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    if off and off != "Z":
        o = off.replace(":", "")
        mins = int(o[1:3]) * 60 + int(o[3:5])
        t -= dt.timedelta(minutes=mins if o[0] == "+" else -mins)
    return t


def parse_auto(v):
    if v is None:
        return None
    s = v.strip()
    m = ISO.match(s)
    if m:
        return _mk(*m.groups()[:7], m.group(8))
    m = DATE.match(s)
    if m:
        return _mk(*m.groups(), 0, 0, 0)
    m = SLASH.match(s)
    if m:
        a, b, y, h, mi, sec = m.groups()
        return _mk(y, a, b, h, mi, sec) or _mk(y, b, a, h, mi, sec)
    return None


def parse_fmt(v, fmt):
    if v is None or not fmt:
        return None
    try:
        t = dt.datetime.strptime(v, fmt)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def ingest(folder: str):
    """(rows {(device, ts, column): value}, left_out {device})."""
    sf = pd.read_parquet(f"{folder}/source_files.parquet")
    lines = pd.read_parquet(f"{folder}/csv_lines.parquet").drop_duplicates(["file_id", "line_no"])
    by_file = defaultdict(dict)
    for r in lines.itertuples():
        by_file[r.file_id][r.line_no] = r.line
    prim = sf.sort_values("file_id").drop_duplicates("path")
    files = {d: g.sort_values(["added_at", "file_id"]) for d, g in prim.groupby("device_id")}

    def header(fid):
        return fields(by_file[fid].get(0)) if 0 in by_file[fid] else []

    def data(fid):
        return [(n, fields(t)) for n, t in sorted(by_file[fid].items()) if n > 0 and t]

    def col_values(fid, name):
        h = header(fid)
        i = h.index(name)
        return [(n, f[i] if i < len(f) else None) for n, f in data(fid)]

    def is_numeric(fid, name):
        return all(missing(v) or number(v) for _, v in col_values(fid, name))

    def process_column(fid):
        for name in header(fid):
            if is_numeric(fid, name):
                continue
            vals = [v for _, v in col_values(fid, name) if not missing(v)][:10]
            if any(parse_auto(v) for v in vals):
                return name
        return None

    rows, left_out = {}, set()
    for dev, g in files.items():
        fids = list(g.file_id)
        det = process_column(fids[0])
        per_file = []
        bad = False
        for r in g.itertuples():
            h = header(r.file_id)
            d = data(r.file_id)
            if "date" in h and "clock" in h:
                mode = "split"
            elif "unix_s" in h:
                mode = "unix"
            elif det is not None and det in h:
                mode = "column"
            else:
                bad = True
                break
            texts = []
            for n, f in d:
                def get(name):
                    i = h.index(name)
                    return f[i] if i < len(f) else None
                if mode == "split":
                    a, b = get("date"), get("clock")
                    texts.append((n, None if a is None or b is None else f"{a} {b}", f))
                elif mode == "unix":
                    u = get("unix_s")
                    ok = u is not None and re.match(r"^\s*[+-]?\d+\s*$", u)
                    texts.append((n, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(u)) if ok else None, f))
                else:
                    texts.append((n, get(det), f))
            if mode == "unix":
                times = [(n, t, f) for n, t, f in texts]
            else:
                setting = r.ts_format
                if setting in ("Auto-detect", "ISO8601"):
                    times = [(n, parse_auto(t), f) for n, t, f in texts]
                else:
                    fmt = r.custom_format if setting == "Custom..." else setting
                    parsed = [(n, parse_fmt(t, fmt), f) for n, t, f in texts]
                    if any(t for _, t, _ in parsed):
                        times = parsed
                    else:
                        times = [(n, parse_auto(t), f) for n, t, f in texts]
            if d and not any(t for _, t, _ in times):
                bad = True
                break
            seen = {}
            for n, t, f in times:
                if t is not None and t not in seen:
                    seen[t] = f
            per_file.append((h, seen))
        if bad:
            left_out.add(dev)
            continue
        time_cols = {"date", "clock", "unix_s", det}
        all_fids = list(sf[sf.device_id == dev].file_id)
        numeric = {}
        for fid in all_fids:
            for name in header(fid):
                numeric[name] = numeric.get(name, True) and is_numeric(fid, name)
        acc = defaultdict(list)
        for h, seen in per_file:
            for t, f in seen.items():
                for i, name in enumerate(h):
                    if name in time_cols or not numeric.get(name):
                        continue
                    v = f[i] if i < len(f) else None
                    if missing(v) or not number(v):
                        continue
                    acc[(t, name)].append(float(v.strip()))
        for (t, name), vs in acc.items():
            rows[(dev, t, name)] = sum(vs) / len(vs)
    return rows, left_out
