"""Calibration edits in order, and plots reduced to their pixels, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

from sensorweave.operators.calibration_sets import edit_log, sets_after
from sensorweave.plans.plots import reduce_lines


def test_edits_in_order(spark):
    rng = random.Random(1)
    texts = ["2", " 3.5 ", "-1e2", "x", "", None, "NaN", "1d"]
    rows, want, final = [], {}, {}
    for device in (1, 2):
        state = {}
        for no in range(1, 120):
            column, action = rng.choice("aAb"), rng.choice(["add", "remove", "change", "change"])
            changes = {p: rng.choice(texts[:3] if rng.random() < 0.7 else texts) for p in ("slope", "offset", "gain") if rng.random() < 0.5}
            rows.append((device, no, column, action, changes if action == "change" else None))
            outcome = "done"
            if action == "add":
                outcome = "duplicate" if column in state else "done"
                state.setdefault(column, {"slope": None, "offset": 0.0, "gain": 1.0})
            elif column not in state:
                outcome = "unknown"
            elif action == "remove":
                del state[column]
            elif any(v not in texts[:3] for v in changes.values()):
                outcome = "not a number"
            else:
                state[column] = state[column] | {p: float(v) for p, v in changes.items()}
            now = state.get(column, {})
            want[device, no] = (outcome, now.get("slope"), now.get("offset"), now.get("gain"))
        final |= {(device, c): tuple(v.values()) for c, v in state.items()}
    edits = spark.createDataFrame(rows, "device_id long, edit_no long, column_name string, action string, changes map<string,string>")
    log = edit_log(edits)
    assert {(r.device_id, r.edit_no): (r.outcome, r.slope, r.offset, r.gain) for r in log.collect()} == want
    assert {(r.device_id, r.column_name): (r.slope, r.offset, r.gain) for r in sets_after(log).collect()} == final


def test_reduced_lines(spark):
    rng = random.Random(2)
    start, rows, want = dt.datetime(2026, 3, 1), [], set()
    for plot, n in ((1, 400), (2, 1), (3, 12), (4, 300)):
        times = sorted(rng.sample(range(10_000_000), n))
        values = [None if rng.random() < 0.3 or plot == 4 and i < 100 else float(rng.randrange(-4, 5)) for i in range(n)]
        rows += [(plot, "c", 1, start + dt.timedelta(microseconds=t), i, v) for i, (t, v) in enumerate(zip(times, values))]
        columns = defaultdict(list)
        for i, t in enumerate(times):
            columns[min(9, 10 * (t - times[0]) // (times[-1] - times[0])) if n > 1 else 0].append(i)
        for pixel, members in columns.items():
            known = [i for i in members if values[i] is not None]
            if known:
                kept = {known[0], known[-1], min(known, key=lambda i: (values[i], i)), min(known, key=lambda i: (-values[i], i))}
                for i in kept:
                    gap = i == known[0] and i > 0 and values[i - 1] is None
                    want.add((plot, rows[len(rows) - n + i][3], pixel, values[i], gap))
    df = spark.createDataFrame(rows, "plot_id long, channel string, position int, ts timestamp_ntz, row_no long, value double")
    got = [(r.plot_id, r.ts, r.pixel, r.value, r.gap_before) for r in reduce_lines(df, pixels=10).collect()]
    assert len(got) == len(set(got)) and set(got) == want
