"""CSV ingest plans against the plain-Python version of the same rules."""

import pytest
from bruteforce_ingest import ingest as brute_ingest
from compare import data_dir

from sensorweave.plans.ingest import build_ingest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_matches_bruteforce(spark, scale):
    folder = data_dir(scale)
    ing = build_ingest(spark, folder)
    got = {(r.device_id, r.ts, r.column_name): r.value for r in ing.ingested().collect()}
    want, left_out = brute_ingest(folder)
    assert {r.device_id for r in ing.left_out.collect()} == left_out
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12)
