"""The corpus pipeline from documents to batches on small made-up tables."""

import random

import corpus_pipeline
from test_row_operators import speech


def test_stages_in_a_row(spark, tmp_path):
    rng = random.Random(8)
    text = lambda t: " ".join(w + str(rng.randrange(99)) for w in speech(rng, t, 80).split())
    rows = [(i, text(t), t, "s", 0) for i, t in enumerate(["north", "south"] * 20)]
    leak = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(25))
    rows += [(40, rows[0][1], "north", "s", 0), (41, text("north") + leak, "north", "s", 0), (42, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(40))
