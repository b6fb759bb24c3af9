"""SimHash groups, exact search and repeated passages against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from sensorweave.llm import simhash_dedup, suffix_dedup, topk_search

WORDS = "the of and river stone light under over green house seven paper cloud winter sound".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, periodic text, nulls and very short rows."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 30)
    rows = [base, base, base.replace("river", "lake", 1), base + " end", None, "", "a", "x" * 350, "ab" * 200]
    rows += [prose(rng, 40) + " " + passage + " " + prose(rng, 10) for _ in range(4)]
    rows += ["é" * 130, "ü" + "é" * 130, "Straße " * 30] + [prose(rng, 60) for _ in range(10)]
    return list(enumerate(rows))


def reference_simhash(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_simhash_groups_match_all_pairs(spark, texts):
    df = spark.createDataFrame(texts, "id long, text string")
    got = {r["id"]: r for r in simhash_dedup.simhash_components(df, "id", "text").collect()}
    want = [reference_simhash(t, 4) for _, t in texts]
    assert [got[i]["fp"] & (2**64 - 1) for i, _ in texts] == want
    assert [got[i]["component_id"] for i, _ in texts] == components(want, 4)


def test_bit_sliced_pairs_match_bit_counts():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 6), dtype=np.uint64)
    values = np.unique(np.bitwise_xor.reduce(np.where(rng.random((300, 6)) < 0.5, flips, 0), axis=1) ^ rng.choice(centre, 300))
    for radius in (0, 1, 3, 4, 7):
        i, j = simhash_dedup.near_pairs(values, simhash_dedup.bit_planes(values), radius)
        want = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
        inside = j < len(values)
        assert sorted(zip(i[inside].tolist(), j[inside].tolist())) == sorted(map(tuple, want.tolist()))


def test_large_groups_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 4)
    values = [1 << b for b in range(20)] + [(1 << 40) - 1]
    links = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4).collect()
    group = {v: v for v in values}
    for a, b in links:
        group = {v: group[b] if g == group[a] else g for v, g in group.items()}
    assert len(set(group.values())) == 2


def test_one_row_of_each_group_stays(spark, texts):
    """Extra columns keep their values, and rows without id or with equal ids are told apart."""
    rows = [(i, t, i * 2) for i, t in texts] + [(0, texts[0][1], 0), (None, texts[0][1], 7), (None, prose(random.Random(9), 50), 8)]
    df = spark.createDataFrame(rows, "id long, text string, fp long")
    kept = simhash_dedup.drop_near_duplicates(df, "id", "text").collect()
    groups = components([reference_simhash(t, 4) for _, t in texts], 4)
    assert sorted(r["id"] for r in kept if r["id"] is not None) == sorted(set(groups))
    assert [r["fp"] for r in kept if r["id"] is None] == [8]
    assert simhash_dedup.drop_near_duplicates(df.limit(0), "id", "text").count() == 0


def reference_cut(texts):
    seen, out = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = 1
            seen.add(data[j : j + 100])
        left = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (left, int((np.diff(np.append(0, gone)) == 1).sum()))
    return out


@pytest.mark.parametrize("hot", [50_000, 1])
def test_repeated_passages_match_all_windows(spark, texts, hot):
    df = spark.createDataFrame(texts, "id long, text string")
    want = reference_cut(texts)
    rows = suffix_dedup.repeated_passages(df, "id", "text", hot).collect()
    assert len(rows) == len(texts)
    for row in rows:
        left = suffix_dedup.cut_spans(row["text"].encode(), [s.asDict() for s in row["spans"]])
        assert (left, len(row["spans"])) == want[row["doc"]]


def test_windows_end_with_their_text():
    """Texts that end just after a block, and short last texts."""
    rng = np.random.default_rng(7)
    block = suffix_dedup._BLOCK
    for sizes in ([block + 50, 300], [block + 98, 40], [block - 5, 60, 30, 500], [200, 60], [130, 0, 99, 100]):
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, first, count, row = suffix_dedup.window_runs(rng.integers(97, 123, starts[-1]).astype(np.uint8), starts)
        assert (first + count + 99 <= starts[row + 1]).all()
        assert np.bincount(row, count, len(sizes)).tolist() == [max(0, n - 99) for n in sizes]


def test_cut_texts_stay_valid(spark, texts):
    passage = prose(random.Random(11), 30)
    extra = [(3, "other text"), (3, "twice " + passage), (None, "x" * 350), (None, "later " + passage), (None, "new " + "y" * 99)]
    df = spark.createDataFrame([*texts, *extra], "id long, text string")
    cut = suffix_dedup.cut_repeated(df, "id", "text")
    assert cut.count() == len(texts) + len(extra)
    assert cut.where("id = 1").first()["text"] == ""
    assert cut.where("id = 4").first()["text"] is None
    assert sorted(r["text"] for r in cut.where("id is null").collect()) == ["", "later", "new " + "y" * 99]
    assert "twice " + passage not in [r["text"] for r in cut.where("id is null").collect()]
    assert {"other text", "twice " + passage} <= {r["text"] for r in cut.where("id = 3").collect()}


def test_suffix_order():
    rng = random.Random(2)
    for letters in (b"a", b"ab", b"abc\xff", bytes(range(256))):
        text = bytes(rng.choice(letters) for _ in range(500))
        order = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8))
        assert sorted(order) == list(range(500))
        prefixes = [text[i : i + 100] for i in order]
        assert prefixes == sorted(prefixes)


def test_empty_corpus(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert suffix_dedup.repeated_passages(df, "id", "text").count() == 0
    assert simhash_dedup.simhash_components(df, "id", "text").count() == 0


def test_repeated_query_rows_leave_all_neighbours(spark):
    """Copies of the query's own row are long and would set too high a bound."""
    rows = [(0, [100] * 16)] * 12 + [(i, [i] * 16) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk_search.nearest_by_inner_product(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == list(range(30, 20, -1))


def test_search_matches_full_scores(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 20))
    x[50:80] = x[7]
    rows = [(int(i), [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [(300, None), (400, [1.0, float("nan")] + [0.0] * 18), (500, [None] * 20), (None, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", topk_search.scaled_vector("e").alias("vector"))
    got = topk_search.nearest_by_inner_product(df, df.where("vec_id % 7 = 0"), query_rows=16, candidate_rows=64).collect()
    v = np.floor(1024 * x).astype(np.int64)
    want = []
    for q in range(0, 300, 7):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:10]
        want += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_kept_text_hash_is_of_the_rest():
    spans = [{"from": 1, "to": 3}, {"from": 5, "to": 6}]
    assert hashlib.sha256(suffix_dedup.cut_spans(b"abcdefg", spans)).digest() == hashlib.sha256(b"adeg").digest()


def test_rows_with_equal_or_no_ids_are_cut_too(spark, tmp_path):
    """The passage is made up for the test."""
    passage = "shared passage number one " * 6
    rows = [(1, passage), (1, passage), (None, "x" + passage), (None, None), (2, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = suffix_dedup.deduplicate_documents(spark, str(tmp_path)).collect()
    assert [r["doc_id"] for r in got].count(None) == 2 and len(got) == 5
    assert sum(r["n_bytes"] for r in got) == 3 * len(passage) + 1
    # The first copy keeps one period; of the last row only its first letter and the end of a window stay.
    assert sum(r["n_removed"] == r["n_bytes"] > 0 for r in got) == 1
