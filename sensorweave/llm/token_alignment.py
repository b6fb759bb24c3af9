"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Byte offsets where tokens of both end cut a text into groups, and all tokens inside a group
are linked. Most groups hold one token of each side with the same bytes. These are known
beforehand from the two vocabularies, so they are only counted, in a vector as long as the
vocabulary. Pairs from all other groups are counted by grouping them over the cluster.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.bpe_codec import BYTE_LEVEL_PATTERN, numbered, ranges, byte_letters, space_pieces
from sensorweave.llm.common import read_corpus, row_slices
from sensorweave.session import checkpoint_root, version_name

#: Text aligned at once, in bytes.
SLICE_BYTES = 1_000_000

#: So many of the most frequent pairs have their counts sent to every task; all others are joined.
FREQUENT = 1 << 18

_PAIRS = "array<struct<a: int, b: int, n: bigint>>"
LINKS = f"struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: binary, same: array<struct<a: int, n: bigint>>, other: {_PAIRS}>"


class TokenizerPair:
    """A byte-level vocabulary (A) and a SentencePiece model (B), from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.files = byte_level, pieces

    @classmethod
    def read(cls, byte_level: str, pieces: str) -> TokenizerPair:
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self):
        return self.files  # the libraries' own objects are built anew in each process

    def __setstate__(self, files):
        self.files = files

    @cached_property
    def names(self) -> list[bytes]:
        """Bytes of the A tokens, by id."""
        model, byte = json.loads(self.files[0])["model"], {c: b for b, c in enumerate(byte_letters())}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged) or sorted(model["vocab"].values()) != list(range(len(model["vocab"]))):
            raise ValueError("the ids of vocabulary A do not follow its merge list")
        return [bytes(byte[c] for c in t) for t in sorted(model["vocab"], key=model["vocab"].get)]

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks={t: i for i, t in enumerate(self.names)}, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def pieces(self) -> list[bytes]:
        """Bytes of the B tokens, by id."""
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return [bytes([int(t[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", t) else t.replace("▁", " ").encode() for t in names]

    @cached_property
    def same(self) -> np.ndarray:
        """For every A id the B id with the same bytes, else -1."""
        by_bytes = {}
        for i, t in enumerate(self.pieces):
            by_bytes[t] = i  # ordinary pieces follow the single bytes and win over them
        return np.array([by_bytes.get(t, -1) for t in self.names], np.int64)

    @cached_property
    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and starts of ``12,`` ``12|`` for the A ids, then of ``34,`` ``34;`` for the B ids."""
        parts = [b"%d%c" % (i, c) for n, ends in ((len(self.names), b",|"), (len(self.pieces), b",;")) for i in range(n) for c in ends]
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum(list(map(len, parts)))])


def align(pair: TokenizerPair, texts: list[str | None]) -> pa.StructArray:
    """Links of every text (see ``LINKS``).

    ``groups`` is the SHA-256 of all groups, written as ``a1,a2|b1;a3|b2``. ``same`` counts
    the links whose two tokens have the same bytes, ``other`` all others. A text has no tokens
    if it is null or empty, or if one side changes its bytes.
    """
    pieces = numbered()
    in_text = [np.fromiter(map(pieces.__getitem__, cut), np.int64, len(cut)) for cut in (space_pieces(" " + t) if t else [] for t in texts)]
    raw = [p.encode() for p in pieces]
    a_rows = [pair.a.encode_ordinary(p) for p in pieces]
    b_rows = pair.b.encode([p[1:] for p in pieces], num_threads=1) if pieces else []  # B puts the space in front itself
    sound = np.array([
        b"".join(map(pair.pieces.__getitem__, b)) == r == b"".join(map(pair.names.__getitem__, a)) for r, a, b in zip(raw, a_rows, b_rows)
    ], bool)

    size = np.array(list(map(len, pair.names)) + list(map(len, pair.pieces)), np.int64)
    sides = []
    for rows, shift in ((a_rows, 0), (b_rows, len(pair.names))):
        rows = [r if s else [] for r, s in zip(rows, sound)]
        ids = np.fromiter((i for r in rows for i in r), np.int64)
        sides.append((ids, np.repeat(np.arange(len(rows)), list(map(len, rows))), np.cumsum(size[ids + shift])))
    (a, a_piece, a_end), (b, b_piece, b_end) = sides
    ends = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
    n_a, n_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
    piece = a_piece[np.cumsum(n_a) - 1]

    # The fast path: one token on each side, and B's is the one known for A's.
    single = (n_a == 1) & (n_b == 1)
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    fast = single.copy()
    fast[single] = pair.same[a[first_a[single]]] == b[first_b[single]]
    width = len(pair.pieces)
    links = [(piece[fast], a[first_a[fast]] * width + b[first_b[fast]], np.ones(int(fast.sum()), np.int64))]
    # All other groups link every token of one side with every token of the other.
    (ga, ia, ka), (gb, ib, kb) = (_counted(g[~fast[g]], t[~fast[g]], width) for g, t, width in ((a_group, a, len(pair.names)), (b_group, b, width)))
    first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
    left, right = np.repeat(np.arange(len(ga)), last - first), ranges(first, last - first)
    links.append((piece[ga[left]], ia[left] * width + ib[right], ka[left] * kb[right]))
    owner, code, times = (np.concatenate(c) for c in zip(*links))
    order = np.argsort(owner, kind="stable")
    owner, code, times = owner[order], code[order], times[order]

    # From pieces to texts. One unsound piece leaves its text without tokens.
    kept = [row if sound[row].all() else row[:0] for row in in_text]
    text, part, repeats = _counted(np.repeat(np.arange(len(texts)), list(map(len, kept))), np.concatenate([np.zeros(0, np.int64), *kept]), len(raw))
    starts = np.searchsorted(owner, np.arange(len(raw) + 1))
    many = starts[part + 1] - starts[part]
    at = ranges(starts[part], many)
    codes, place = np.unique(code, return_inverse=True)
    key = np.repeat(text, many) * max(len(codes), 1) + place[at]
    key, where = np.unique(key, return_inverse=True)
    n = np.bincount(where, times[at] * np.repeat(repeats, many), len(key)).astype(np.int64)
    text_of, code = key // max(len(codes), 1), codes[key % max(len(codes), 1)] if len(codes) else key
    is_same = pair.same[code // width] == code % width

    def listed(chosen: np.ndarray, *names: str) -> pa.Array:
        fields = {"a": (code // width)[chosen].astype(np.int32), "b": (code % width)[chosen].astype(np.int32), "n": n[chosen]}
        items = pa.StructArray.from_arrays([pa.array(fields[f]) for f in names], list(names))
        return pa.ListArray.from_arrays(np.searchsorted(text_of[chosen], np.arange(len(texts) + 1)).astype(np.int32), items)

    def summed(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values[part] * repeats, len(texts)).astype(np.int64)

    per_piece = [np.bincount(a_piece, minlength=len(raw)), np.bincount(b_piece, minlength=len(raw)), np.bincount(piece, minlength=len(raw))]
    per_piece.append(np.bincount(piece, n_a * n_b, len(raw)).astype(np.int64))
    groups = _written(pair, a, a_group, b, b_group, piece, len(raw))
    digests = [hashlib.sha256(b"".join(map(groups.__getitem__, row.tolist()))[:-1]).digest() if len(row) else None for row in kept]
    columns = [*map(summed, per_piece), pa.array(digests, pa.binary()), listed(is_same, "a", "n"), listed(~is_same, "a", "b", "n")]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_a", "n_b", "n_groups", "n_links", "groups", "same", "other"])


def _counted(row: np.ndarray, value: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and value (below ``width``) in order, and how often each occurs."""
    key, n = np.unique(row * max(width, 1) + value, return_counts=True)
    return key // max(width, 1), key % max(width, 1), n


def _written(pair, a, a_group, b, b_group, piece, n_pieces: int) -> list[bytes]:
    """The groups of every piece as text, each closed by a semicolon."""
    text, at = pair.written
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
    part = np.concatenate([2 * a + last_a, 2 * (b + len(pair.names)) + last_b])
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    part, owner = part[order], piece[np.concatenate([a_group, b_group])[order]]
    data = text[ranges(at[part], at[part + 1] - at[part])].tobytes()
    ends = np.cumsum(np.bincount(owner, at[part + 1] - at[part], n_pieces)).astype(np.int64).tolist()
    return [data[x:y] for x, y in zip([0, *ends], ends)]


def token_links(spark: SparkSession, pair: TokenizerPair):
    """Column function: texts to their links (see :func:`align`)."""
    shared = spark.sparkContext.broadcast(pair)

    @F.arrow_udf(LINKS)
    def links(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        starts = np.concatenate([[0], np.cumsum([len(t) if t else 0 for t in rows], dtype=np.int64)])
        parts = [align(shared.value, rows[i:j]) for i, j in row_slices(starts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else align(shared.value, [])

    return links


def pair_counts(linked: DataFrame, links: str, same: np.ndarray) -> tuple[np.ndarray, DataFrame]:
    """How many rows hold each pair linked: a vector for pairs with the same bytes, by A id, and a table ``a, b, docs`` for others."""
    size = len(same)

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["a"].flatten(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["docs"])

    vectors = linked.select(F.col(f"{links}.same.a").alias("a")).mapInArrow(count, "docs array<bigint>")
    summed = vectors.select(F.posexplode("docs").alias("a", "docs")).where("docs > 0").groupBy("a").agg(F.sum("docs").alias("docs")).toPandas()
    known = np.zeros(size, np.int64)
    known[summed["a"]] = summed["docs"]
    pairs = linked.select(F.explode(f"{links}.other").alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("docs"))
    return known, pairs


def align_corpus(df: DataFrame, text: str, pair: TokenizerPair, keep: list[str] | None = None, links: str = "links") -> tuple[DataFrame, DataFrame]:
    """Align the two tokenizers over all rows.

    Returns the rows and the pairs. Rows have the columns ``keep`` (default: all) and a struct ``links``: that of
    :func:`align`, with ``n_best`` (links whose pair is the most frequent of its A token, ties
    included) and ``count_sum`` (row counts of the pairs, summed over the links). Pairs are
    ``a, b, docs``: in how many rows the two tokens are linked. Equal rows count one by one.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/token_alignment/{version_name()}"
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"), token_links(spark, pair)(F.col(f"`{text}`")).alias("links"))
    rows.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    linked = spark.read.parquet(f"{folder}/rows")
    known, pairs = pair_counts(linked, "links", pair.same)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # Vectors are as long as the vocabulary. The table of frequent pairs holds FREQUENT of them at most.
    best, top = known.copy(), pairs.groupBy("a").agg(F.max("docs").alias("docs")).toPandas()
    best[top["a"]] = np.maximum(best[top["a"]], top["docs"])
    steps = pairs.groupBy((F.length(F.bin("docs")) - 1).alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = 62, 0
    for step, n in steps:
        held += n
        if held > FREQUENT:
            break
        least = step
    often = pairs.where(F.col("docs") >= F.lit(1 << least)).toPandas().sort_values(["a", "b"])
    width = len(pair.pieces)
    shared = spark.sparkContext.broadcast((known, best, often["a"].to_numpy(np.int64) * width + often["b"].to_numpy(), often["docs"].to_numpy(np.int64)))

    @F.arrow_udf(f"struct<n_best: bigint, count_sum: bigint, rare: {_PAIRS}>")
    def scored(same: pa.Array, other: pa.Array) -> pa.Array:
        known, best, codes, docs = shared.value
        row, a, _, n = _fields(same)
        hits, total = np.bincount(row, n * (known[a] == best[a]), len(same)), _sums(row, n * known[a], len(same))
        row, a, b, n = _fields(other)
        code = a * width + b
        at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
        found = codes[at] == code if len(codes) else np.zeros(len(code), bool)
        count = docs[at[found]]
        hits += np.bincount(row[found], n[found] * (count == best[a[found]]), len(same))
        total += _sums(row[found], n[found] * count, len(same))
        rest = ~found
        items = pa.StructArray.from_arrays([pa.array(a[rest].astype(np.int32)), pa.array(b[rest].astype(np.int32)), pa.array(n[rest])], ["a", "b", "n"])
        rare = pa.ListArray.from_arrays(np.searchsorted(row[rest], np.arange(len(same) + 1)).astype(np.int32), items)
        return pa.StructArray.from_arrays([pa.array(hits.astype(np.int64)), pa.array(total), rare], ["n_best", "count_sum", "rare"])

    scores = linked.select("id", "row", "links", scored("links.same", "links.other").alias("s"))
    tops = spark.createDataFrame([(a, int(best[a])) for a in top["a"].tolist()], "a int, best bigint")
    rare = (
        linked.select("id", F.explode(scored("links.same", "links.other")["rare"]).alias("p"))
        .select("id", "p.*")
        .join(pairs.where(F.col("docs") < F.lit(1 << least)).join(tops, "a"), ["a", "b"])
        .groupBy("id")
        .agg(F.sum(F.when(F.col("docs") == F.col("best"), F.col("n")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("docs")).alias("more_sum"))
    )
    whole = scores.join(rare, "id", "left")
    out = F.struct(
        "links.*",
        (F.col("s.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("s.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
    same = spark.createDataFrame([(int(a), int(pair.same[a]), int(known[a])) for a in np.flatnonzero(known)], "a int, b int, docs bigint")
    return whole.select("row.*", out.alias(links)), pairs.unionByName(same)


def _fields(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Row number and fields ``a, b, n`` of all structs in a column of lists (``b`` may be absent)."""
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    items = lists.flatten()
    names = [f.name for f in items.type]
    a, b, n = (items.field(f).to_numpy().astype(np.int64) if f in names else None for f in "abn")
    return row, a, b, n


def _sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Exact sums of whole numbers per row; the rows are in order."""
    before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    edges = np.searchsorted(row, np.arange(rows + 1))
    return before[edges[1:]] - before[edges[:-1]]


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token, group and link counts of every document, and how common its links are in the corpus.

    ``tokenizers`` is the folder of tokenizer files (default: ``TOKENIZER_DIR``).
    """
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs, _ = align_corpus(read_corpus(spark, folder, "documents"), "text", TokenizerPair.read(*files), keep=["doc_id"])
    counts = [F.col(f"links.{c}").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return docs.select("doc_id", *counts, F.coalesce(F.lower(F.hex("links.groups")), F.lit("")).alias("groups_sha256"))
