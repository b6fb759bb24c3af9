"""Near-duplicate documents by SimHash, compared in bit-sliced form.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles. Fingerprints within a few bits of each other are linked, and linked
documents form a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorweave.llm.common import connected_components, read_corpus, text_buffer
from sensorweave.session import materialize

SEED = 42

#: Distinct fingerprints compared in one task at most, per side.
BLOCK = 8192


def simhash(text: bytes, words: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Shingles are ``words`` neighbouring words joined by one space, repeats included;
    a shorter text is one shingle, and a text without words has fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    n = max(1, len(tokens) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[len(ends) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    # Sums of up to 255 bits fit a byte.
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    for low in range(0, n, 255):
        ones += np.add.reduce(bits[low : low + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: str, words: int) -> Column:
    """SimHash of a text column as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        data, starts = text_buffer(texts)
        values = [simhash(data[a:b].tobytes(), words) for a, b in zip(starts[:-1], starts[1:])]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return hashed(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes; plane b holds bit b of all values, 64 values to a machine word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _exceeded(digits: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the counters above ``radius``; ``digits`` are their binary digits, lowest first."""
    more, same = over.copy(), ~over
    for d in range(len(digits) - 1, -1, -1):
        if radius >> d & 1:
            same &= digits[d]
        else:
            more |= same & digits[d]
            same &= ~digits[d]
    return more


def near_pairs(queries: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, value) of all pairs at most ``radius`` bits apart.

    Each machine word counts the differing bits of 64 values at once. Planes come in
    pairs: a full adder folds both into the lowest digit of the counters, and one carry
    moves up the higher digits. A carry out of the last digit is remembered. After half
    of the planes, words whose 64 values all exceed the radius are abandoned.
    """
    query, word = np.divmod(np.arange(len(queries) * planes.shape[1]), max(planes.shape[1], 1))
    shape = len(queries), planes.shape[1]
    digits = [np.zeros(shape, np.uint64) for _ in range(max(radius, 1).bit_length())]
    over = np.zeros(shape, np.uint64)
    flip = [np.where(queries >> np.uint64(b) & np.uint64(1), ~np.uint64(0), np.uint64(0)) for b in range(64)]

    def difference(b: int) -> np.ndarray:
        if over.ndim == 2:
            return flip[b][:, None] ^ planes[b]
        return flip[b][query] ^ planes[b][word]

    for b in range(0, 64, 2):
        if b == 32:
            keep = np.flatnonzero(_exceeded(digits, over, radius).ravel() != ~np.uint64(0))
            query, word, over = query[keep], word[keep], over.ravel()[keep]
            digits = [d.ravel()[keep] for d in digits]
        x, y = difference(b), difference(b + 1)
        half = digits[0] ^ x
        carry = (digits[0] & x) | (half & y)
        digits[0] = half ^ y
        for d in range(1, len(digits)):
            digits[d], carry = digits[d] ^ carry, digits[d] & carry
        over |= carry
    near = ~_exceeded(digits, over, radius)
    at, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return query[at], word[at] * 64 + bit


def group_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links joining near fingerprints of two blocks (or of one, given twice).

    Groups are merged as pairs are found, and each value is linked once, to the root of
    its group: a block never gives more links than it has values.
    """
    values = np.concatenate([left, right])
    root, planes = np.arange(len(values)), bit_planes(right)
    step = max(1, 65536 // max(planes.shape[1], 1))
    for low in range(0, len(left), step):
        i, j = near_pairs(left[low : low + step], planes, radius)
        real = j < len(right)
        a, b = root[i[real] + low], root[j[real] + len(left)]
        for x, y in np.unique(np.stack([a, b], axis=1)[a != b], axis=0).tolist():
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def _link_cell(radius: int):
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        values, first = cell["fp"].to_numpy().view(np.uint64), cell["first"].to_numpy()
        left, right = (values[first], values[~first]) if not first.all() else (values, values)
        a, b = group_links(left, right, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).query("a != b")

    return link


def near_links(distinct: DataFrame, radius: int, target: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Cut into radius + s bands, two such fingerprints agree on at least s whole bands.
    Every choice of s bands is a grouping key, so each near pair meets in some group.
    As many key bits are used as keep groups near ``target`` values. A group larger than
    a block is cut into slices, and every pair of slices is compared as a cell of its own.
    """
    bits = max(0, int(np.ceil(np.log2(max(distinct.count(), 1) / target))))
    same = next((s for s in range(1, 65 - radius) if s * (64 // (radius + s)) >= bits), 1)
    width = 64 // (radius + same)
    take = -(-bits // same)

    def key(bands: tuple[int, ...]) -> Column:
        parts = [F.shiftrightunsigned("fp", width * b).bitwiseAND(2**take - 1) for b in bands]
        return F.struct(F.lit(",".join(map(str, bands))).alias("bands"), F.array(*parts).alias("bits"))

    keys = F.array(*[key(bands) for bands in combinations(range(radius + same), same)])
    dealt = distinct.select("fp", F.explode(keys).alias("key"))
    sizes = dealt.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    placed = dealt.join(sizes.where("slices > 1"), "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), "slices").cast("int")
    cells = placed.select("fp", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    cells = cells.select(
        "fp", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") <= F.col("other")).alias("first")
    )
    return cells.groupBy("key", "i", "j").applyInPandas(_link_cell(radius), "a bigint, b bigint")


def near_groups(rows: DataFrame, row_id: str, radius: int) -> DataFrame:
    """Smallest ``row_id`` of the group of every fingerprint: ``(fp, component_id)``.

    ``rows`` has ``row_id`` and ``fp``. Equal fingerprints count once, and groups are
    the connected components of the links between different ones.
    """
    distinct = materialize(rows.groupBy("fp").agg(F.min(row_id).alias("least")))
    groups = connected_components(near_links(distinct, radius), "a", "b")
    known = distinct.join(groups, distinct.fp == groups.node, "left").select("fp", "least", F.coalesce("component", "fp").alias("group"))
    best = known.groupBy("group").agg(F.min("least").alias("component_id"))
    return known.join(best, "group").select("fp", "component_id")


def simhash_components(df: DataFrame, row_id: str, text: str, words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every row: ``row_id, fp, component_id``.

    The component is the smallest id reachable over fingerprints at most ``radius`` bits
    apart. Null and empty texts have fingerprint zero and are linked like any other.
    Null ids get a component but never name one, unless all ids of the group are null.
    """
    rows = materialize(df.select(row_id, fingerprint(text, words).alias("fp")))
    return rows.join(near_groups(rows, row_id, radius), "fp").select(row_id, "fp", "component_id")


def drop_near_duplicates(df: DataFrame, row_id: str, text: str, words: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Rows with null ids stay only where no row of the group has one. Rows that share the
    smallest id are told apart by a hash of the whole row, and of equal rows one stays.
    """
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    key = F.struct(F.col(row_id).isNull().alias("unnamed"), F.col(row_id).alias("id"), whole.alias("row"))
    rows = materialize(df.select(key.alias("key"), fingerprint(text, words).alias("fp")))
    groups = near_groups(rows, "key", radius)
    kept = groups.select(F.col("component_id").alias("_key")).distinct()
    found = df.withColumn("_key", key).join(kept, "_key")
    copy = F.row_number().over(W.partitionBy("_key").orderBy("_key"))
    return found.withColumn("_copy", copy).where("_copy = 1").select(*[F.col(f"`{c}`") for c in df.columns])


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = simhash_components(read_corpus(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
