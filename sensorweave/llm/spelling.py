"""Groups of words that are spelled almost alike, found over all words of a corpus.

Two words that differ by one inserted, deleted or replaced letter have letter multisets that
differ in two places at most. The letters are dealt into ``PARTS`` parts, so all but two parts
agree. Each word therefore gets one signature for every way to leave two parts out, and near
words share at least one of them. One edit also leaves the start or the end of a word as it
is, so both variants are part of the signatures. Words with an equal signature are joined and
then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.session import materialize

#: Basic Latin letters and those of western European languages.
LETTERS = "A-Za-zÀ-ÿ"

PARTS = 5

#: Letters from frequent to rare; they are dealt into the parts in turns, so that no part decides alone.
COMMON = "enaitohrsulcdmgpbfvwykqjxz"

#: A word's usual spelling is so many times as frequent.
RATIO = 10

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_counts(df: DataFrame, text: str, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words with at least ``shortest`` letters and ``least`` occurrences over all texts: ``word, n``.

    A word is a longest possible run of ``LETTERS``; only A to Z are lower-cased. Null texts have none.
    """
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches):
        for batch in batches:
            found = Counter()
            for value in batch["text"].to_pylist():
                # Lower-casing bytes only touches A to Z.
                found.update(find(value.encode().lower().decode()) if value else ())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = df.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def signature_hashes(words: list[str], ends: int) -> np.ndarray:
    """One row of signatures per word. ``ends`` letters at the start or end of a word are part of each."""
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = np.array([COMMON.find(chr(c)) if chr(c) in COMMON else c for c in range(256)])
    turn, at = divmod(place[np.minimum(codes, 255).astype(int)], PARTS)
    part = np.where(turn % 2, PARTS - 1 - at, at)
    value = _mixed(codes)
    with np.errstate(over="ignore"):
        parts = [np.add.reduceat(np.where(part == p, value, np.uint64(0)), starts) for p in range(PARTS)]
        edges = []
        for first in (starts, starts + sizes - ends):
            edge = np.full(len(words), len(edges) + 1, np.uint64)
            for i in range(ends):
                edge = _mixed(edge + codes[first + i])
            edges.append(edge)
        whole = sum(parts)
        left_out = [_mixed(whole - parts[a] - parts[b] + np.uint64(PARTS * a + b)) for a, b in combinations(range(PARTS), 2)]
        return np.stack([s + e for s in left_out for e in edges], axis=1).view(np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x + _FACTOR) * _FACTOR
        x = (x ^ (x >> np.uint64(31))) * _FACTOR
        return x ^ (x >> np.uint64(29))


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """All ordered pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct words of at least ``shortest`` letters and their ``n``. Returns ``word, n, near, near_n``.
    """
    ends = shortest // 2  # one edit cannot touch both ends of the shorter word

    @F.arrow_udf("array<bigint>")
    def signatures(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.int64()))
        rows = signature_hashes(column.to_pylist(), ends)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    signed = words.select("word", "n", F.explode(signatures("word")).alias("signature"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    close = (
        (F.col("word") < F.col("near"))
        & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)
    )
    found = materialize(signed.join(other, "signature").where(close).select("word", "n", "near", "near_n").distinct())
    return found.union(found.select("near", "near_n", "word", "n"))


def follow(links: DataFrame) -> DataFrame:
    """Last word of the chain that starts at each word: ``word, root``. ``links`` has one ``form`` per word, without circles.

    Every step joins the chains with themselves and doubles their length.
    """
    chains = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if chains.join(onward, "root", "left_semi").isEmpty():
            return chains
        chains = materialize(chains.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(words: DataFrame, shortest: int = 7) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has ``word`` (distinct, at least ``shortest`` letters) and its count ``n``. A word's
    ``form`` is its most frequent near word, the first in code-point order if tied, if that is at
    least ``RATIO`` times as frequent; ``root`` is where following the forms ends. Returns
    ``word, form, root, n, n_near, form_n``. An empty table gives an empty table.
    """
    words = materialize(words.select("word", "n"))
    top = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, shortest).groupBy("word", "n").agg(F.count("*").alias("n_near"), top.alias("top"))
    usual = -F.col("top.less") >= RATIO * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(usual, F.col("top.near")).alias("form"), F.when(usual, -F.col("top.less")).alias("form_n")))
    roots = follow(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n"
    )
