"""Removal of repeated passages with suffix arrays, exact to the byte.

A passage is repeated when a string of ``LENGTH`` bytes also starts earlier in the
corpus. Every such window has a key, the lowest hash of the grams inside it, so equal
windows always meet under one key. Only text whose key occurs more than once is
gathered. There a suffix array puts equal windows next to each other, and all but the
first are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import delete_finished_shuffles, read_corpus, text_buffer
from sensorweave.session import materialize

LENGTH = 100
GRAM = 32

#: Text sorted in one suffix array, in bytes on average.
GROUP_BYTES = 2_000_000

#: A key with more occurrences is split by the content of its windows.
HOT = 50_000

#: Stands between the pieces of a suffix array; never part of UTF-8 text.
BREAK = 0xFF

_BYTE_HASH = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 17


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position, doubling the hashed length in each step."""
    h, factor, span = _BYTE_HASH[data], _FACTOR, 1
    with np.errstate(over="ignore"):
        while span < GRAM:
            h = h[:-span] * factor + h[span:]
            factor, span = factor * factor, span * 2
        h ^= h >> np.uint64(29)
        h *= _FACTOR
        h ^= h >> np.uint64(32)
    return h


def window_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same lowest gram: ``key, first, count, row``.

    A window belongs to the leftmost gram with the lowest hash inside it, which only
    depends on its own bytes. Windows never cross two texts. Work goes block by block, and
    a run may be cut at the end of a block.
    """
    parts = []
    for low in range(0, len(data) - LENGTH + 1, _BLOCK):
        h = gram_hashes(data[low : low + _BLOCK + LENGTH - 1])
        # The upper bits of the hash, then the position, so that the leftmost gram wins.
        lowest = (h & ~np.uint64((1 << 18) - 1)) | np.arange(len(h), dtype=np.uint64)
        span, width = 1, LENGTH - GRAM + 1
        while span * 2 <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        lowest = np.minimum(lowest[: len(lowest) - (width - span)], lowest[width - span :])
        edges = starts[np.searchsorted(starts, low) : np.searchsorted(starts, low + len(lowest))] - low
        change = np.ones(len(lowest), bool)
        change[1:] = lowest[1:] != lowest[:-1]
        change[edges] = True
        first = np.flatnonzero(change)
        count = np.diff(np.append(first, len(lowest)))
        row = np.searchsorted(starts, first + low, "right") - 1
        # Windows that start in a text but end in the next one count for neither.
        count = np.minimum(count, starts[row + 1] - LENGTH + 1 - (first + low))
        inside = count > 0
        at = (lowest[first[inside]] & np.uint64((1 << 18) - 1)).astype(np.int64)
        parts.append((h[at].view(np.int64), first[inside] + low, count[inside], row[inside]))
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(p) for p in zip(*parts))


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` bytes, by two-stage sorting.

    Suffixes smaller than their successor are sorted directly, eight bytes at a time.
    All others follow by one scan over the buckets of first bytes: the predecessor of
    each suffix met is put next in its own bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    settled = np.flatnonzero(step)
    smaller = step[settled[np.searchsorted(settled, np.arange(n))]] > 0
    order = _sorted_directly(text, np.flatnonzero(smaller), depth)
    heads = np.searchsorted(text[order], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[n - 1]].append(np.array([n - 1]))
    result = []

    def scan(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        byte = text[before]
        before = before[np.argsort(byte, kind="stable")]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(byte, minlength=256))])
        for b in np.unique(byte).tolist():
            induced[b].append(before[bounds[b] : bounds[b + 1]])

    for b in range(256):
        at = 0
        while at < len(induced[b]):
            result.append(induced[b][at])
            scan(induced[b][at])
            at += 1
        direct = order[heads[b] : heads[b + 1]]
        if len(direct):
            result.append(direct)
            scan(direct)
    return np.concatenate(result)


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every position as one number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)]).astype(np.uint64)
    span = 1
    while span < 8:
        padded = padded[:-span] << np.uint64(8 * span) | padded[span:]
        span *= 2
    return padded


def _sorted_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    words = _words(text, depth)
    places = places[np.argsort(words[places])]
    tied, group = np.arange(len(places)), words[places]
    for shift in range(0, depth, 8):
        if shift:
            key = words[places[tied] + shift]
            order = np.lexsort((key, group))
            places[tied] = places[tied[order]]
            group, key = group[order], key[order]
            fresh = np.ones(len(tied), bool)
            fresh[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        else:
            fresh = np.ones(len(tied), bool)
            fresh[1:] = group[1:] != group[:-1]
        # Only suffixes that still equal a neighbour need more bytes.
        keep = ~fresh | ~np.append(fresh[1:], True)
        tied, group = tied[keep], np.cumsum(fresh)[keep]
        if not len(tied):
            break
    return places


def equal_before(text: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each suffix in ``order`` has a common prefix of at least ``length`` bytes with the one before."""
    words = _words(text, length)
    equal = np.arange(1, len(order))
    for shift in [*range(0, length - 7, 8), length - 8]:
        equal = equal[words[order[equal] + shift] == words[order[equal - 1] + shift]]
    out = np.zeros(len(order), bool)
    out[equal] = True
    return out


def first_windows(pieces: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the pieces that start nowhere earlier, as runs ``doc, start, count``."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    text = np.frombuffer(b"".join(p + bytes([BREAK]) for p in pieces), np.uint8)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = offset + LENGTH < sizes[piece]
    order = suffix_array(text)
    order = order[whole[order]]
    group = np.cumsum(~equal_before(text, order))
    place = piece[order]
    ranked = np.lexsort((start[place] + offset[order], doc[place], group))
    head = np.ones(len(order), bool)
    head[1:] = group[ranked[1:]] != group[ranked[:-1]]
    kept = np.sort(order[ranked[head]])
    new = np.ones(len(kept), bool)
    new[1:] = (np.diff(kept) > 1) | (np.diff(piece[kept]) > 0)
    first = np.flatnonzero(new)
    at = kept[first]
    return doc[piece[at]], start[piece[at]] + offset[at], np.diff(np.append(first, len(kept)))


def _first_in_group(group: pa.Table) -> pa.Table:
    """Windows kept in one group of keys; copies of a piece are dropped before sorting."""
    group = group.sort_by([("doc", "ascending"), ("start", "ascending")])
    keys, pieces = group["key"].to_pylist(), group["piece"].to_pylist()
    doc, start = group["doc"].to_numpy(), group["start"].to_numpy()
    first: dict[bytes, int] = {}
    for i, piece in enumerate(pieces):
        first.setdefault(piece, i)
    distinct: dict[int, int] = {}
    for i in first.values():
        distinct[keys[i]] = distinct.get(keys[i], 0) + 1
    alone = np.array([i for i in first.values() if distinct[keys[i]] == 1], np.int64)
    rest = np.array([i for i in first.values() if distinct[keys[i]] > 1], np.int64)
    found = first_windows([pieces[i] for i in rest], doc[rest], start[rest])
    count = np.array([len(pieces[i]) - LENGTH + 1 for i in alone], np.int64)
    columns = [np.concatenate(c) for c in zip((doc[alone], start[alone], count), found)]
    return pa.table(dict(zip(("doc", "start", "count"), columns)))


def _runs(batches):
    for batch in batches:
        key, first, count, row = window_runs(*(text := text_buffer(batch["text"])))
        doc = batch["doc"].take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), doc, pa.array(first - text[1][row]), pa.array(count)], ["key", "doc", "start", "count"]
        )


def _pieces(batches):
    """Text under every shared run. Windows of hot keys go one by one, under a key of their own ends."""
    for batch in batches:
        data, starts = text_buffer(batch["text"])
        row, runs = flat_lists(batch["runs"])
        order = np.lexsort((runs["start"], row))
        row, runs = row[order], {name: values[order] for name, values in runs.items()}
        begin = starts[row] + runs["start"]
        end = begin + runs["count"] + LENGTH - 1
        buffer, seen, last = data.tobytes(), set(), -1
        at, key, piece, hot = [], [], [], []
        for i, (r, a, b, k, h) in enumerate(zip(row.tolist(), begin.tolist(), end.tolist(), runs["key"].tolist(), runs["hot"].tolist())):
            if r != last:
                seen, last = set(), r
            cuts = [(a, b, k)]
            if h:
                grams, n = gram_hashes(data[a:b]), b - a - LENGTH + 1
                ends = (grams[:n] ^ (grams[LENGTH - GRAM :][:n] >> np.uint64(1))).view(np.int64).tolist()
                cuts = [(a + j, a + j + LENGTH, e) for j, e in enumerate(ends)]
            for x, y, k in cuts:
                text = buffer[x:y]
                # A later copy inside the same text is repeated anyway.
                if text not in seen:
                    seen.add(text)
                    at.append((i, x)), key.append(k), piece.append(text), hot.append(h)
        run, place = np.array(at, np.int64).reshape(-1, 2).T
        doc = batch["doc"].take(pa.array(row[run]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), doc, pa.array(place - starts[row[run]]), pa.array(piece, pa.binary()), pa.array(hot, pa.bool_())],
            ["key", "doc", "start", "piece", "hot"],
        )


def flat_lists(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row number and fields of all structs in a column of lists; null lists are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    row, items = pc.list_parent_indices(column), pc.list_flatten(column)
    fields = {f.name: items.field(f.name).to_numpy(zero_copy_only=False) for f in items.type}
    return row.to_numpy().astype(np.int64), fields


def removed_spans(starts: np.ndarray, runs: pa.Array, kept: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal removed spans of a batch of texts, as ``row, from, to``.

    Removed are the bytes under every shared window that is not kept. ``starts`` tells where each text begins.
    """
    change = np.zeros(starts[-1] + 1, np.int32)
    for sign, column in ((1, runs), (-1, kept)):
        row, part = flat_lists(column)
        begin = starts[row] + part["start"]
        np.add.at(change, begin, sign)
        np.add.at(change, begin + part["count"], -sign)
    repeated = np.flatnonzero(np.cumsum(change) > 0)
    row = np.searchsorted(starts, repeated, "right") - 1
    fresh = np.append(True, (np.diff(repeated) > LENGTH) | (np.diff(row) > 0))[: len(repeated)]
    first, last = repeated[fresh], repeated[np.append(fresh[1:], True)[: len(repeated)]]
    return row[fresh], first - starts[row[fresh]], last + LENGTH - starts[row[fresh]]


def repeated_passages(df: DataFrame, row_id: str, text: str, hot: int = HOT, carried: Column | None = None) -> DataFrame:
    """Every row with the spans to remove: ``doc, text, carried, spans`` (``spans`` holds from/to byte offsets).

    ``row_id`` must be an integer without nulls or repeats. ``carried`` is any value that should stay with
    its row. An empty table gives an empty table.
    """
    carried = F.lit(0) if carried is None else carried
    docs = df.select(F.col(row_id).cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).alias("text"), carried.alias("carried"))
    runs = docs.select("doc", "text").mapInArrow(_runs, "key bigint, doc bigint, start bigint, count bigint")
    # Written first, so that the join below can split the runs of a frequent key over several tasks.
    counts = runs.groupBy("key").agg(F.count("*").alias("n"))
    shared = materialize(counts.where("n > 1").select("key", (F.col("n") > hot).alias("hot")))
    delete_finished_shuffles(df.sparkSession)
    run = F.struct(F.col("start").cast("int").alias("start"), F.col("count").cast("int").alias("count"), "key", "hot")
    listed = materialize(runs.join(shared, "key").groupBy("doc").agg(F.collect_list(run).alias("runs")))
    delete_finished_shuffles(df.sparkSession)

    # Both uses of this join read all of its columns, so the texts are only moved once.
    texts = docs.join(listed, "doc", "left")
    pieces = texts.mapInArrow(_pieces, "key bigint, doc bigint, start bigint, piece binary, hot boolean")
    split = pieces.where("hot").groupBy("key", "piece").agg(F.min(F.struct("doc", "start")).alias("at"))
    pieces = pieces.where("not hot").drop("hot").unionByName(split.select("key", "at.doc", "at.start", "piece"))
    windows = listed.select(F.sum(F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["count"] + LENGTH))).first()[0]
    groups = max(1, -(-(windows or 0) // GROUP_BYTES))
    kept = (
        pieces.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"))
        .applyInArrow(_first_in_group, "doc bigint, start bigint, count bigint")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "count")).alias("kept"))
    )

    @F.arrow_udf("array<struct<from: bigint, to: bigint>>")
    def spans(sizes: pa.Array, runs: pa.Array, kept: pa.Array) -> pa.Array:
        starts = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
        row, begin, end = removed_spans(starts, runs, kept)
        offsets = np.searchsorted(row, np.arange(len(sizes) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([begin, end], ["from", "to"]))

    return texts.join(kept, "doc", "left").select("doc", "text", "carried", spans(F.octet_length("text"), "runs", "kept").alias("spans"))


def cut_spans(text: bytes, spans: list[dict]) -> bytes:
    """The bytes outside the spans, joined."""
    edges = [0, *(e for s in spans for e in (s["from"], s["to"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def cut_repeated(df: DataFrame, row_id: str, text: str) -> DataFrame:
    """The table with repeated passages cut from its texts; all rows and other columns stay.

    A cut never splits a character: spans that start or end inside one are narrowed to
    whole characters. Null texts stay null. Rows with equal ids come one after the other,
    and rows without id last.
    """
    rows = with_row_keys(df, row_id)

    @F.arrow_udf("string")
    def left(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = [t and cut_spans(t.encode(), whole_characters(t.encode(), s)).decode() for t, s in zip(texts.to_pylist(), spans.to_pylist())]
        return pa.array(out, pa.string())

    others = [F.col(f"`{c}`") for c in df.columns if c != text]
    found = repeated_passages(rows, "_key", text, carried=F.struct(F.col(f"`{text}`").isNull().alias("_no_text"), *others))
    whole = F.when(F.col("carried._no_text"), F.lit(None)).when(F.size("spans") == 0, F.col("text")).otherwise(left("text", "spans"))
    return found.select(*[whole.alias(c) if c == text else F.col("carried").getField(c).alias(c) for c in df.columns])


def with_row_keys(df: DataFrame, row_id: str) -> DataFrame:
    """The table with a ``_key`` of its own for every row, in the order of ``row_id``; rows without id come last."""
    if df.groupBy(row_id).count().where(F.col(row_id).isNull() | (F.col("count") > 1)).isEmpty():
        return df.withColumn("_key", F.col(row_id).cast("bigint"))
    # The second sort column spreads rows with equal ids over many tasks. Written, so that every row keeps its key.
    ordered = df.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last(row_id), "_row")
    return materialize(ordered.drop("_row").withColumn("_key", F.monotonically_increasing_id()))


def whole_characters(text: bytes, spans: list[dict] | None) -> list[dict]:
    """Spans narrowed to character borders, so that what is left is valid UTF-8."""
    out = []
    for span in spans or ():
        a, b = span["from"], span["to"]
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        out.append({"from": a, "to": b})
    return out


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, removed bytes and hash of what is left of every document."""
    docs = with_row_keys(read_corpus(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    found = repeated_passages(docs, "_key", "text", carried=F.col("doc_id"))

    @F.arrow_udf("string")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, starts = text_buffer(texts)
        rows = zip(starts[:-1], starts[1:], spans.to_pylist())
        return pa.array([hashlib.sha256(cut_spans(data[a:b].tobytes(), s)).hexdigest() for a, b, s in rows])

    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["to"] - s["from"])
    return found.select(
        F.col("carried").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        digest("text", "spans").alias("kept_sha256"),
    )
