"""Benchmark passages inside training text, found in spite of small edits.

By the q-gram lemma, a passage of m characters with at most e edits still shares
m - q + 1 - q * e of its q-grams with the original, all on neighbouring diagonals.
Shared q-grams are counted in overlapping diagonal bands, bands that reach the bound
are kept, and a banded alignment confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import read_corpus, row_slices, text_buffer
from sensorweave.session import materialize

Q = 8

#: Share of a passage's bytes that may be edited.
EDITS = 0.1

#: Benchmark text searched in one pass; its index takes about 25 times as much memory.
BLOCK_BYTES = 4_000_000

#: A q-gram that stands more often in the benchmark is common.
COMMON = 32

#: Pairs of a text position and a benchmark position looked at together.
PAIRS = 2_000_000

FOUND = "array<struct<item_id: bigint, edits: int, end: bigint>>"

_CHUNK = 1 << 18


def _folded() -> np.ndarray:
    """Bytes as they are compared: A-Z in lower case, all white space as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[9:14] = 32
    return table


FOLD = _folded()

#: Bytes of letters and digits, all of other scripts included.
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def grams(folded: np.ndarray, q: int = Q) -> np.ndarray:
    """The ``q`` bytes (at most 8) from every position as one number."""
    words, span = folded.astype(np.uint64), 1
    while span < q:
        # The last step may overlap, which keeps different bytes different.
        step = min(span, q - span)
        words, span = words[:-step] << np.uint64(8 * span) | words[step:], span + step
    return words


@dataclass
class PassageIndex:
    """Distinct q-grams of some benchmark texts in order, and a table that rules out most others.

    ``item`` and ``place`` list where q-gram g stands, from ``first[g]`` to ``first[g + 1]``.
    Text i belongs to the benchmark items ``ids[i]``.
    """

    q: int
    ids: list[list[int | None]]
    texts: list[np.ndarray]
    budget: np.ndarray
    needed: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray

    def slots(self, gram: np.ndarray) -> np.ndarray:
        bits = np.uint64(64 - (len(self.present) - 1).bit_length())
        return (gram * np.uint64(0x9E3779B97F4A7C15)) >> bits


Items = list[tuple[list[int | None], np.ndarray]]


def index_grams(items: Items, q: int, common: float = np.inf, least: int = 1) -> tuple[PassageIndex, Items]:
    """Index of the q-grams that stand at most ``common`` times in the items, and the items it can't serve.

    A match may owe some of its shared q-grams to common ones, so these are taken off the
    number it needs. An item that then needs fewer than ``least`` is left to another index.
    """
    size = np.array([len(t) for _, t in items], np.int64)
    budget = np.maximum(np.minimum((size * EDITS).astype(np.int64), (size - Q) // Q), 0)
    total = size - q + 1
    gram = np.concatenate([np.zeros(0, np.uint64), *(grams(t, q) for _, t in items)])
    item = np.repeat(np.arange(len(items)), total)
    place = np.arange(len(gram)) - np.repeat(np.cumsum(total) - total, total)
    _, which, count = np.unique(gram, return_inverse=True, return_counts=True)
    often = count[which] > common
    needed = total - q * budget - np.bincount(item[often], minlength=len(items))
    served = needed >= least
    order = np.argsort(gram, kind="stable")
    order = order[(served[item] & ~often)[order]]
    distinct, first = np.unique(gram[order], return_index=True)
    present = np.zeros(1 << max(10, (16 * len(order)).bit_length()), bool)
    ids, texts = [i for i, _ in items], [t for _, t in items]
    index = PassageIndex(q, ids, texts, budget, needed, distinct, np.append(first, len(order)), item[order], place[order], present)
    with np.errstate(over="ignore"):
        present[index.slots(index.gram)] = True
    return index, [items[i] for i in np.flatnonzero(~served)]


def build_indexes(items: list[tuple[list[int | None], str]], words: bool = True) -> list[PassageIndex]:
    """Indexes that together find all of the ``(ids, text)`` items; equal texts are searched once.

    The edit budget is a tenth of an item, or less where the lemma would ask for no shared
    q-gram. Phrases that many items share would pair every text that holds one with all of
    these items, so rare q-grams decide wherever they can: first of 8 bytes, then of 5 for
    items that consist of a shared phrase in large part. Only items with too little text of
    their own are searched by all their q-grams. Items under 8 bytes are searched as whole
    words, or left out without ``words``.
    """
    merged: dict[bytes, dict[int | None, None]] = {}
    for ids, text in items:
        folded = FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes()
        merged.setdefault(folded if len(folded) >= Q else folded.strip(), {}).update(dict.fromkeys(ids))
    folded = [(list(ids), np.frombuffer(t, np.uint8)) for t, ids in merged.items()]
    rare, left = index_grams([i for i in folded if len(i[1]) >= Q], Q, COMMON)
    short, left = index_grams(left, 5, COMMON, least=6)
    indexes = [rare, short, index_grams(left, Q)[0]]
    for size in range(1, Q) if words else ():
        indexes.append(index_grams([i for i in folded if len(i[1]) == size], size)[0])
    return [index for index in indexes if len(index.gram)]


def shared_grams(data: np.ndarray, starts: np.ndarray, index: PassageIndex) -> tuple[np.ndarray, np.ndarray]:
    """Text positions with a q-gram of the index that ends inside its text, and the number of that q-gram."""
    places, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(data) - index.q + 1, _CHUNK):
        gram = grams(FOLD[data[low : low + _CHUNK + index.q - 1]], index.q)
        with np.errstate(over="ignore"):
            at = np.flatnonzero(index.present[index.slots(gram)])
        found = np.minimum(np.searchsorted(index.gram, gram[at]), len(index.gram) - 1)
        real = index.gram[found] == gram[at]
        places.append(at[real] + low)
        numbers.append(found[real])
    place, number = np.concatenate(places), np.concatenate(numbers)
    inside = place + index.q <= starts[np.searchsorted(starts, place, "right")]
    return place[inside], number[inside]


def align(
    text: np.ndarray, low: np.ndarray, width: int, items: list[np.ndarray], budget: np.ndarray, floor: np.ndarray, top: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each item and any part of its band of the text, and where that part ends.

    Column k of a row stands for the diagonal ``low + k``. All candidates advance together,
    one item character per step; extra text characters are a running minimum along the row.
    Positions outside ``floor`` to ``top`` never match, and a candidate is given up once
    every diagonal is over its ``budget``.
    """
    size = np.array([len(i) for i in items])
    padded = np.zeros((len(items), size.max()), np.int16)
    for row, item in enumerate(items):
        padded[row, : len(item)] = item
    column = np.arange(width, dtype=np.int32)
    edits, end = budget + 1, np.zeros(len(items), np.int64)
    live, cost = np.arange(len(items)), np.zeros((len(items), width), np.int32)
    for step in range(size.max()):
        if step % 8 == 0:
            keep = (cost.min(axis=1) <= budget[live]) & (size[live] > step)
            live, cost = live[keep], cost[keep]
            if not len(live):
                break
        place = low[live, None] + column + step
        inside = (place >= floor[live, None]) & (place < top[live, None])
        seen = np.where(inside, FOLD[text.take(place, mode="clip")], -1)
        moved = cost + (seen != padded[live, step : step + 1])
        moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(moved - column, axis=1) + column
        done = np.flatnonzero(size[live] == step + 1)
        if len(done):
            best = cost[done].argmin(axis=1)
            edits[live[done]] = cost[done, best]
            end[live[done]] = low[live[done]] + best + step + 1
    return edits, end


def find_words(data: np.ndarray, starts: np.ndarray, index: PassageIndex) -> list[tuple[int, int, int, int]]:
    """Items as long as a q-gram that stand in a text as whole words: ``(row, item, 0, end byte)``, the first place of each."""
    place, number = shared_grams(data, starts, index)
    row = np.searchsorted(starts, place, "right") - 1
    end = place + index.q
    letter = lambda at: WORD[data.take(at, mode="clip")]
    joined = (place > starts[row]) & letter(place - 1) & letter(place)
    joined |= (end < starts[row + 1]) & letter(end) & letter(end - 1)
    row, item, end = row[~joined], index.item[index.first[number[~joined]]], end[~joined]
    _, first = np.unique(row * len(index.ids) + item, return_index=True)
    return [(int(row[k]), int(item[k]), 0, int(end[k] - starts[row[k]])) for k in first]


def find_similar(data: np.ndarray, starts: np.ndarray, index: PassageIndex) -> list[tuple[int, int, int, int]]:
    """Items found in a batch of texts: ``(row, item, edits, end byte)``, the best place of each item per row."""
    places, numbers = shared_grams(data, starts, index)
    copies = index.first[numbers + 1] - index.first[numbers]
    cut = np.searchsorted(places, starts)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    longest = max(map(len, index.texts))
    # Strips are one budget wide and a band is two neighbouring strips, so a drifting match lies inside one.
    step = np.maximum(index.budget, 1)
    for first, last in row_slices(np.append(0, np.cumsum(copies))[cut], PAIRS):
        part = slice(cut[first], cut[last])
        count, place = copies[part], np.repeat(places[part], copies[part])
        entry = np.arange(len(place)) - np.repeat(np.cumsum(count) - count - index.first[numbers[part]], count)
        row, item = np.searchsorted(starts, place, "right") - 1, index.item[entry]
        strip = (place - starts[row] - index.place[entry] + longest) // step[item]
        strips = int(strip.max(initial=0)) + 2
        key, count = np.unique((row * len(index.ids) + item) * strips + strip, return_counts=True)
        count[:-1] += np.where(np.diff(key) == 1, count[1:], 0)
        item, strip = key // strips % len(index.ids), key % strips
        kept = np.flatnonzero(count >= index.needed[item])
        row = key // strips // len(index.ids)
        for a in range(0, len(kept), 256):
            rows, items, bands = (x[kept[a : a + 256]] for x in (row, item, strip))
            spare = index.budget[items]
            low = starts[rows] + bands * step[items] - longest - spare
            width = int((2 * step[items] + 2 * spare).max()) + 1
            edits, end = align(data, low, width, [index.texts[i] for i in items], spare, starts[rows], starts[rows + 1])
            for r, i, e, z in zip(rows.tolist(), items.tolist(), edits.tolist(), end.tolist()):
                if e <= index.budget[i]:
                    best[r, i] = min(best.get((r, i), (e, z - int(starts[r]))), (e, z - int(starts[r])))
    return [(r, i, e, z) for (r, i), (e, z) in sorted(best.items())]


def passages(indexes: list[PassageIndex], df: DataFrame, text: str) -> Column:
    """Array of the benchmark items found in a text column; empty for null texts and clean ones."""
    shared = df.sparkSession.sparkContext.broadcast(indexes)

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        data, starts = text_buffer(texts)
        for index in shared.value if len(data) else ():
            find = find_words if len(index.texts[0]) < Q else find_similar
            for row, item, edits, end in find(data, starts, index):
                rows[row] += [{"item_id": i, "edits": edits, "end": end} for i in index.ids[item]]
        kind = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return found(text)


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, words: bool = True) -> Iterator[list[PassageIndex]]:
    """Indexes over parts of the benchmark, each small enough to broadcast; usually one part.

    Null texts are left out. An item without id is searched too and has a null id in the result.
    """
    known = benchmark.select(F.struct(F.col(item_id).cast("bigint").alias("id")).alias("id"), F.col(text).alias("text"))
    # In a struct, because sets leave out nulls.
    items = known.where("text is not null").groupBy("text").agg(F.collect_set("id").alias("ids"))
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("text").collect()
        yield build_indexes([([i["id"] for i in r["ids"]], r["text"]) for r in part], words)


def drop_contaminated(df: DataFrame, text: str, benchmark: DataFrame, item_id: str = "item_id", item: str = "text") -> DataFrame:
    """Rows whose text holds no benchmark passage; null texts stay, and with an empty benchmark all rows do.

    An item under 8 bytes, such as a one-word answer, is no sign of a leak and drops nothing.
    """
    for pass_no, index in enumerate(benchmark_blocks(benchmark, item_id, item, words=False)):
        df = (materialize(df) if pass_no else df).where(F.size(passages(index, df, text)) == 0)
    return df


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and the byte where it ends.

    Documents without a text hold none, and an empty table gives an empty result.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", F.lit(None).cast(FOUND).alias("found")).limit(0)
    for index in benchmark_blocks(read_corpus(spark, folder, "benchmark"), "item_id", "text"):
        found = found.union(docs.select("doc_id", passages(index, docs, "text")))
    return found.select("doc_id", F.inline("found"))
