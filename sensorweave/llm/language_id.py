"""Language identification with a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of text, the strongest
response of each filter in a window is kept, and a softmax layer turns them into
languages. The network is trained in numpy on labelled text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import id_remainder, read_corpus, sample_texts, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8

#: Language of a text without any letter.
UNDETERMINED = "und"


def _folded_bytes() -> np.ndarray:
    """Byte classes: 0 padding, 1 digits, 2 other ASCII, 3-28 letters a-z in either case, then 128 high bytes."""
    table = np.full(256, 2, np.int32)
    table[ord("0") : ord("9") + 1] = 1
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(3, 29)
    table[128:] = np.arange(29, 157)
    return table


FOLD = _folded_bytes()
CLASSES = 157


@dataclass
class ByteNetwork:
    """Weights: per filter width an array (offset, byte class, filter), its bias, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def cut_windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of all windows of a batch of texts.

    Windows of a text follow each other without gaps, so every byte is read. An empty
    text has no window.
    """
    counts = -(-np.diff(starts) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[row] + inside * WINDOW
    return first, np.minimum(first + WINDOW, starts[row + 1]), row


def byte_classes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Byte classes of windows, padded with zeros after their end."""
    place = first[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    return np.where(place < end[:, None], FOLD[data.take(place, mode="clip")], 0)


def _pair_tables(net: ByteNetwork) -> tuple[np.ndarray, np.ndarray]:
    """Responses of all filters to a pair of neighbouring classes.

    A filter response is a sum over its bytes, so it is looked up by pairs: the first
    table holds bytes 1 and 2 of every filter, the second bytes 3 and 4.
    """
    two, three, four = net.filters
    first = np.concatenate([w[0][:, None] + w[1][None] for w in (two, three, four)], axis=2)
    first += net.bias
    second = np.concatenate([np.broadcast_to(three[2][:, None], (CLASSES, CLASSES, FILTERS)), four[2][:, None] + four[3][None]], axis=2)
    flat = lambda t: np.ascontiguousarray(t.reshape(CLASSES * CLASSES, -1), np.float32)
    return flat(first), flat(second)


def window_scores(net: ByteNetwork, tables: tuple[np.ndarray, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Log-probability of every language for each window."""
    first, second = tables
    pair = windows[:, :-1] * CLASSES + windows[:, 1:]
    response = first.take(pair[:, :WINDOW], axis=0, mode="clip")
    response[:, :, FILTERS:] += second.take(pair[:, 2 : WINDOW + 2], axis=0, mode="clip")
    out = np.maximum(response.max(axis=1), 0) @ net.dense + net.dense_bias
    out -= out.max(axis=1, keepdims=True)
    return out - np.log(np.exp(out).sum(axis=1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on windows of byte classes; the same input gives the same network.

    Max pooling passes the gradient only to the window position that won, so each step
    changes the weights of the few bytes under the winning filters.
    """
    rng = np.random.default_rng(seed)
    shapes = [(w, CLASSES, FILTERS) for w in WIDTHS]
    params = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    params += [np.zeros(len(WIDTHS) * FILTERS, np.float32)]
    params += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), 64)
        x, y = windows[pick], labels[pick]
        pooled, won = [], []
        for w, filters in zip(WIDTHS, params):
            response = sum(filters[k][x[:, k : k + WINDOW]] for k in range(w))
            won.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, won[-1][:, None], axis=1)[:, 0])
        before = np.concatenate(pooled, axis=1) + params[-3]
        hidden = np.maximum(before, 0)
        out = hidden @ params[-2] + params[-1]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        out /= out.sum(axis=1, keepdims=True)
        out[np.arange(len(y)), y] -= 1
        out /= len(y)
        back = (out @ params[-2].T) * (before > 0)
        grads = [np.zeros_like(p) for p in params]
        grads[-1], grads[-2], grads[-3] = out.sum(axis=0), hidden.T @ out, back.sum(axis=0)
        for g, w, place, part in zip(grads, WIDTHS, won, np.split(back, len(WIDTHS), axis=1)):
            for k in range(w):
                np.add.at(g[k], (np.take_along_axis(x, place + k, axis=1), np.arange(FILTERS)), part)
        for p, g, m, v in zip(params, grads, mean, square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, params[: len(WIDTHS)], *params[len(WIDTHS) :])


def labelled_windows(df: DataFrame, text: str, label: str, per_label: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Training windows of about ``per_label`` distinct texts of each label, up to four from anywhere in a text.

    Texts are chosen by their hash, with a chance that keeps each label near the
    bound, so the driver holds a bounded sample whatever the input.
    """
    known = df.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text <> '' and label is not null")
    languages = sorted(r["label"] for r in known.select("label").distinct().collect())
    chosen = sample_texts(known, "text", "label", per_label)

    def pick(batches):
        for batch in batches:
            data, starts = text_buffer(batch["text"])
            first, end, row = cut_windows(starts)
            order = np.lexsort((np.random.default_rng(len(data)).random(len(row)), row))
            keep = order[np.arange(len(row)) - np.searchsorted(row, row) < 4]
            windows = byte_classes(data, first[keep], end[keep]).astype(np.uint8)
            labels = batch["label"].take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in windows], pa.binary()), labels], ["window", "label"])

    sample = chosen.mapInArrow(pick, "window binary, label string").toPandas().sort_values(["label", "window"])
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(len(sample), WINDOW + max(WIDTHS) - 1).astype(np.int32)
    return windows, np.searchsorted(languages, sample["label"]), languages


def predict_language(net: ByteNetwork, df: DataFrame, text: str) -> Column:
    """Struct ``(lang, score)`` of a text column, from all windows of the whole text.

    The language with the highest mean log-probability over the windows wins, and the
    score is its share among all languages. A text that is null or has no letter is
    ``und`` with score 1.
    """
    shared = df.sparkSession.sparkContext.broadcast((net, _pair_tables(net)))

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        model, tables = shared.value
        data, starts = text_buffer(texts)
        total = np.zeros((len(texts), len(model.languages)))
        first, end, row = cut_windows(starts)
        for low in range(0, len(row), 16):
            part = slice(low, low + 16)
            windows = byte_classes(data, first[part], end[part])
            np.add.at(total, row[part], window_scores(model, tables, windows))
        total /= np.maximum(-(-np.diff(starts) // WINDOW), 1)[:, None]
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [pc.if_else(letters, names, UNDETERMINED), pc.if_else(letters, pa.array(share), 1.0)], ["lang", "score"]
        )

    return predicted(text)


def identify_documents(spark: SparkSession, folder: str, per_label: int = 1500) -> DataFrame:
    """Language of every document; a quarter of the rows is held out from learning.

    Without any labelled text, every document is ``und`` with score 0.
    """
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 4) == 2
    windows, labels, languages = labelled_windows(docs.where(~held_out), "text", "lang", per_label)
    if not languages:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train(windows, labels, languages)
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(net, docs, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(df: DataFrame, text: str, label: str, least: float = 0.5, per_label: int = 1500) -> DataFrame:
    """Rows whose text is in one of the languages labelled in ``df``.

    Rows without a letter go, and so do rows where no language reaches the score
    ``least``. Without any labelled text there is nothing to compare with, and every row
    with a letter stays.
    """
    windows, labels, languages = labelled_windows(df, text, label, per_label)
    if not languages:
        return df.where(F.regexp_like(text, F.lit(r"\p{L}")))
    net = train(windows, labels, languages)
    found = df.withColumn("_language", predict_language(net, df, text))
    return found.where((F.col("_language.lang") != UNDETERMINED) & (F.col("_language.score") >= least)).drop("_language")
