"""Toxicity scores that see through obfuscated spelling.

Disguised words (``1d10t``, ``s.t.u.p.i.d``, ``i d i o t``, ``moooron``) are treated as
plain words sent through a noisy channel. Each character opens a few readings, and
the Viterbi path under a character language model of the corpus restores the word.
Restored and plain words are then scored together.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import id_remainder, read_corpus, sample_texts, text_buffer

#: Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "abcdefghijklmnopqrstuvwxyz",
}

#: Log-costs of the channel: a look-alike, a dropped sign, a dropped repeat, a masked letter.
SWAP, DROP, REPEAT, MASK = -1.0, -1.0, -1.5, -3.0

EDGE = b".,;:!?\"'()[]{}<>#%&$*+-_=/|~^`"
DISGUISED = re.compile(rb"[a-z\x80-\xff][0-9@$!|+(*._\-]+[a-z\x80-\xff]|^[0-9@$(][a-z]{2}|[a-z]{2}[0-9@$]$|([a-z])\1\1")
SPACED = re.compile(rb"(?<!\S)[a-z0-9@$!|+](?:[ \t][a-z0-9@$!|+]){3,}(?!\S)")
TRIPLE = re.compile(rb"([a-z])\1\1")
#: Deleting these bytes from a plain word leaves nothing.
PLAIN = bytes([*range(97, 123), *range(128, 256)])
#: Inflected forms are also seen as their first bytes.
STEM = 6

#: Signs that stand between words, never inside a disguised one.
BETWEEN = re.compile(rb"[^a-z0-9@$!|+(*._\-\x80-\xff]+")
#: A part this short next to such a sign is a piece of a word, as in "id/iot", and is read with its neighbours.
FRAGMENT = 3


@dataclass
class ToxicityModel:
    """Word weights, an intercept, and the character model (log-probability of a letter after two others)."""

    weights: dict[bytes, float]
    intercept: float
    letters: np.ndarray


def letter_model(df: DataFrame, text: str) -> np.ndarray:
    """Trigram log-probabilities over a-z and the word edge, counted over all texts.

    Every task counts its texts into one table of 27 x 27 x 27 numbers, and the tables are summed.
    """

    def count(batches):
        fold = np.zeros(256, np.int32)
        fold[97:123] = fold[65:91] = np.arange(1, 27)
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            data, starts = text_buffer(batch.column(0))
            for first in range(0, len(data), 1 << 20):
                c = fold[data[first : first + (1 << 20) + 2]]
                total += np.bincount((c[:-2] * 27 + c[1:-1]) * 27 + c[2:], minlength=27**3)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["gram", "n"])

    rows = df.select(text).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(27**3, 0.1)
    for gram, n in rows:
        counts[gram] += n
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: bytes, letters: np.ndarray) -> bytes:
    """Most likely plain word behind a disguised one, made of a-z only.

    States are the last two letters written. Every character is read as a letter it may
    stand for, or dropped when it is a sign or repeats the letter before it.
    """
    # Each path is a chain of letters from the last to the first, so long words take linear time.
    paths = {(0, 0): (0.0, None)}
    for char in word.decode("ascii", "ignore"):
        options = [(char, 0.0)] if char.isalpha() else [(c, MASK if char == "*" else SWAP) for c in LOOKALIKES.get(char, "")]
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for c, cost in options:
                code = ord(c) - 96
                value = score + cost + letters[a, b, code]
                if (b, code) not in step or value > step[b, code][0]:
                    step[b, code] = value, (c, text)
            if not char.isalnum() or (text and any(text[0] == c for c, _ in options)):
                value = score + (REPEAT if char.isalnum() else DROP)
                if (a, b) not in step or value > step[a, b][0]:
                    step[a, b] = value, text
        paths = step or paths
    _, text = max(((score + letters[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])
    out = []
    while text:
        c, text = text
        out.append(c)
    return "".join(reversed(out)).encode()


def spelled(word: bytes) -> re.Pattern[bytes]:
    """Pattern of a whole word with look-alikes for its letters and signs between them."""
    letters = []
    for c in word.decode("utf-8", "ignore"):
        signs = "".join(sign for sign, reads in LOOKALIKES.items() if c in reads)
        letters.append(b"[" + re.escape(c + signs).encode() + b"]" if c.isascii() else c.encode())
    return re.compile(rb"[._\-]*+".join(letters))


def unstretched(word: bytes) -> tuple[bytes, ...]:
    """A word as it is, and with letters that stand three times or more written once and twice."""
    return word, *(re.sub(rb"([a-z])\1\1+", letters, word) for letters in (rb"\1", rb"\1\1"))


def folded(word: bytes) -> bytes:
    """Form in which restored words are compared: doubled letters once, and l read as i."""
    return re.sub(rb"(.)\1+", rb"\1", word.replace(b"l", b"i"))


def unusual_rows(data: np.ndarray, starts: np.ndarray) -> set[int]:
    """Rows where a letter stands three times in a row, or single characters stand between spaces."""
    space, lower = data <= 32, data | 32
    triple = (lower[2:] == lower[1:-1]) & (lower[1:-1] == lower[:-2]) & (lower[2:] > 96) & (lower[2:] < 123)
    spaced = space[4:] & space[2:-2] & space[:-4] & ~(space[3:-1] | space[1:-3])
    places = np.concatenate([np.flatnonzero(triple), np.flatnonzero(spaced)])
    return set(np.unique(np.searchsorted(starts, places, "right") - 1).tolist())


def joined_fragments(token: bytes) -> list[bytes]:
    """Runs of parts between signs, cut where two parts that are longer than a fragment meet."""
    runs, start, last = [], 0, -1
    for sign in BETWEEN.finditer(token):
        size, after = sign.start() - max(last, 0), BETWEEN.search(token, sign.end())
        following = (after.start() if after else len(token)) - sign.end()
        if size > FRAGMENT < following:
            runs.append(token[start : sign.start()])
            start = sign.end()
        last = sign.end()
    return [*runs, token[start:]]


def word_set(text: bytes, unusual: bool = True) -> tuple[set[bytes], set[bytes]]:
    """Distinct words with their stems, and distinct disguised words, of a lower-cased text.

    Only ``unusual`` texts are searched for stretched and spaced-out words.
    """
    tokens = set(text.split())
    plain = {t for t in tokens if t.isalpha()}
    odd = {t for t in plain if TRIPLE.search(t)} if unusual else set()
    for token in tokens - plain:
        core = token.strip(EDGE)
        plain.add(core)
        # Signs at the edge may be letters too, as in "idi0t$" or "$cum".
        wide = token.strip(b".,;:?\"'")
        if wide.translate(None, PLAIN):
            parts = BETWEEN.split(wide)
            forms = parts + joined_fragments(wide) if len(parts) > 1 else [core, wide]
            odd.update(form for part in forms for form in {part, part.strip(EDGE)} if DISGUISED.search(form))
    if unusual:
        odd.update(b"".join(run.split()) for run in SPACED.findall(text))
    plain.update([t[:STEM] + b"-" for t in plain])
    return plain, odd


def coded(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Word lists as arrays of word numbers, and the word behind each number."""
    numbers: dict[bytes, int] = {}
    rows = [np.array([numbers.setdefault(w, len(numbers)) for w in bytes(t).split()], np.int32) for t in texts]
    return rows, list(numbers)


def distinct_texts(rows: list[np.ndarray], words: list[bytes]) -> list[int]:
    """Rows left when texts that share their three lowest word hashes count once, as most near copies do."""
    hashes = np.array([zlib.crc32(w) for w in words], np.int64)
    sketch = [tuple(np.sort(hashes[row])[:3].tolist()) for row in rows]
    return sorted({key: row for row, key in enumerate(sketch)}.values())


def fit(
    texts: list[np.ndarray], words: list[bytes], toxic: np.ndarray, prior: float, keep: float = 25.0
) -> tuple[dict[bytes, float], float]:
    """Logistic regression on word presence; words enter if their chi-square with the label exceeds ``keep``.

    ``texts`` holds the distinct word numbers of each row. ``prior`` is the share of toxic
    rows among all labelled rows, to which the intercept is moved.
    """
    n, positive = len(texts), toxic.sum()
    if not n:
        return {}, 0.0
    column = np.concatenate([np.zeros(0, np.int32), *texts])
    row = np.repeat(np.arange(n), [len(t) for t in texts])
    seen = np.bincount(column, minlength=len(words))
    both = np.bincount(column, toxic[row], minlength=len(words))
    expected = seen * positive / max(n, 1)
    spread = expected * (1 - positive / max(n, 1)) * (1 - seen / max(n, 1))
    chosen = np.flatnonzero((seen >= 5) & ((both - expected) ** 2 > keep * np.maximum(spread, 1e-9)))
    inside = np.isin(column, chosen)
    row, column = row[inside], np.searchsorted(chosen, column[inside])
    order = [words[c] for c in chosen]
    weight, bias = np.zeros(len(order)), 0.0
    # Start near the optimum's scale and descend with a step per word.
    rate = 4.0 / np.maximum(np.bincount(column, minlength=len(order)), 1)
    for _ in range(300):
        p = 1 / (1 + np.exp(-(bias + np.bincount(row, weight[column], minlength=n))))
        error = toxic - p
        weight += 0.3 * rate * (np.bincount(column, error[row], minlength=len(order)) - 0.02 * weight)
        bias += 2.0 * error.mean()
    odds = lambda x: math.log(max(x, 1e-6) / max(1 - x, 1e-6))
    return dict(zip(order, weight.tolist())), float(bias + odds(prior) - odds(positive / max(n, 1)))


def learn_toxicity(
    labelled: DataFrame, corpus: DataFrame, text: str, label: str, per_label: int = 4000, labels: DataFrame | None = None, row_id: str | None = None
) -> ToxicityModel:
    """Learn from about ``per_label`` distinct texts of each label; the character model counts all of ``corpus``.

    If the labels stand in a table of their own, ``labels`` names it and ``row_id`` the column that both share.
    Without any labelled text every score is 0.5.
    """
    texts = labelled.where(F.col(text).isNotNull()).withColumnsRenamed({text: "text", label: "label"})
    known = texts
    if labels is not None:
        # Only hashes meet the labels; texts are fetched for the chosen rows alone.
        known = texts.select(row_id, F.xxhash64("text").alias("text")).join(labels.select(row_id, F.col(label).alias("label")), row_id)
    known = known.where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = sample_texts(known, "text", "label", per_label)
    if labels is not None:
        chosen = texts.select(row_id, "text").join(F.broadcast(chosen.select(row_id, "label")), row_id)
    chosen = chosen.select("text", "label")

    def distinct_words(batches):
        for batch in batches:
            data, starts = text_buffer(batch["text"])
            plain = [b" ".join(sorted(word_set(data[a:b].tobytes().lower())[0])) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(plain, pa.binary()), batch["label"].cast(pa.int64())], ["words", "label"])

    sample = chosen.mapInArrow(distinct_words, "words binary, label bigint").toPandas().sort_values(["label", "words"])
    toxic = sample["label"].to_numpy(np.float64)
    texts, words = coded(sample["words"])
    rows = distinct_texts(texts, words)
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    weights, intercept = fit([texts[r] for r in rows], words, toxic[rows], prior)
    return ToxicityModel(weights, intercept, letter_model(corpus, text))


def toxicity_score(model: ToxicityModel, df: DataFrame, text: str) -> Column:
    """Chance that a text is toxic, from all of its words; a null or empty text gets the chance without any word."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        known, toxic = frozenset(model.weights), [w for w in model.weights if model.weights[w] > 0]
        long = [w for w in toxic if len(w) > 3 and w.isalpha()]
        alike = {folded(w): w for w in long}
        # Short words are part of many others, and the character model only knows a-z.
        whole = [(spelled(w), w) for w in set(toxic).difference(long) if w.decode("utf-8", "ignore").isalpha()]
        data, starts = text_buffer(texts)
        out, restored, unusual = np.full(len(texts), model.intercept), {}, unusual_rows(data, starts)
        for row, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            plain, odd = word_set(data[a:b].tobytes().lower(), row in unusual)
            found = known & plain
            for word in odd:
                if word not in restored:
                    clear = folded(restore(word, model.letters))
                    # A spaced-out run may hold several words.
                    words = {w for form, w in alike.items() if form in clear}
                    words |= {w for pattern, w in whole if any(map(pattern.fullmatch, unstretched(word)))}
                    restored[word] = words | known & {w[:STEM] + b"-" for w in words}
                found |= restored[word]
            out[row] += sum(model.weights[w] for w in sorted(found))
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the rows is held out from learning labels."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    labels = read_corpus(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.where(~held_out), docs, "text", "toxic", labels=labels, row_id="doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, docs, "text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
