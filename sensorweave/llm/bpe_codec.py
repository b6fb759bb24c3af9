"""Byte-pair encoding and decoding of texts of any length in constant memory.

How the end of a word is cut into tokens can depend on what follows it, but only so far:
a merge list has a lookahead beyond which later bytes change nothing (:func:`lookahead`).
The encoder reads a word through a window, gives out every token that lies further from
the window's end than the lookahead, and goes on after the last of them. The decoder turns
token bytes into text with a state machine that holds an unfinished character between blocks.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import read_corpus, row_slices

#: How tokenizer files that name no pattern cut texts into words.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes of a long word that a window holds besides the lookahead.
WINDOW = 4096

#: Text encoded at once, in bytes.
SLICE_BYTES = 12_000_000

_ODD_SPACE = re.compile(r"\s |\s\Z")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= \s*\S)")

_NONE = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return [chr(b) for _, b in sorted([*((b, b) for b in printable), *((b, 256 + i) for i, b in enumerate(others))])]


def lookahead(left: Iterable[int], right: Iterable[int], merged: Iterable[int], size: np.ndarray) -> int:
    """Bytes after which text can no longer change the tokens before it.

    Take two texts that start alike, and apply the merges in order. Their tokens first differ
    at the end of the common part. The difference moves left only if the last common token
    ``a`` merges with its neighbour ``b`` in one text alone, and then by the size of ``a``.
    The next such merge comes later in the list, and its right part starts with ``a``.
    So the longest chain of such merges bounds the way, and one pass over the list finds it.
    """
    moved = np.zeros(len(size), np.int64)  # longest way to the start of a token that took part as left part
    inside = np.zeros(len(size), np.int64)  # the same over all tokens that a token starts with
    for a, b, c in zip(left, right, merged):
        moved[a] = max(moved[a], size[a] + max(inside[b], moved[b]))
        inside[c] = max(inside[c], inside[a], moved[a])
    return int(moved.max(initial=0))


class BpeCodec:
    """Vocabulary, merge list and text rules of one tokenizer file (JSON of the ``tokenizers`` library)."""

    def __init__(self, spec: dict):
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("only plain byte-pair encoding is supported")
        steps = _flat(spec.get("normalizer"), "normalizers")
        # White space is runs of one or more spaces to the split pattern anyway, so its replacement changes no word.
        if unknown := {s["type"] for s in steps} - {"NFC", "Lowercase", "Replace"}:
            raise ValueError(f"unsupported normalizers: {sorted(unknown)}")
        self.compose = any(s["type"] == "NFC" for s in steps)
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        splits = [s["pattern"]["Regex"] for s in _flat(spec["pre_tokenizer"], "pretokenizers") if s["type"] == "Split"]
        self.pattern = splits[0] if splits else BYTE_LEVEL_PATTERN
        self.spaces_drop = bool(splits) and not regex.compile(self.pattern).search(" a b\n\t ", pos=4)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}

        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        names = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.special.items()}}
        byte = {c: b for b, c in enumerate(letters)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.size = np.zeros(max(names) + 1, np.int64)
        self.size[self.inner] = self.size[self.last] = 1
        for a, b, c in zip(left, right, self.merged):
            if not self.size[a] or not self.size[b]:
                raise ValueError("a merge uses a token that no earlier merge makes")
            self.size[c] = self.size[a] + self.size[b]
        self.lookahead = lookahead(left, right, self.merged, self.size)
        keys = left * len(self.size) + right
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]

        # Files without a decoder give token names, parted by spaces; others give the bytes behind the names.
        self.spaced = spec.get("decoder") is None

        def shown(name: str) -> bytes:
            plain = self.spaced or any(c not in byte for c in name)
            return b" " * self.spaced + (name.encode() if plain else bytes(byte[c] for c in name))

        parts = [shown(names[i]) if i in names else b"" for i in range(len(self.size))]
        self.shown = np.frombuffer(b"".join(parts), np.uint8)
        self.shown_at = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    @classmethod
    def read(cls, path: str) -> BpeCodec:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, texts: pa.Array | list[str | None], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin (one more entry for the end).

        With ``special``, the names of special tokens inside a text become those tokens. A null text has none.
        Characters that this Python's Unicode tables do not know yet count as signs, not as letters.
        """
        # Texts are rows of pieces, and pieces rows of words. Equal ones are encoded once.
        if self.spaces_drop:
            cut = pc.split_pattern(pc.fill_null(pa.array(texts, pa.large_string()), ""), " ")
            coded = cut.flatten().dictionary_encode()
            pieces, in_text, counts = coded.dictionary, coded.indices.to_numpy(), pc.list_value_length(cut).to_numpy()
        else:
            number = numbered()
            rows = [[number[p] for p in space_pieces(t)] if t else [] for t in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)]
            pieces, in_text, counts = list(number), np.array(sum(rows, []), np.int64), np.array(list(map(len, rows)), np.int64)
        number = numbered()
        marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if special and self.special else None
        words, end = self._words(pieces, marks)
        in_piece = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        ends = np.flatnonzero(in_piece == number[end])
        in_piece, per_piece = np.delete(in_piece, ends), np.diff(ends, prepend=-1) - 1
        known = [(number[i], i) for i in self.special.values() if i in number]
        ids, starts = self.encode_words([w.encode() if isinstance(w, str) else b"" for w in number])
        sizes = np.diff(starts)
        for at, i in known:
            ids, starts[at], sizes[at] = np.append(ids, np.int32(i)), len(ids), 1
        ids, starts = _joined(ids, starts, sizes, in_piece, per_piece)
        return _joined(ids, starts, np.diff(starts), in_text, counts)

    def _words(self, pieces: pa.Array | list[str], marks: regex.Pattern | None) -> tuple[list[str | int | None], str | None]:
        """Words and special tokens (as ids) of all pieces, and the value that stands after each piece."""
        if not self.spaces_drop:
            find, words = regex.compile(self.pattern).findall, []
            for piece in pieces:
                for i, part in enumerate(marks.split(piece) if marks else [piece]):
                    words += [self.special[part]] if i % 2 else find(self._normal(part))
                words.append(None)
            return words, None
        # White space only parts words here, so a line break can stand for the end of a piece.
        find, words = regex.compile(f"{self.pattern}|\n").findall, []
        lines = pc.replace_substring(pieces.cast(pa.string()), "\n", " ")
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py() + "\n" * (len(lines) > 0)
        for i, part in enumerate(marks.split(text) if marks else [text]):
            words += [self.special[part]] if i % 2 else find(self._normal(part))
        return words, "\n"

    def _normal(self, text: str) -> str:
        if self.compose:
            text = unicodedata.normalize("NFC", text)
        # Every letter is lowered by itself: a final sigma gets no form of its own.
        return text.replace("Σ", "σ").lower() if self.lower else text

    def encode_words(self, words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        at = np.concatenate([[0], ends[:-1]]) if len(words) else ends
        width, owners, found = self.lookahead + max(window, int(self.size.max())), [], []
        open_ = np.flatnonzero(at < ends)
        while len(open_):
            length = np.minimum(ends[open_] - at[open_], width)
            symbols = self.inner[data[ranges(at[open_], length)]]
            stops, whole = np.cumsum(length), at[open_] + length == ends[open_]
            symbols[stops[whole] - 1] = self.last[data[ends[open_[whole]] - 1]]
            word, ids = self._merge(symbols, np.repeat(np.arange(len(open_)), length))
            # A window that ends inside its word only settles tokens further from its end than the lookahead.
            reach = np.cumsum(self.size[ids]) - (stops - length)[word]
            stable = whole[word] | (reach <= width - self.lookahead)
            word, ids = word[stable], ids[stable]
            owners.append(open_[word]), found.append(ids)
            at[open_] += np.bincount(word, self.size[ids], len(open_)).astype(np.int64)
            open_ = open_[at[open_] < ends[open_]]
        if not owners:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        owner, ids = np.concatenate(owners), np.concatenate(found)
        if len(owners) > 1:
            order = np.argsort(owner, kind="stable")
            owner, ids = owner[order], ids[order]
        return ids, np.searchsorted(owner, np.arange(len(words) + 1))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * len(self.size) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NONE)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words side by side, each word's earliest merge first."""
        rank = np.full(len(symbols), _NONE, np.int32)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same] = self._rank(symbols[same], symbols[same + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            open_ = lowest < _NONE
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                symbols, word, rank, lowest = symbols[open_], word[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            if (np.diff(at) == 1).any():
                # In a row such as "aaaa" the pairs overlap; every second one counts, from the left.
                start = np.append(True, np.diff(at) > 1)
                since = np.arange(len(at)) - np.flatnonzero(start)[np.cumsum(start) - 1]
                at = at[since % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            # Only pairs with a new symbol need a new rank.
            touched = np.concatenate([at, at[at > 0] - 1])
            rank[touched] = _NONE
            touched = touched[touched + 1 < len(word)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self._rank(symbols[touched], symbols[touched + 1])
        if not done:
            return word, symbols
        word, symbols = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(word, kind="stable")
        return word[order], symbols[order]

    def decode(self, ids: np.ndarray, block: int = 1 << 16) -> str:
        """Text of a row of token ids, block by block; bytes that form no character become U+FFFD."""
        machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for first in range(0, len(ids), block):
            part = ids[first : first + block]
            shown = self.shown[ranges(self.shown_at[part], self.shown_at[part + 1] - self.shown_at[part])]
            out.append(machine.decode(shown.tobytes()[self.spaced and not first :]))
        return "".join(out) + machine.decode(b"", final=True)


def space_pieces(text: str) -> list[str]:
    """Cut a text before every space that follows something else than white space; no token crosses such a cut."""
    if "\0" in text or _ODD_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")


def numbered() -> dict:
    """Numbers its keys from 0 as they come."""
    return defaultdict(count().__next__)


def _joined(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, parts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of rows of ``counts`` parts, and where each row begins. The ids of part ``i`` are ``sizes[i]`` from ``starts[i]``."""
    ends = np.concatenate([[0], np.cumsum(sizes[parts])])
    return ids[ranges(starts[:-1][parts], sizes[parts])], ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]


def _flat(step: dict | None, inner: str) -> list[dict]:
    return [] if not step else step[inner] if step["type"] == "Sequence" else [step]


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges that start at ``first``, one range after the other."""
    ends = np.cumsum(length)
    return np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def encoder(spark: SparkSession, path: str, special: bool = True):
    """Column function: texts to lists of token ids, with the tokenizer file at ``path``.

    A null or empty text gives an empty list. The tables sent to the tasks are as large as the vocabulary.
    """
    shared = spark.sparkContext.broadcast(BpeCodec.read(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        for first, last in row_slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), SLICE_BYTES):
            ids, starts = shared.value.encode(texts[first:last], special)
            parts.append(ids), ends.append(starts[1:] + ends[-1][-1])
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(parts))

    return encode


def decoder(spark: SparkSession, path: str):
    """Column function: lists of token ids to text. A null list gives null."""
    shared = spark.sparkContext.broadcast(BpeCodec.read(path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if not i.is_valid else shared.value.decode(i.values.to_numpy()) for i in ids], pa.string())

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of token ids written as little-endian 32-bit numbers, in lower-case hex."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(i.values.to_numpy().astype("<u4").tobytes()).hexdigest() for i in lists])

    return digest(ids)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    Null texts count as empty. ``tokenizers`` is the folder of tokenizer files (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_corpus(spark, folder, "documents")
    coded = docs.select("doc_id", encoder(spark, path)("text").alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(decoder(spark, path)("ids"), 256).alias("decoded_sha256"),
    )
