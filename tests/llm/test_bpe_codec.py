"""Byte-pair encoding in windows against direct merging and the ``tokenizers`` library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorweave.llm import bpe_codec
from sensorweave.llm.bpe_codec import BpeCodec, byte_letters

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

#: Odd texts made up for the test.
ODD = [
    None, "", " ", "a", "  two  spaces \n x ", "tab\t x\n\n y", "<|startoftext|>Hello<|endoftext|> x<|ENDOFTEXT|>", "don't I'LL İstanbul ΣΑΣ é é ½ 一二",
    "a" * 9000, "ab" * 9000, "zero\0 byte \x1c x", "👩‍👩‍👧 ▁ ﬁ",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def merged_directly(word, merges):
    """All merges in the order of the list, from left to right."""
    for a, b in merges:
        i = 0
        while i + 1 < len(word):
            if word[i] == a and word[i + 1] == b:
                word[i : i + 2] = [a + b]
            i += 1
    return word


def random_codec(rng, n):
    """A tokenizer over the letters a to c with ``n`` random merges."""
    names, merges = list("abc"), []
    while len(merges) < n:
        a, b = rng.choice(names), rng.choice(names)
        if a + b not in names and len(a + b) < 9:
            names.append(a + b), merges.append((a, b))
    vocab = {t: i for i, t in enumerate([*names, *(c for c in byte_letters() if c not in "abc")])}
    codec = BpeCodec({"model": {"type": "BPE", "vocab": vocab, "merges": [list(m) for m in merges]}, "pre_tokenizer": None, "decoder": {}})
    return codec, merges, {i: t for t, i in vocab.items()}


def test_windows_equal_direct_merging():
    rng = random.Random(5)
    for _ in range(60):
        codec, merges, names = random_codec(rng, rng.randint(1, 25))
        words = ["".join(rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 400))) for _ in range(8)]
        ids, starts = codec.encode_words([w.encode() for w in words], window=1)
        for word, a, b in zip(words, starts, starts[1:]):
            assert [names[i] for i in ids[a:b]] == merged_directly(list(word), merges)


def test_text_beyond_the_lookahead_changes_nothing():
    rng = random.Random(6)
    for _ in range(40):
        codec, merges, _ = random_codec(rng, rng.randint(1, 25))
        head = "".join(rng.choice("abc") for _ in range(150))
        cuts = []
        for _ in range(6):
            tokens = merged_directly(list(head + "".join(rng.choice("abc") for _ in range(20))), merges)
            ends = np.cumsum([len(t) for t in tokens])
            cuts.append([e for e in ends.tolist() if e <= len(head) - codec.lookahead])
        assert all(c == cuts[0] for c in cuts)


@pytest.mark.parametrize("name", FILES)
def test_equal_to_the_library(name):
    codec, library = BpeCodec.read(path(name)), Tokenizer.from_file(path(name))
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choice("etaoinshr dlu'é,.7\n") for _ in range(3000)) for _ in range(20)]
    ids, starts = codec.encode(texts)
    for text, a, b in zip(texts, starts, starts[1:]):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected
        assert codec.decode(ids[a:b], block=7) == library.decode(expected, skip_special_tokens=False)


def test_byte_level_round_trip_and_cut_characters():
    codec = BpeCodec.read(path("byte_bpe_50k.json"))
    ids, starts = codec.encode(ODD, special=False)
    assert [codec.decode(ids[a:b], block=1) for a, b in zip(starts, starts[1:])] == [t or "" for t in ODD]
    assert codec.decode(codec.inner[list("é".encode()[:1])]) == "�"


def test_document_digests(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(1, "same id", None), (None, "a", None), (None, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    df.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    library = Tokenizer.from_file(path(FILES[0]))
    expected = []
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        expected.append((doc, len(ids), digest, hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    got = [tuple(r) for r in bpe_codec.encode_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert bpe_codec.encode_documents(spark, f"{tmp_path}/none").count() == 0
