"""Token links of two tokenizers against a plain version that encodes whole texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorweave.llm import token_alignment
from sensorweave.llm.bpe_codec import byte_letters

#: Odd texts made up for the test.
ODD = [
    None, "", " ", "  ", "a", "a ", " a", "a  b", "a \n b", "a\n", "x\r\ny;\r", "tab\t x", "<|endoftext|> <s> <unk>", "é ½ 一二 👩‍👩‍👧",
    "already ▁ marked", "no\0 break　space", "a" * 3000, "aaa bbb " * 500, "don't we'll", "ﬁne",
]


def plain_links(texts):
    """Groups of each text, and in how many texts each pair is linked."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = {c: i for i, c in enumerate(byte_letters())}
    a_bytes = lambda i: bytes(byte[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(t[3:5], 16)]) if re.fullmatch("<0x..>", t := b.id_to_piece(i)) else t.replace("▁", " ").encode()
    all_groups, docs = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts = [[f(i) for i in side] for f, side in zip((a_bytes, b_bytes), ids)]
        groups = []
        if text and b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts] if len(text) < 400 else [running(p) for p in parts]
            both = sorted(set(ends[0]) & set(ends[1]))
            sides = [defaultdict(list), defaultdict(list)]
            for side, stops, found in zip(ids, ends, sides):
                k = 0
                for i, e in zip(side, stops):
                    found[k].append(i)
                    k += e == both[k]
            groups = [(sides[0][k], sides[1][k]) for k in range(len(both))]
        all_groups.append(groups)
        docs.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    return all_groups, docs


def running(parts):
    out, at = [], 0
    for p in parts:
        out.append(at := at + len(p))
    return out


def expected_rows(ids, texts):
    all_groups, docs = plain_links(texts)
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for doc, groups in zip(ids, all_groups):
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (
            doc, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 40, 0])
def test_documents_equal_the_plain_version(spark, tmp_path, monkeypatch, frequent):
    """Any number of pairs sent to the tasks gives the same result."""
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rng = random.Random(3)
    words = ["".join(rng.choice("etaoinshrdluéß'.,7-") for _ in range(rng.randint(1, 12))) for _ in range(150)]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += texts[-3:]
    ids = [*range(len(texts) - 4), None, None, 5, 5]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, links string, a int")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in token_alignment.align_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected_rows(ids, texts), key=str)


def test_pairs_and_kept_columns(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = ["the cat", "the hat", "aethelwulf the", None]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, links string")
    rows, pairs = token_alignment.align_corpus(df, "text", token_alignment.TokenizerPair.read(*files), links="found")
    assert rows.columns == ["text", "links", "found"] and sorted(r["text"] or "" for r in rows.collect()) == sorted(t or "" for t in texts)
    assert {(r["a"], r["b"]): r["docs"] for r in pairs.collect()} == dict(plain_links(texts)[1])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.align_documents(spark, str(tmp_path)).count() == 0
