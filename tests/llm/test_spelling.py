"""Spelling variants against comparison of all pairs of words. The words are made up for the test."""

import random
from collections import Counter

from sensorweave.llm.spelling import follow, spelling_variants, word_counts


def near(a, b):
    """Whether exactly one letter was inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts):
    """Rows of the result by comparing every word with every other."""
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = len(others)
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, rows[word], counts.get(forms[word])


def test_equal_to_all_pairs(spark):
    rng = random.Random(2)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choice("abcdeéü×z") for _ in range(rng.randint(7, 11)))
        for step in range(30):
            counts[word] = rng.choice([2, 3, 20, 25, 250, 3000])
            i = rng.randrange(len(word))
            base = word if step % 3 else rng.choice(list(counts))
            i = min(i, len(base) - 1)
            word = rng.choice([base[:i] + base[i + 1 :], base[:i] + "a" + base[i:], base[:i] + "b" + base[i + 1 :]])
            word = word if len(word) >= 7 else base
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling_variants(df).collect()]
    assert sorted(got) == sorted(all_pairs(counts))
    assert sum(r[1] is not None for r in got) > 50 and any(r[1] != r[2] for r in got if r[1])


def test_counting_words(spark):
    rows = [("Reading reading READING, short Ünited ünited-ÉTATSxx",), (None,), ("",), ("reading_ abcdefg " * 3,), ("x" * 40000 + " " + "x" * 40000,)]
    got = {r["word"]: r["n"] for r in word_counts(spark.createDataFrame(rows, "text string"), "text").collect()}
    assert got == {"reading": 6, "abcdefg": 3, "x" * 40000: 2}


def test_chains_and_empty_tables(spark):
    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(20)]
    assert {r["root"] for r in follow(spark.createDataFrame(chain, "word string, form string")).collect()} == {"w20"}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
