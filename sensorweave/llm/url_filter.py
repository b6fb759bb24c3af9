"""Allow and block URLs by host and path, the longest matching rule deciding.

Rules sit in a trie over reversed host labels (``com``, ``example``, ``www``). A
host node holds a second trie over path segments. The trie is broadcast once.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import read_corpus

#: The rules of the page filter: (verdict, host and path).
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Largest rule list, in characters, that is broadcast to the executors.
MAX_RULE_CHARS = 64_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """Host of a URL column: from the first ``://`` to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(_url_part(url, 1), UPPER, LOWER)


def url_path(url: str) -> Column:
    """Path of a URL column, up to ``?``, ``#`` or the end."""
    return _url_part(url, 2)


def _url_part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dicts over reversed host labels, then path segments.

    A path rule fits every path that starts with its text, so its last segment may be
    cut: it is kept as a prefix under the segments before it. When a rule stands in
    the list with both verdicts, block wins.
    """
    root: dict = {"hosts": {}, "paths": None}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node["hosts"].setdefault(label, {"hosts": {}, "paths": None})
        if node["paths"] is None:
            node["paths"] = {"segments": {}, "ends": {}, "longest": 0}
        *whole, last = (slash + path).split("/")
        place = node["paths"]
        for segment in whole:
            place = place["segments"].setdefault(segment, {"segments": {}, "ends": {}, "longest": 0})
        if place["ends"].get(last, ("allow",))[0] != "block":
            place["ends"][last] = (verdict, rule)
            place["longest"] = max(place["longest"], len(last))
    return root


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, as ``(verdict, rule)``; the longer host wins a tie."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node["hosts"].get(label)
        if node is None:
            break
        place = node["paths"]
        for segment in segments:
            if place is None:
                break
            for cut in range(min(len(segment), place["longest"]) + 1):
                found = place["ends"].get(segment[:cut])
                if found and (best is None or len(found[1]) >= len(best[1])):
                    best = found
            place = place["segments"].get(segment)
    return best


def judge_urls(df: DataFrame, url: str, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table of URLs, replacing columns so named.

    A null URL, or one without ``://``, has an empty host and path. Where no rule
    fits, ``rule`` is null and ``verdict`` is ``default``.
    """
    rules = list(rules)
    if sum(len(r) for _, r in rules) > MAX_RULE_CHARS:
        raise ValueError("the rule list is too large to broadcast; judge with parts of it and keep the longest rule")
    shared = df.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        trie = shared.value
        found = [match(trie, h, p) or (default, None) for h, p in zip(host, path)]
        return pd.DataFrame({"rule": [r for _, r in found], "verdict": [v for v, _ in found]}, dtype=object)

    parts = df.withColumns({"host": url_host(url), "path": url_path(url)}).withColumn("_judged", judged("host", "path"))
    return parts.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by ``PAGE_RULES``."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, "url", PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
