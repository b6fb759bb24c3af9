"""Main text of web pages, found with the layout that pages of a host share.

A page first leaves out what a tag or name marks as menu, advert, comment or the like. Its
other containers, written as paths of tags and classes without numbers, are candidates for
the article, and the pages of a host vote on them. A container that holds the same text on
most pages loses: it is a notice or a menu without a telling name. The text of a page comes
from the other containers. Names can also mislead: ``with-sidebar`` may wrap a whole
article. So pages also vote for the container that holds most of the article, and no name
drops an element on that path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.common import read_corpus
from sensorweave.llm.url_filter import url_host
from sensorweave.session import materialize

#: A tag up to its ``>``. Quotes hold a value only after ``=``, and one that never closes is a plain character.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)|<(!--|[!?/])""")
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")
#: Numbers that stand apart in a name, as in ``post-17``; in ``col2`` the digit tells containers apart.
NUMBER = re.compile(r"(?<![^\W_])\d+")

#: Elements without content, and elements whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
OUTSIDE = frozenset("nav header footer aside button select menu dialog svg canvas audio video object head search".split())
#: Words in a class, id or role that mark such an element, unless it holds the article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner menu nav navbar navigation"
    " breadcrumb breadcrumbs sidebar aside header masthead footer cookie cookies consent gdpr notice notification alert popup modal"
    " newsletter subscribe signup share sharing social related recommended comment comments commentlist reply replies respond disqus"
    " pagination pager toolbar widget search login complementary contentinfo".split()
)
#: Names of what readers write, which can be longer than the article.
REPLIES = frozenset("comment comments commentlist reply replies respond disqus".split())
#: Opening one of these closes an open one of the others, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are judged as a whole; others, such as headings and lists, belong to the nearest one around them.
CONTAINERS = frozenset("html body main article section div center details".split())
HOLDERS = frozenset("ul ol dl table tbody thead tfoot".split())

#: A container loses if one text fills it on most of the pages that have it, on at least so many pages
#: and on at least this share of the host, so a host has at most ten times as many losers as a page has containers.
LEAST_PAGES = 3
LEAST_SHARE = 0.1

#: A host with more than one in so many pages is spread over several tasks.
SPREAD = 1000

BALLOT = "struct<article: string, containers: array<struct<path: string, content: bigint>>>"


def _described(attributes: str, tag: str) -> tuple[str, bool, dict[str, frozenset[str]]]:
    """Path step of an element, whether it never holds article text, and its names with the marked words in each."""
    step, outside, names = tag, tag in OUTSIDE, {"form": frozenset(["form"])} if tag == "form" else {}
    for key, double, single, bare in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), double or single or bare
        if key == "hidden" or (key == "style" and "display:none" in value.lower().replace(" ", "")):
            outside = True
        elif key in ("class", "id", "role"):
            value = value.lower()
            for name in value.split():
                if words := MARKS.intersection(re.split(r"[^a-z]+", name)):
                    names[name] = words
            if key == "class":
                step = tag + "".join(f".{c}" for c in sorted(set(NUMBER.sub("", value).split())))
    return step, outside, {} if tag in ("html", "body", "article", "main") else names


_remembered = lru_cache(maxsize=1 << 16)(_described)


@dataclass
class Element:
    """An element with marked names, or an ``article`` or ``main``; ``within`` numbers such elements around it and itself."""

    tag: str
    #: Marked words in each name; empty for an ``article`` or ``main``.
    names: dict[str, frozenset[str]]
    path: tuple[str, ...]
    within: tuple[int, ...]


def read_blocks(page: str, article: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str]]:
    """Text blocks of a page in order, each with the path of its containers.

    Missing end tags are closed as browsers do: a new block ends an open paragraph, list
    items end each other, and an end tag closes everything inside its element. Menus,
    headers, footers, sidebars, forms, notices, adverts, comments and hidden elements
    are left out. No name drops an element on the path ``article``.
    """
    blocks, text = [], []
    noted: list[Element] = []
    # Open elements: tag, path of containers, whether it lies outside the article, noted elements around the text.
    stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...]]] = [("", (), False, ())]
    at, end = 0, len(page)

    def flush() -> None:
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block and not stack[-1][2]:
                blocks.append((stack[-1][1], block, stack[-1][3]))

    def close(depth: int) -> None:
        if text:
            around = stack[depth - 1][3]
            for tag, _, outside, within in stack[depth:]:
                if outside or tag in BLOCKS or within != around:
                    flush()
                    break
        del stack[depth:]

    while at < end:
        found = TAG.search(page, at)
        stop = found.start() if found else end
        if stop > at and not stack[-1][2]:
            text.append(page[at:stop])
        if not found:
            break
        at = found.end()
        closing, tag, attributes, ended, other = found.groups()
        if other:
            mark = "-->" if other == "!--" else ">"
            at = page.find(mark, at - 2 if other == "!--" else at)
            at = end if at < 0 else at + len(mark)
            continue
        if not (ended or closing or "=" in attributes):
            # "a <b" in plain text.
            if not stack[-1][2]:
                text.append(found[0])
            continue
        tag = tag.lower()
        if closing:
            depth = len(stack) - 1
            while depth and stack[depth][0] != tag:
                depth -= 1
            if depth:
                close(depth)
            continue
        if tag in RAW:
            done = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = page.find(">", done.start()) + 1 if done else end
            at = at or end
            continue
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            flush()
            opened = len(stack) - 1
            while opened and stack[opened][0] not in BLOCKS:
                opened -= 1
            if stack[opened][0] == "p":
                close(opened)
        for depth in range(len(stack) - 1, 0, -1) if tag in CLOSES else ():
            if stack[depth][0] in HOLDERS and not (tag in ("td", "th") and stack[depth][0] == "tr"):
                break
            if stack[depth][0] in CLOSES[tag]:
                close(depth)
                break
        if tag not in VOID and not attributes.endswith("/") or tag in BLOCKS and tag != "hr":
            # Long attributes, such as embedded images, would fill the memory.
            step, outside, names = (_remembered if len(attributes) < 500 else _described)(attributes, tag)
            _, path, hidden, within = stack[-1]
            if (outside or names) and not hidden:
                flush()
            if tag in BLOCKS and tag != "p":
                path = (*path, step)
            if names or tag in ("article", "main"):
                within = (*within, len(noted))
                noted.append(Element(tag, names, path, within))
            stack.append((tag, path, hidden or outside, within))
    flush()
    dropped = beside_article(blocks, noted, article)
    return [(path, block) for path, block, within in blocks if dropped.isdisjoint(within)]


def beside_article(blocks: list[tuple[tuple[str, ...], str, tuple[int, ...]]], noted: list[Element], article: tuple[str, ...]) -> set[int]:
    """Numbers of the elements that their names mark as something beside the article.

    A name says nothing where the elements that bear it hold most of the text, around the
    longest ``article`` or ``main``, on the path ``article``, or if no text would be left.
    In the first case, a name that is a marked word as a whole still counts next to an
    ``article`` or ``main``.
    """
    if not any(e.names for e in noted):
        return set()
    inside, size, named = {}, Counter(), Counter()
    for _, block, within in blocks:
        inside[within] = inside.get(within, 0) + len(block)
    total = sum(inside.values())
    for within, n in inside.items():
        for e in within:
            size[e] += n
        for name in {name for e in within for name in noted[e].names}:
            named[name] += n
    common = {name for name, n in named.items() if 2 * n > total and name not in REPLIES}
    own = [i for i, e in enumerate(noted) if not e.names and REPLIES.isdisjoint(name for j in e.within for name in noted[j].names)]
    best = max(own, key=lambda i: size[i], default=-1)
    holding = noted[best].within if own else ()
    dropped = set()
    for i, e in enumerate(noted):
        words = frozenset().union(*e.names.values())
        # A plain "ad" is one even if it is longer than the article next to it.
        beside = size[best] > 0 and best not in e.within
        excused = frozenset().union(*(e.names[n] for n in common.intersection(e.names) if not (beside and n in MARKS)))
        if words - excused and i not in holding and not (e.tag in BLOCKS and article[: len(e.path)] == e.path):
            dropped.add(i)
    return dropped if any(map(dropped.isdisjoint, inside)) else set()


def best_path(blocks: list[tuple[tuple[str, ...], str]], share: float = 0.9) -> str:
    """Deepest container that holds at least ``share`` of the text; empty for a page without text."""
    size, total = {}, 0
    for path, block in blocks:
        total += len(block)
        for depth in range(1, len(path) + 1):
            size[path[:depth]] = size.get(path[:depth], 0) + len(block)
    fitting = [path for path, n in size.items() if n >= share * total]
    return ">".join(max(fitting, key=len, default=()))


def container(path: tuple[str, ...]) -> str:
    """Path of the nearest container around a block."""
    depth = len(path)
    while depth and path[depth - 1].split(".", 1)[0] not in CONTAINERS:
        depth -= 1
    return ">".join(path[:depth])


def page_ballot(page: str) -> dict:
    """What a page has to say about its host: where its article lies, and a fingerprint of the text in each container."""
    blocks, texts = read_blocks(page), {}
    for path, block in blocks:
        texts.setdefault(container(path), xxhash.xxh64()).update(f"{block}\n".encode("utf-8", "replace"))
    content = [{"path": path, "content": int.from_bytes(text.digest(), signed=True)} for path, text in texts.items()]
    return {"article": best_path(blocks), "containers": content}


def main_text(page: str, path: str | None, losers: Collection[str] = ()) -> str:
    """All blocks of the article, joined by an empty line.

    ``path`` is where pages of this host hold their article, and ``losers`` are the containers
    that the host voted out. If these hold most of a page, the page is unlike its host or a
    copy, and it keeps all of its own containers.
    """
    blocks = read_blocks(page, tuple((path or "").split(">")))
    won = [block for place, block in blocks if container(place) not in losers] if losers else []
    if 2 * sum(map(len, won)) < sum(len(block) for _, block in blocks) or not losers:
        won = [block for _, block in blocks]
    return "\n\n".join(won)


def host_layouts(rows: DataFrame) -> DataFrame:
    """What the pages of each ``host`` voted for: ``host, pages, article, losers``.

    Equal ballots are counted first, so a host with a third of all pages is spread over its
    tasks, and copies of a page have one voice about its containers. Ties between article
    paths go to the one that sorts first.
    """

    @F.arrow_udf(BALLOT)
    def ballot(pages: pa.Array) -> pa.Array:
        content = pa.list_(pa.struct([("path", pa.string()), ("content", pa.int64())]))
        return pa.array([page_ballot(p or "") for p in pages.to_pylist()], pa.struct([("article", pa.string()), ("containers", content)]))

    # Stored once: the pages are parsed for it.
    ballots = materialize(rows.select("host", ballot("page").alias("b")).groupBy("host", "b").agg(F.count("*").alias("n")))
    sizes = ballots.groupBy("host").agg(F.sum("n").alias("pages"), F.count("*").alias("different"))
    votes = ballots.where("b.article <> ''").groupBy("host", "b.article").agg(F.sum("n").alias("n"))
    article = votes.groupBy("host").agg(F.min(F.struct(-F.col("n"), "article"))["article"].alias("article"))
    held = ballots.select("host", F.inline("b.containers")).groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    held = held.groupBy("host", "path").agg(F.max("n").alias("same"), F.sum("n").alias("all")).join(sizes, "host")
    lost = (2 * F.col("same") > F.col("all")) & (F.col("same") >= F.greatest(F.lit(LEAST_PAGES), LEAST_SHARE * F.col("different")))
    losers = held.where(lost).groupBy("host").agg(F.collect_list("path").alias("losers"))
    return sizes.drop("different").join(article, "host", "left").join(losers, "host", "left")


def extract_main_text(df: DataFrame, page_id: str, url: str, page: str) -> DataFrame:
    """Main text of every row: ``page_id, url, text``; a null page has an empty text.

    Pages without a host vote together. An empty table gives an empty result.
    """

    @F.arrow_udf("string")
    def extracted(pages: pa.Array, paths: pa.Array, losers: pa.Array) -> pa.Array:
        rows = zip(pages.to_pylist(), paths.to_pylist(), losers.to_pylist())
        return pa.array([main_text(p or "", path, frozenset(lost or ())) for p, path, lost in rows], pa.string())

    rows = df.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"))
    rows = rows.withColumn("host", url_host("url"))
    layouts = materialize(host_layouts(rows))
    total = layouts.agg(F.sum("pages")).first()[0] or 1
    layouts = layouts.withColumn("parts", F.floor(F.col("pages") * SPREAD / total) + 1)
    # At most SPREAD hosts are that large.
    large = F.broadcast(layouts.where("parts > 1").select("host", "parts"))
    part = F.coalesce(F.pmod(F.xxhash64("id", "url"), F.col("parts")), F.lit(0))
    rows = rows.join(large, "host", "left").withColumn("part", part).drop("parts")
    layouts = layouts.select("host", "article", "losers", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return rows.join(layouts, ["host", "part"], "left").select(
        F.col("id").alias(page_id), F.col("url").alias(url), extracted("page", "article", "losers").alias("text")
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_corpus(spark, folder, "pages")
    return extract_main_text(pages, "page_id", "url", "html").withColumn("n_chars", F.length("text").cast("long"))
