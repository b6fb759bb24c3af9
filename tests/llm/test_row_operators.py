"""Row-wise corpus operators: languages, toxicity, page text, URLs, shards, batches and benchmark leaks."""

import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sensorweave.llm import decontamination, html_text, language_id, packing, sharding, toxicity, url_filter
from sensorweave.llm.common import connected_components, number_rows, sample_texts

#: Made-up vocabulary of two invented languages.
TONGUES = {"north": "skjal fjord hvit grend ysk", "south": "calora mirio tanesa lupio verano"}


def speech(rng, tongue, n=60):
    return " ".join(rng.choice(TONGUES[tongue].split()) for _ in range(n))


def test_language_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, speech(rng, t, 5 + i), t) for i in range(60) for t in TONGUES]
    df = spark.createDataFrame(rows, "id int, text string, lang string")
    net = language_id.train(*language_id.labelled_windows(df.where("id < 40"), "text", "lang", 100), steps=150)
    odd = spark.createDataFrame([(None, ""), ("123 !!", ""), ("", "")], "text string, lang string")
    test = df.where("id >= 40").select("text", "lang")
    got = test.select("lang", language_id.predict_language(net, test, "text").alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in got)
    assert {r["p"]["lang"] for r in odd.select(language_id.predict_language(net, odd, "text").alias("p")).collect()} == {"und"}


def test_copies_count_once_in_a_sample(spark):
    rows = [(f"text {i % 2000 if i < 4000 else 0}", i % 2) for i in range(8000)]
    df = spark.createDataFrame(rows, "text string, label int")
    for per_label in (100, 5000):
        got = [tuple(r) for r in sample_texts(df, "text", "label", per_label).collect()]
        assert len(got) == len(set(got))
        counts = Counter(label for _, label in got)
        assert all(abs(counts[label] - min(per_label, 1000)) < 50 for label in (0, 1))


def test_unlabelled_rows_with_letters_stay(spark):
    df = spark.createDataFrame([("abc", None), ("12", None), (None, None)], "text string, lang string")
    assert [r["text"] for r in language_id.keep_identified(df, "text", "lang").collect()] == ["abc"]


def test_documents_without_any_label(spark, tmp_path):
    rows = [(1, "some text", None), (2, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = language_id.identify_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["lang_pred"], r["score"]) for r in got) == [(1, "und", 0.0), (2, "und", 0.0)]


def test_toxicity_sees_disguised_words(spark):
    """Insults in these rows are made up for the test."""
    rng = random.Random(4)
    insult = ["idiot", "moron", "stupid"]
    plain = lambda: " ".join("".join(rng.choice("aehlnorst") for _ in range(rng.randint(2, 7))) for _ in range(20))
    rows = [(f"{plain()} {rng.choice(insult)} {plain()}" if i % 3 == 0 else plain(), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.learn_toxicity(df, df, "text", "toxic")
    bad = ["such an 1d10t", "you m0r0n!", "s.t.u.p.i.d", "what an i d i o t here", "stuuupid", "IDIOT"]
    good = [plain(), "", None, "12 34", "a b c d"]
    test = spark.createDataFrame([(t,) for t in bad + good], "text string")
    scores = [r[0] for r in test.select(toxicity.toxicity_score(model, test, "text")).collect()]
    assert min(scores[: len(bad)]) >= 0.7 and max(scores[len(bad) :]) < 0.7


def test_labels_in_their_own_table(spark):
    """Insults in these rows are made up for the test."""
    rows = [(i, f"word{i % 50} {'idiot' if i % 3 == 0 else 'friend'} again", int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, text string, toxic int")
    docs = df.select("id", "text")
    joined = toxicity.learn_toxicity(df, df, "text", "toxic")
    apart = toxicity.learn_toxicity(docs, docs, "text", "toxic", labels=df.select("id", "toxic"), row_id="id")
    assert joined.weights == pytest.approx(apart.weights) and b"idiot" in apart.weights
    none = toxicity.learn_toxicity(docs, docs, "text", "toxic", labels=df.select("id", "toxic").limit(0), row_id="id")
    assert {r[0] for r in docs.select(toxicity.toxicity_score(none, docs, "text")).collect()} == {0.5}


def test_disguises_in_tokens_of_any_length(spark):
    """Insults in these rows are made up for the test."""
    letters = toxicity.letter_model(spark.createDataFrame([("idiot moron you are such an absolute",)], "text string"), "text")
    model = toxicity.ToxicityModel({b"idiot": 5.0}, -3.0, letters)
    bad = ["id/i.o.t", "you/are/such/an/absolute/id/i.o.t", "word/" * 600 + "id/i.o.t"]
    df = spark.createDataFrame([(t,) for t in bad], "text string")
    assert len({round(r[0], 9) for r in df.select(toxicity.toxicity_score(model, df, "text")).collect()}) == 1


def test_long_short_and_mixed_case_disguises(spark):
    """Insults in these rows are made up for the test."""
    letters = toxicity.letter_model(spark.createDataFrame([("disgusting idiot moron stupid ass dumm",)], "text string"), "text")
    weights = {w.encode(): 5.0 for w in ("disgusting", "idiot", "stupid", "ass", "blöd")}
    model = toxicity.ToxicityModel(weights, -3.0, letters)
    bad = ["d--i--s--g--u--s--t--i--n--g", "you/1d10t/m0r0n/tr4sh/l0ser", "stUuUpid", "an @ss", "a.s.s", "so bl.ö.d", "asssss", "x" * 5000 + "/1d10t"]
    good = ["(as", "p.a.s.s", "cl4ss", "http://example.org/2019/class-its/as-1-is"]
    test = spark.createDataFrame([(t,) for t in bad + good], "text string")
    scores = [r[0] for r in test.select(toxicity.toxicity_score(model, test, "text")).collect()]
    assert [s > 0.5 for s in scores] == [True] * len(bad) + [False] * len(good)


PAGE = """<html><head><title>t</title><script>if (a < b) "</p>"</script></head><body><nav><a>Menu</a></nav>
<div class="post-{n} text"><h1>A &amp; B {n}</h1><p title="x > y">one
 two<p>three<br>four <b>bo</b>ld<ul><li>x<li>y</ul><div class="comments"><p>bad</p></div><!-- <p>no</p> -->
<aside>side</aside></div><footer>foot</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, f"http://a.org/{i}", PAGE.replace("{n}", str(i))) for i in range(4)]
    rows += [(4, "http://a.org/x", "<article><p>other layout</article>"), (5, None, None), (6, "", ""), (7, "http://b.org", "<a <b plain > text")]
    df = spark.createDataFrame(rows, "id int, u string, h string")
    got = {r["id"]: r["text"] for r in html_text.extract_main_text(df, "id", "u", "h").collect()}
    assert all(got[i] == f"A & B {i}\n\none two\n\nthree four bold\n\nx\n\ny" for i in range(4))
    assert (got[4], got[5], got[6]) == ("other layout", "", "")
    assert len(got) == 8


def test_hosts_vote_out_boxes_without_telling_names(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("aeiklmnorst") for _ in range(rng.randint(3, 8))) for _ in range(n))
    boxes = '<div class="c1"><h3>Hello</h3>Subscribe to our weekly letter</div>', '<div class="c2"><p>More from this site</div>'
    rows, texts = [], {}
    for i in range(50):
        parts = [f"Title {i}", prose(4), "Summary", prose(30), prose(20)]
        title, lead, heading, body, second = parts
        article = f'<div class="c3"><h1>{title}</h1><p class="lead">{lead}</p><h2>{heading}</h2><p>{body}</div>'
        page = f'<body>{boxes[0]}{article}<div class="c4">{second}</div>{boxes[1]}</body>'
        rows.append((i, f"http://a.org/{i}", page))
        texts[i] = "\n\n".join(parts)
    # A page of only such a box, copies of one page on a host of their own, and a host too small to vote.
    rows += [(50, "http://a.org/box", boxes[0])] + [(i, f"http://b.org/{i}", rows[0][2]) for i in (51, 52, 53, 54)] + [(55, "http://c.org/", rows[1][2])]
    whole = lambda i: f"Hello\n\nSubscribe to our weekly letter\n\n{texts[i]}\n\nMore from this site"
    texts |= {50: "Hello\n\nSubscribe to our weekly letter", **{i: whole(0) for i in (51, 52, 53, 54)}, 55: whole(1)}
    df = spark.createDataFrame(rows, "id int, u string, h string")
    assert {r["id"]: r["text"] for r in html_text.extract_main_text(df, "id", "u", "h").collect()} == texts
    assert html_text.extract_main_text(df.limit(0), "id", "u", "h").count() == 0


def read_page(page):
    return html_text.main_text(page, html_text.best_path(html_text.read_blocks(page)))


LONG = "A long text about rivers. " * 9


@pytest.mark.parametrize("wrapper", ['class="content with-sidebar"', 'class="no-sidebar"', 'class="elementor-widget"', 'id="page-widget"'])
def test_marked_wrappers_keep_their_article(wrapper):
    beside = '<div class="sidebar">side</div><div class="ad">buy</div>'
    for inner in (f"<article><p>{LONG}</article>", f"<p>{LONG}"):
        assert read_page(f"<body><nav>menu</nav><div {wrapper}>{inner}</div>{beside}</body>") == LONG.strip()
    parts = "".join(f'<div class="elementor-widget elementor-widget-text"><p>part {i}</div>' for i in range(5))
    assert read_page(parts + beside) == "\n\n".join(f"part {i}" for i in range(5))


def test_longer_comments_and_adverts_are_not_the_article():
    assert read_page(f'<div class="ad">{LONG}</div><article><h1>Short</h1></article>') == "Short"
    comments = f'<ol id="comments" class="comment-list"><li class="comment"><article class="comment-body">{LONG * 3}</article></ol>'
    assert read_page(f'<div class="post"><h1>Title</h1><p>{LONG}</div>{comments}') == f"Title\n\n{LONG.strip()}"


def test_all_parts_of_an_article_are_kept():
    page = f'<nav>menu</nav><article><h1>Title</h1><p>lead</p><div class="ad">buy</div><div class="body">{LONG}</div></article>'
    assert read_page(page) == f"Title\n\nlead\n\n{LONG.strip()}"
    halves = f'<div class="one">{LONG}</div><nav>menu</nav><div class="two">{LONG[:-30]}</div>'
    for path in (None, "div.one", html_text.best_path(html_text.read_blocks(halves))):
        assert html_text.main_text(halves, path) == f"{LONG.strip()}\n\n{LONG[:-30].strip()}"


def test_long_and_unfinished_tags_are_no_text():
    data = "A1+/" * 5000
    assert read_page(f'<div data-x="{data}"><p>one<img src="data:image/png;base64,{data}"> two</div><p>three') == "one two\n\nthree"
    assert read_page('<p title="never closed>one</p><p>two') == "one\n\ntwo"
    assert read_page(f'<p>two <img src="{data}') == "two"
    start = time.monotonic()
    for part in ("<a ", '<a b="x', """<a b='"'""", '<a b="" c="'):
        html_text.read_blocks(part * 50_000)
    assert time.monotonic() - start < 20


def test_words_in_other_attributes_hide_nothing():
    page = '<p>see <a href="/hidden/x">one</a> <a title="Hidden gems, class=ad">two</a> <a data-id="ad">three</a> <b hidden>four</b></p>'
    assert read_page(page) == "see one two three"


def test_url_rules(spark):
    cases = {
        "http://x.com/a": ("x.com", "/a", "com/", "allow"),
        "https://EXAMPLE.com/en/1?q=/es/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net/est": ("a.net", "/est", None, "allow"),
        "http://notcom/": ("notcom", "/", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, 1) for u in cases], "url string, host int")
    got = url_filter.judge_urls(df, "url", url_filter.PAGE_RULES).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases


def test_shards_follow_weights_and_growth(spark):
    df = spark.range(20000)
    both = df.select(sharding.rendezvous_shard(["id"], [1, 2, 1]).alias("a"), sharding.rendezvous_shard(["id"], [1, 2, 1, 4]).alias("b"))
    rows = both.collect()
    share = Counter(r["a"] for r in rows)
    assert abs(share[1] / 20000 - 0.5) < 0.02
    assert all(r["b"] in (r["a"], 3) for r in rows)
    assert abs(sum(r["b"] == 3 for r in rows) / 20000 - 0.5) < 0.02
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(["id"], [1, 0])


def test_numbers_have_no_gaps(spark):
    df = spark.createDataFrame([(i % 3, i if i % 5 else None) for i in range(500)], "g int, v int")
    for g in range(3):
        numbers = [r["n"] for r in number_rows(df, ["g"], ["v"], "n").where(f"g = {g}").collect()]
        assert sorted(numbers) == list(range(len(numbers)))


@pytest.mark.parametrize("longest_of_all", [60, 5000])
def test_bucket_lengths_are_optimal(longest_of_all):
    rng = np.random.default_rng(2)

    def padding(lengths, longest, rows):
        return sum(n * (min(x for x in lengths if x >= size) - size) for size, n in zip(longest, rows))

    for _ in range(20):
        longest = np.sort(rng.choice(np.arange(longest_of_all), 9, replace=False)).tolist()
        rows = rng.integers(1, 20, 9).tolist()
        for buckets in (1, 2, 3, 4, 20):
            got = packing.bucket_lengths(longest, rows, buckets)
            choices = combinations(longest[:-1], min(buckets, 9) - 1)
            assert padding(got, longest, rows) == min(padding([*c, longest[-1]], longest, rows) for c in choices)
            assert len(got) <= buckets
    assert packing.bucket_lengths([], [], 4) == []


def test_every_row_is_packed_once(spark):
    rows = [(i, "word " * (i % 50)) for i in range(400)] + [(None, None), (7, "x"), (400, "a b " * 3000)]
    df = spark.createDataFrame(rows, "id int, text string")
    got = packing.pack_by_length(df, "id", packing.piece_count("text"), buckets=5, token_budget=1000).collect()
    assert Counter(r["id"] for r in got) == Counter(r[0] for r in rows)
    batches = Counter((r["bucket"], r["batch"]) for r in got)
    for r in got:
        assert r["padding"] >= 0
        assert batches[r["bucket"], r["batch"]] * r["bucket_length"] <= 1000 or batches[r["bucket"], r["batch"]] == 1
    assert len({(r["bucket"], r["batch"], r["place"]) for r in got}) == len(got)
    assert packing.pack_by_length(df.limit(0), "id", packing.piece_count("text")).count() == 0


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(30)) for i in range(6)] + [(6, None), (7, "tiny")]
    rows = []
    for i, text in items[:6]:
        edited = list(text)
        for _ in range(len(text) * i // 80):
            edited[rng.randrange(len(edited))] = "#"
        rows.append((i, prose(50) + " " + "".join(edited).upper() + "\n" + prose(20)))
    rows += [(10, prose(400)), (11, None), (12, ""), (13, items[0][1][:60] + prose(60)), (14, "tiny")]
    docs = spark.createDataFrame(rows, "id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    (index,) = decontamination.benchmark_blocks(bench, "item_id", "text")
    found = {r["id"]: [x["item_id"] for x in r["f"]] for r in docs.select("id", decontamination.passages(index, docs, "text").alias("f")).collect()}
    assert found == {**{i: [i] for i in range(6)}, **{i: [] for i in range(10, 14)}, 14: [7]}
    kept = decontamination.drop_contaminated(docs, "text", bench)
    assert sorted(r["id"] for r in kept.collect()) == list(range(10, 15))
    assert decontamination.drop_contaminated(docs, "text", bench.limit(0)).count() == len(rows)


def held_items(spark, bench, texts):
    (index,) = decontamination.benchmark_blocks(spark.createDataFrame(bench, "item_id long, text string"), "item_id", "text")
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [sorted((x["item_id"] or 0) for x in r[0]) for r in df.select(decontamination.passages(index, df, "text")).collect()]


def test_short_repeated_and_unnamed_benchmark_items(spark):
    long = "an item of the benchmark that has no id"
    bench = [(None, long), (3, long.upper()), (3, long), (4, "ox"), (5, " B2 "), (6, ""), (7, "é")]
    texts = [f"here is {long}.", "an OX, b2", "oxen fox b22", "é", "née", "", "o", None]
    assert held_items(spark, bench, texts) == [[0, 3], [4, 5], [], [7], [], [], [], []]


def test_items_that_share_a_phrase(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("aeiklmnorst") for _ in range(rng.randint(3, 8))) for _ in range(n))
    phrase = "Which of the following statements is correct about "
    # Long items are told apart by their rare text, the last ones by all of it.
    bench = [(i, phrase + prose(n)) for i, n in enumerate([60] * 40 + [20] * 40 + [3] * 40, 1)]
    (index,) = decontamination.benchmark_blocks(spark.createDataFrame(bench, "item_id long, text string"), "item_id", "text")
    assert [i.q for i in index] == [8, 5, 8]
    texts = [f"{prose(30)} {text[:70]}#{text[71:]} {prose(30)}" for _, text in bench] + [phrase + prose(50)] * 40
    assert held_items(spark, bench, texts) == [[i] for i, _ in bench] + [[]] * 40


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 120), (120, 110), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert dict(map(tuple, got)) == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in (100, 110, 120)}}
    assert len(got) == 43
