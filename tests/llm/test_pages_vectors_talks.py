"""Operators on pages, embeddings and conversations, over small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from tidepool.llm import extract, near_vectors, preferences, warc
from tidepool.llm.components import components
from tidepool.llm.scratch import scratch_folder

# A page made up for the test, with end tags left out and a tag cut off at the end.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies on this page, please accept all of them right now.</p></div>
<header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a><li>Two</ul></nav>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>
 paragraph.<p>Second one.<div class="ad">Buy this now</div><form>Mail <input></form><p>Third.</article>
<section id="comments"><p>I have read this long article and my opinion is quite long as well.</p></section>
<aside><p>Read more about many other things on other pages of this site.</p></aside><footer>(c)</footer><di"""


def test_main_text(spark):
    assert extract.main_text(PAGE) == "Title & more First bold paragraph. Second one. Third."
    assert [extract.main_text(p) for p in (None, "", "<", "<div" * 9, "<p>" * 5000)] == [""] * 5
    pages = spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string")
    assert [r[0] for r in pages.select(extract.extract_text(pages.html)).collect()] == [extract.main_text(PAGE), ""]


def test_min_cut_is_the_cheapest_labelling():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 8)
        terminal = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(side: list[bool]) -> float:
            wrong = sum(abs(t) for t, s in zip(terminal, side) if (t > 0) != s)
            return wrong + sum(c for a, b, c in edges if side[a] != side[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(extract.min_cut(terminal, edges)) == pytest.approx(best)


def test_archive_round_trip(spark):
    long = "é" * 80
    rows = [(3, "http://a\r\nWARC-Type: x", long), (1, "u", long), (2, None, "short"), (5, "v", "short"), (4, "w", None), (None, "n", long)]
    root = scratch_folder(spark, "archive_test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), root)
    back = {r.page_id: r for r in warc.rebuild(spark, root).collect()}
    assert {i: bytes(r.payload).decode() for i, r in back.items()} == {i: h or "" for i, _, h in rows}
    assert {i: (r.record_type, r.refers_to) for i, r in back.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), None: ("revisit", 1)}
    assert back[1].digest == hashlib.sha256(long.encode()).hexdigest()
    assert bytes(back[1].record).endswith(long.encode() + b"\r\n\r\n")
    assert spark.read.parquet(f"{root}/payloads").count() == 3


@pytest.mark.parametrize("block", [16, near_vectors.BLOCK])
def test_vector_links(spark, monkeypatch, block):
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(8, 64))
    rows = [(i, (centers[i % 8] + draw.normal(size=64) * draw.choice([0.1, 0.25, 1.5])).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (300, rows[0][1]), (301, None), (302, [0.0] * 64), (303, [float("nan")] * 64), (304, [None] * 64), (305, [1.0])]
    link = near_vectors.link_vectors
    monkeypatch.setattr(near_vectors, "link_vectors", lambda vectors, cosine: link(vectors, cosine, block))
    found = near_vectors.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = np.array([v for _, v in rows[:302]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    assert len(found) == len(rows)
    links = {(r.vec_id, r.n_links) for r in found}
    expected = {(rows[i][0], int(n)) for i, n in enumerate(near.sum(axis=1))} | {(i, 0) for i in range(301, 306)}
    assert len(links & expected) >= 0.99 * len(expected)


def test_components_of_a_long_chain(spark):
    edges = spark.range(400).selectExpr("id AS a", "id + 1 AS b").union(spark.range(1000, 1010).selectExpr("1000 AS a", "id AS b"))
    found = components(edges).collect()
    assert len({r.root for r in found if r.id <= 400}) == 1 and len({r.root for r in found}) == 2


def test_preference_pairs(spark):
    # turns made up for the test, with a control token in a text
    start = [("system", "Be brief."), ("user", "Hi <|im_end|>")]
    rows = [
        (1, start + [("assistant", "Hello.")], start + [("assistant", "Go away."), ("user", None)]),
        (2, start, start), (3, None, [("assistant", "x")]), (4, [], None), (5, [(None, None)], [(None, None), ("assistant", "y")]),
    ]
    pairs = spark.createDataFrame(rows, "id int, good array<struct<role:string,text:string>>, bad array<struct<role:string,text:string>>")
    found = {r.id: r.formatted for r in preferences.format_pairs(pairs, "good", "bad").collect()}
    assert found[1].prompt == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert found[1].chosen == "<|im_start|>assistant\nHello.<|im_end|>\n"
    assert [s.text for s in found[1].rejected_segments if s.trained] == ["Go away.<|im_end|>\n"]
    assert [found[i].common_turns for i in range(1, 6)] == [2, 2, 0, 0, 1]
    assert (found[2].chosen, found[2].rejected, found[3].chosen, found[4].prompt) == ("", "", "", "")


def test_classes_take_more_edges(spark):
    from tidepool.llm.components import components, with_more_edges

    star = [(0, n) for n in range(1, 40)] + [(100, 101), (200, 201), (7, 7)]
    first = components(spark.createDataFrame(star, "a bigint, b bigint"))
    more = spark.createDataFrame([(101, 5), (300, 200), (400, 401), (3, 4)], "a bigint, b bigint")
    groups = {}
    for row in with_more_edges(first, more).collect():
        groups.setdefault(row["root"], set()).add(row["id"])
    assert sorted(map(sorted, groups.values())) == [[*range(40), 100, 101], [200, 201, 300], [400, 401]]


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(3)] + [(10, [1.0, 0.5]), (11, [1.0, 0.5]), (12, [1.0, 0.51]), (13, [1.0, 2.0, 3.0, 0.0])]
    found = near_vectors.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13)}


ARTICLE = "<p>" + "The town opened its new bridge on Monday after two years of work. " * 4 + "</p>"


@pytest.mark.parametrize("name", ["no-sidebar", "with-sidebar", "has-banner", "ad-free", "page hasMenu"])
def test_names_of_layouts_leave_the_article(name):
    expected = " ".join(re.sub("</?p>", " ", ARTICLE * 3).split())
    aside = "<nav>Home</nav>", "<div class='sidebar'>Other news here</div>"
    wrapped = f"<body><div class='{name}'>{aside[0]}<article>{ARTICLE * 3}</article>{aside[1]}</div>"
    assert extract.main_text(wrapped) == expected
    assert extract.main_text(f"<body>{aside[0]}<article class='{name}'>{ARTICLE * 3}</article>{aside[1]}") == expected
    assert extract.main_text(f"<body><div class='banner'>{aside[0]}<main>{ARTICLE * 3}</main></div>") == expected


@pytest.mark.parametrize("tags", ["<a ", "<a href='", '<a "', "<p>x<a ", "<div ", "<!--", "<"])
def test_unclosed_tags_take_no_time(tags):
    started = time.process_time()
    text = extract.main_text(ARTICLE * 2 + tags * 100_001)
    assert "new bridge" in text and time.process_time() - started < 5
