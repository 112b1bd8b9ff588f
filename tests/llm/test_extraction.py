"""Main text of made-up pages."""

import math
from itertools import product

import pytest

from tagmesh.llm.extraction import MainTextModel, Page, extract_main_text, train_main_text
from tagmesh.llm.labelled_pages import labelled_page


@pytest.fixture(scope="module")
def model():
    return train_main_text()


def test_held_out_pages(model):
    right = wrong = 0
    for seed in range(10_000, 10_200):
        page = Page(labelled_page(seed))
        for text, main, chance in zip(page.texts, page.main, model.messages(page)[0]):
            if text:
                right, wrong = right + (main == (chance >= 0.5)), wrong + (main != (chance >= 0.5))
    assert right / (right + wrong) > 0.95


def test_messages_give_exact_probabilities(model):
    page = Page("<div class=post><p>One sentence here.<p>Another</div><ul><li><a>x</a></ul>")
    weights = {}
    for states in product((0, 1), repeat=len(page.parents)):
        own = sum(model.looks.get(f, 0) for s, look in zip(states, page.looks) if s for f in look)
        weights[states] = math.exp(own + sum(model.ties[states[p]][s] for s, p in zip(states, page.parents) if p >= 0))
    for i, chance in enumerate(model.messages(page)[0]):
        assert chance == pytest.approx(sum(w for s, w in weights.items() if s[i]) / sum(weights.values()))


def test_article_without_its_surroundings(model):
    html = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
    <header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
    <div class="cookie-notice">We use cookies to make this site better for you. <button>Accept</button></div>
    <article><h1>A   headline &amp; more</h1><p>The first <b>paragraph</b> of the
    story,<br>with caf&eacute; &#8364;5.<!-- <p>hidden</p> --><p>The second paragraph follows here, and it is long enough.</article>
    <section id="comments"><h3>Comments</h3><div class="comment"><p>I do not agree with this story at all, sorry.</p></div></section>
    <aside class="sidebar"><p>Read these other stories as well.</p></aside><footer><p>All rights reserved.</p></footer></body></html>"""
    assert model.main_text(html) == ("A headline & more\nThe first paragraph of the story, with café €5.\n"
                                     "The second paragraph follows here, and it is long enough.")


@pytest.mark.parametrize("tag", ["<svg/>", "<svg>", "<math />", "<canvas id=x />", "<video src=v>", "<audio>", "<object>", "<button>"])
def test_unclosed_elements_hide_no_later_text(tag):
    closed = "<svg><title/><g/><foreignObject><div>no</div></foreignObject></svg><button>no</button><video><p>no</p></video>"
    page = Page(f"<article><div>One {tag}</div><p>Two<p>Three</p><div>{closed} Four</div></article><p>Five")
    assert [t for t in page.texts if t] == ["One", "Two", "Three", "Four", "Five"]


def test_odd_rows(spark, model):
    deep = "<div>" * 3000 + "<article><p>Deep text stands in here.</p></article>"
    long = "<article>" + "<p>This is one more sentence of a long text.</p>" * 20_000 + "</article>"
    rows = [(1, None), (2, ""), (3, "<"), (4, "<p"), (5, "<script>x"), (None, deep), (6, long), (6, long), (7, "</p></div>&#0;&bogus;<a b='")]
    pages = spark.createDataFrame([(i, "u", html, "old", None) for i, html in rows], "page_id bigint, url string, html string, text string, n_chars int")
    found = extract_main_text(pages, model)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = [(r.page_id, r.text) for r in found.collect() if r.n_chars == len(r.text)]
    assert len(texts) == len(rows) and all(t == "" for i, t in texts if i in (1, 2, 5))
    assert [t.count("\n") for i, t in texts if i == 6] == [19_999] * 2
    assert extract_main_text(pages.limit(0), MainTextModel()).count() == 0
