import itertools
import random
import time

import pytest

from featurewright.llm import html_text

# Made-up pages.
BODY = "The river rose slowly over the spring and the people of the village moved their boats to higher ground before the flood."
PAGES = [
    (f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=/>Home</a> <a href=/x>News</a></nav>"
     f"<article><h1>Flood &amp; ebb</h1><p>{BODY}</p><p>Short.</p></article><div class='comments'><p>Nice article, I liked reading this one.</p></div>"
     f"<footer>All rights reserved</footer><script>var x = '<p>no</p>';</script></body></html>", f"Flood & ebb {BODY} Short."),
    (f"<div id=main><p>{BODY}<p>{BODY.upper()}\n\n x<b>y</b>z</div><aside>Buy now</aside>", f"{BODY} {BODY.upper()} xyz"),
    (f"<p>{BODY} &lt;tag&gt; &#8212; caf&eacute;&nbsp;noir</p>", f"{BODY} <tag> — café noir"),
    ("", ""), (None, ""), ("<nav><a href=/>Home</a></nav>", ""), ("<script>", ""), ("<!-- <p>x</p>", ""),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("markup", [
    "<svg width='1' />", "<svg><title/><path d='M0'/><g><text>No</text></g></svg>", "<datalist><option value=a>No<option value=b>No</datalist>",
    "<button>No", "<button><b>No</b>", "<select><option>No<option>No</select>", "<noscript><p>No</p><div>No</div></noscript>",
    "<object><object>No</object>No</object>", "<a href=/><button>No</a>",
])
def test_left_out_elements_end_where_they_should(markup):
    assert html_text.main_text(f"<p>{BODY}</p>{markup}<p>{BODY}</p><button>No</button><p>{BODY}</p>") == " ".join([BODY] * 3)
    assert html_text.main_text(f"<div><p>{BODY}</p>{markup}</div><p>{BODY}</p>") == f"{BODY} {BODY}"


def test_very_long_and_deep_pages():
    assert html_text.main_text(f"<p>{BODY}</p>" * 3000) == " ".join([BODY] * 3000)
    assert html_text.main_text("<div>" * 3000 + f"<p>{BODY}</p>") == BODY


def test_minimum_cut_equals_brute_force():
    rnd = random.Random(4)
    for _ in range(200):
        n = rnd.randrange(1, 8)
        ratings = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = {(a, b): rnd.uniform(0, 3) for a in range(n) for b in range(a + 1, n) if rnd.random() < 0.6}

        def cost(labels):
            return (sum(abs(r) for r, kept in zip(ratings, labels) if (r > 0) != kept)
                    + sum(weight for (a, b), weight in edges.items() if labels[a] != labels[b]))

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(html_text.minimum_cut(ratings, edges)) == pytest.approx(best)


def test_pages_table(spark):
    pages = spark.createDataFrame([(i, None if i % 2 else "u", page, "t") for i, (page, _) in enumerate(PAGES)],
                                  "page_id long, url string, html string, text string")
    found = {row.page_id: row.text for row in html_text.extract_text(pages).collect()}
    assert found == {i: text for i, (_, text) in enumerate(PAGES)}
    assert html_text.extract_text(pages.limit(0)).collect() == []


ARTICLE = "<p>" + " ".join(f"word{i}" for i in range(60)) + "</p>"


@pytest.mark.parametrize("frame", ["<div class='site-content has-sidebar'>{}</div>", "<div class='post comments-open'>{}</div>", "<div class='post ad-free'>{}</div>",
                                   "<div class='layout-no-sidebar'>{}</div>", "<form action='/page'>{}</form>"])
def test_names_of_page_states_and_a_form_around_the_page_keep_the_article(frame):
    page = "<div class='main-nav'><a href='/'>Home</a> <a href='/b'>Blog</a></div>" + ARTICLE + "<div class='comments'><p>I agree with all of this.</p></div>"
    assert html_text.main_text(f"<html><body>{frame.format(page)}</body></html>") == ARTICLE[3:-4]


def test_many_unclosed_tags_take_linear_time():
    began = time.process_time()
    html_text.main_text("<a " * 300_000)
    assert time.process_time() - began < 20
