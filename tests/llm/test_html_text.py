"""Main text of small pages written for the test."""

import random
import time

import pytest

from lograft.llm import html_text

ARTICLE = "<h1>A title &amp; more</h1><p>First  <i>para</i>graph\n of the&nbsp;text.</p><p>Second<br>one.</p><ul><li>item</li></ul>"
TEXT = "A title & more First paragraph of the text. Second one. item"
AROUND = ["<nav><a href='/'>Home</a></nav>{}<footer>Footer words</footer>", "<div class='site-header'>Site</div><main>{}</main>",
          "<div id=sidebar><p>Many words in the sidebar here</p></div>{}", "<script>if (a < b) write('<p>no</p>')</script>{}",
          "{}<section class='comments'><p>Reader: a long comment on it</p></section>", "<form>Name <input> Send</form>{}",
          "<!-- {} <p>hidden</p> -->{}", "<style>p > a {{}}</style><div role='banner'>Top</div>{}<div class=\"cookieNotice\">Ok?</div>"]


@pytest.mark.parametrize("around", AROUND)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_text_without_what_surrounds_it(around, tag):
    page = around.replace("<!-- {}", "<!-- ").format(f"<{tag}>{ARTICLE}</{tag}>")
    assert html_text.main_text(f"<html><head><title>T</title></head><body>{page}</body></html>", {}) == TEXT


def test_odd_pages():
    assert html_text.main_text(None, {}) == html_text.main_text("", {}) == html_text.main_text("<p></p>", {}) == ""
    assert html_text.main_text("just text", {}) == "just text"
    assert html_text.main_text("a < b <p class='x>y</p> &lt;p&gt;", {}) == "a < b y <p>"
    assert html_text.main_text("<div class='ad'>never closed <article><p>the text</p></article>", {}) == "the text"
    assert len(html_text.main_text("<p>word</p>" * 50000, {})) == 5 * 50000 - 1


def test_learned_costs_keep_the_region_inside_the_article(spark):
    page = "<body><p>Some words before it.</p><article>" + ARTICLE + "</article><p>A few after.</p></body>"
    pages = spark.createDataFrame([(i, "u", page, "x") for i in range(30)] + [(99, None, None, "x"), (5, "u", page, "x")],
                                  "page_id bigint, url string, html string, text string")
    rows = html_text.extract(pages, html_text.learn_tag_costs(pages)).collect()
    assert len(rows) == 32 and {r.text for r in rows if r.page_id != 99} == {TEXT}
    assert html_text.extract(pages.limit(0), html_text.learn_tag_costs(pages.limit(0))).count() == 0


@pytest.mark.parametrize("around", [
    "<div class='page has-sidebar'><nav>Home</nav>{}</div>", "<form id=page><nav>Home</nav>{}<footer>End</footer></form>",
    "<div class='sidebar-right'>{}<div class=ad>Buy</div></div>", "<div class=comments>{}</div>"])
def test_elements_around_the_whole_text_are_kept(around):
    assert html_text.main_text(f"<body>{around.format(ARTICLE)}</body>", {}) == TEXT


def test_sections_whose_names_only_hint_are_kept():
    work = " ".join(["Earlier work is compared here."] * 4)
    page = f"<article>{ARTICLE}<section class='related-work'><p>{work}</p></section><div class=related-posts>More</div></article>"
    assert html_text.main_text(page, {}) == f"{TEXT} {work}"


def test_left_out_elements_end_where_html_implies_it():
    assert html_text.main_text("<article><p class=notice>Note<p>First text<p>second text</article>", {}) == "First text second text"
    assert html_text.main_text("<ul><li class=ad>Buy<li>one thing<li>another</ul><p>end", {}) == "one thing another end"


def test_long_comments_do_not_replace_a_short_article():
    page = f"<div>{ARTICLE}</div><section class='comments-area'>{'<p>A reader says much.</p>' * 90}</section>"
    assert html_text.main_text(page, {}) == TEXT


@pytest.mark.parametrize("part", ["<a ", "<a x='", "<div class='sidebar'>word ", "<!-- <p ", "</p", "<script "])
def test_time_grows_with_the_page(part):
    begin = time.process_time()
    html_text.main_text("text " + part * 40_000, {})
    assert time.process_time() - begin < 6


def test_text_after_the_last_tag():
    assert html_text.main_text("<p>one</p> two <b three", {}) == "one two <b three"
    assert html_text.main_text("<p>one</p> two <!-- three", {}) == "one two"
    assert html_text.main_text("<p>one</p><script>var two = 2", {}) == "one"
    assert html_text.main_text("<p>one</p><!-- <b> two", {}) == "one"


def test_best_region_against_all_regions():
    rng = random.Random(2)
    for _ in range(300):
        found = [("word " * rng.randrange(4) + "end", rng.choices("abc", k=rng.randrange(4)), True) for _ in range(rng.randint(1, 12))]
        costs = {"a": 0.5, "b": 2.25, "c": 4.0}
        words = [text.count(" ") + 1 for text, *_ in found]
        price = [sum(costs[tag] for tag in tags) for _, tags, _ in found]
        every = [sum(words[i:j]) - sum(price[i + 1:j]) for i in range(len(found)) for j in range(i + 1, len(found) + 1)]
        assert html_text._best_region(found, costs)[0] == pytest.approx(max(every))
