"""The main text of small pages made up for these tests."""

from __future__ import annotations

import pytest

from wardmart.llm import page_text

STORY = "The heron stood in the shallow water and waited for the evening tide."
LEGAL = "<div class='legal'>" + "Terms of use apply to all visitors of these pages. " * 3 + "</div>"


@pytest.mark.parametrize(
    "body",
    [
        f"<div class='content with-sidebar'><article>{STORY}</article><div class='sidebar'>Links</div></div>",
        f"<form id='page'><div class='menu'>Home</div><div class='text'><p>{STORY}</p></div></form>",
        f"<form><div class='content with-sidebar'><p>{STORY}</p></div></form>",
        f"<main><div class='has-sidebar'><p>{STORY}</p></div></main>",
        f"<article>{STORY}</article><section class='comments'><article class='comment'>{'I agree. ' * 30}</article></section>",
        f"<div class='with-sidebar'><article>{STORY}</article><div class='comments'><article>{'I agree. ' * 30}</article></div></div>",
        f"<main><p>{STORY}</p><div class='related'><article>More birds</article></div></main>",
    ],
)
def test_a_marked_wrapper_keeps_its_article(body):
    assert page_text.main_text(f"<html><body><nav>Start</nav>{body}<footer>Imprint</footer></body></html>", None) == STORY


def test_an_article_in_a_marked_container_counts_beside_longer_text():
    assert STORY in page_text.main_text(f"<body><div class='with-sidebar'><article>{STORY}</article></div>{LEGAL}</body>", None)


def texts(spark, pages: dict[str, str]) -> dict[str, str]:
    rows = [(i, f"https://birds.example.org/{url}", f"<html><body>{body}</body></html>") for i, (url, body) in enumerate(pages.items())]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r.url.rsplit("/", 1)[1]: r.text for r in found.collect()}


@pytest.mark.parametrize("element", ["article", "div"])
def test_headline_and_lead_belong_to_the_text(spark, element):
    parts = {f"p{i}": (f"Heron {i}", f"Lead of day {i}.", f"On day {i} {STORY} " * 5) for i in range(6)}
    pages = {k: f"<{element}><h1>{a}</h1><div class='lead'>{b}</div><div class='body'>{c}</div></{element}>" for k, (a, b, c) in parts.items()}
    assert texts(spark, pages) == {k: " ".join(" ".join(x).split()) for k, x in parts.items()}


def test_copies_of_articles_are_text_and_repeated_notices_are_not(spark):
    stories = {f"s{i}": f"<p>Heron {i}. {STORY}</p><p>It left on day {i}.</p>" for i in range(3)}
    notice = "<p>Reprinted with permission.</p>"
    pages = {f"{k}-{n}": f"<div class='day'>{n} May {k}</div><div class='text'>{body}{notice}</div>" for k, body in stories.items() for n in range(3)}
    expected = {f"s{i}-{n}": f"{n} May s{i} Heron {i}. {STORY} It left on day {i}." for i in range(3) for n in range(3)}
    assert texts(spark, pages) == expected


def test_a_host_with_copies_of_one_article_keeps_it(spark):
    pages = {f"c{n}": f"<div class='day'>{n} May</div><div class='text'><p>{STORY}</p><p>It left.</p></div>" for n in range(4)}
    assert texts(spark, pages) == {f"c{n}": f"{n} May {STORY} It left." for n in range(4)}


@pytest.mark.parametrize("wrap", ["{}", "<section>{}</section>"])
def test_headings_that_all_articles_share_stay(spark, wrap):
    dishes = [("Soup", "leek", "Boil it."), ("Salad", "kale", "Toss it."), ("Cake", "egg", "Bake it."), ("Stew", "bean", "Simmer it."), ("Pie", "plum", "Wait."), ("Tea", "mint", "Steep it.")]
    parts = "<h1>{}</h1><p>Serves four.</p>" + wrap.format("<h2>Ingredients</h2><ul><li>{}</li></ul>") + wrap.format("<h2>Method</h2><p>{}</p>")
    pages = {d[0]: f"<article>{parts.format(*d)}<p>All rights reserved.</p></article>" for d in dishes}
    assert texts(spark, pages) == {a: f"{a} Serves four. Ingredients {b} Method {c}" for a, b, c in dishes}


def test_short_and_long_articles_lose_the_same_notice(spark):
    notice = "<p>This text may be reprinted by schools and clubs without asking first.</p>"
    pages = {f"n{i}": f"<article><p>Day {i}. {'It left. ' * 20 * (i % 2)}</p>{notice}</article>" for i in range(8)}
    assert texts(spark, pages) == {f"n{i}": f"Day {i}. {'It left. ' * 20 * (i % 2)}".strip() for i in range(8)}


def test_copies_on_a_host_with_other_articles_keep_their_text(spark):
    copies = {f"c{n}": f"<div class='day'>{n} May</div><div class='text'><p>{STORY}</p><p>It left.</p></div>" for n in range(5)}
    others = {f"o{n}": f"<div class='day'>{n} June</div><div class='text'><p>Swan {n}. {STORY * n}</p></div>" for n in range(1, 5)}
    found = texts(spark, copies | others)
    assert {k: found[k] for k in copies} == {f"c{n}": f"{n} May {STORY} It left." for n in range(5)}
