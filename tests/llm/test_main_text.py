import time

import pytest

from corpusrank.llm.main_text import extract_main_text, main_text

LONG = "A sentence with some words, a comma, and a proper length so that it scores as a paragraph of an article."


def test_article_among_everything_else():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style></head><body>
    <header><h1>Site name</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav><!-- <p>no</p> -->
    <div class="cookie-notice">We use cookies, a lot of them, {LONG}</div><div id="ad">Buy, buy, buy {LONG}</div>
    <article><h1>Title &amp; more</h1><script>var t="</p>";</script>
    <p><b>First&nbsp;line,<br>{LONG}<p>Short.</p><ul><li>One<li>Two <i>x</i></ul>
    <form><p>{LONG}</p></form><section class="comments"><p>{LONG} {LONG}</p></section></article>
    <aside><p>{LONG}</p></aside><footer>&copy; Someone</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title & more", f"First line, {LONG}", "Short.", "One", "Two x"]


def test_container_without_an_article_element():
    page = f"""<body><div class=top><a href=/>Home</a> <a href=/x>News</a></div>
    <div class="story"><p>{LONG}</p><p>{LONG}</p><p>End.</p></div><div><a href=/1>{LONG}</a></div></body>"""
    assert main_text(page) == f"{LONG}\n{LONG}\nEnd."


FIVE = [f"{LONG} {number}" for number in range(5)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in FIVE)


@pytest.mark.parametrize("name", [
    'class="content has-sidebar"', 'class="layout-no-sidebar"', 'class="elementor-widget-text-editor"', 'id="social-science"',
    'class="page with-menu"', 'class="widget"',
])
def test_names_of_wrappers_take_no_article_away(name):
    page = f"<body><nav>{LONG}</nav><div {name}>{PARAGRAPHS}</div><div class='cookie-notice'>{LONG}</div></body>"
    assert main_text(page).split("\n") == FIVE


def test_articles_in_several_containers():
    columns = "".join(f'<div class="row"><div class="col">{PARAGRAPHS}</div></div>' for _ in range(3))
    assert main_text(f"<body><div id=menu>{LONG}</div>{columns}</body>").split("\n") == FIVE * 3
    page = f"<body><div>{PARAGRAPHS}</div><div><p>The end.</p></div><div>Plain text</div><div><a href=/>More</a></div></body>"
    assert main_text(page).split("\n") == [*FIVE, "The end.", "Plain text"]


def test_comments_longer_than_the_article_go():
    page = f"<body><div><p>{LONG}</p></div><div class='comments'>{PARAGRAPHS * 3}</div></body>"
    assert main_text(page) == LONG


@pytest.mark.parametrize("page", [
    "<div><p>text, and more " * 20000, "<div>" * 40000 + LONG, '<a title="x> ' * 40001, '<a "' * 40001, "</b></i><p>" * 40000,
    "<ul>" + "<div>" * 20000 + "<li>x" * 20000,
])
def test_time_grows_with_the_page(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 10


def test_broken_and_odd_pages(spark):
    htmls = [None, "", "no markup", "<p>open <b>bold", "<", "<script>never closed", "<div>" * 5000 + LONG, "<p a='>'>x</p></i></p>"]
    rows = spark.createDataFrame([(i, None, h, "extra") for i, h in enumerate(htmls)], "page_id bigint, url string, html string, text string")
    got = {row.page_id: (row.text, row.n_chars) for row in extract_main_text(rows).collect()}
    expected = ["", "", "no markup", "open bold", "<", "", LONG, "x"]
    assert got == {i: (text, len(text)) for i, text in enumerate(expected)}
    assert extract_main_text(rows.where("false")).count() == 0
