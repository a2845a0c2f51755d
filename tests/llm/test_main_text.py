from __future__ import annotations

import pytest

from hourglass.llm.main_text import main_text, with_main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header><h1>The Site</h1></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy now, today.</div>
<article><h1>Tea &amp;  cake</h1><p><b>First   line.<br><p>Se<i>co</i>nd, line &lt;here&gt;.</p><p>To.</p>
<div class="cookie-notice">We use cookies.</div><form>Your mail: <input></form>
<section id="comments"><article><p>A reader says: nice, very nice, really nice.</p></article></section></article>
<aside>More</aside><footer>&copy; site &middot; words.</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "Tea & cake First line. Second, line <here>. To."


def test_page_without_article_element_keeps_wordy_paths():
    body = "".join(f"<p>Sentence {i}, with some words, and more of them.</p>" for i in range(8))
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(20))
    text = main_text(f"<body><table><tr><td><ul>{menu}</ul></td><td><div>{body}</div></td></tr></table>")
    assert "Item" not in text
    assert text.startswith("Sentence 0, with") and "Sentence 7" in text


LONG = "Some words, then more of them, and again a few, which fill the line. " * 5


@pytest.mark.parametrize("box", ["article", "div"])
def test_short_parts_stay_and_unnamed_furniture_goes(box):
    page = f"""<body><{box}><h2>Heading</h2><p>{LONG}<a href="/x">linked bit</a> {LONG}</p>
    <ul><li>Two eggs</li><li><a href="/milk">Milk</a></li></ul><p>{LONG}</p>
    <ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul><div class="x1">Buy now</div>
    <table><tr><th>Size</th><td>Small</td></tr></table><blockquote>So be it</blockquote><p>{LONG}</p>
    <div class="x2"><p>Nice one.</p><p>Me too.</p></div></{box}></body>"""
    line = LONG.strip()
    assert main_text(page) == f"Heading {line} linked bit {line} Two eggs Milk {line} Size Small So be it {line}"


def test_parts_in_boxes_of_their_own_stay_between_content():
    page = f"<div><div><h1>Title</h1></div><div><p>{LONG}</p></div><div><h2>Next</h2></div><div><ul><li>Tea</li></ul></div><div><p>{LONG}</p></div></div>"
    assert main_text(page) == f"Title {LONG}Next Tea {LONG.strip()}"


@pytest.mark.parametrize(
    "page",
    [
        '<body><div class="site has-sidebar"><article>{}</article></div></body>',
        '<body><div class="sidebar"><div>{}</div></div></body>',
        '<article><div class="elementor-widget-text-editor">{}</div></article>',
        '<article><header class="entry-header">{}</header></article>',
        "<body><form action='/'><nav><a href='/'>Home</a></nav><div>{}</div></form></body>",
        "<head><meta charset=utf-8><body><p>{}</body>",
    ],
)
def test_names_and_forms_around_the_text_do_not_drop_it(page):
    text = "The first line, with some words. The second, with more of them."
    assert main_text(page.format(text)) == text


@pytest.mark.parametrize("inside", [True, False])
@pytest.mark.parametrize("box", ["article", "div"])
def test_furniture_longer_than_the_article_goes(box, inside):
    article = "".join(f"<p>Short line {i}, of five.</p>" for i in range(5))
    comments = "".join(f"<div><p>Reader {i} says: {LONG}</p></div>" for i in range(12))
    rest = f'<section id="comments">{comments}</section><div class="cookie-notice"><p>{LONG * 9}</p></div><footer><p>{LONG * 9}</p></footer>'
    page = f"<{box}>{article}{rest}</{box}>" if inside else f"<{box}>{article}</{box}>{rest}"
    expected = " ".join(f"Short line {i}, of five." for i in range(5))
    assert main_text(f"<body>{page}</body>") == expected
    assert main_text(f"<body><form>{page}</form></body>") == expected


def test_images_do_not_cut_words():
    assert main_text("<p>A word<img src=x>inside, as it is.</p>") == "A wordinside, as it is."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<article><p>cut off <a hre", "cut off"),
        ("<article><p title='a>b'>x</p></p></b>y</article>", "x y"),
        ("<article>" + "<div>" * 3000 + "deep</article>", "deep"),
        ("<article><p>" + "word, " * 100_000 + "</p></article>", ("word, " * 100_000).strip()),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_rows_and_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a.</p>", "old"), (1, "<p>a.</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    rows = sorted(map(tuple, with_main_text(pages).collect()), key=str)
    assert rows == [(1, "<p>a.</p>", "a."), (1, "<p>a.</p>", "a."), (2, None, "")]
    assert with_main_text(pages.limit(0)).count() == 0
