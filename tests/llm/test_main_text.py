"""Main text of web pages, on small pages made up for the tests."""

from __future__ import annotations

import pytest

from hourcast.llm.main_text import extract_main_text, main_text

PROSE = "It was the first of the days on which the river had not been frozen, and the boats went out to the sea."
OTHER = "The mill by the bridge is as old as the town, and it was built for the monks who had come from the north."


def page(body, head=""):
    return f"<!DOCTYPE html><html><head><title>The title</title>{head}</head><body class='has-sidebar'>{body}</body></html>"


def test_article_without_its_surroundings():
    html = page(
        f"""
        <header><h1>The Daily</h1><p>{OTHER}</p></header>
        <nav><ul><li><a href="/">Home</a><li><a href="/b">All of the news</a></ul></nav>
        <div class="cookie-notice"><p>{OTHER}</p></div>
        <article><header><h1>A   headline&amp;more</h1></header>
          <p>{PROSE}<p>Short.<!-- {OTHER} -->
          <div id="ad_slot">{OTHER}</div>
          <script>var p = "<p>{OTHER}</p>";</script><style>p {{}}</style>
          <aside>{OTHER}</aside><form><label>{OTHER}</label><textarea><p>x</textarea></form>
          <ul><li>one<li>two &lt;b&gt;</ul><p>last<br>line</p>
        </article>
        <section class="comments"><div><p>{OTHER}</p></div></section>
        <footer>&copy; {OTHER}</footer>""",
        "<style>p{margin:0}</style><script>if (a < b) track('</p>')</script>",
    )
    assert main_text(html) == f"A headline&more\n{PROSE}\nShort.\none\ntwo <b>\nlast line"


def test_labels_without_an_article_element():
    links = "".join(f'<li><a href="/{i}">{OTHER}</a></li>' for i in range(4))
    html = page(f"<div><p>Start</p><ul>{links}</ul><p>Menu end</p></div><div><h2>Heading</h2><p>{PROSE}</p><p>Note</p><p>{OTHER}</p></div>")
    # short blocks go with the nearest block that lengths, links and stop words decide
    assert main_text(html) == f"Heading\n{PROSE}\nNote\n{OTHER}"


def test_languages_without_stop_words():
    text = "Шумел камыш деревья гнулись а ночка тёмная была одна возлюбленная пара всю ночь гуляла до утра"
    assert main_text(page(f"<div><p>{text}</p><p>да</p></div>")) == f"{text}\nда"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; nothing else", "no markup & nothing else"),
        ("<p>open", "open"),
        ("<p>a</div></b><p>b<!-- never closed <p>c", "a\nb"),
        ("<p>1 < 2 and <3</p>", "1 < 2 and <3"),
        ('<p title="a > b">x</p><p x=">y', "x\ny"),
        ("<nav>only a menu</nav>", ""),
        ("<p>  a   b\t</p>", "a b"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_table(spark):
    rows = [(1, "u", page(f"<p>{PROSE}</p>"), "old"), (1, "u", page(f"<p>{PROSE}</p>"), "old"), (None, None, None, None), (2, "v", "x" * 1_000_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text[:9], r.n_chars) for r in found.collect()) == [
        (0, "", 0),
        (1, PROSE[:9], len(PROSE)),
        (1, PROSE[:9], len(PROSE)),
        (2, "x" * 9, 1_000_000),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
