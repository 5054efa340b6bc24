"""The main text of web pages, by two passes of block rules.

A page is cut into blocks of text.  Blocks inside elements that never hold an
article, such as menus, footers, forms and reader comments, are left out.  The
first pass decides what a block's own figures can tell: prose is long and rich
in stop words, and lists of links are mostly link text.  The second pass gives
each undecided block the label of the nearest decided one, so headings and
short paragraphs stay with the text around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import ship_package
from hourcast.sources.tables import read_table

#: A block is prose from this many characters and this share of stop words on.
LONG, STOP_SHARE = 70, 0.2
#: A block with a greater share of link text is a list of links.
LINK_SHARE = 0.5
#: A page with a smaller share of stop words is in a language without a list, and goes by lengths and links.
KNOWN_LANGUAGE = 0.08

#: Frequent function words of English, German, French, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it for was on are as with be by this from at or an not have which
    der die das und ist nicht ein eine zu den mit von auf für im sich des dem auch als wie bei aus
    le la les et est un une du que qui dans pour pas sur au par ce il elle plus avec se son
    el los las y en del por con para su al lo como más pero sus no es se una
    il di che e per non sono della nel alla dei gli anche più
    o os um uma não com do da em na no dos ao mais foi
    """.split()
)

#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "nav footer aside form menu dialog noscript template svg math iframe object canvas video audio select button".split()
)
#: Elements that hold blocks; all of them have end tags.
CONTAINERS = ASIDE | frozenset(
    "html body article main section header div fieldset figure details ul ol dl table blockquote center address".split()
)
#: Other elements whose start or end parts two blocks.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot figcaption summary pre hr legend hgroup search head".split()
)
#: Parts of class names and ids that mark menus, notices, adverts, comments and the like.
MARKS = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar widget footer masthead
    cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login
    comment comments disqus replies respond share sharing social related recommended
    """.split()
)
#: A class name that starts so says something about its element, not what the element is.
DESCRIBES = frozenset("has no with without category tag is".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())

# Comments, elements of raw text, declarations and tags.  What is never closed ends with the page.
MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(?:script|style|title|textarea|xmp)(?=[\s/>]).*?(?:</(?:script|style|title|textarea|xmp)(?=[\s/>])[^>]*>?|\Z)"
    r"|<(?:[!?]|/[^a-z])[^>]*>?"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: int
    article: int
    words: int = field(init=False)
    stops: int = field(init=False)

    def __post_init__(self):
        words = WORD.findall(self.text.lower())
        self.words, self.stops = len(words), sum(w in STOP_WORDS for w in words)


def _marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's attributes say that it holds no part of an article."""
    if "=" not in attributes and "hidden" not in attributes.lower():
        return False
    found = {m[0].lower(): html.unescape(m[1] or m[2] or m[3]) for m in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("role", "").lower() in ROLES or "display:none" in found.get("style", "").replace(" ", "").lower():
        return True
    for label in f"{found.get('class', '')} {found.get('id', '')}".lower().split():
        parts = re.split(r"[^a-z]+", label)
        if parts[0] in DESCRIBES:
            continue
        if name in ("html", "body", "main", "article"):
            if parts[0] in ("comment", "comments"):
                return True
        elif MARKS.intersection(parts) or ("header" in parts and not in_article):
            return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page outside of menus, forms and the like, in order, with their article's number (0: none)."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, own = 0, False, False
    # (name, whether the text inside is left out, number of the article)
    path, open_, articles = [("", False, 0)], Counter(), 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), path[-1][2]))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not own and not path[-1][1]:
            text = html.unescape(raw)
            parts.append(text)
            if in_link:
                linked += len(" ".join(text.split()))

    at = 0
    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in BLOCKS:
            finish()
            own = False
            if tag["end"]:
                if open_[name] and name in CONTAINERS:
                    while True:
                        closed = path.pop()[0]
                        open_[closed] -= 1
                        if closed == name:
                            break
                continue
            _, hidden, article = path[-1]
            leave = name in ASIDE or (name == "header" and not article) or _marked(name, tag["attributes"], article > 0)
            if name not in CONTAINERS:
                own = leave
                continue
            if name in ("article", "main") and not article:
                articles += 1
                article = articles
            path.append((name, hidden or leave, article))
            open_[name] += 1
        elif name == "a":
            in_link = not tag["end"] and "href" in tag["attributes"].lower()
        elif name == "br":
            add(" ")
    add(page[at:])
    finish()
    return blocks


def kept_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that belong to the main text."""
    words = sum(b.words for b in blocks)
    needed = STOP_SHARE if sum(b.stops for b in blocks) >= KNOWN_LANGUAGE * words else 0.0
    labels: list[bool | None] = []
    for b in blocks:
        if b.linked > LINK_SHARE * len(b.text):
            labels.append(None if b.article else False)
        else:
            labels.append(True if len(b.text) >= LONG and b.stops >= needed * b.words else None)
    # text outside of the page's articles doesn't belong to them, unless all its prose is there
    prose = {b.article > 0 for b, good in zip(blocks, labels, strict=True) if good}
    if any(b.article for b in blocks) and prose != {False}:
        inside = [(b, good) for b, good in zip(blocks, labels, strict=True) if b.article]
        blocks, labels = [b for b, _ in inside], [good for _, good in inside]

    # (distance, label) of the nearest decided block of the same article on either side
    def nearest(order: range) -> dict[int, tuple[int, bool]]:
        found, last, article = {}, None, None
        for i in order:
            if blocks[i].article != article:
                last, article = None, blocks[i].article
            if labels[i] is not None:
                last = i
            elif last is not None:
                found[i] = (abs(i - last), labels[last])
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    out = []
    for i, (b, good) in enumerate(zip(blocks, labels, strict=True)):
        if good is None:
            near = [side[i] for side in (before, after) if i in side]
            least = min((distance for distance, _ in near), default=0)
            # of two at one distance, text counts; without any, nothing speaks against the block
            good = not near or any(label for distance, label in near if distance == least)
        if good:
            out.append(b)
    return out


def main_text(page: str | None) -> str:
    """The main text of one page, a line for each block; "" for null and for pages without any."""
    return "\n".join(b.text for b in kept_blocks(text_blocks(page or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with ``text``, the page's main text, and ``n_chars``, its length, in place of ``html``.

    White space within a block becomes one space.  A null or empty page has
    an empty text.  Repeated rows and other columns stay; columns called
    ``text`` or ``n_chars`` are replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(found: pd.Series) -> pd.Series:
        return found.map(main_text)

    page = F.coalesce(F.col("html"), F.lit(""))
    return pages.withColumn("text", extract(page)).withColumn("n_chars", F.length("text").cast("long")).drop("html")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
