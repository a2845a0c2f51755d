"""Main text of web pages, chosen by tag-path ratios.

Every piece of text hangs on a path of tags from the page's root. Menus and other page furniture
put little text and little punctuation on each of many nodes of a path; an article puts much on
each. Per path the text length and the punctuation per node are summed up, smoothed with those of
the box that holds the path, and multiplied. Paths that reach a share of the best one are content.
Tags and names that mark page furniture take their paths out, however much text those hold, unless
nothing is said anywhere else: then they wrap the page's content. Lists that hold little but links are menus. Headings, list items,
cells and other short blocks stay where they lie among content.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTENT_SHARE = 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
BOXES = frozenset("html body main article section div td th center".split())
ARTICLES = frozenset(("article", "main"))
# An opening tag closes an open element of these kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CLOSE_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
UNREAD = frozenset("select svg object audio video canvas".split())
FURNITURE = frozenset("nav footer aside form dialog menu".split())
# Whole words of a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comment-list comment-respond commentlist "
    "complementary consent contentinfo cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice disqus disqus-thread footer header "
    "main-menu main-navigation masthead menu modal nav navbar navigation newsletter newsletter-signup notice notices popup post-navigation promo "
    "promotion recommended related related-articles related-posts reply replies respond search search-form share share-buttons sharing sidebar "
    "site-footer site-header site-navigation social social-links social-share sponsor sponsored subscribe toolbar widget widget-area".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LABELS = frozenset("th dt caption legend summary".split())
PARTS = HEADINGS | LABELS | frozenset("li dd td blockquote pre figcaption".split())
CELLS = frozenset(("td", "th"))
# Boxes and lists whose links are counted together. Cells belong to their table.
GROUPS = (BOXES - CELLS) | frozenset("ul ol dl table nav".split())
# A group is a menu if links hold this share of its text and its blocks are this short on average.
MENU_SHARE = 0.67
MENU_CHARS = 60
# A block without punctuation says something from this length on.
TELLING_CHARS = 40


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    block: int  # the element itself, or the block around an inline one
    article: int
    linked: bool
    hidden: bool
    furniture: bool


@dataclass(slots=True)
class _Block:
    text: str
    element: int
    length: int  # in code points, outside links


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return not FURNITURE_NAMES.isdisjoint(names.replace("_", "-").split())


def page_blocks(page: str) -> tuple[list[_Element], list[_Block]]:
    """Elements, each after its parent, and the texts between the ends of blocks in page order."""
    elements = [_Element("", 0, 0, 0, False, False, False)]
    blocks: list[_Block] = []
    pieces: list[tuple[str, int]] = []
    stack = [0]
    at = articles = 0

    def read(end: int) -> None:
        if end > at and not elements[stack[-1]].hidden:
            pieces.append((html.unescape(page[at:end]), stack[-1]))

    def end_block() -> None:
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            linked = sum(len(" ".join(piece.split())) for piece, element in pieces if elements[element].linked)
            blocks.append(_Block(text, elements[pieces[0][1]].block, max(0, len(text) - linked)))
        pieces.clear()

    for found in _MARKUP.finditer(page):
        read(found.start())
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag not in INLINE:
            end_block()
        if found["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag == tag:
                    del stack[depth:]
                    break
                if open_tag in BOXES and tag not in BOXES:
                    break
            continue
        if tag in VOID:
            continue
        ended = ("p",) if tag in CLOSE_PARAGRAPH else CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if ended else ():
            open_tag = elements[stack[depth]].tag
            if open_tag in ended:
                del stack[depth:]
                break
            if open_tag not in INLINE:
                break
        if found["attributes"].endswith("/") and tag in ("svg", "path", "use", "circle", "rect"):
            continue
        number, top = len(elements), elements[stack[-1]]
        article = top.article
        if tag in ARTICLES and not article:
            articles += 1
            article = articles
        inline = tag in INLINE
        furniture = not inline and _is_furniture(tag, found["attributes"], top.article > 0)
        elements.append(
            _Element(tag, stack[-1], top.block if inline else number, article, top.linked or tag in ("a", "button"), top.hidden or tag in UNREAD, furniture)
        )
        stack.append(number)
    read(len(page))
    end_block()
    return elements, blocks


def furniture_elements(elements: list[_Element], blocks: list[_Block]) -> list[bool]:
    """Which elements are, or lie in, page furniture.

    As long as no text outside furniture says anything, the piece of furniture that holds the most text
    is taken for a wrapper of the content. What lies in it is then judged by its own tags and names.
    """
    wrappers: set[int] = set()
    while True:
        outermost = [0] * len(elements)
        for number, element in enumerate(elements[1:], 1):
            outermost[number] = outermost[element.parent] or (number if element.furniture and number not in wrappers else 0)
        held: dict[int, int] = defaultdict(int)
        for block in blocks:
            held[outermost[block.element]] += block.length
        free = (block for block in blocks if not outermost[block.element] and elements[block.element].tag not in HEADINGS | LABELS)
        told = any(block.length >= TELLING_CHARS or (block.length and _PUNCTUATION.search(block.text)) for block in free)
        held.pop(0, None)
        if told or not held:
            return [number > 0 for number in outermost]
        wrappers.add(max(held, key=held.__getitem__))


def menu_blocks(elements: list[_Element], blocks: list[_Block]) -> list[bool]:
    """Which blocks lie in a menu. Headings don't: many link to their own page."""
    groups = [0] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        groups[at] = at if element.tag in GROUPS else groups[element.parent]
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = sums[groups[block.element]]
        total[0] += 1
        total[1] += len(block.text)
        total[2] += len(block.text) - block.length
    menus = {group for group, (n, length, linked) in sums.items() if linked > MENU_SHARE * length and length < MENU_CHARS * n}
    return [groups[block.element] in menus and elements[block.element].tag not in HEADINGS for block in blocks]


def on_content_paths(elements: list[_Element], blocks: list[_Block], furniture: list[bool]) -> list[bool]:
    """Whether the fused ratio of each block's tag path reaches CONTENT_SHARE of the page's best.
    Furniture has paths of its own, whose ratio is 0."""
    numbers: dict[tuple[int, str, bool], int] = {}
    paths, boxes = [0] * len(elements), [0] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        if element.block == at:
            above = elements[element.parent].block
            paths[at] = numbers.setdefault((paths[above], element.tag, furniture[at]), len(numbers) + 1)
            boxes[at] = paths[at] if element.tag in BOXES else boxes[above]
    sums: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    box_sums: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    of_box, unread, keys = {}, set(), []
    for block in blocks:
        article = elements[block.element].article
        key, box = (article, paths[block.element]), (article, boxes[block.element])
        keys.append(key)
        of_box[key] = box
        if furniture[block.element]:
            unread.add(key)
        signs = len(_PUNCTUATION.findall(block.text))
        for total in (sums[key], box_sums[box]):
            total[0] += 1
            total[1] += block.length
            total[2] += signs
    fused = {}
    for key, (nodes, length, signs) in sums.items():
        box_nodes, box_length, box_signs = box_sums[of_box[key]]
        smooth_length = (length / nodes + box_length / box_nodes) / 2
        smooth_signs = (signs / nodes + box_signs / box_nodes) / 2
        fused[key] = 0 if key in unread else smooth_length * (1 + smooth_signs)
    least = CONTENT_SHARE * max(fused.values(), default=0)
    return [key not in unread and fused[key] >= least for key in keys]


def with_short_blocks(elements: list[_Element], blocks: list[_Block], chosen: list[bool], other: list[bool]) -> list[bool]:
    """Add to the chosen blocks the short ones that belong to them, but none of `other`.

    These are the blocks of a box that directly holds a chosen one (a table's cells count as in the
    table's box), parts such as headings and list items between chosen blocks, and headings and
    labels ahead of them.
    """
    boxes, parts = [0] * len(elements), [""] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        boxes[at] = at if element.tag in BOXES else boxes[element.parent]
        parts[at] = element.tag if element.tag in PARTS else "" if element.tag in BOXES else parts[element.parent]
    holding = {boxes[block.element] for block, content in zip(blocks, chosen) if content}
    around = [0] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        around[at] = at if boxes[at] == at and (element.tag not in CELLS or at in holding) else around[element.parent]
    first: dict[int, int] = {}
    for at, (block, content) in enumerate(zip(blocks, chosen)):
        if content:
            first.setdefault(elements[block.element].article, at)
    kept = list(chosen)
    later: set[int] = set()  # articles with a chosen block further down
    leads = False  # whether the next block that is no heading or label stays
    for at in range(len(blocks) - 1, -1, -1):
        element = blocks[at].element
        article, part = elements[element].article, parts[element]
        if not chosen[at] and not other[at]:
            between = article in later and first[article] < at
            title = part in HEADINGS and ((article and article in later) or (part == "h1" and later))
            label = part in HEADINGS | LABELS and leads
            kept[at] = around[element] in holding or bool(part and between) or bool(title) or label
        if chosen[at]:
            later.add(article)
        if part not in HEADINGS | LABELS:
            leads = kept[at]
    return kept


def main_text(page: str | None) -> str:
    """Main text of one page: blocks in page order, joined by one space."""
    if not page:
        return ""
    elements, blocks = page_blocks(page)
    menus = menu_blocks(elements, blocks)
    if not all(menus):
        blocks = [block for block, menu in zip(blocks, menus) if not menu]
    if not any(block.length for block in blocks):
        for block in blocks:
            block.length = len(block.text)
    furniture = furniture_elements(elements, blocks)
    chosen = on_content_paths(elements, blocks, furniture)
    in_articles = [elements[block.element].article > 0 for block in blocks]
    length = sum(block.length for block, content in zip(blocks, chosen) if content)
    if 2 * sum(block.length for block, content, inside in zip(blocks, chosen, in_articles) if content and inside) > length:
        chosen = [content and inside for content, inside in zip(chosen, in_articles)]
    kept = with_short_blocks(elements, blocks, chosen, [furniture[block.element] for block in blocks])
    return " ".join(block.text for block, stays in zip(blocks, kept) if stays)


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page as `text_column`, replacing a column of that name.

    NULL, empty and text-free pages give an empty text; a page without markup is all text. Rows
    are handled one by one, so repeated rows give repeated results.
    """
    return pages.withColumn(text_column, _main_texts(F.col(html_column)))
