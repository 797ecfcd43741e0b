"""The article text of a web page, by composite text density.

Every block of the page gets a density: its characters per tag, lowered by the share of
them that is link text. The block whose children's densities add up to most holds the
article. From there the choice widens towards ``body`` while the enclosing block is dense
enough, and up to ``body`` it takes in the parts beside it that are as dense as the page, so
that an article split into sections stays whole. Parts that are never article
text (menus, forms, adverts, reader comments and so on) are cut off before, but never for
their name alone when they enclose the article.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.operators.html_dom import CLOSES_PARAGRAPH, Element, parse_html

NEVER_TEXT = frozenset({"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form",
                        "menu", "button", "select", "textarea", "iframe", "svg", "object", "dialog"})
# Words in a class or id that mark a part as something else than the article.
OTHER_PARTS = frozenset({
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "notification", "pagination", "popup", "promo", "related", "replies", "respond",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"})
# Words that may go with those in the name of a box inside the article; with any other word the
# name is about the text, as in "alert-levels".
BOX_WORDS = frozenset({
    "area", "bar", "block", "box", "btn", "button", "buttons", "content", "container", "form", "icons", "inline", "inner", "item",
    "items", "link", "links", "list", "main", "section", "signup", "slot", "text", "thread", "unit", "wrap", "wrapper"})
OTHER_ROLES = frozenset({"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"})
# Names such as "no-sidebar" or "hasSidebar" tell how a part is laid out, not what it is.
LAYOUT = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_]\S*")
BLOCKS = CLOSES_PARAGRAPH | {"body", "html", "#document", "li", "dt", "dd", "tr", "td", "th", "caption", "tbody", "thead", "tfoot"}
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
WIDEN = 0.25


def enclosing_parts(root: Element) -> set[Element]:
    """Elements around the longest ``article`` (or else ``main``) of the page; without one, those
    that hold most of the text outside links."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if isinstance(c, Element) and c.tag not in NEVER_TEXT and c.tag != "a")
    plain = dict.fromkeys(order, 0)
    for node in reversed(order):
        plain[node] += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.parent:
            plain[node.parent] += plain[node]
    for tag in ("article", "main"):
        if found := [n for n in order if n.tag == tag]:
            node, around = max(found, key=plain.get), set()
            while node:
                around.add(node)
                node = node.parent
            return around
    return {n for n in order if 2 * plain[n] > plain[root]}


def is_other(node: Element, in_article: bool, encloses: bool = False) -> bool:
    """Whether a part never belongs to the article. A header inside the article does, and so
    does a part that ``encloses`` the article, whatever its name. Inside the article a name only
    tells if it says nothing else, and headings and paragraphs stay whatever theirs."""
    if node.tag in NEVER_TEXT or node.tag == "header" and not in_article:
        return True
    if node.tag in ARTICLE or node.tag in ("html", "body") or not node.attrs:
        return False
    if "hidden" in node.attrs or node.attrs.get("aria-hidden") == "true" or node.attrs.get("role") in OTHER_ROLES:
        return True
    if encloses or in_article and (node.tag == "p" or node.tag in HEADINGS):
        return False
    named = f"{node.attrs.get('class') or ''} {node.attrs.get('id') or ''}"
    names = [set(re.findall("[a-z]+", n)) for n in LAYOUT.sub("", re.sub(r"([a-z])([A-Z])", r"\1-\2", named).lower()).split()]
    return any(not OTHER_PARTS.isdisjoint(words) and (not in_article or words <= OTHER_PARTS | BOX_WORDS) for words in names)


class Block:
    """A block element with its measures; inline elements belong to the block around them."""

    __slots__ = ("tag", "parent", "blocks", "texts", "chars", "tags", "link_chars", "density")

    def __init__(self, tag: str, parent: "Block | None"):
        self.tag, self.parent = tag, parent
        self.blocks: list[Block] = []
        self.texts: list[str | Block] = []
        self.chars = self.tags = self.link_chars = 0
        self.density = 0.0


def measured(root: Element) -> list[Block]:
    """All blocks in page order, the whole page first."""
    top, enclosing = Block(root.tag, None), enclosing_parts(root)
    order = [top]
    stack: list[tuple[Element | str, Block, bool, bool]] = [(c, top, False, False) for c in reversed(root.children)]
    while stack:
        node, block, linked, in_article = stack.pop()
        if isinstance(node, str):
            block.texts.append(node)
            size = len(node.strip())
            block.chars += size
            block.link_chars += size * linked
            continue
        if is_other(node, in_article, node in enclosing):
            continue
        block.tags += 1
        if node.tag in BLOCKS:
            inner = Block(node.tag, block)
            block.blocks.append(inner)
            block.texts.append(inner)
            order.append(inner)
            block = inner
        elif node.tag == "br":
            block.texts.append(" ")
        linked, in_article = linked or node.tag == "a", in_article or node.tag in ARTICLE
        stack.extend((c, block, linked, in_article) for c in reversed(node.children))
    for block in reversed(order):
        if block.parent:
            block.parent.chars += block.chars
            block.parent.tags += block.tags
            block.parent.link_chars += block.link_chars
        plain = block.chars - block.link_chars
        block.density = plain / max(1, block.tags) * (1 - math.log2(1 + block.link_chars / max(1, block.chars)))
    return order


def article_parts(order: list[Block]) -> list[str | Block]:
    """The block with the largest sum of its children's densities, widened towards the body,
    and the other parts of the article in page order."""
    best = max(order, key=lambda b: sum(c.density for c in b.blocks) or b.density)
    around = best
    while around.parent:
        around = around.parent
        if around.tag in ARTICLE:
            return [around]
    # On the way to the body, an enclosing block must be denser than the page as a whole.
    page = next((b.density for b in order if b.tag == "body"), order[0].density)
    least = max(WIDEN * best.density, page)
    while best.parent and best.parent.tag not in ("body", "html", "#document") and best.parent.density >= least:
        best = best.parent
    parts: list[str | Block] = [best]
    while best.parent:
        parts, best = with_dense_neighbours(best, parts, page), best.parent
    return parts


def with_dense_neighbours(block: Block, parts: list[str | Block], least: float) -> list[str | Block]:
    """``parts`` of a block, with what lies beside the block from the first part that is dense
    enough, and the headings before it, to the last. Parts between them that are mostly links
    stay out."""
    beside = block.parent.texts
    dense = [i for i, x in enumerate(beside) if x is block or (
        len(x.strip()) >= max(1, least) if isinstance(x, str) else x.chars and x.density >= least)]
    first = dense[0]
    while first and (not beside[first - 1].strip() if isinstance(beside[first - 1], str) else beside[first - 1].tag in HEADINGS):
        first -= 1
    found: list[str | Block] = []
    for x in beside[first:dense[-1] + 1]:
        if x is block:
            found += parts
        elif isinstance(x, str) or 2 * x.link_chars <= x.chars:
            found.append(x)
    return found


def main_text(html: str) -> str:
    """Text of the article, one line per block; empty if the page has none."""
    lines, run = [], []
    stack: list[str | Block | None] = [None, *reversed(article_parts(measured(parse_html(html))))]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            run.append(item)
            continue
        # A block's start and end both finish the line before.
        if line := " ".join("".join(run).split()):
            lines.append(line)
        run = []
        if item is not None:
            stack += [None, *reversed(item.texts)]
    return "\n".join(lines)


def main_text_column(html: Column) -> Column:
    """The article text of a page; NULL counts as empty. Malformed pages never fail."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())

    return extract(html)
