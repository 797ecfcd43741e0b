"""A small element tree over the standard library's ``html.parser``.

It recovers from ordinary broken markup the way browsers do for the cases the
crawl meets: void elements (``<br>``) never open, a new block element closes
an open ``<p>``, and a stray end tag is ignored. Script bodies are kept raw,
entities and all, so a ``"</p>"`` inside a script does not end anything.
"""

from __future__ import annotations

import re
import weakref
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
})
# Start tags that implicitly close an open paragraph.
CLOSES_PARAGRAPH = frozenset({
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
})
# Elements a paragraph search does not look beyond.
PARAGRAPH_SCOPE = frozenset({"button", "table", "td", "th", "caption", "html", "object", "template"})


class Element:
    """An element of a page. It holds its children but not its parent, so a page's tree is freed as
    soon as its root is dropped."""

    __slots__ = ("tag", "attrs", "children", "_parent", "__weakref__")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self._parent = weakref.ref(parent) if parent is not None else None

    @property
    def parent(self) -> "Element | None":
        return self._parent() if self._parent is not None else None

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, class_token: str | None = None, class_exact: str | None = None):
        for node in self.iter():
            if node.tag != tag:
                continue
            if class_token is not None and class_token not in node.classes():
                continue
            if class_exact is not None and node.attrs.get("class") != class_exact:
                continue
            yield node

    def find(self, tag: str, class_token: str | None = None, class_exact: str | None = None):
        return next(self.find_all(tag, class_token, class_exact), None)

    def text(self, separator: str = "") -> str:
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return separator.join(parts)

    def own_text(self) -> str | None:
        """The text of a single-text element (e.g. a script body); None when empty."""
        texts = [c for c in self.children if isinstance(c, str)]
        return "".join(texts) if texts else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        # How many elements of each tag are open, so that deep pages aren't searched in vain.
        self.open = Counter()

    def _close_from(self, i: int) -> None:
        self.open.subtract(node.tag for node in self.stack[i:])
        del self.stack[i:]

    def _close_paragraph(self) -> None:
        if not self.open["p"]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                self._close_from(i)
                return
            if tag in PARAGRAPH_SCOPE:
                return

    def _add(self, node: Element) -> None:
        self.stack[-1].children.append(node)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_paragraph()
        node = Element(tag, dict(attrs), self.stack[-1])
        self._add(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_paragraph()
        self._add(Element(tag, dict(attrs), self.stack[-1]))

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_from(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip an unknown or unclosed ``<![...>`` like a comment, as browsers do; the parser
        raises an error there, or waits for an end that never comes."""
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(i)


class _Visitor(_TreeBuilder):
    """Shows each element as it begins, and keeps only those still open."""

    def __init__(self, visit: Callable[[Element, list[Element]], None]):
        super().__init__()
        self.visit = visit

    def _add(self, node):
        self.visit(node, self.stack)

    def handle_data(self, data):
        pass


def _read(html: str | None, builder: _TreeBuilder) -> None:
    if html:
        try:
            builder.feed(html)
            builder.close()
        except (AssertionError, ValueError):
            line, column = builder.getpos()
            rest = html.split("\n", line - 1)[-1][column:]
            builder.handle_data(re.sub(r"<[^<>]*>?", " ", rest))


def parse_html(html: str | None) -> Element:
    """Parse a page into an element tree; never raises on malformed markup. Where the parser gives
    up, the rest of the page counts as text without its tags."""
    builder = _TreeBuilder()
    _read(html, builder)
    return builder.root


def visit_elements(html: str | None, visit: Callable[[Element, list[Element]], None]) -> None:
    """Call ``visit(element, around)`` for each element of a page in document order, with the open
    elements around it, outermost first.

    The elements are those of ``parse_html``, without children or text. No tree is built, so a page
    may be of any length.
    """
    _read(html, _Visitor(visit))
