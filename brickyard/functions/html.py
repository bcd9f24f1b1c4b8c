"""A lenient HTML tree for the page extractors, built on the standard ``html.parser``.

Rules: an end tag closes the most recent open element of that name and every
element opened after it (unclosed tags end with their parent); an end tag with
no open element of its name is ignored; void elements (``img``, ``source``,
...) never hold children; ``script`` and ``style`` content is text, never
markup; entities are decoded. Element text leaves out script and style
content and comments. Each element remembers where it starts and ends in the
source, so its exact HTML can be cut out verbatim.

This runs inside Arrow-batched pandas UDFs, one page at a time; it is a
per-row helper, not a general document model.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose content is raw text.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])


class Element:
    # No element refers back to its parent: without cycles a tree is freed as soon as its page is done.
    __slots__ = ("tag", "attrs", "children", "start", "end")

    def __init__(self, tag: str, attrs: dict, start: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.start = start
        self.end = start

    # -- navigation ---------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find(self, tag: str, **attrs) -> "Element | None":
        for el in self.iter():
            if el.tag == tag and all(el.attrs.get(k.replace("_", "-")) == v for k, v in attrs.items()):
                return el
        return None

    def find_all(self, tag: str) -> list["Element"]:
        return [el for el in self.iter() if el.tag == tag]

    def find_where(self, tag: str, pred) -> "Element | None":
        for el in self.iter():
            if el.tag == tag and pred(el):
                return el
        return None

    def find_all_where(self, tag: str, pred) -> list["Element"]:
        return [el for el in self.iter() if el.tag == tag and pred(el)]

    def has_class_token(self, token: str) -> bool:
        return token in (self.attrs.get("class") or "").split()

    # -- content ------------------------------------------------------------
    def text(self) -> str:
        parts: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    parts.append(child)
                elif child.tag not in RAW_TEXT_ELEMENTS:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0, *(m.end() for m in re.finditer("\n", source))]
        self.root = Element("#document", {}, 0)
        self.open = [self.root]

    def _pos(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self._pos())
        self.open[-1].children.append(el)
        if tag in VOID_ELEMENTS:
            el.end = self._pos() + len(self.get_starttag_text() or "")
        else:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self._pos())
        el.end = self._pos() + len(self.get_starttag_text() or "")
        self.open[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                pos = self._pos()
                close = self.source.find(">", pos)
                end = len(self.source) if close < 0 else close + 1
                for el in self.open[i + 1 :]:
                    el.end = pos
                self.open[i].end = end
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def close(self):
        super().close()
        for el in self.open[1:]:
            el.end = len(self.source)
        self.open = [self.root]
        self.root.end = len(self.source)


def parse(html: str) -> Element:
    """Parse a page into an :class:`Element` tree rooted at a ``#document`` node."""
    builder = _TreeBuilder(html)
    builder.feed(html)
    builder.close()
    return builder.root


def outer_html(source: str, el: Element) -> str:
    """The element's exact source text, start tag to end tag."""
    return source[el.start : el.end]
