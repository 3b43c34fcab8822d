"""Parse possibly malformed HTML into text blocks linked to their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags end the current text block, void tags have no content, and ignored tags are not rendered as prose.
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-ads" describe the page or its topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")

# Matches a comment, tag or declaration. Each may be truncated by the end of the input, so unterminated markup is
# never rescanned. Python's built-in parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^=>]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <(?:[!?/][^>]*+>?|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
# Maps each raw-text element, whose content is not parsed as markup, to the pattern that ends it.
_RAW_TEXT = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,}")


@lru_cache(maxsize=4096)
def _extract_hints(names: str) -> frozenset[str]:
    return frozenset(
        part.lower() for part in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", names))
    )


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None
    classes: str = ""
    hints: frozenset[str] = frozenset()
    """Words extracted from the class, id and role attributes."""
    is_hidden: bool = False
    in_link: bool = False
    box: Element | None = None
    """The nearest enclosing block-level element, which may be this element."""


@dataclass(slots=True, eq=False)
class Block:
    """Text between block-level tags, stored as (enclosing element, text fragment) pairs."""

    box: Element
    pieces: list[tuple[Element, str]]


class _PageParser:
    def __init__(self) -> None:
        self.top = Element("html", None)
        self.top.box = self.top
        self.elements, self.blocks = [self.top], []
        self._pieces = []
        self._n_open = Counter()
        self._after_break = False

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self.text(" ")
            self._after_break = True
        elif tag in _BLOCK_LEVEL_TAGS and not (
            self.top.is_hidden and not self.top.box.is_hidden
        ):
            self.end_block()
            while self.top.box.tag == "p" or self.top.box.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.end(self.top.box.tag)
        elif tag == "a" and self.top.tag == "a":
            self.end(tag)
        if tag not in _VOID_TAGS:
            self._open(
                tag,
                {
                    name.lower(): value.strip("'\"")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.top
        element = Element(
            tag,
            parent,
            is_hidden=parent.is_hidden or tag in _IGNORED_TAGS,
            in_link=parent.in_link,
        )
        element.box = (
            element if tag in _BLOCK_LEVEL_TAGS and not parent.is_hidden else parent.box
        )
        if attributes:
            element.classes = attributes.get("class", "")
            element.hints = _extract_hints(
                f"{element.classes} {attributes.get('id', '')} {attributes.get('role', '')}"
            )
            element.in_link |= tag == "a" and "href" in attributes
            element.is_hidden |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            element.is_hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        self.top = element
        self.elements.append(element)
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "p" and not self.top.is_hidden:
            self.end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self.top.box is self.top:
                self.end_block()
            self._n_open[self.top.tag] -= 1
            self.top = self.top.parent

    def text(self, data: str) -> None:
        if not self.top.is_hidden and (self._pieces or not data.isspace()):
            self._pieces.append((self.top, data))
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        if self._pieces:
            self.blocks.append(Block(self.top.box, self._pieces))
            self._pieces = []


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and visible blocks in document order. Two consecutive ``<br>`` tags end a block."""
    parser, position = _PageParser(), 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            parser.text(unescape(_OVERLONG_CHAR_REF.sub("&#xFFFD", text)))
        position = markup.end() if markup else len(html)
        if markup and markup["tag"]:
            tag = markup["tag"].lower()
            if not markup["slash"]:
                parser.start(tag, markup["rest"])
            if markup["slash"] or _SELF_CLOSING.search(markup["rest"]):
                parser.end(tag)
            elif tag in _RAW_TEXT:
                position = _RAW_TEXT[tag].search(html, position).start()
    parser.end_block()
    return parser.elements, parser.blocks
