"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count. The score propagates in full to its container and with decreasing
weight to higher ancestors. A container's score is discounted by its link density, the fraction of its text inside
links. The highest-scoring container is kept, along with siblings that appear to continue the article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.batches import Columns, with_text_results
from tallyloom.llm.page_tree import HEADING_TAGS, Block, Element, parse_page

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_HINTS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header login
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags and keywords that indicate article content.
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_HINTS = frozenset("article body content entry main post story text".split())

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_THREAD_WEIGHT = 0.05
_FULL_PARAGRAPH_LENGTH = 25
_MAX_BYLINE_LENGTH = 50
_LONG_PARAGRAPH_LENGTH = 80
_TITLE_BONUS = 5
_ARTICLE_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10


class _Paragraph(NamedTuple):
    box: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        length = len(self.text)
        n_commas = sum(map(self.text.count, ",，、،"))
        return min(1, length / _FULL_PARAGRAPH_LENGTH) * (
            1 + n_commas + min(length // 100, 3)
        )


def _sum_subtrees(
    elements: list[Element], values: Iterable[tuple[Element, float]]
) -> dict[Element, float]:
    totals = defaultdict(float)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return elements in menus, notices and other boilerplate, exempting wrappers of the title and most of the text."""
    char_counts = _sum_subtrees(
        elements,
        ((element, len(text)) for block in blocks for element, text in block.pieces),
    )
    n_titles = _sum_subtrees(
        elements,
        ((element, 1) for element in elements if element.tag in ("h1", "main")),
    )
    boilerplate, in_article = set(), set()
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif (
            element.hints or element.tag in _BOILERPLATE_TAGS
        ) and element.tag not in ("html", "body", "main"):
            markers = (element.hints & _BOILERPLATE_HINTS) | (
                _BOILERPLATE_TAGS & {element.tag}
            )
            is_article_header = markers == {"header"} and (
                element in in_article or element.hints & _ARTICLE_HINTS
            )
            is_wrapper = (
                n_titles[element]
                and 2 * char_counts[element] > char_counts[None]
                and not markers & {"header", "nav"}
            )
            is_plain_heading = element.tag in HEADING_TAGS and not element.classes
            if markers and not (is_article_header or is_wrapper or is_plain_heading):
                boilerplate.add(element)
    return boilerplate


def _build_paragraphs(elements: list[Element], blocks: list[Block]) -> list[_Paragraph]:
    boilerplate = _find_boilerplate(elements, blocks)
    paragraphs = []
    for block in blocks:
        fragments = [
            (element, text)
            for element, text in block.pieces
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            link_chars = sum(
                len(" ".join(text.split()))
                for element, text in fragments
                if element.in_link
            )
            paragraphs.append(_Paragraph(block.box, text, link_chars))
    return paragraphs


def _find_thread_elements(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> set[Element]:
    """Return elements in likely comments or teasers: three or more similar siblings that all start with a byline."""
    has_byline, groups = {}, defaultdict(list)
    for paragraph in paragraphs:
        element = paragraph.box
        while element and element not in has_byline:
            has_byline[element] = (
                len(paragraph.text) <= _MAX_BYLINE_LENGTH
                and paragraph.box.tag not in HEADING_TAGS
            )
            if element.tag in ("article", "div", "li"):
                groups[element.parent, element.tag, element.classes].append(element)
            element = element.parent
    in_thread = {
        node
        for group in groups.values()
        if len(group) >= 3 and all(map(has_byline.get, group))
        for node in group
    }
    for element in elements:
        if element.parent in in_thread:
            in_thread.add(element)
    return in_thread


class _ScoredTree:
    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]):
        self.elements = elements
        self.chars = _sum_subtrees(
            elements, ((para.box, len(para.text)) for para in paragraphs)
        )
        self.link_chars = _sum_subtrees(
            elements, ((para.box, para.link_chars) for para in paragraphs)
        )
        self.points = self._passed_up(paragraphs)
        self.titled = {
            para.box.parent
            for para in paragraphs
            if para.box.tag == "h1" and not para.link_chars
        }
        self.own_points = defaultdict(list)
        for para in paragraphs:
            if para.box.tag not in HEADING_TAGS:
                self.own_points[
                    para.box.parent if para.box.tag == "p" else para.box
                ].append(para.points)

    def _passed_up(self, paragraphs: list[_Paragraph]) -> Mapping[Element, float]:
        scores = defaultdict(float)
        in_thread = _find_thread_elements(self.elements, paragraphs)
        for paragraph in paragraphs:
            element = paragraph.box
            score = paragraph.points * (
                _THREAD_WEIGHT if paragraph.box in in_thread else 1
            )
            # Treat an element with no other text as the paragraph itself rather than its container.
            while (
                self.chars[element] == len(paragraph.text)
                and element.parent
                and element.tag not in _ARTICLE_TAGS
            ):
                if element.tag != "p" and element.hints & _ARTICLE_HINTS:
                    scores[element] += score
                element = element.parent
            for weight in _ANCESTOR_WEIGHTS:
                scores[element] += weight * score
                if not (element := element.parent):
                    break
        return scores

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / self.chars[element]

    def score(self, element: Element) -> float:
        score = self.points.get(element, 0)
        if element in self.titled:
            score = 2 * score + _TITLE_BONUS
        if element.tag in _ARTICLE_TAGS:
            score = 2 * score + _ARTICLE_BONUS
        elif element.hints & _ARTICLE_HINTS:
            score *= 1.5
        return score * (1 - self.link_density(element))

    def best(self) -> Element:
        """Return the top-scoring container or its enclosing article, expanded to any wrappers that add no text."""
        best = ancestor = max(self.points, key=self.score)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        best = ancestor or best
        while best.parent and self.chars[best.parent] == self.chars[best]:
            best = best.parent
        return best

    def _continues(self, sibling: Element, best: Element) -> bool:
        if self.link_density(sibling) > 0.25:
            return False
        is_similar = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        scores = self.own_points[sibling]
        threshold = _SIBLING_SCORE_RATIO * self.points.get(best, 0)
        if best.tag in _ARTICLE_TAGS:
            return is_similar and self.points.get(sibling, 0) >= threshold
        if is_similar and (
            best.classes
            or best.tag == "section"
            or (len(scores) > 2 and sum(scores) >= threshold)
        ):
            return True
        is_prose = (
            sibling.tag in ("p", "blockquote", "pre")
            and self.chars[sibling] >= _LONG_PARAGRAPH_LENGTH
        )
        return is_prose or sum(scores) >= max(_MIN_SIBLING_SCORE, threshold)

    def with_siblings(self, best: Element) -> list[Element]:
        """Return ``best`` and the siblings that continue it, plus their leading headings and any prose between them."""
        siblings = [
            element
            for element in self.elements
            if element.parent is best.parent and element in self.chars
        ]
        indices = {
            i
            for i, sibling in enumerate(siblings)
            if sibling is best or self._continues(sibling, best)
        }
        start = min(indices)
        while start and siblings[start - 1].tag in HEADING_TAGS:
            start -= 1
        return [
            siblings[i]
            for i in range(start, max(indices) + 1)
            if i in indices or siblings[i].tag != "div"
        ]

    def kept(self) -> set[Element]:
        """Return the elements in the selected containers, excluding lists and containers with high link density."""
        selected = set(self.with_siblings(self.best()))
        content = set()
        for element in self.elements:
            if element in self.chars and (
                element in selected or element.parent in content
            ):
                can_be_menu = element in selected or element.tag in (
                    "div",
                    "section",
                    "table",
                    "ul",
                    "ol",
                    "dl",
                )
                if (
                    element.tag in HEADING_TAGS
                    or not can_be_menu
                    or self.link_density(element) <= 0.6
                ):
                    content.add(element)
        return content


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    paragraphs = _build_paragraphs(elements, blocks)
    content = _ScoredTree(elements, paragraphs).kept() if paragraphs else ()
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.box in content
    )


def extract_main_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, separated by blank lines. Does not shuffle.

    Character references are decoded, and whitespace within a block is collapsed. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, hidden elements and user comments are removed. Pages that are null, empty or
    have no article produce an empty string. If containers tie on score, the first is selected.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return {"text": [extract_article_text(html) for html in html_batch.to_pylist()]}

    return with_text_results(pages, html_column, extract_batch, "text string")
