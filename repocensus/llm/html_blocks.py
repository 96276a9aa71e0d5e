"""A web page as a flat list of text blocks, with the features that tell content from boilerplate.

Word counts and link densities of a block and its neighbours are the features of Kohlschütter et
al., "Boilerplate Detection using Shallow Text Features" (2010). Those alone cannot tell a short
paragraph from an advert, or a long comment from the article, so a few facts about the surrounding
markup join them. The scan forgives broken markup and takes time linear in the page. Runs inside
tasks.
"""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

from repocensus.llm.html_roles import NON_TEXT_TAGS, Role, infer_role

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "is_paragraph",
    "in_furniture",
    "in_content",
    "page_marks_content",
    "container_link_density",
    "container_opens_with_label",
    "depth_below_densest",
    "depth_below_title",
    "depth_below_article",
    "title_leads_densest",
)
# The depth of a block that does not lie below the element at all.
_OUTSIDE_DEPTH = 99
# So many words beside a main heading may still be a site's name and slogan.
_MAX_SLOGAN_LENGTH = 20

# Groups of HTML elements, by what they mean for the text.
_INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input "
    "ins kbd label link mark meta nobr param picture q rp rt ruby s samp small source span strike "
    "strong sub sup time track tt u var wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INLINE_CONTAINER_TAGS = frozenset("ins small span".split())
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_GROUPING_TAGS = frozenset(
    "article aside body center div footer form main nav section td".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# The open elements that a start tag closes, besides a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)
      (?P<attributes>(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>=]+|=)*+)>?""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    is_furniture: bool = False
    is_header: bool = False
    is_content: bool = False
    unseen: bool = False
    # The nearest element that is itself marked as content.
    article: "_Element | None" = None
    # The nearest grouping element that holds several blocks, and the words that are grouped there.
    container: "_Element | None" = None
    own_words: int = 0
    all_words: int = 0
    all_blocks: int = 0
    prose_words: int = 0
    holds_title: bool = False
    # For an inline box, how many plain tags of its own name are open inside it.
    namesakes: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def extract_text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The visible texts of ``page`` in order, and a row of ``FEATURES`` for each.

    A block ends at every tag that is not inline, and at two line breaks in a row. Character
    references are decoded, and each run of white space becomes one space.
    """
    scanner = _BlockParser()
    at = 0
    while markup := _MARKUP_PATTERN.search(page, at):
        scanner.text(page[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closes"]:
            scanner.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            at = _RAW_TEXT_END_PATTERNS[tag].search(page, at).end()
        elif tag:
            scanner.open(tag, markup["attributes"])
    scanner.text(page[at:])
    scanner.end_block()
    return [block.text for block in scanner.blocks], _compute_features(
        scanner.blocks, scanner.elements
    )


class _BlockParser:
    """Follows the open block elements of a page and gathers its text."""

    def __init__(self):
        self.current = _Element("", None)
        self.elements = [self.current]
        self.blocks: list[_Block] = []
        self._open_tags = Counter()
        self._link_opened_in: _Element | None = None
        self._parts: list[str] = []
        self._linked_words = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        if raw and not self.current.unseen and (self._parts or not raw.isspace()):
            text = (
                html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._link_opened_in:
                self._linked_words += len(text.split())

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            density = min(1.0, self._linked_words / len(words))
            self.blocks.append(
                _Block(" ".join(words), len(words), density, self.current)
            )
        self._parts, self._linked_words, self._after_break = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_opened_in = (
                self.current if "href" in attributes.lower() else None
            )
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _INLINE_CONTAINER_TAGS:
            self._open_box(tag, infer_role(tag, attributes))
        elif tag in NON_TEXT_TAGS:
            if not (tag == "svg" and attributes.endswith("/")):
                self._enter(tag, infer_role(tag, attributes))
        elif tag not in _INLINE_TAGS:
            if not self.current.unseen:
                self.end_block()
            if (
                self.current.tag in _INLINE_CONTAINER_TAGS
                and self.current.parent.tag == "p"
            ):
                self._leave()
            while self.current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                self._leave()
            self._enter(tag, infer_role(tag, attributes))

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_opened_in = None
        elif tag == self.current.tag and self.current.namesakes:
            self.current.namesakes -= 1
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def _open_box(self, tag: str, role: Role) -> None:
        """An inline box matters if it is hidden, or is furniture that stands between blocks."""
        stands_alone = self.current.tag in _GROUPING_TAGS and not self._parts
        if role.unseen or (role.is_furniture and stands_alone):
            self._enter(tag, role)
        elif tag == self.current.tag:
            self.current.namesakes += 1

    def _enter(self, tag: str, role: Role) -> None:
        self.current = _Element(tag, self.current, *role)
        self.current.unseen |= self.current.parent.unseen
        self.elements.append(self.current)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        left = self.current
        if not left.unseen:
            self.end_block()
        if self._link_opened_in is left:
            self._link_opened_in = None
        self._open_tags[left.tag] -= 1
        self.current = left.parent
        return left.tag


def _compute_features(blocks: list[_Block], elements: list[_Element]) -> np.ndarray:
    _propagate_roles(blocks, elements)
    prose = [b for b in blocks if not b.element.is_furniture and b.link_density < 0.5]
    for block in prose:
        is_text_element = (
            block.element.tag in _PARAGRAPH_TAGS or block.element.tag in _HEADING_LEVELS
        )
        (
            block.element.parent if is_text_element else block.element
        ).own_words += block.words
    titles = [block for block in prose if block.element.tag == "h1"]
    title = max(
        titles, key=lambda block: (block.element.is_content, block.words), default=None
    )
    below_title = (
        _compute_grouping_depths(_find_title_container(title), elements)
        if title
        else {}
    )
    densest = max(
        elements,
        key=lambda one: (
            one.own_words > 0,
            one.is_content,
            one in below_title,
            one.own_words,
        ),
    )
    below_densest = _compute_grouping_depths(densest, elements)
    article = densest.article or (
        densest.parent if densest.tag == "section" else densest
    )
    below_article = (
        {}
        if article.tag in ("", "html", "body")
        else _compute_grouping_depths(article, elements)
    )
    marks_content = any(block.element.is_content for block in prose)
    containers = _compute_container_features(blocks)

    sizes = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (
            *own,
            *previous,
            *following,
            _HEADING_LEVELS.get(element.tag, 0),
            element.tag in _PARAGRAPH_TAGS,
            element.is_furniture,
            element.is_content,
            marks_content,
            *containers[element.container],
            below_densest.get(element, _OUTSIDE_DEPTH),
            below_title.get(element, _OUTSIDE_DEPTH),
            below_article.get(element, _OUTSIDE_DEPTH),
            densest in below_title,
        )
        for element, previous, own, following in zip(
            (block.element for block in blocks), sizes, sizes[1:], sizes[2:]
        )
    ]
    return np.array(rows, np.float32).reshape(-1, len(FEATURES))


def _propagate_roles(blocks: list[_Block], elements: list[_Element]) -> None:
    """Hand the roles of elements down to their descendants.

    What holds a main heading and most of the page's words, or most of its prose, only wraps the
    page, even if it is a form or is called ``with-sidebar``. A header is furniture unless it lies
    in the content or heads the paragraphs beside it.
    """
    _aggregate_element_stats(blocks, elements)
    page = elements[0]
    page.container = page
    with_paragraphs = {
        block.element.parent for block in blocks if block.element.tag == "p"
    }
    for element in elements[1:]:
        parent = element.parent
        groups_blocks = element.tag in _GROUPING_TAGS and element.all_blocks > 1
        element.container = (
            element if groups_blocks or element.is_content else parent.container
        )
        element.article = element if element.is_content else parent.article
        wraps_page = element.holds_title and (
            2 * element.all_words > page.all_words
            or element.prose_words > max(page.prose_words / 2, _MAX_SLOGAN_LENGTH)
        )
        heads_text = (
            element.holds_title
            and parent in with_paragraphs
            and parent.tag in _GROUPING_TAGS
        )
        heads_site = element.is_header and not (parent.is_content or heads_text)
        named_so = element.is_furniture or heads_site
        element.is_furniture = parent.is_furniture or (named_so and not wraps_page)
        element.is_content = not element.is_furniture and (
            element.is_content or parent.is_content
        )


def _aggregate_element_stats(blocks: list[_Block], elements: list[_Element]) -> None:
    """Sum up what each element holds. Furniture keeps its prose to itself unless it has a title."""
    for block in blocks:
        element = block.element
        element.all_words += block.words
        element.all_blocks += 1
        if block.link_density < 0.5 and element.tag not in _HEADING_LEVELS:
            element.prose_words += block.words
    for element in reversed(elements[1:]):
        parent = element.parent
        element.holds_title |= element.tag == "h1"
        parent.holds_title |= element.holds_title
        parent.all_words += element.all_words
        parent.all_blocks += element.all_blocks
        if element.holds_title or not element.is_furniture:
            parent.prose_words += element.prose_words


def _compute_container_features(
    blocks: list[_Block],
) -> dict[_Element, tuple[float, bool]]:
    """Each one's link density, and whether it begins with a short label, as a comment does."""
    contents = defaultdict(list)
    for block in blocks:
        contents[block.element.container].append(block)

    def describe(own: list[_Block]) -> tuple[float, bool]:
        linked = sum(block.words * block.link_density for block in own)
        is_label = own[0].words <= 6 and own[0].element.tag not in _HEADING_LEVELS
        return (
            round(linked / sum(block.words for block in own), 1),
            is_label and len(own) > 1,
        )

    return {container: describe(own) for container, own in contents.items()}


def _find_title_container(title: _Block) -> _Element:
    """The nearest element around ``title`` that holds other text too."""
    element = title.element
    while element.parent and (element.is_header or element.all_words == title.words):
        element = element.parent
    return element


def _compute_grouping_depths(
    top: _Element, elements: list[_Element]
) -> dict[_Element, int]:
    """For ``top`` and its descendants, furniture aside, how many grouping elements lead to them."""
    depths = {top: 0}
    for element in elements:
        if element.parent in depths and not element.is_furniture:
            depths[element] = depths[element.parent] + (element.tag in _GROUPING_TAGS)
    return depths
