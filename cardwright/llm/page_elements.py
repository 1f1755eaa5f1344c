"""Parse an HTML page into its visible elements and a sequence of tag and text events."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
HEADINGS = {f"h{level}": level for level in range(1, 7)}
PROSE_TAGS = frozenset(
    """address blockquote br caption dd dl dt figcaption figure hr li ol p pre table tbody td tfoot th thead tr
    ul""".split()
).union(HEADINGS)
# Semantic tags describe an element's purpose, so they are treated like class names.
_SEMANTIC_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = _SEMANTIC_TAGS.union(
    "article body center details div fieldset head hgroup html main section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# These tags have optional end tags: a start tag implicitly closes an open element of the same group.
_SIBLING_TAG_GROUPS = {
    "li": "li",
    "dt": "dd",
    "dd": "dd",
    "td": "td",
    "th": "td",
    "tr": "tr",
}
NO_HEADING = 9

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Detect auto-generated name fragments, such as "3ad9f2", and minified class lists, such as "ac ad ae".
_GENERATED_NAME = re.compile(
    "(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+|(?<=[-_])[a-f]++[0-9]{3,}"
)
_MAX_TINY_NAMES = 2
# Unicode blocks for Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, which don't separate words with spaces.
_UNSPACED_SCRIPTS = re.compile("[฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")
_CHARACTERS_PER_WORD = 2
# HTMLParser fails on unknown marked sections and on numeric character references with thousands of digits.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_LONG_NUMBER = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the events from ``start`` to ``end``.

    ``names`` holds the words of each class, id and role. ``holder`` is the nearest container or table cell, which may
    be the element itself. ``n_words`` counts all non-link words in the subtree, and ``own_words`` counts those whose
    ``holder`` is this element.
    """

    tag: str
    parent: Element | None
    start: int = 0
    end: int = 0
    names: tuple[tuple[str, ...], ...] = ()
    id_words: tuple[str, ...] = ()
    holder: Element | None = None
    n_words: int = 0
    own_words: int = 0
    link_words: int = 0
    heading_words: int = 0
    top_heading: int = NO_HEADING
    first_heading: Element | None = None
    block_depth: int = 0
    is_landmark: bool = False
    is_invisible: bool = False
    in_prose: bool = False
    in_link: bool = False
    in_code: bool = False

    def encloses(self, other: Element) -> bool:
        return self.start <= other.start and other.end <= self.end

    def lineage(self) -> list[Element]:
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class Page(NamedTuple):
    """A parsed page: its visible elements in document order, starting with the root, and its parse events.

    An event is ``(element, "", 0)`` for a start or end tag, or ``(element, text, n_words)`` for a text node.
    """

    elements: list[Element]
    events: list[tuple[Element, str, int]]

    def text_of(self, element: Element) -> str:
        return "".join(text for _, text, _ in self.events[element.start : element.end])


def parse_page(html: str) -> Page:
    """Parse a page, tolerating malformed markup. Skip scripts, styles, comments, controls and hidden elements."""
    parser = _PageParser()
    html = _LONG_NUMBER.sub(r"&#\1", _MARKED_SECTION.sub("<!", html))
    # Drop a truncated tag at the end of the input, as browsers do.
    last_tag_end = html.rfind(">") + 1
    parser.feed(
        html[:last_tag_end]
        + re.split("<[A-Za-z/!?]", html[last_tag_end:], maxsplit=1)[0]
        + "<!---->"
    )
    return parser.page()


def count_words(text: str) -> int:
    n_unspaced_chars = 0 if text.isascii() else len(_UNSPACED_SCRIPTS.findall(text))
    return len(text.split()) + n_unspaced_chars // _CHARACTERS_PER_WORD


def name_words(name: str) -> tuple[str, ...]:
    return tuple(
        word.lower() for word in _NAME_WORDS.findall(_GENERATED_NAME.sub("", name))
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", None, start=-1)
        root.holder = root
        self._open, self._page = [root], Page([root], [])
        self._open_tags: dict[str, list[Element]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block and tag != "br" and not self._open[-1].is_invisible:
            self._close("p")
        if (
            tag in _SIBLING_TAG_GROUPS
            and _SIBLING_TAG_GROUPS.get(self._open[-1].tag) == _SIBLING_TAG_GROUPS[tag]
        ):
            self._close(self._open[-1].tag)

        parent = self._open[-1]
        event_index = len(self._page.events)
        element = Element(
            tag,
            parent,
            event_index,
            event_index,
            ((tag,),) if tag in _SEMANTIC_TAGS else (),
        )
        # Treat table cells as containers because legacy pages use tables for layout.
        element.holder = (
            element if tag in CONTAINER_TAGS or tag == "td" else parent.holder
        )
        element.block_depth = parent.block_depth + is_block
        element.is_landmark = tag in ("article", "main") or ("role", "main") in attrs
        element.is_invisible = parent.is_invisible or tag in _INVISIBLE_TAGS
        element.in_prose = tag in PROSE_TAGS if is_block else parent.in_prose
        element.in_link, element.in_code = (
            parent.in_link or tag == "a",
            parent.in_code or tag in ("pre", "code"),
        )
        if tag in HEADINGS:
            element.top_heading, element.first_heading = HEADINGS[tag], element
        if attrs and tag not in ("html", "body"):
            _read_attributes(element, dict(attrs))

        if not element.is_invisible:
            self._page.elements.append(element)
            self._page.events.append((element, "", 0))
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag] and tag == "p":
            self.handle_starttag(tag, [])
        # A misnested formatting end tag, as in "<b><p>one</b> two", must not close the block.
        in_same_block = all(
            other.block_depth == self._open[-1].block_depth
            for other in self._open_tags[tag][-1:]
        )
        if in_same_block or tag not in _FORMATTING_TAGS:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if data and not element.is_invisible:
            self._page.events.append((element, data, n_words := count_words(data)))
            if element.in_link:
                element.link_words += n_words
            else:
                element.n_words += n_words
                element.holder.own_words += n_words

    def page(self) -> Page:
        while len(self._open) > 1:
            self._pop()
        self._open[0].end = len(self._page.events)
        return self._page

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while self._open_tags[tag] and self._pop().tag != tag:
            pass

    def _pop(self) -> Element:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag].pop()
        if not element.is_invisible:
            element.end = len(self._page.events)
            self._page.events.append((element, "", 0))
            if element.tag in HEADINGS:
                element.heading_words = element.n_words + element.link_words
            parent.n_words += element.n_words
            parent.link_words += element.link_words
            parent.heading_words += element.heading_words
            parent.top_heading = min(parent.top_heading, element.top_heading)
            parent.first_heading = parent.first_heading or element.first_heading
        return element


def _read_attributes(element: Element, attributes: dict[str, str | None]) -> None:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    element.is_invisible |= "hidden" in attributes or "display:none" in style
    # Skip names that only describe syntax highlighting (inside code) or table structure (rows, headers and captions).
    if element.parent.in_code or element.tag in ("caption", "th", "thead", "tr"):
        return
    names = " ".join(filter(None, map(attributes.get, ("class", "role")))).split()
    if (
        len(long_names := [name for name in names if len(name) > 2])
        < len(names) - _MAX_TINY_NAMES
    ):
        names = long_names
    # Skip heading ids, which are slugs of the heading text.
    if element.tag not in HEADINGS and element.parent.tag not in HEADINGS:
        element.id_words = name_words(attributes.get("id") or "")
    element.names += tuple(filter(None, [*map(name_words, names), element.id_words]))
