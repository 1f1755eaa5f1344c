"""Tokenize a web page into tags and text, with the features used to learn each token's weight.

No feature acts as a hard filter. Words in a class or id are signals like any other, and their weight depends on
their position. A page's *core* is the container most likely to hold its main text. Names on the core and its
ancestors always describe the article. The same names elsewhere suggest boilerplate, which enough prose can outweigh.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from cardwright.llm.page_elements import (
    CONTAINER_TAGS,
    HEADINGS,
    PROSE_TAGS,
    Element,
    Page,
    name_words,
)

# Token kinds. A run of boilerplate, such as a menu or an ad, counts as one tag.
INLINE_TAG = "inline tag"
PROSE_TAG = "prose tag"
BOX_TAG = "box tag"
FURNITURE = "furniture tag"
PROSE_WORDS = "prose words"
BOX_WORDS = "box words"
LINK_WORDS = "link words"
# Position relative to the article landmark (<article>, <main> or role="main").
INSIDE = "inside the mark"
OUTSIDE = "outside the mark"
UNMARKED = "no mark"
# On pages without a landmark: outside the container that holds both the title and the core.
APART_FROM_TITLE = "apart from the title"
IN_CORE, IN_TITLE = "in the core", "in the title"
# Shape features of the outermost element whose name suggests boilerplate.
FEW_WORDS = "few words"
SOME_WORDS = "some words"
MANY_WORDS = "many words"
VERY_MANY_WORDS = "very many words"
COMPOUND = "compound name"
SELF_TITLED = "named after its heading"
ONLY_HEADINGS = "header of only headings"
MOSTLY_LINKS = "mostly links"
SECTION_ID = "section named by its id"
INLINE = "inline element"
INLINE_COMPOUND = "inline with a compound name"

# Each feature's prior contribution to the log-odds of main text, before training on labelled pages.
STRUCTURE_PRIORS = {
    **{
        INSIDE: 6.0,
        UNMARKED: 1.2,
        APART_FROM_TITLE: -5.0,
        OUTSIDE: -8.0,
        IN_CORE: 1.5,
        IN_TITLE: 3.0,
    },
    **{PROSE_WORDS: 1.0, BOX_WORDS: -0.7, LINK_WORDS: -3.2},
    **{INLINE_TAG: 1.0, PROSE_TAG: 0.2, BOX_TAG: -2.0, FURNITURE: -3.4},
    **{
        FEW_WORDS: -2.0,
        SOME_WORDS: 1.0,
        MANY_WORDS: 0.5,
        VERY_MANY_WORDS: 1.5,
        MOSTLY_LINKS: -3.0,
    },
    **{
        COMPOUND: 3.0,
        SELF_TITLED: 4.0,
        ONLY_HEADINGS: 8.0,
        SECTION_ID: 2.0,
        INLINE: 3.0,
        INLINE_COMPOUND: 11.0,
    },
}
# Priors for words in tags, classes, ids and roles that almost always, usually or often indicate boilerplate.
_DEFINITE_BOILERPLATE_NAMES = """ad ads adsbygoogle advert advertisement adverts aside breadcrumb breadcrumbs comment comments
    complementary contentinfo disqus footer masthead nav navbar pagination sidebar sponsored toolbar topbar"""
_LIKELY_BOILERPLATE_NAMES = """advertising alert banner consent cookie cookies copyright dialog gdpr menu modal navigation
    newsletter notice pager popup promo replies reply signup sponsor subscribe"""
_POSSIBLE_BOILERPLATE_NAMES = (
    "foot form header related share sharing side social widget"
)
NAME_PRIORS = {
    word: prior
    for words, prior in (
        (_DEFINITE_BOILERPLATE_NAMES, -17.0),
        (_LIKELY_BOILERPLATE_NAMES, -10.5),
        (_POSSIBLE_BOILERPLATE_NAMES, -6.0),
    )
    for word in words.split()
}
# A class with one of these words, such as "has-sidebar", describes the layout around the content.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

# A container's core score is the log of its word count, where words in unpenalized child containers count half. It
# gets a heading bonus scaled by its share of the text under that heading, and a bonus for a landmark that contains an
# <h1> or much of the page, which excludes teasers. Boilerplate names incur a penalty.
_HEADING_BONUS = {1: 3.0, 2: 2.0, 3: 1.0}
_MARK_BONUS, _TITLED_MARK_BONUS = 1.5, 4.5
_NAME_INFLUENCE = 0.3
_MIN_CORE_SCORE = 1.0
# Per-token limit on name words that have no prior. Words from the nearest elements are kept.
_NEAREST_WORDS = 24


class Token(NamedTuple):
    """A tag, or the text between two tags. ``block`` is the index of its text block, as delimited by block-level tags.

    ``names`` holds the features used to detect boilerplate, and ``traits`` holds the remaining features.
    """

    zone: str
    kind: str
    traits: tuple[str, ...]
    names: tuple[str, ...]
    text: str
    n_words: int
    block: int


class _ElementContext(NamedTuple):
    """Inherited features: name words from content wrappers, boilerplate name words, other name words and shape."""

    around: tuple[str, ...] = ()
    telling: tuple[str, ...] = ()
    other: tuple[str, ...] = ()
    shape: tuple[str, ...] = ()


def tokenize_page(page: Page, use_marks: bool = True) -> list[Token]:
    """Return one token per parse event. Article landmarks are ignored if ``use_marks`` is false."""
    core, penalties = _find_core(page, use_marks)
    landmarks = (
        [element for element in core.lineage() if element.is_landmark]
        if core and use_marks
        else []
    )
    article = max(
        landmarks,
        key=lambda element: (element.top_heading == 1, element.tag == "article"),
        default=None,
    )
    title = core and _find_title(page, core, article, penalties)
    container = article or (
        _find_article_container(page, core, title) if title else None
    )
    inner_zone, outer_zone = (
        (INSIDE, OUTSIDE) if article else (UNMARKED, APART_FROM_TITLE)
    )

    features_by_element = {}
    for element, context in _build_contexts(page, core, title, container).items():
        zone = (
            inner_zone
            if container is None or container.encloses(element)
            else outer_zone
        )
        traits = tuple(
            trait
            for trait, region in ((IN_CORE, core), (IN_TITLE, title))
            if region and region.encloses(element)
        )
        features_by_element[element] = (
            zone,
            traits + context.around,
            context.telling + context.other + context.shape,
        )

    tokens, block = [], 0
    for element, text, n_words in page.events:
        if text:
            kind = (
                LINK_WORDS
                if element.in_link
                else PROSE_WORDS if element.in_prose else BOX_WORDS
            )
        else:
            kind = (
                PROSE_TAG
                if element.tag in PROSE_TAGS
                else BOX_TAG if element.tag in CONTAINER_TAGS else INLINE_TAG
            )
            block += kind != INLINE_TAG
        zone, traits, names = features_by_element[element]
        tokens.append(Token(zone, kind, traits, names, text, n_words, block))
    return tokens


def _find_core(
    page: Page, use_marks: bool
) -> tuple[Element | None, dict[Element, float]]:
    """Return the container most likely to hold the article text, and each element's cumulative name penalty."""
    penalties, word_counts = {None: 0.0}, Counter()
    for element in page.elements:
        penalties[element] = penalties[element.parent] + min(
            map(_name_penalty, element.names), default=0
        )
        if element.own_words:
            word_counts[element] += element.own_words
            if (
                element.parent
                and penalties[element] == penalties[element.parent.holder]
            ):
                word_counts[element.parent.holder] += element.own_words / 2

    heading_bonuses = {None: 0.0}
    landmark_bonuses = {None: 0.0}
    n_unpenalized_words = max(
        sum(
            container.own_words for container in word_counts if not penalties[container]
        ),
        1,
    )
    for element in page.elements:
        heading_bonus = _HEADING_BONUS.get(element.top_heading, 0) / math.sqrt(
            element.n_words or math.inf
        )
        landmark_bonus = (
            _TITLED_MARK_BONUS
            if element.top_heading == 1
            else _MARK_BONUS * min(element.n_words / n_unpenalized_words, 1)
        )
        heading_bonuses[element] = max(heading_bonuses[element.parent], heading_bonus)
        landmark_bonuses[element] = max(
            landmark_bonuses[element.parent],
            landmark_bonus * (use_marks and element.is_landmark),
        )

    def score(container: Element) -> float:
        bonus = (
            heading_bonuses[container] * math.sqrt(word_counts[container])
            + landmark_bonuses[container]
        )
        return (
            math.log1p(word_counts[container])
            + bonus
            + _NAME_INFLUENCE * penalties[container]
        )

    return (
        max(
            (
                container
                for container in word_counts
                if score(container) > _MIN_CORE_SCORE
            ),
            key=score,
            default=None,
        ),
        penalties,
    )


def _find_title(
    page: Page, core: Element, article: Element | None, penalties: dict[Element, float]
) -> Element | None:
    """Return the article's top heading before the end of the core, or the last such ``<h1>`` if there is no landmark.

    The site name is often an ``<h1>`` in a header. Without a landmark, a header therefore qualifies only if it shares
    a name prefix with the core, as "entry-header" does with "entry-content".
    """
    core_prefixes = {name[0] for name in core.names}

    def is_title_candidate(heading: Element) -> bool:
        relative_penalty = penalties[heading] - penalties[core]
        if article:
            return (
                article.encloses(heading) and relative_penalty > NAME_PRIORS["banner"]
            )
        return heading.tag == "h1" and (
            relative_penalty >= 0
            or any(name[0] in core_prefixes for name in heading.holder.names)
        )

    headings = [
        element
        for element in page.elements
        if element.tag in HEADINGS and element.start < core.end
    ]
    return min(
        filter(is_title_candidate, headings if article else headings[::-1]),
        key=lambda e: e.top_heading,
        default=None,
    )


def _find_article_container(page: Page, core: Element, title: Element) -> Element:
    """Return the smallest container enclosing the title, the core and its same-named siblings (ads split articles)."""
    matching_siblings = (
        element
        for element in page.elements
        if element.parent is core.parent and element.names == core.names
    )
    parts = [title, *(matching_siblings if core.names else ())]
    start = min(part.start for part in parts)
    end = max(part.end for part in parts)
    return next(
        ancestor
        for ancestor in core.lineage()
        if ancestor.holder is ancestor
        and ancestor.start <= start
        and end <= ancestor.end
    )


def _build_contexts(
    page: Page, core: Element | None, title: Element | None, container: Element | None
) -> dict[Element, _ElementContext]:
    wrappers = {
        element for inner in (core, title) if inner for element in inner.lineage()
    }
    content_names = {name for element in wrappers for name in element.names}
    # Without an article container, a single word such as "widget" is too common to identify other elements as content.
    distinctive_names = {
        name for name in content_names if container is None and len(name) > 1
    }
    contexts: dict[Element, _ElementContext] = {}
    for element in page.elements:
        context = contexts.get(element.parent) or _ElementContext()
        if element.names and element in wrappers:
            words = (f"around:{word}" for name in element.names for word in name)
            context = context._replace(
                around=_distinct(*context.around, *words)[-_NEAREST_WORDS:]
            )
        elif element.names:
            trusted_names = (
                content_names
                if container and container.encloses(element)
                else distinctive_names
            )
            context = _add_names_to_context(page, element, context, trusted_names)
        contexts[element] = context
    return contexts


def _add_names_to_context(
    page: Page,
    element: Element,
    parent_context: _ElementContext,
    content_names: set[tuple[str, ...]],
) -> _ElementContext:
    """Add an element's names to its inherited context, stripping any prefix that appears in ``content_names``."""
    names = []
    for name in element.names:
        prefix_length = next(
            (
                n
                for n in range(min(len(name), _NEAREST_WORDS), 0, -1)
                if name[:n] in content_names
            ),
            0,
        )
        names.append(
            (
                name,
                (
                    _normalize_name_words(name[prefix_length:])
                    if _LAYOUT_WORDS.isdisjoint(name)
                    else ()
                ),
            )
        )
    words = [word for _, suffix in names for word in suffix]
    other_words = _distinct(
        *parent_context.other, *(word for word in words if word not in NAME_PRIORS)
    )[-_NEAREST_WORDS:]
    boilerplate_words = [word for word in words if word in NAME_PRIORS]
    if not boilerplate_words:
        return parent_context._replace(other=other_words)

    boilerplate_names = [
        name for name, suffix in names if not NAME_PRIORS.keys().isdisjoint(suffix)
    ]
    is_compound = all(
        len(_normalize_name_words(name)) > 1 for name in boilerplate_names
    )
    if element.tag in PROSE_TAGS or element.tag in CONTAINER_TAGS:
        n_words = element.n_words
        mostly_links = element.link_words > element.n_words
        # An id is often a slug of the section heading, in which case it describes the topic rather than the role.
        only_id_matches = boilerplate_names == [element.id_words] and not mostly_links
        heading = (
            element.first_heading
            if only_id_matches and (is_compound or n_words >= 15)
            else None
        )
        is_heading_slug = heading and set(name_words(page.text_of(heading))).issuperset(
            element.id_words
        )
        shape = {
            FEW_WORDS: n_words < 15,
            SOME_WORDS: n_words >= 15,
            MANY_WORDS: n_words >= 40,
            VERY_MANY_WORDS: n_words >= 150,
            MOSTLY_LINKS: mostly_links,
            COMPOUND: is_compound or is_heading_slug and element.tag == "section",
            SELF_TITLED: is_heading_slug,
            SECTION_ID: only_id_matches and element.tag == "section",
            # An <h1> that isn't the title is the site name.
            ONLY_HEADINGS: "header" in boilerplate_words
            and element.top_heading > 1
            and element.heading_words >= max(n_words, 1),
        }
    else:
        shape = {INLINE: True, INLINE_COMPOUND: is_compound}
    # Elements nested in boilerplate inherit the shape features of the outermost boilerplate element.
    features = (
        parent_context.shape
        if parent_context.telling
        else tuple(feature for feature, applies in shape.items() if applies)
    )
    return _ElementContext(
        parent_context.around,
        _distinct(*parent_context.telling, *boilerplate_words),
        other_words,
        features,
    )


def _normalize_name_words(name: tuple[str, ...]) -> tuple[str, ...]:
    """Join a name's words if they form a known word, as in "side-bar"; otherwise return them unchanged."""
    return (joined,) if (joined := "".join(name)) in NAME_PRIORS else name


def _name_penalty(name: tuple[str, ...]) -> float:
    words = _normalize_name_words(name) if _LAYOUT_WORDS.isdisjoint(name) else ()
    return sum(NAME_PRIORS.get(word, 0) for word in words) / (
        2 if len(words) > 1 else 1
    )


def _distinct(*words: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(words))
