"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Body text has many characters per tag and few links. Each element is scored on this density, and the article is the
element whose children have the highest density sum. The lowest density on the path from that element to the body is
the threshold for including other parts of the page.

User comments are as dense as articles, so markup signals are used too. Boilerplate such as menus and footers is removed
by tag. A class name, a form or a run of comment-like blocks only marks an element as a boilerplate candidate: its
density sum is down-weighted, and if it still scores highest, that signal is ignored for the page.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from stocktide.llm.batches import encode_utf8, values
from stocktide.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    INVISIBLE_TAGS,
    Element,
    extract_block_text,
    parse_html,
)

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright dialog disqus foot footer form gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class name prefixes that describe a layout or a topic, as in "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())
_HEADER, _SIGNED = "header", "signed box"

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote p pre".split())
_WRAPPER_TAGS = frozenset("article center div form header main td tr".split())
_CONTAINER_TAGS = BLOCK_TAGS - _PARAGRAPH_TAGS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# In order: the weight on a boilerplate candidate's density sum, the fraction of the highest density sum required of a
# continuation block, the maximum link character ratio of body text, and the ratio above which a block is a link list.
_SUSPECT_SHARE = 0.2
_SEQUEL_SHARE = 0.5
_TEXT_LINK_SHARE = 0.2
_LINK_LIST_SHARE = 0.7

# With no links the base of the density logarithm degenerates, and short texts would score as high as long ones.
_MIN_LINK_RATIO = 0.05


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id, url, text, n_chars` for each `page_id, url, html` row, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed as leniently as in a
    browser, and pages are never truncated. Duplicate rows are kept, null ids and URLs pass through, extra columns are
    ignored, and empty input produces empty output.
    """
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: Column | str) -> Column:
    """Return a column of article text with one line per block, HTML entities decoded and whitespace collapsed."""

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_article_text(page.decode(errors="replace"))
                for page in values(pages)
            ),
            pa.string(),
        )

    return extract_articles(encode_utf8(html))


def extract_article_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements = parse_html(html)
    full_stats = compute_page_stats(elements, set())
    boilerplate = {
        element
        for element, stats in full_stats.items()
        if _is_boilerplate(element, stats)
    }
    candidates = _find_boilerplate_candidates(compute_page_stats(elements, boilerplate))
    while True:
        densest = find_densest_element(
            compute_page_stats(elements, boilerplate, candidates)
        )
        ignored_signals = set().union(
            *(
                candidates[element].signs
                for element in _path_to_body(densest)
                if element in candidates
            )
        )
        if not ignored_signals:
            break
        candidates = {
            element: signals
            for element, signals in candidates.items()
            if signals.signs - ignored_signals
        }

    article_root = next(
        (element for element in _path_to_body(densest) if element.tag == "article"),
        densest,
    )
    article_elements = set(
        _subtree_elements(_find_titled_ancestor(article_root, full_stats), full_stats)
    )
    boilerplate |= {
        e
        for e, signals in candidates.items()
        if e not in article_elements or not _is_section(e, signals, full_stats)
    }
    page_stats = compute_page_stats(elements, boilerplate)
    min_density = min(
        lookup[element].density
        for element in _path_to_body(densest)
        for lookup in (full_stats, page_stats)
    )
    selected = _expand_article_selection(
        article_root,
        page_stats,
        min_density,
        page_stats[densest].density_sum * _SEQUEL_SHARE,
    )
    link_lists = {
        element
        for element, stats in page_stats.items()
        if _is_link_list(element, stats, page_stats[densest].density)
    }
    return extract_block_text(
        selected,
        boilerplate
        | _find_side_notes(densest, page_stats)
        | link_lists - set(_path_to_body(densest)),
    )


@dataclass(slots=True)
class ElementStats:
    """Subtree statistics. `own_chars` excludes child elements; `weight` is below 1 within a boilerplate candidate."""

    own_chars: int
    weight: float
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    has_lines: bool = False
    has_title: bool = False
    has_article: bool = False
    density: float = 0.0
    density_sum: float = 0.0


class _BoilerplateSignals(NamedTuple):
    """Signals that an element is boilerplate. `is_plain` is true if they are unambiguous."""

    signs: frozenset[str]
    is_plain: bool


StatsByElement = dict[Element, ElementStats]


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a factor that grows as the link character and link tag ratios fall."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def compute_page_stats(
    elements: list[Element],
    excluded: set[Element],
    candidates: dict[Element, _BoilerplateSignals] | None = None,
) -> StatsByElement:
    """Compute counts and densities for the visible elements outside `excluded`, in document order.

    An element's direct text counts as a child with no tags. Boilerplate candidates do not contribute to their parents.
    """
    page_stats, candidates = {}, candidates or {}
    for element in elements:
        parent_stats = page_stats.get(element.parent)
        if (
            (parent_stats or not element.parent)
            and element.tag not in INVISIBLE_TAGS
            and element not in excluded
        ):
            own_chars = sum(
                len(child.strip())
                for child in element.children
                if isinstance(child, str)
            )
            weight = (
                _SUSPECT_SHARE ** (1 + candidates[element].is_plain)
                if element in candidates
                else 1.0
            )
            page_stats[element] = ElementStats(
                own_chars, min(weight, parent_stats.weight) if parent_stats else weight
            )
    for element, stats in reversed(page_stats.items()):
        stats.chars += stats.own_chars
        stats.link_chars = stats.chars if element.tag == "a" else stats.link_chars
        stats.has_title |= element.tag == "h1"
        stats.has_article |= (
            element.tag == "main" or stats.has_title and element.tag == "article"
        )
        if (
            parent_stats := page_stats.get(element.parent)
        ) and element not in candidates:
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.links += stats.links + (element.tag == "a")
            parent_stats.has_lines |= (
                stats.has_lines or element.tag in BLOCK_TAGS or element.tag == "br"
            )
            parent_stats.has_title |= stats.has_title
            parent_stats.has_article |= stats.has_article
    total_chars = sum(stats.own_chars for stats in page_stats.values())
    link_ratio = max(
        page_stats[elements[0]].link_chars / max(total_chars, 1), _MIN_LINK_RATIO
    )
    for element, stats in page_stats.items():
        stats.density = composite_density(
            stats.chars, stats.tags, stats.link_chars, stats.links, link_ratio
        )
        stats.density_sum = composite_density(stats.own_chars, 0, 0, 0, link_ratio)
        if element.parent and element not in candidates:
            page_stats[element.parent].density_sum += stats.density
    return page_stats


def find_densest_element(page_stats: StatsByElement) -> Element:
    """Return the element with the highest weighted density sum among the body and containers of blocks or lines."""
    containers = (
        e
        for e, stats in page_stats.items()
        if not e.parent or stats.has_lines and e.tag in _CONTAINER_TAGS
    )
    return max(
        containers,
        key=lambda element: page_stats[element].density_sum
        * page_stats[element].weight,
    )


def _is_boilerplate(element: Element, stats: ElementStats) -> bool:
    """Return whether an element is hidden or has a boilerplate tag or role.

    The tag and role are ignored if the element contains an article, since it may just be missing its closing tag.
    """
    attributes = element.attributes() if element.markup else {}
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    return not stats.has_article and (
        element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
    )


def _find_boilerplate_candidates(
    page_stats: StatsByElement,
) -> dict[Element, _BoilerplateSignals]:
    """Find blocks whose tag, class or id suggests boilerplate, and comment-like blocks at the end of a container."""
    candidates = {}
    for element in (element for element in page_stats if element.tag in BLOCK_TAGS):
        attributes = element.attributes() if element.markup else {}
        words = set()
        # Ignore heading ids, which are usually generated from the heading text.
        for (
            name
        ) in f"{attributes.get('class', '')} {attributes.get('id', '') * (element.tag not in HEADING_TAGS)}".split():
            parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
            words.update(() if _DESCRIPTIVE_WORDS.intersection(parts[:-1]) else parts)
        signals = (words | {element.tag}) & _BOILERPLATE_WORDS
        if signals:
            candidates.setdefault(
                element,
                _BoilerplateSignals(
                    frozenset(signals), is_plain=bool(words) and words <= signals
                ),
            )
        candidates.update(
            dict.fromkeys(
                _find_trailing_comments(element, page_stats),
                _BoilerplateSignals(frozenset([_SIGNED]), True),
            )
        )
    return candidates


def _find_trailing_comments(
    element: Element, page_stats: StatsByElement
) -> list[Element]:
    """Find two or more comment-like blocks after an element's last paragraph, along with their heading.

    A block is comment-like if it starts with a short label, such as an author name.
    """

    def is_comment(block: Element) -> bool:
        label = next(iter(_non_empty_children(block, page_stats)), block)
        is_short = (
            label.tag not in _PARAGRAPH_TAGS
            and 2 * page_stats[label].chars < page_stats[block].chars
        )
        return (
            block.tag in ("article", "div")
            and page_stats[block].has_lines
            and is_short
            and label is _first_content(block)
        )

    trailing = list(
        takewhile(
            lambda child: child.tag != "p",
            reversed(_non_empty_children(element, page_stats)),
        )
    )
    comment_indices = [i for i, child in enumerate(trailing) if is_comment(child)]
    if len(comment_indices) < 2:
        return []
    return [trailing[i] for i in comment_indices] + [
        e for e in trailing[comment_indices[-1] + 1 :][:1] if e.tag in HEADING_TAGS
    ]


def _is_section(
    element: Element, signals: _BoilerplateSignals, page_stats: StatsByElement
) -> bool:
    """Return whether a boilerplate candidate in the article looks like its header or a text section with few links."""
    stats = page_stats[element]
    if signals.signs == {_HEADER}:
        return bool(element.parent.parent)
    is_section_like = (
        element.tag not in _WRAPPER_TAGS | _BOILERPLATE_TAGS
        or element.tag == "div"
        and _leading_heading_tag(element, page_stats)
    )
    return (
        bool(is_section_like)
        and not signals.is_plain
        and stats.link_chars <= _TEXT_LINK_SHARE * stats.chars
    )


def _expand_article_selection(
    article_root: Element,
    page_stats: StatsByElement,
    min_density: float,
    min_density_sum: float,
) -> list[Element]:
    """Return `article_root` and the surrounding elements that belong to the article, in document order.

    Within the ancestor that contains the title, selects everything from the title to `article_root`, plus siblings that
    are not wrappers or that start with the same heading level. Lists, tables and sections directly after that ancestor
    are also selected. Any other block must meet `min_density` along its whole path, and either reach `min_density_sum`
    or have the same class as `article_root`.
    """
    selected = {article_root}
    path = set(_path_to_body(article_root))
    titled_ancestor = _find_titled_ancestor(article_root, page_stats)
    for node in takewhile(
        lambda element: element is not titled_ancestor, _path_to_body(article_root)
    ):
        is_intro = node.parent is not titled_ancestor
        for sibling in _non_empty_children(node.parent, page_stats):
            is_intro = sibling is not node and (
                is_intro or page_stats[sibling].has_title
            )
            same_heading_level = _leading_heading_tag(
                sibling, page_stats
            ) and _leading_heading_tag(sibling, page_stats) == _leading_heading_tag(
                node, page_stats
            )
            if sibling is not node and (
                is_intro or same_heading_level or sibling.tag not in _WRAPPER_TAGS
            ):
                selected.add(sibling)
    if titled_ancestor.parent and titled_ancestor.tag != "article":
        next_siblings = (
            child
            for child in titled_ancestor.parent.children[
                titled_ancestor.parent.children.index(titled_ancestor) + 1 :
            ]
            if child in page_stats
        )
        selected.update(
            takewhile(
                lambda sibling: sibling.tag
                in _CONTAINER_TAGS - _WRAPPER_TAGS | HEADING_TAGS,
                next_siblings,
            )
        )
    traversable = path - {article_root}
    root_class = article_root.attributes().get("class")
    for element, stats in page_stats.items():
        if (
            element.parent in traversable
            and element not in path
            and element not in selected
            and stats.density >= min_density
        ):
            matches_root = (
                root_class
                and element.tag == article_root.tag
                and element.attributes().get("class") == root_class
            )
            is_continuation = stats.has_lines and (
                stats.density_sum >= min_density_sum
                or matches_root
                and not stats.has_title
            )
            (selected if is_continuation else traversable).add(element)
    return [element for element in page_stats if element in selected]


def _find_titled_ancestor(article_root: Element, page_stats: StatsByElement) -> Element:
    """Return the nearest element at or above `article_root` that contains the page title.

    Falls back to the one that starts with the highest-ranking heading, then to `article_root` itself.
    """
    path = list(_path_to_body(article_root))
    with_heading = (
        element for element in path if _leading_heading_tag(element, page_stats)
    )
    fallback = min(
        with_heading,
        key=lambda element: _leading_heading_tag(element, page_stats),
        default=article_root,
    )
    return next(
        (element for element in path if page_stats[element].has_title), fallback
    )


def _find_side_notes(container: Element, page_stats: StatsByElement) -> set[Element]:
    """Find labels and single-paragraph notes next to the titled text, in a container whose children are all divs."""
    child_tags = {
        block: [child.tag for child in _non_empty_children(block, page_stats)]
        for block in _non_empty_children(container, page_stats)
    }
    has_titled_text = any(
        tags[:2] in (["h1", "p"], ["h2", "p"]) for tags in child_tags.values()
    )
    if (
        container.tag == "article"
        or not has_titled_text
        or any(block.tag != "div" for block in child_tags)
    ):
        return set()
    note_patterns = [[heading, "p"] for heading in HEADING_TAGS - {"h1", "h2"}] + [
        []
    ] * (not container.parent)
    return {block for block, tags in child_tags.items() if tags in note_patterns}


def _is_link_list(
    element: Element, stats: ElementStats, article_density: float
) -> bool:
    is_mostly_links = (
        stats.links > 1 and stats.link_chars > _LINK_LIST_SHARE * stats.chars
    )
    return (
        is_mostly_links
        and stats.density < article_density
        and element.tag in _CONTAINER_TAGS
    )


def _non_empty_children(element: Element, page_stats: StatsByElement) -> list[Element]:
    return [
        child
        for child in element.children
        if child in page_stats and page_stats[child].chars
    ]


def _first_content(element: Element) -> Element | str | None:
    """Return the first child with content, skipping whitespace and empty elements such as images."""
    return next(
        (
            c
            for c in element.children
            if (c.strip() if isinstance(c, str) else c.children)
        ),
        None,
    )


def _leading_heading_tag(element: Element, page_stats: StatsByElement) -> str | None:
    """Return the tag of the first non-empty child element if it is a heading, otherwise None."""
    first = next(
        (
            child
            for child in element.children
            if child in page_stats and page_stats[child].chars
        ),
        None,
    )
    return first.tag if first and first.tag in HEADING_TAGS else None


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _subtree_elements(root: Element, page_stats: StatsByElement) -> list[Element]:
    """Return `root` and its descendants in `page_stats`, in document order."""
    subtree = {root: None}
    for element in page_stats:
        if element.parent in subtree:
            subtree[element] = None
    return list(subtree)
