"""A lenient HTML parser that builds a page's element tree and extracts its text by block.

It follows the HTML standard where that affects the text: raw-text elements, void elements and optional end tags.
There is no recursion or backtracking, so run time is linear in page size, even for deeply nested or malformed HTML.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
INVISIBLE_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary opened after it.
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "option": (("option",), ()),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
_PAGE_TAGS = ("html", "head", "body")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with its child elements and text nodes in document order."""

    __slots__ = ("tag", "markup", "parent", "children")

    def __init__(self, tag: str, markup: str, parent: "Element | None"):
        self.tag = tag
        self.markup = markup
        self.parent = parent
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Return decoded attributes keyed by lowercase name, keeping the first value of a duplicate attribute."""
        matches = reversed(_ATTRIBUTE.findall(self.markup))
        return {
            name.lower(): _decode_char_refs("".join(value)) for name, *value in matches
        }


def parse_html(html: str) -> list[Element]:
    """Return all elements in document order. The first is a root `body` containing everything, even head elements."""
    elements = [Element("body", "", None)]
    stack, depths = elements[:], defaultdict(list)

    def get_max_depth(tags: Iterable[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close_elements(depth: int) -> None:
        while len(stack) > depth:
            depths[stack.pop().tag].pop()

    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            stack[-1].children.append(_decode_char_refs(html[position : match.start()]))
        (is_end_tag, tag, markup), position = match.groups(), match.end()
        if not tag or (tag := tag.lower()) in _PAGE_TAGS:
            continue
        if is_end_tag:
            if depths[tag]:
                close_elements(depths[tag][-1])
            continue
        if tag in BLOCK_TAGS and depths["p"]:
            close_elements(depths["p"][-1])
        if tag in _IMPLICIT_CLOSE_RULES and (
            depth := get_max_depth(_IMPLICIT_CLOSE_RULES[tag][0])
        ) > get_max_depth(_IMPLICIT_CLOSE_RULES[tag][1]):
            close_elements(depth)
        element = Element(tag, markup, stack[-1])
        elements.append(element)
        stack[-1].children.append(element)
        if (
            tag in VOID_TAGS
            or markup.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            continue
        if tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            element.children.append(
                _decode_char_refs(html[match.end() : position])
                if tag == "title"
                else ""
            )
        else:
            depths[tag].append(len(stack))
            stack.append(element)
    stack[-1].children.append(_decode_char_refs(html[position:]))
    return elements


def extract_block_text(roots: list[Element], skipped: Container[Element] = ()) -> str:
    """Return the visible text under `roots`, with one line per block or line break and whitespace collapsed."""
    blocks, parts = [], []
    stack: list[Element | str | None] = [None, *reversed(roots)]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append(" ".join("".join(parts).split()))
            parts.clear()
        elif isinstance(item, str):
            parts.append(item)
        else:
            children = (
                ()
                if item.tag in INVISIBLE_TAGS or item in skipped
                else reversed(item.children)
            )
            stack += (
                [None, *children, None]
                if item.tag in BLOCK_TAGS or item.tag == "br"
                else children
            )
    return "\n".join(filter(None, blocks))


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating overlong numeric ones first to avoid Python's integer digit limit."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
