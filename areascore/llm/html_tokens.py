"""Parse raw HTML into a well-nested stream of block tags and text for wrapper induction.

Inline tags are flattened to their text, scripts and hidden inline elements are skipped, and missing
end tags are inferred. The stream is stored as a tree in which each element represents its start
tag, children and end tag.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from areascore.llm.html_names import (
    ASIDE,
    HIDDEN,
    is_custom_tag,
    has_boilerplate_name,
    get_element_names,
)

TEXT_TAG = "#text"
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Elements grouped by their role in the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr", "body"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
INLINE_TAGS = frozenset(
    "a b cite em font i ins label small span strong sub sup time u".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         | [!?][^>]*+>?
         | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
END_TAGS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for name in NON_CONTENT_TAGS
}


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. Nodes with equal ``token`` can share a position in a wrapper.

    ``names`` holds the descriptive words from an element's markup. A text node is named ``aside``
    if it lies entirely within inline boilerplate. ``link_chars`` counts its characters in links.
    """

    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    @property
    def token(self) -> tuple[str, tuple[str, ...]]:
        return self.tag, self.names


def parse_page(source: str) -> Node:
    """Parse a page and return its root node. Accepts any input, regardless of nesting depth."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while markup := MARKUP.search(source, position):
        builder.add_text(source[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in NON_CONTENT_TAGS:
            builder.open(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := END_TAGS[tag].search(source, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(source)
            else:
                unclosed_tags.add(tag)
    builder.add_text(source[position:])
    return builder.finish()


@dataclass(slots=True)
class _FlaggedInlineElement:
    """An open hidden or boilerplate inline element, with the ``depth`` of its enclosing block."""

    tag: str
    is_hidden: bool
    depth: int
    nesting: int = 1


class _TreeBuilder:
    def __init__(self) -> None:
        self._path = [Node("#page")]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._phrase: _FlaggedInlineElement | None = None
        self._has_unmarked_text = False

    def add_text(self, raw: str) -> None:
        if raw and not (self._phrase and self._phrase.is_hidden):
            self._pieces.append(fragment := html.unescape(_truncate_char_refs(raw)))
            self._has_unmarked_text |= not (self._phrase or fragment.isspace())
            if self._in_link:
                self._link_chars += len(" ".join(fragment.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in INLINE_TAGS:
            self._open_phrase(tag, attributes)
        elif tag in BREAK_TAGS:
            self._end_text()
        elif tag in BLOCK_TAGS or _is_custom_boilerplate(tag, attributes):
            self._end_text()
            self._supply_end_tags(tag)
            self._path[-1].children.append(
                element := Node(tag, get_element_names(tag, attributes))
            )
            self._path.append(element)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._phrase and self._phrase.tag == tag:
            self._phrase.nesting -= 1
            if not self._phrase.nesting:
                self._phrase = None
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS or self._open[tag]:
            self._end_text()
            if tag in HEADING_TAGS and self._path[-1].tag in HEADING_TAGS:
                tag = self._path[-1].tag
            if self._open[tag]:
                self._close_through(tag)
            self._in_link &= tag in HEADING_TAGS or tag == "div"

    def finish(self) -> Node:
        self._end_text()
        return self._path[0]

    def _open_phrase(self, tag: str, attributes: str) -> None:
        # Links cannot nest, so a new <a> implicitly closes the previous one.
        if self._phrase and self._phrase.tag == tag == "a":
            self._phrase = None
        if attributes.endswith("/"):
            return
        if self._phrase:
            self._phrase.nesting += self._phrase.tag == tag
        elif (
            has_boilerplate_name(names := get_element_names(tag, attributes))
            or tag == "label"
        ):
            self._phrase = _FlaggedInlineElement(tag, HIDDEN in names, len(self._path))

    def _supply_end_tags(self, tag: str) -> None:
        if self._path[-1].tag == "p" or self._path[-1].tag in HEADING_TAGS:
            self._close_through(self._path[-1].tag)
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        for element in reversed(
            self._path if any(map(self._open.get, tags_to_close)) else ()
        ):
            if element.tag in tags_to_close:
                self._close_through(element.tag)
            if element.tag in tags_to_close or element.tag in scope_tags:
                break

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._path.pop().tag
            self._open[closed_tag] -= 1
        if self._phrase and self._phrase.depth > len(self._path):
            self._phrase = None

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                names = () if self._has_unmarked_text else (ASIDE,)
                self._path[-1].children.append(
                    Node(TEXT_TAG, names, text, self._link_chars)
                )
            self._pieces, self._link_chars, self._has_unmarked_text = [], 0, False


def _truncate_char_refs(raw: str) -> str:
    return LONG_CHAR_REF.sub(r"&#\1", raw) if "&#" in raw else raw


def _is_custom_boilerplate(tag: str, attributes: str) -> bool:
    """Check whether a custom tag, such as ``<cookie-notice>``, opens a boilerplate block.

    Other custom elements may be inline, so they are not treated as blocks.
    """
    has_content = is_custom_tag(tag) and not attributes.endswith("/")
    return has_content and has_boilerplate_name(get_element_names(tag, attributes))
