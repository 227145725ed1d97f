"""Extract element names from HTML tags and attributes, and use them to detect boilerplate."""

import re
from collections.abc import Iterable, Sequence

HIDDEN, ASIDE, ADVERT = "hidden", "aside", "ad"
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads alert aside complementary contentinfo disqus foot gdpr hidden login masthead modal "
    "pager recommended replies reply respond search share sharing side signup social".split()
)
# Boilerplate stems, which also match within longer words.
BOILERPLATE_STEMS = re.compile(
    "^ad(?:box|sby|sense|slot|space|unit)|^nav(?:bar|box|igation|item|link|list|wrap)|"
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|footer|menu|nav$|"
    "newsletter|notice|pagination|popup|promo|related|sidebar|sponsor|subscri|toolbar|widget"
)
# Stop words that add no topic to a boilerplate word, as in "related stories" or "top menu".
GENERIC_WORDS = frozenset(
    "a and area article articles bar block bottom box buttons container content for form global "
    "inline latest leave left links list main media more news our page panel post posts primary "
    "reader readers recent right section site slot stories this thread to top user wrap wrapper "
    "you your".split()
)
# Boilerplate words that are just as common in section titles.
AMBIGUOUS_WORDS = frozenset(
    "alert foot recommended related search share side social".split()
)
# Elements whose id is usually a slug of their title, used as a link anchor.
LINK_TARGET_TAGS = frozenset(
    "article figure h1 h2 h3 h4 h5 h6 li p section table".split()
)

ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
ADVERT_ATTRIBUTE = re.compile(r"data-ad(?:-|$)")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-cookies" describe an element's neighbours or its topic.
MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")


def get_element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """Return the sorted words that describe an element, plus ``hidden`` if it is not displayed."""
    names = set(_split_words(tag) if is_custom_tag(tag) else ())
    for name, *value_groups in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "id" and _is_topic_id(tag, _split_words(value)):
            continue
        if name in ("class", "id", "itemprop", "role"):
            names.update(_split_words(MODIFIER.sub("", value)))
        elif name == "aria-label" and is_boilerplate_caption(value):
            names.add(ASIDE)
        elif ADVERT_ATTRIBUTE.match(name):
            names.add(ADVERT)
        elif (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or (name == "style" and INVISIBLE_STYLE.search(value))
        ):
            names.add(HIDDEN)
    return tuple(sorted(names))


def is_custom_tag(tag: str) -> bool:
    """Check whether a tag is a custom element, whose name must contain a hyphen."""
    return "-" in tag


def has_boilerplate_name(names: Iterable[str]) -> bool:
    return any(
        name in BOILERPLATE_WORDS or BOILERPLATE_STEMS.search(name) for name in names
    )


def is_boilerplate_caption(caption: str) -> bool:
    """Check whether a caption marks boilerplate, e.g. "Related stories" but not "Related work"."""
    return _is_only_boilerplate(_split_words(caption))


def _is_only_boilerplate(words: Sequence[str]) -> bool:
    keywords = [word for word in words if word not in GENERIC_WORDS]
    return bool(keywords) and all(has_boilerplate_name([word]) for word in keywords)


def _is_topic_id(tag: str, words: Sequence[str]) -> bool:
    """Check whether an id contains a boilerplate word only incidentally, as in "side-effects"."""
    could_be_title = tag in LINK_TARGET_TAGS or not has_boilerplate_name(
        set(words) - AMBIGUOUS_WORDS
    )
    return (
        could_be_title
        and has_boilerplate_name(words)
        and not _is_only_boilerplate(words)
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in NAME_WORD.findall(text)]
