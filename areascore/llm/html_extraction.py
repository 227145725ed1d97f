"""Extract the main text of web pages using per-host wrapper induction.

Pages from one host are generated from the same templates. The inferred wrapper
(:mod:`areascore.llm.wrappers`) identifies template text, lists of records such as comments or
teasers, and slots with long text that varies between pages. The article is the smallest subtree of
the wrapper that contains most of that variable text. Elements marked up as navigation, adverts or
other boilerplate are excluded wherever they appear.

Each host's pages are hash-partitioned by page id and URL into cohorts of bounded size, and a
wrapper is inferred per cohort. Every page therefore contributes to inference and is parsed once,
and very large hosts are distributed across many tasks.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import dropwhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.llm.html_names import is_boilerplate_caption, has_boilerplate_name
from areascore.llm.html_tokens import HEADING_TAGS, TEXT_TAG, Node, parse_page
from areascore.llm.wrappers import Term, infer_wrapper, iter_child_terms
from areascore.operators.joins import measured_join
from areascore.runtime.limits import spread

HOST_PATTERN = r"^(?:[^:/?#]+:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
# Tags that mark boilerplate around an article.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
# Elements that can contain a whole article, as opposed to one block or list inside it.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
LIST_TAGS = frozenset({"div", "ol", "section", "ul"})
RECORD_TAGS = frozenset({"article", "div", "li"})
# Tags typical of authored list items, such as the steps of a recipe.
STEP_CONTENT_TAGS = frozenset(
    {TEXT_TAG, "blockquote", "figure", "ol", "p", "pre", "table", "ul"}
)

# Template text must appear at the same position on at least this fraction of pages (minimum two).
TEMPLATE_SHARE = 0.3
# A container is a menu or thread if over this fraction of its text is in links or repeated records.
LISTING_SHARE = 0.7
# Minimum fraction of an element's weight for a child to count as dominant.
DOMINANT_SHARE = 2 / 3
# Down-weights template text so that it is selected as the article only as a fallback.
MINOR_WEIGHT = 0.1


def extract_main_text(
    pages: DataFrame, *, cohort_pages: int = 64, cohort_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the article ``text`` extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages with no article or null ``html`` get an empty string. Pages without a host
    share a wrapper, and a host's only page is extracted using its own markup alone.

    Every input row produces one output row, including duplicates and rows with a null id, so empty
    input gives empty output. Pages are never truncated and extra columns are ignored. Ties between
    equally weighted subtrees go to the first.
    """
    with_host = pages.select(
        "page_id",
        "url",
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATTERN, 1)).alias(
            "host"
        ),
    )
    load = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / cohort_bytes
    )
    hosts = with_host.groupBy("host").agg(F.ceil(load).alias("n_cohorts"))
    with_counts = measured_join(
        with_host, hosts.filter(F.col("n_cohorts") > 1), ["host"], "left"
    )
    cohort = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("n_cohorts", F.lit(1)))
    cohorts = spread(
        with_counts.withColumn("cohort", cohort).drop("n_cohorts"), "host", "cohort"
    )
    schema = with_host.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return cohorts.groupBy("host", "cohort").applyInArrow(_extract_cohort, schema)


def extract_articles(sources: Sequence[str]) -> list[str]:
    """Extract the article from each page of one host. Page order does not affect extraction."""
    roots = {source: parse_page(source) for source in sorted(set(sources))}
    with _raise_recursion_limit(max(source.count("<") for source in roots)):
        extractor = _ArticleExtractor(infer_wrapper(list(roots.values())))
        texts = {
            source: "\n".join(extractor.article(root)) for source, root in roots.items()
        }
    return [texts[source] for source in sources]


@contextmanager
def _raise_recursion_limit(levels: int) -> Iterator[None]:
    """Temporarily raise the recursion limit by ``levels``.

    Python-to-Python calls use the heap, so it is safe to recurse once per tag in a page.
    """
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + levels)
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    texts = pa.array(
        extract_articles(cohort["html"].to_pylist()), cohort.schema.field("html").type
    )
    return cohort.select(["page_id", "url"]).append_column("text", [texts])


class _TermStats(NamedTuple):
    """A term's character counts across all pages and its element counts within the wrapper."""

    chars: int = 0
    link_chars: int = 0
    template_chars: int = 0
    record_chars: int = 0
    titles: int = 0
    articles: int = 0
    paragraph_runs: int = 0

    @property
    def landmarks(self) -> int:
        return self.titles + self.articles

    @property
    def may_hold_article(self) -> bool:
        return bool(self.landmarks or self.paragraph_runs)


class _ArticleExtractor:
    """Scores a wrapper's terms and extracts each page's article from the highest-weighted ones.

    A term's weight is its average number of non-link characters per page. Boilerplate terms have
    no weight and are never extracted.
    """

    def __init__(self, wrapper: Term) -> None:
        self._term_of: dict[Node, Term] = {}
        self._contents: dict[Term, _TermStats] = {}
        self._weights: dict[Term, float] = {}
        self._repeated: set[Term] = set()
        self._innermost: dict[Term, Node] = {}
        self._support = max(2, TEMPLATE_SHARE * len(wrapper.nodes))
        root_stats = self._tally(wrapper, repeats=False, may_vary=False)
        self._page_chars = root_stats.chars / len(wrapper.nodes)
        self._page_landmarks = root_stats.landmarks
        self._weigh(wrapper, in_article=False)

    def article(self, root: Node) -> list[str]:
        """Return the article's text blocks for one of the wrapper's pages."""
        region = root
        while child := self._dominant_child(region):
            region = child
        # An article duplicated under different URLs looks like template text.
        stats = self._contents_of(region)
        is_dup = 2 * stats.template_chars >= stats.chars
        texts: list[Node] = []
        self._gather_backwards(region, is_dup, texts)
        texts.reverse()
        return [
            node.text
            for node in (texts if is_dup else dropwhile(self._is_template, texts))
        ]

    def _tally(self, term: Term, repeats: bool, may_vary: bool) -> _TermStats:
        self._term_of.update(dict.fromkeys(term.nodes, term))
        tag = term.nodes[0].tag
        # Never treat a title as template text: several pages of a host may share the same one.
        may_vary = may_vary or repeats or tag == "h1"
        if tag == TEXT_TAG:
            chars = sum(len(node.text) for node in term.nodes)
            link_chars = sum(node.link_chars for node in term.nodes)
            is_template = (
                not (may_vary or term.is_slot) and len(term.nodes) >= self._support
            )
            own_stats = _TermStats(chars, link_chars, chars * is_template)
        else:
            own_stats = _TermStats(titles=tag == "h1", articles=tag in ARTICLE_TAGS)
        child_stats = [
            self._tally(child, group.repeated, may_vary)
            for group, child in iter_child_terms(term)
        ]
        stats = _TermStats(*map(sum, zip(own_stats, *child_stats)))
        if repeats:
            self._repeated.add(term)
        if repeats and _is_record(term) and not stats.titles:
            stats = _TermStats(stats.chars, stats.link_chars, record_chars=stats.chars)
        elif repeats and _is_paragraph(term) and 2 * stats.link_chars < stats.chars:
            stats = stats._replace(paragraph_runs=1)
        self._contents[term], children = stats, term.nodes[0].children
        innermost = len(children) == 1 and self._innermost[self._term_of[children[0]]]
        self._innermost[term] = innermost or term.nodes[0]
        return stats

    def _weigh(self, term: Term, in_article: bool) -> float:
        """Store descendant weights and return the term's total weight across all pages."""
        stats = self._contents[term]
        tag = term.nodes[0].tag
        if tag == TEXT_TAG:
            non_link_chars = max(stats.chars - stats.link_chars, 0)
            return non_link_chars * (MINOR_WEIGHT if stats.template_chars else 1)
        total = 0.0
        in_article = in_article or tag in ARTICLE_TAGS
        for group, child in iter_child_terms(term):
            if not self._is_furniture(child, in_article):
                weight = self._weigh(child, in_article)
                self._weights[child] = weight / len(
                    term.nodes if group.repeated else child.nodes
                )
                total += weight
        return total

    def _is_furniture(self, term: Term, in_article: bool) -> bool:
        (tag, names), stats = term.nodes[0].token, self._contents[term]
        if (
            tag in BOILERPLATE_TAGS
            or self._is_listing(term)
            or self._is_announced(term)
        ):
            return True
        is_header = (tag == "header" or "header" in names) and not in_article
        # A form or a class such as "sidebar-left" may also enclose the whole page.
        is_large = 2 * stats.chars > self._page_chars * len(term.nodes)
        if stats.titles and (is_large or stats.articles):
            return False
        is_whole_page = is_large and stats.landmarks == self._page_landmarks
        is_form = tag == "form" and not (is_whole_page and stats.may_hold_article)
        return is_header or is_form or has_boilerplate_name(names)

    def _is_announced(self, term: Term) -> bool:
        """Check whether a small container starts with a template caption like "Advertisement"."""
        node = term.nodes[0]
        if (
            node.tag not in LIST_TAGS
            or not node.children
            or self._contents[term].may_hold_article
        ):
            return False
        caption = self._innermost[self._term_of[node.children[0]]]
        is_caption = self._is_template(caption) and not caption.link_chars
        return is_caption and is_boilerplate_caption(caption.text)

    def _is_listing(self, term: Term) -> bool:
        """Check whether a container is a menu or thread that does not also wrap a short article."""
        stats = self._contents[term]
        listing_ratio = max(stats.link_chars, stats.record_chars) / max(stats.chars, 1)
        is_candidate = term.nodes[0].tag in LIST_TAGS and not stats.may_hold_article
        return is_candidate and listing_ratio > LISTING_SHARE

    def _dominant_child(self, element: Node) -> Node | None:
        """Return the child that contains the whole article, if any."""
        children = {self._term_of[child]: child for child in element.children}
        weights = {
            term: self._weights[term] for term in children if term in self._weights
        }
        unique = [term for term in weights if term not in self._repeated]
        articles = [term for term in unique if self._contents[term].articles]
        candidates = articles or [
            term for term in unique if children[term].tag in CONTAINER_TAGS
        ]
        if element.tag == "article" or not candidates:
            return None
        total = sum(weights.values())

        def is_titled_article(term: Term) -> bool:
            stats = self._contents[term]
            has_body = stats.paragraph_runs and weights[term] >= MINOR_WEIGHT * total
            return bool(stats.titles and (stats.articles or has_body))

        best = max(
            candidates, key=lambda term: (is_titled_article(term), weights[term])
        )
        if is_titled_article(best):
            return children[best]
        has_title = any(
            self._contents[term].titles for term in weights if term is not best
        )
        if (
            has_title
            and element.tag in CONTAINER_TAGS
            and not self._contents[best].titles
        ):
            return None
        min_share = MINOR_WEIGHT if articles else DOMINANT_SHARE
        return children[best] if weights[best] >= min_share * total else None

    def _gather_backwards(
        self, node: Node, include_template: bool, texts: list[Node]
    ) -> None:
        """Append the non-boilerplate text nodes under ``node`` in reverse document order.

        A template heading, such as "Summary", is kept if the text that follows it is kept.
        """
        if node.tag == TEXT_TAG and (include_template or not self._is_template(node)):
            texts.append(node)
        n_texts = len(texts)
        for child in reversed(node.children):
            keep_heading = child.tag in HEADING_TAGS and len(texts) > n_texts
            n_texts = len(texts)
            if self._term_of[child] in self._weights:
                self._gather_backwards(child, include_template or keep_heading, texts)

    def _is_template(self, node: Node) -> bool:
        return self._contents_of(node).template_chars > 0

    def _contents_of(self, node: Node) -> _TermStats:
        return self._contents[self._term_of[node]]


def _is_record(term: Term) -> bool:
    """Check whether a term has fixed fields (e.g. a comment) and isn't a titled section or step."""
    element = term.nodes[0]
    fields = [child.nodes[0] for _, child in iter_child_terms(term)]
    if element.tag == "li" and all(
        field.tag in STEP_CONTENT_TAGS and not field.names for field in fields
    ):
        return False
    tags = [field.tag for field in fields]
    is_fixed = len(tags) > 1 and not any(group.repeated for group in term.groups)
    has_fields = is_fixed and tags[0] not in HEADING_TAGS and set(tags) != {TEXT_TAG}
    return element.tag in RECORD_TAGS and has_fields


def _is_paragraph(term: Term) -> bool:
    is_text_only = all(
        child.nodes[0].tag == TEXT_TAG for _, child in iter_child_terms(term)
    )
    return is_text_only and term.nodes[0].tag in ("div", "p")
