import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.llm.html_extraction import extract_main_text, extract_articles
from areascore.llm.html_tokens import TEXT_TAG, parse_page
from areascore.llm.wrappers import infer_wrapper
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_local_df

# Synthetic site templates. Only the first two have semantic tags or class names.
LAYOUTS = {
    "semantic": (
        "<html><head><title>{title}</title><script>var x='</p>';</script></head><body>"
        "<header><h1>Site</h1></header><nav>{menu}</nav><div class='ad'>{advert}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}<div class=share>Share it</div>"
        "</article><section id=comments>{comments}</section></main><aside>{advert}</aside>"
        "<footer>All rights reserved</footer>"
    ),
    "classes": (
        "<div id=cookieNotice>We use cookies.</div><form><div class='page with-sidebar'>"
        "<div class=top-menu>{menu}</div><div class=post><h1>{title}</h1><div class=entry>{body}"
        "<div class=advert>{advert}</div></div></div><div class=sidebar>{advert}</div>"
        "<div class=comment-list>{comments}</div></div></form>"
    ),
    "obscure": (
        "<div class=a>Welcome to this site, which has a long greeting on each of its pages.</div>"
        "<div class=b>{menu}</div><div class=c><div class=d><h1>{title}</h1>{body}"
        "<div class=e>Tell your friends</div></div><div class=f>{advert}</div></div>"
        "<div class=g>{comments}</div><div class=h>Printed with care</div>"
    ),
    "flat": (
        "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{body}"
        "<div class=c><h3>What readers say</h3>{comments}</div></div><div class=d>Fine print</div>"
    ),
    "nameless": (
        "<div><div>Site name</div><div>{menu}</div></div><div><div><h1>{title}</h1>{body}</div>"
        "<div><h3>Elsewhere</h3>{menu}</div></div><div>{comments}</div><div>Fine print</div>"
    ),
    "tables": (
        "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table><p>Printed with care"
    ),
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title = generate_text(5, seed)
    paragraphs = [generate_text(40, 100 * seed + n) for n in range(2 + seed % 4)]
    comments = (
        f"<div class=k><div class=m>{generate_text(2, n)}</div><p>{generate_text(45, n - seed)}</p></div>"
        for n in range(seed % 3 * 4)
    )
    source = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(6))
        + "</ul>",
        advert=generate_text(8, -seed),
        comments="".join(comments),
    )
    return source, "\n".join([title, *paragraphs])


def infer_wrapper_string(*sources: str) -> str:
    return str(infer_wrapper([parse_page(source) for source in sources]))[
        len("<#page>") : -8
    ]


def test_text_mismatch_becomes_slot():
    assert (
        infer_wrapper_string("<h1>Site</h1><p>a", "<h1>Site</h1><p>b")
        == "<h1>Site</h1><p>#TEXT</p>"
    )


def test_tag_mismatch_becomes_optional_group():
    pages = "<h1>t</h1><div>x</div><p>a", "<h1>t</h1><p>a"
    assert (
        infer_wrapper_string(*pages)
        == infer_wrapper_string(*pages[::-1])
        == "<h1>t</h1>(<div>x</div>)?<p>a</p>"
    )


def test_tandem_repeat_becomes_repeated_group():
    pages = "<dl><dt>a<dd>1<dt>b<dd>2</dl>", "<dl><dt>c<dd>3<dt>d<dd>4<dt>e<dd>5</dl>"
    expected = "<dl>(<dt>#TEXT</dt><dd>#TEXT</dd>)+</dl>"
    assert (
        infer_wrapper_string(*pages) == infer_wrapper_string(*pages[::-1]) == expected
    )
    assert infer_wrapper_string(*pages, "<dl></dl>") == expected.replace("+", "*")


def box(box_id: int) -> tuple[str, str]:
    """Return the HTML and wrapper notation of a div with a class unique to ``box_id``."""
    class_name = "x" + "".join(chr(ord("a") + int(digit)) for digit in str(box_id))
    return f'<div class="{class_name}">t</div>', f"<div.{class_name}>t</div>"


def render_boxes(box_ids) -> str:
    return "".join(box(box_id)[0] for box_id in box_ids)


def reference_alignment(left: list[int], right: list[int]) -> str:
    """Build the wrapper for two sequences of distinct box IDs by brute-force alignment."""

    def render_optional(box_ids):
        return "".join(f"({box(box_id)[1]})?" for box_id in box_ids)

    matches = [
        (i, j) for j, b in enumerate(right) for i, a in enumerate(left) if a == b
    ]
    if not matches:
        return render_optional(right + left)
    i, j = min(matches, key=sum)
    rest = reference_alignment(left[i + 1 :], right[j + 1 :])
    return render_optional(left[:i] + right[:j]) + box(left[i])[1] + rest


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.integers(0, 40), unique=True, max_size=30)] * 2)
def test_alignment_matches_brute_force(left, right):
    assert infer_wrapper_string(
        render_boxes(left), render_boxes(right)
    ) == reference_alignment(left, right)


def test_alignment_finds_distant_matches():
    left = [0, *range(100, 400), 1]
    right = [0, *range(500, 700), 1]
    assert infer_wrapper_string(
        render_boxes(left), render_boxes(right)
    ) == reference_alignment(left, right)


@pytest.mark.parametrize("size", [5, 40])
def test_detects_repeated_groups_of_any_length(size):
    pages = render_boxes(range(size)), 3 * render_boxes(range(size))
    expected = f"({''.join(box(box_id)[1] for box_id in range(size))})+"
    assert (
        infer_wrapper_string(*pages) == infer_wrapper_string(*pages[::-1]) == expected
    )


def test_aligns_very_wide_disjoint_pages():
    assert (
        infer_wrapper_string(
            render_boxes(range(20_000)), render_boxes(range(20_000, 40_000))
        ).count(")?")
        == 40_000
    )


HTML_TOKEN_LISTS = st.lists(
    st.sampled_from("<p> </p> <div> </div> <li> <h2> <br> a b".split()), max_size=16
)


@settings(deadline=None, max_examples=500)
@given(st.lists(HTML_TOKEN_LISTS.map("".join), min_size=1, max_size=5))
def test_wrapper_matches_every_input_page(sources):
    def term_to_regex(term):
        def group_to_regex(group):
            quantifier = ("", "?", "+", "*")[group.optional + 2 * group.repeated]
            return f"(?:{''.join(map(term_to_regex, group.terms))}){quantifier}"

        if (tag := term.nodes[0].tag) == TEXT_TAG:
            return "[ab]+;" if term.is_slot else f"{term.nodes[0].text};"
        return f"<{tag}>{''.join(map(group_to_regex, term.groups))}</{tag}>"

    def serialize(node):
        inner = "".join(map(serialize, node.children))
        return (
            f"{node.text};"
            if node.tag == TEXT_TAG
            else f"<{node.tag}>{inner}</{node.tag}>"
        )

    roots = [parse_page(source) for source in sources]
    wrapper_regex = term_to_regex(infer_wrapper(roots))
    assert all(re.fullmatch(wrapper_regex, serialize(root)) for root in roots)
    assert len(extract_articles(sources)) == len(sources)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_pages", [2, 12])
def test_extracts_articles_across_layouts(layout, n_pages):
    sources, articles = zip(*(page(layout, seed) for seed in range(1, n_pages + 1)))
    assert extract_articles(sources) == list(articles)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_preserves_article_sections_lists_quotes_and_tables(layout):
    def make_rich_page(seed):
        source, article = page(layout, seed)
        a, b, c, d = (generate_text(12, 7 * seed + n) for n in range(4))
        extras = [
            (f"<h2>{a}</h2><p>{b} <a href=/x>{c}</a></p>", [a, f"{b} {c}"]),
            (
                f"<ul><li>{a}<li>{b}<li>{c}</ul><blockquote><p>{d}</blockquote>",
                [a, b, c, d],
            ),
            (f"<table><tr><td>{a}<td>{b}<tr><td>{c}<td>{d}</table>", [a, b, c, d]),
        ]
        markup, blocks = extras[seed % 3]
        last_paragraph = f"{article.splitlines()[-1]}</p>"
        return source.replace(last_paragraph, last_paragraph + markup), "\n".join(
            [article, *blocks]
        )

    sources, articles = zip(*map(make_rich_page, range(1, 13)))
    assert extract_articles(sources) == list(articles)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_single_page_removes_boilerplate_unless_unmarked_inside_article(layout):
    source, article = page(layout, 1)
    assert extract_articles([source]) == [
        article + "\nTell your friends" * (layout == "obscure")
    ]


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p>a &amp; b&#33; &lt;p&gt;\n\t c<b>d</b> <i>e</i>", "a & b! <p> cd e"),
        (
            "<article><p><b>open<br><p>next</p><!-- <p>hidden --></article>",
            "open\nnext",
        ),
        ("<p title='a>b'>1 < 2<style>p{}</style><p style='display: none'>x", "1 < 2"),
        ("<nav>only a menu</nav><script>never closed <p>text", ""),
        ("plain text", "plain text"),
        ("<div>" * 50_000 + "<nav>Home</nav><p>deep</p><footer>Fine print", "deep"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};", "\ufffd A \ufffd"),
    ],
    ids=[
        "references",
        "open tags",
        "attributes",
        "no article",
        "no markup",
        "deep",
        "digits",
    ],
)
def test_handles_markup_edge_cases(source, text):
    assert extract_articles([source]) == [text]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "insert",
    [
        "<span class=ad>{0} <span>{0}</span> {0}</span>",
        "<ins class=adsense>{0}</ins>",
        "<a class=sponsored href=/x><div>{0}</div></a>",
        "<span style='display: none'>{0}</span>",
        "<cookie-notice><p>{0}</p></cookie-notice>",
        "<div data-ad-slot=3>{0}</div>",
        "<section aria-label='Reader comments'><p>{0}</section>",
        "<label>{0} <input name=q></label>",
        "<div class=q><h4>Advertisement</h4><p>{0}</div>",
    ],
)
def test_removes_boilerplate_between_paragraphs(layout, insert):
    def make_page_with_boilerplate(seed):
        source, article = page(layout, seed)
        return (
            source.replace(
                "</p><p>", f"</p>{insert.format(generate_text(6, 9 * seed))}<p>", 1
            ),
            article,
        )

    sources, articles = zip(*map(make_page_with_boilerplate, range(1, 9)))
    assert extract_articles(sources) == list(articles)


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>see the <a class=related href=/x>other case</a> too",
            "see the other case too",
        ),
        ("<p>one <span hidden>secret </span>two", "one two"),
        ("<p>one<span hidden>never closed<p>two", "one\ntwo"),
        (
            "<p><i class=share />one <img hidden>two <unit-name>km</unit-name>",
            "one two km",
        ),
        ("<p><a class=share href=/x><a href=/y>one</a> and two", "one and two"),
    ],
)
def test_inline_boilerplate_markers_do_not_drop_visible_sentence_text(source, text):
    assert extract_articles([source]) == [text]


@pytest.mark.parametrize("n_pages", [1, 6])
@pytest.mark.parametrize(
    "frame",
    [
        "<div class='layout has-sidebar'><div>{}</div><div class=sidebar>Elsewhere</div></div>",
        "<div class='post tag-cookies category-social'>{}</div>",
        "<form id=page><nav>Home</nav><article>{}</article></form>",
        "<form id=page><nav>Home</nav><div>{}</div></form>",
    ],
)
def test_preserves_untitled_article_in_boilerplate_like_container(frame, n_pages):
    articles = [
        [generate_text(30, 10 * seed + n) for n in range(3)] for seed in range(n_pages)
    ]
    sources = [frame.format("<p>" + "<p>".join(blocks)) for blocks in articles]
    assert extract_articles(sources) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("n_pages", [1, 10])
@pytest.mark.parametrize(
    "part",
    [
        "<section id=related-work><h2>Related work</h2><p>{}</p></section>",
        "<section id=cookie-recipes><p>{}</p></section>",
        "<div id=social-impact><p>{}</p></div><div class=naval-history><p>{}</p></div>",
        "<h2 id=side-effects>Side effects</h2><p>{}</p>",
        "<ol>" + "<li><p>{}</p><pre>{}</pre></li>" * 3 + "</ol>",
    ],
)
def test_preserves_article_sections_resembling_boilerplate(part, n_pages):
    layout = f"<article><h1>{{}}</h1><p>{{}}</p>{part}<p>{{}}</p>"
    articles = [
        layout.format(*(generate_text(20, 9 * n + k) for k in range(9)))
        for n in range(n_pages)
    ]
    boilerplate = (
        "<section id=related-posts><p>{0}</section><div id=gpt-ad-1>{0}</div></article>"
    )
    sources = [
        article + boilerplate.format(generate_text(9, -n))
        for n, article in enumerate(articles)
    ]
    assert extract_articles(sources) == [
        "\n".join(re.findall(">([^<]+)", article)) for article in articles
    ]


def test_preserves_headings_shared_by_all_articles():
    layout = "<div><h2>Our site</h2><h1>{}</h1><p>{}<h2>{}</h2><p>{}<h2>Read on</h2><nav>Home</nav>"
    articles = [
        [
            generate_text(4, n),
            generate_text(30, n + 10),
            "Summary",
            generate_text(30, n + 20),
        ]
        for n in range(6)
    ]
    sources = [layout.format(*blocks) for blocks in articles]
    assert extract_articles(sources) == ["\n".join(blocks) for blocks in articles]


def test_duplicate_articles_are_not_treated_as_template():
    source, article = page("semantic", 3)
    assert (
        extract_articles([f"<!-- {i} -->{source}" for i in range(6)]) == [article] * 6
    )


def test_returns_every_row_when_large_host_is_split_into_cohorts(spark):
    layouts = ["obscure"] * 60 + ["semantic", "classes"] * 5
    rows = [
        (n, f"//{name}.example/{n}", *page(name, n + 1))
        for n, name in enumerate(layouts)
    ]
    paragraphs = [f"paragraph {i}" for i in range(50_000)]
    rows += [
        (100, None, "<p>no address", "no address"),
        (101, "https://semantic.example/none", None, ""),
        (None, "not an address", "", ""),
        (
            102,
            "http://long.example",
            "<p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        rows[0],
    ]
    pages_df = create_local_df(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df), cohort_pages=20
    )
    assert_rows_equal(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
