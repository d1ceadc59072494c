"""Tests for wrapper inference and round-trip extraction of articles from synthetic sites."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscore.llm import extraction, queries
from stayscore.llm.article import extract_article_text
from stayscore.llm.extraction import extract_main_text, infer_wrappers
from stayscore.llm.markup import Block, tokens
from stayscore.llm.wrappers import TEXT, Term, parse_page
from tests.llm.corpus import (
    count_row_occurrences,
    create_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<header><p>{blurb}</p><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>
        {body}<div class="share-buttons">{links}</div></article><section id="comments">{comments}</section></main>
        <aside><p>{side}</p></aside><form><label>{notice}</label></form><footer>{blurb}</footer>""",
    "named": """<div class="page has-sidebar"><div id="cookieNotice">{notice}</div><div class="menu">{links}</div>
        <h1>{title}</h1><div class="post-{number} entry">{body}<div class="ad">{blurb}</div></div>
        <div class="comments">{comments}</div><div class="sidebar"><p>{side}</p></div></div>""",
    "unnamed": """<div class="xa">{links}</div><div class="xb"><p>{notice}</p></div>
        <div class="xc"><h1>{title}</h1>{body}<p>{notice}</p></div>
        <div class="xd"><h3>Readers say</h3>{comments}</div><div class="xe"><p>{side}</p></div>""",
    "bare": """<div>{links}</div><div>{blurb}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{notice}</p></div>""",
    "flat": "<div>{links}</div><h1>{title}</h1>{body}{comments}<div>{blurb}</div>",
    "table": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{blurb}<tr><td>{notice}</table></form>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(seed)

    def generate_text(min_words, max_words):
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    title, blocks, body = generate_text(3, 6), [], ""
    for tag in [
        "p",
        *rng.choices(["p", "p", "p", "h2", "ul", "blockquote"], k=rng.randint(1, 8)),
    ]:
        parts = [
            generate_text(15, 50) + " <&> it's" for _ in range(3 if tag == "ul" else 1)
        ]
        html_parts = [
            re.sub(r" (\w+) ", r"\n <em>\1</em>  ", html.escape(part), count=1)
            for part in parts
        ]
        body += f"<{tag}>{''.join(f'<li>{part}' for part in html_parts) if tag == 'ul' else html_parts[0]}</{tag}>"
        blocks += parts
    comments = (
        f"<div><div>{generate_text(1, 2)}</div><p>{generate_text(5, 60)}</p></div>"
        for _ in range(rng.randint(0, 6))
    )
    page = LAYOUTS[layout].format(
        title=title,
        body=body,
        number=seed,
        links=" | ".join(
            f'<a href="/{n}">{generate_text(1, 2)}</a>'
            for n in range(rng.randint(3, 7))
        ),
        comments="".join(comments),
        notice=prose(0, 60),
        blurb=generate_text(4, 12),
        side=generate_text(10, 40),
    )
    head = f"<!DOCTYPE html><html><head><title>{title}</title><script>a = '</p><p>';</script></head>"
    return f"{head}<body><!-- <p>no</p> -->{page}</body></html>", "\n".join(
        [title, *blocks]
    )


def learn_wrapper(pages) -> Term:
    wrapper, *others = (parse_page(page)[0] for page in pages)
    for other in others:
        wrapper.absorb(other)
    return Term.from_json(wrapper.to_json())


def as_regex(term: Term) -> str:
    children_regex = "".join(map(as_regex, term.children))
    body = (
        "#"
        if term.key == TEXT
        else f"<{re.escape(term.key)}>{children_regex}/" if term.tag else children_regex
    )
    return f"(?:{body}){('', '?', '+', '*')[term.optional + 2 * term.repeated]}"


def test_mismatches_become_optional_terms_repeated_groups_and_slots():
    pages = [
        "<h1>One</h1><dl><dt>a<dd>b<dt>c<dd>the longest</dl><div>Imprint</div>",
        "<h1>Two</h1><div class='note n1'>x</div><dl><dt>e<dd>another longest</dl><div>Imprint</div>",
        "<h1>The third page</h1><div>Imprint</div>",
    ]
    wrapper = learn_wrapper(pages)
    expected = "<page><h1>#</h1><div.n.note>#</div>?(<dl>(<dt>#</dt><dd>#</dd>)+</dl>?)*<div>#</div></page>"
    assert wrapper.pattern() == expected
    headline, imprint = (wrapper.children[i].children[0].evidence for i in (0, -1))
    assert (bool(headline.constants), bool(imprint.constants)) == (False, True)


HTML_FRAGMENTS = [
    "<div>",
    "<div class=a>",
    "</div>",
    "<p>",
    "</p>",
    "<ul>",
    "<li>",
    "</ul>",
    "<h2>",
    "<br>",
    "text",
    "<b>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=16).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_matches_all_training_pages(pages):
    wrapper = learn_wrapper(pages)
    for page in pages:
        token_stream = "".join(
            "/" if t is None else "#" if isinstance(t, Block) else f"<{t}>"
            for t in tokens(page)
        )
        assert re.fullmatch(as_regex(wrapper), f"<page>{token_stream}/")
        assert set(extract_article_text(page, wrapper)) <= set("text\n")


def test_extracts_exact_article_from_every_layout(spark):
    host_layouts = [(layout, layout) for layout in LAYOUTS for _ in range(20)] + [
        ("mixed", layout) for layout in [*LAYOUTS] * 9
    ]
    cases = [
        (f"https://{host}.example/{n}", *generate_page(layout, n))
        for n, (host, layout) in enumerate(host_layouts)
    ]
    pages_df = create_df(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)], PAGE_SCHEMA
    )
    text_by_url = dict(extract_main_text(pages_df).select("url", "text").collect())
    assert [url for url, _, article in cases if text_by_url[url] != article] == []
    assert count_row_occurrences(infer_wrappers(pages_df)) == count_row_occurrences(
        infer_wrappers(pages_df.repartition(7))
    )


def test_removing_unmarked_boilerplate_requires_wrapper():
    pages, articles = zip(*(generate_page("unnamed", seed) for seed in range(5)))
    assert (
        extract_article_text(pages[0], learn_wrapper(pages))
        == articles[0]
        != extract_article_text(pages[0], None)
    )


def encode_as_letters(number: int) -> str:
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def create_single_host_df(spark, pages):
    return create_df(
        spark,
        [
            (page_id, f"https://a.example/{page_id}", page)
            for page_id, page in enumerate(pages)
        ],
        PAGE_SCHEMA,
    )


@pytest.mark.parametrize(
    ("layouts", "boxes", "padding"), [(40, 300, 0), (2, 70, 1_000)]
)
def test_wrapper_inference_uses_every_page_with_many_or_large_layouts(
    spark, layouts, boxes, padding
):
    pages, articles = [], []
    for page_id in range(3 * layouts):
        layout = page_id // 3
        empty_divs = "".join(
            f"<div class={encode_as_letters(1_000 * layout + i)}{'x' * padding}></div>"
            for i in range(boxes)
        )
        articles.append(prose(page_id, 40))
        # Each layout appends its own synthetic boilerplate notice to its articles.
        pages.append(
            f"{empty_divs}<section class={encode_as_letters(layout)}><p>{articles[-1]}<p>{prose(9_000 + layout, 9)}"
        )
    pages_df = create_single_host_df(spark, pages)
    assert count_row_occurrences(
        extract_main_text(pages_df), "page_id", "text"
    ) == Counter(enumerate(articles))
    wrappers = [
        Term.from_json(row.wrapper)
        for row in infer_wrappers(pages_df).collect()
        if row.wrapper
    ]
    assert len(wrappers) > 1
    assert sum(
        term.evidence.pages
        for wrapper in wrappers
        for term in wrapper.walk()
        if term.evidence
    ) == len(pages)


def test_removes_boilerplate_at_any_position_even_if_missing_from_one_page(spark):
    # Both the boilerplate and the passage quoted by a few articles are synthetic.
    boilerplate = prose(9_000, 12)
    quote = prose(9_001, 12)
    articles = [
        [prose(100 * page_id + n, 20) for n in range(12)] + [quote] * (page_id < 3)
        for page_id in range(10)
    ]
    page_blocks = [
        [*blocks[:page_id], *[boilerplate] * (page_id > 0), *blocks[page_id:]]
        for page_id, blocks in enumerate(articles)
    ]
    # The page without boilerplate counts only once, however many duplicates it has.
    duplicates = [articles[0]] * 30
    result_df = extract_main_text(
        create_single_host_df(
            spark, ["<p>".join(["", *blocks]) for blocks in page_blocks + duplicates]
        )
    )
    assert count_row_occurrences(result_df, "page_id", "text") == Counter(
        enumerate(map("\n".join, articles + duplicates))
    )


def test_boilerplate_is_counted_across_all_wrappers_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(extraction, "MAX_TERMS", 5)
    articles = [prose(seed, 40) for seed in range(4)]
    pages = [
        f"<div class={encode_as_letters(n)}></div><p>{article}<p>{prose(9_000, 9)}"
        for n, article in enumerate(articles)
    ]
    assert count_row_occurrences(
        extract_main_text(create_single_host_df(spark, pages)), "page_id", "text"
    ) == Counter(enumerate(articles))


# Synthetic pages with malformed HTML.
@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp;amp; &#233;&#xE9;&eacute;&nbsp; text", "plain &amp; ééé text"),
        (
            "<p title='a > b'>1 < 2<br>un<b>bro</b>ken <svg><text>x</text></svg>line",
            "1 < 2\nunbroken line",
        ),
        (
            "<P>kept</P><p hidden>no<p style='display: none'>no</p><SCRIPT>never closed <p>no",
            "kept",
        ),
        ("</div></p><p>one<p>two<!-- never closed <p>no", "one\ntwo"),
        pytest.param("<div>" * 5_000 + "deep" + "</div>" * 9_000, "deep", id="deep"),
        pytest.param("<p>start</p>" + "<a b='" * 20_000, "start", id="unclosed tags"),
        ("<nav><a href=x>only a menu</a></nav><footer>and a footer</footer>", ""),
    ],
)
def test_handles_malformed_html(page, text):
    assert extract_article_text(page, None) == text


def test_handles_edge_cases_duplicates_and_wrapper_size_limit(spark, monkeypatch):
    monkeypatch.setattr(extraction, "MAX_TERMS", 5)
    (page, article), (other_page, other_article) = generate_page(
        "semantic", 1
    ), generate_page("named", 2)
    paragraphs = [prose(seed, 12) for seed in range(5_000)]
    rows = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "HTTP://user@A.example:80/x", other_page, other_article),
        (
            4,
            "http://a.example/long",
            "<p>".join(["", *paragraphs]),
            "\n".join(paragraphs),
        ),
        (5, None, page, article),
        (None, "no address", page, article),
        *[(6, "http://copies.example/", page, article)] * 9,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert count_row_occurrences(extract_main_text(pages_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_query_returns_article_element_text(spark, small_data):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected_texts = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_table_rows(small_data, "pages")
    }
    actual = count_row_occurrences(
        queries.page_main_text(spark, small_data), "page_id", "text", "n_chars"
    )
    assert actual == Counter(
        (page_id, text, len(text)) for page_id, text in expected_texts.items()
    )
