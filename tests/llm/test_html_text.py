"""Tests for HTML main-text extraction. The pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeloom.llm.html_text import ContentScorer, max_sum_subarray, label_by_markup
from ridgeloom.llm.html_tokens import TEXTS
from ridgeloom.llm.queries import read_corpus_table
from tests.llm.support import generate_text, table
from tests.support import rows

SCHEMA = "page_id bigint, html string"
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 90)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
TEXT = f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
LINKS = "<ul>" + '<li><a href="/x?a>b">Menu entry</a>' * 5 + "</ul>"
LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{LINKS}</nav><main><article>{BODY}</article><p>Next</p></main>"
    f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "classes": f'<div id="topNav">{LINKS}</div><div class="wrap has-sidebar"><div>{BODY}</div>'
    f'<div class=sidebar>{OTHER}</div></div><div class="cookie-notice">{OTHER}</div>',
    "no names": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{LINKS}<div>Imprint</div></div>",
    "unnamed comments": f"<div><div>{generate_text(4, 12)}</div></div><div>{BODY}</div><div><h3>Responses</h3>"
    + f"<div><div><a>Ann</a> wrote</div><p>{generate_text(5, 25)}</p></div>" * 9,
    "sections": f"<div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}</p></div><div><p>{SECOND}</p><p>End.</p></div>",
    "comments": f'<article>{BODY}<section id="comments"><article><p>{OTHER}</p></article></section></article>',
    "interrupted": f'<article><header><h1>Title</h1></header><p>{FIRST}<div class="ad"><p>{OTHER}</div>'
    f"<form><label>Mail</label><input></form><p hidden>x<p>{SECOND}<!-- <p>no</p> --></p><p>End.",
    "scripts": f'<title>T</title><style>p{{}}</style><ARTICLE><script>a="</p></article>"</SCRIPT >{BODY}<script>x',
    "frame left open": f"<form><nav>{LINKS}<article>{BODY}</article>{OTHER}",
}


@pytest.fixture(scope="module", params=["learned", "assumed"])
def scorer(request, spark, small_tables):
    pages_df = read_corpus_table(spark, small_tables, "pages")
    return (
        ContentScorer.fit(label_by_markup(pages_df))
        if request.param == "learned"
        else ContentScorer()
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    start, end = max_sum_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


def test_max_sum_subarray_returns_first_range_on_tie():
    assert max_sum_subarray([-1, 2, -3, 2]) == (1, 2)


def test_words_score_positive_and_tags_negative(scorer):
    assert all(
        (weight > 0) == (name in TEXTS) for (name, _), weight in scorer.weights.items()
    )
    assert scorer.weights["li", "unmarked"] < scorer.weights["p", "unmarked"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(scorer, layout):
    assert scorer.extract(LAYOUTS[layout]) == TEXT


def test_decodes_html_entities_and_normalizes_whitespace(scorer):
    page = f"<article><p> A&amp;B &lt;p&gt;\n caf&eacute;&#33;&#x21; <b>bo</b>ld<br>1 < 2 &#{'9' * 5000};<p><a>link</a>"
    assert scorer.extract(page) == "A&B <p> café!! bold 1 < 2 �\n\nlink"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&#;1",
                "<p>",
                "</p>",
                "<nav>",
                "</div>",
                "<article>",
                "<!--",
                "<script",
            ]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = ContentScorer().extract("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 10) for seed in range(20_000)]
    nested_html = "<div>" * 5000 + "<article><p>" + "<p>".join(paragraphs)
    input_rows = [
        (None, "bare text"),
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (4, BODY),
        (4, BODY),
        (5, nested_html),
    ]
    pages_df = table(spark, input_rows, SCHEMA)
    texts_df = pages_df.select(
        "page_id", ContentScorer.fit(label_by_markup(pages_df)).main_text()
    )
    assert [text for _, text in rows(texts_df)] == [
        "bare text",
        "",
        "",
        "",
        TEXT,
        TEXT,
        "\n\n".join(paragraphs),
    ]


def test_handles_empty_input(spark):
    pages_df = table(spark, [], SCHEMA)
    scorer = ContentScorer.fit(label_by_markup(pages_df))
    assert scorer == ContentScorer() and rows(pages_df.select(scorer.main_text())) == []
