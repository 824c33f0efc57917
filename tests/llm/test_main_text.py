import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from strandwatch.llm.html_tokens import LINK_WORDS, WORDS
from strandwatch.llm.main_text import (
    find_max_sum_region,
    extract_main_text,
    learn_token_weights,
)
from strandwatch.llm.queries import page_main_text
from strandwatch.llm.tables import read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import frame, generate_prose

FIRST = generate_prose(40, 1, 99)
SECOND = generate_prose(40, 2, 99)
MENU = "<div><ul>" + "<li><a href='/?a>b'>some menu entry</a>" * 6 + "</ul></div>"


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return learn_token_weights(read_corpus_table(spark, small_dir, "pages"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_sum_region_matches_brute_force(scores):
    boundaries = range(len(scores) + 1)
    assert sum(scores[find_max_sum_region(scores)]) == max(
        sum(scores[start:end]) for start in boundaries for end in boundaries
    )


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == (name in (WORDS, LINK_WORDS))
        for (_, name), weight in weights.items()
    )
    assert weights["content", "p"] > weights["furniture", "li"]
    assert weights["content", WORDS] > weights["furniture", WORDS]


def test_extracts_article_text_from_every_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        parts = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(page_main_text(spark, medium_dir), expected)


def test_extracts_main_text_from_unseen_layouts(spark, weights):
    both_paragraphs = f"{FIRST}\n{SECOND}"
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav><script>if (a<b) never closed", ""),
        ("1 < 2 &amp; so\n on &#x1D6D1;<", "1 < 2 & so on 𝛑<"),
        (
            f"<body class='has-sidebar'>{MENU}<div><P>{FIRST}<P>{SECOND}</div>{MENU}",
            both_paragraphs,
        ),
        (
            f"<div class=cookie-notice>{SECOND}</div><main><article><header><h1>Title</h1><span>by me</span></header>"
            f"<p>{FIRST}</p><aside><p>{SECOND}</p></aside><form><input><button>Go</button></form><!-- <p>old</p> -->"
            f"<p>un<em>broken</em> <a href=x>link</a></p><section id=comments><article>{SECOND}</article></section>"
            f"</article></main><div>{SECOND}</div>",
            f"Title\n{FIRST}\nunbroken link",
        ),
        (
            f"<article><p>{FIRST}<style>p>b{{}}</style><p class='ad'>buy<p>{SECOND}<a href='",
            both_paragraphs,
        ),
        ("<article>" + f"<div><b>{FIRST}" * 3000, "\n".join([FIRST] * 3000)),
    ]
    pages = frame(
        spark,
        [(n, page) for n, (page, _) in enumerate(cases)] * 2,
        "page_id bigint, html string",
    )
    extracted_df = extract_main_text(pages.withColumn("text", lit(1)), weights)
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(n, text) for n, (_, text) in enumerate(cases)] * 2,
    )


def test_learns_content_boundary_tags_from_labels(spark):
    page = f"<table><tr><td>{FIRST}<td>short<td>cells</table><hr>an unwanted"
    expected = f"{FIRST}\nshort\ncells"
    pages = frame(
        spark,
        [(page.replace("<hr>", "<hr><hr>"), expected)] * 60,
        "html string, label string",
    )
    assert (
        extract_main_text(pages, learn_token_weights(pages, "label")).first().text
        == expected
    )
    assert extract_main_text(pages, learn_token_weights(pages)).first().text != expected
