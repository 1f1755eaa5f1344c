"""Tests for main-text extraction on held-out pages with known content. All pages are synthetic."""

import html
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwright.llm import main_text, page_elements, page_tokens, queries
from cardwright.llm.corpus import read_table
from tests.builders import collect_by_key, stored_rows
from tests.llm.samples import collect_ordered_values, pages, prose

TITLE = "A title"
FIRST = prose(1, 60)
SECOND = prose(2, 40)
NOISE = prose(3, 150)
MENU = "".join(f'<li><a href="/{i}">entry</a></li>' for i in range(8))
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "no landmarks": f'<div><ul>{MENU}</ul></div><div id="content">{BODY}</div><div><a href="/">imprint</a></div>',
    "long comments": f'<main><article>{BODY}<div id="comments"><article><p>{NOISE}</article></div></article></main>',
    "named boxes": f'<div class="cookieNotice"><p>{NOISE}</div><div>{BODY}</div><div class="side-bar">{NOISE}</div>',
    "unnamed sibling": f"<header><h1>Site</h1></header><article>{BODY}</article><div><p>{NOISE}</p></div>",
    "teasers": f"<div>{BODY}</div><aside><article><h2>More</h2><p>{NOISE}</p></article></aside>",
    "form around all": f'<body class="sidebar"><form><nav>{MENU}</nav><div class="has-sidebar">{BODY}</div></form>',
    "table": f"<table><tr><td class=menu>{MENU}<td>{BODY}<tr><td class=footer>small print</table>",
    "furniture inside": (
        f'<article><header><h1>{TITLE}</h1></header><ul class="share">{MENU}</ul><p>{FIRST}'
        f"<div class=ad>{NOISE}</div><script>'<p>no</p>'</script><p hidden>no</p>"
        f"<form>Sign up<input></form><p>{SECOND}<footer>tags</footer></article>"
    ),
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    labelled_df = main_text.label_by_markup(
        read_table(spark, sample_dir, "pages").where("page_id % 2 = 0"), max_pages=50
    )
    assert 0 < labelled_df.count() <= 50
    return main_text.fit_weights(labelled_df)


def article_of(page):
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_exact_article_text_from_every_sample_page(spark, sample_dir):
    expected = {
        row["page_id"]: article_of(row["html"])
        for row in stored_rows(sample_dir, "pages")
    }
    actual = collect_by_key(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_extracts_held_out_articles_without_semantic_tags(sample_dir, weights):
    held_out = [
        row["html"] for row in stored_rows(sample_dir, "pages") if row["page_id"] % 2
    ]
    actual = [
        main_text.extract_page_text(
            re.sub("(</?)(?:article|nav)>", r"\1div>", page), weights
        )
        for page in held_out
    ]
    assert actual == list(map(article_of, held_out))


def test_words_score_positive_tags_negative_and_best_span_has_max_score(
    sample_dir, weights
):
    for page in [
        *LAYOUTS.values(),
        *(row["html"] for row in stored_rows(sample_dir, "pages")),
    ]:
        tokens, scores = main_text.score_tokens(page, weights)
        assert list(np.sign(scores)) == [
            np.sign(token.n_words) if token.text else -1 for token in tokens
        ]
        prefix_sums, (start, end, _) = np.cumsum(
            [0, *scores]
        ), main_text.find_best_span(scores)
        assert prefix_sums[end] - prefix_sums[start] == pytest.approx(
            np.triu(prefix_sums - prefix_sums[:, None]).max()
        )


def test_selects_first_of_tied_spans_for_each_duplicate_row(spark, weights):
    first_block, second_block = (
        f"<div><p>{prose(seed, 20)}</p></div>" for seed in (1, 2)
    )
    gap = "<div></div>" * 200
    # Scoring favours the page's core, so place it in a third container whose text density is too low to be selected.
    page = f"{first_block}{gap}{second_block}{gap}<div>{f'word{gap}' * 30}</div>"
    duplicated_df = spark.createDataFrame(pages([page]).take([0, 0]))
    assert (
        collect_ordered_values(
            main_text.extract_main_text(duplicated_df, weights), "text"
        )
        == [prose(1, 20)] * 2
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_layouts_unseen_in_training(weights, layout):
    assert (
        main_text.extract_page_text(LAYOUTS[layout], weights)
        == f"{TITLE}\n{FIRST}\n{SECOND}"
    )


def test_training_labels_resolve_ambiguous_markup(spark, weights):
    def make_page(seed):
        return f'<div class="story">{prose(seed, 30)}</div><div class="blurb"><p>{prose(-seed, 40)}</p></div>'

    labelled = pa.table(
        {
            "html": map(make_page, range(1, 21)),
            "main_text": [prose(seed, 30) for seed in range(1, 21)],
        }
    )
    assert main_text.extract_page_text(make_page(99), weights) != prose(99, 30)
    assert main_text.extract_page_text(
        make_page(99), main_text.fit_weights(spark.createDataFrame(labelled))
    ) == prose(99, 30)


def test_handles_edge_cases_and_malformed_html(spark, weights):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
        "just text, 1 < 2": "just text, 1 < 2",
        "<p>caf&eacute; &amp;amp;&#x1F600;\n\t x&nbsp; y": "café &amp;😀 x y",
        "<i><p>un<b>bro</b>ken</i> <a>link</a><br>next<h2 id=related-work>end": "unbroken link\nnext\nend",
        "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>": "one\ntwo\na\nb",
        '</div></p><![bogus]><p>cut off in a <a href="x': "cut off in a",
        f"<p>huge &#{'9' * 5000}; number</p><script>never closed": "huge \ufffd number",
        "<div>" * 20_000 + "deep down inside": "deep down inside",
        f"<article>{f'<p>{FIRST}' * 5000}</article>": "\n".join([FIRST] * 5000),
    }
    result_df = main_text.extract_main_text(
        spark.createDataFrame(pages(list(cases))), weights
    )
    assert collect_ordered_values(result_df, "text") == list(cases.values())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ CDATA[ -- & &# x p article nav li h1 svg script " ='.split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_is_tokenized_in_block_order(fragments):
    blocks = [
        token.block
        for token in page_tokens.tokenize_page(
            page_elements.parse_page("".join(fragments))
        )
    ]
    assert blocks == sorted(blocks)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_span_matches_brute_force_maximum_subarray(scores):
    start, end, total = main_text.find_best_span(scores)
    span_totals = (sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2))
    assert total == sum(scores[start:end]) == max([0, *span_totals])
