"""All pages in this module, including their notices, adverts and reader comments, are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.boosting import fit_trees
from kerbline.llm.html_dom import parse_page
from kerbline.llm.html_features import Forest, extract_node_features
from kerbline.llm.main_text import (
    select_content_nodes,
    fit_default_extractor,
    fit_extractor,
    extract_main_blocks,
)
from kerbline.llm.main_text import run_main_text, with_main_text
from kerbline.llm.page_layouts import generate_synthetic_pages
from tests.llm import brute_force
from tests.llm.odd_texts import table
from tests.support import read_pandas, collect_sorted_rows

HEADLINE = "Ferry returns after a long winter"
FIRST_PARAGRAPH = "The island ferry sailed again on Monday, five months after ice closed the harbour and left the shops short."
SECOND_PARAGRAPH = "Crews worked through the night to repair the ramp, and the council expects a full timetable by May."
THIRD_PARAGRAPH = "Residents queued from dawn. Some had not seen the mainland since October, and many brought empty crates."
ARTICLE_BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH.replace('the council', '<a href=/c>the council</a>')}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_BLOCKS = [HEADLINE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
COOKIE_BANNER = "We use cookies to improve your visit. By staying on this site you agree to that. <button>Accept</button>"
READER_COMMENT = "<p>I have taken this ferry for thirty years and it has never once been on time, so I will wait and see.</p>"
COMMENT_THREAD = "".join(
    f"<div><div>reader{n}</div>{READER_COMMENT}<a href=#r>Reply</a></div>"
    for n in range(5)
)
SIGN_UP_FORM = "<form><p>Get the morning briefing in your inbox.</p><input name=mail><button>Sign up</button></form>"
ABOUT_SECTION = "<h3>About us</h3><p>The Gazette has covered the islands since 1921 and is owned by its readers.</p>"
COPYRIGHT_NOTICE = "&copy; 2024 Island Gazette. All rights reserved."

LAYOUTS = {
    "tags": f"""<header><h1>Gazette</h1><nav>{NAV_LINKS}</nav></header><dialog open>{COOKIE_BANNER}</dialog>
        <main><article><header><h1>{HEADLINE}</h1></header>{ARTICLE_BODY_HTML}<footer>{NAV_LINKS}</footer></article>
        <section id=comments><h2>Comments</h2>{COMMENT_THREAD}</section></main><aside>{ABOUT_SECTION}{SIGN_UP_FORM}</aside>
        <footer>{COPYRIGHT_NOTICE}</footer>""",
    "class names": f"""<div class=cookieBanner>{COOKIE_BANNER}</div><div id=topMenu>{NAV_LINKS}</div><div class=has-sidebar>
        <div class=post><h2>{HEADLINE}</h2><div class=entry-content><p>{FIRST_PARAGRAPH}</p><div class=ad-slot>Buy boots now,
        half price this week only.</div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div><div class=comment-list>{COMMENT_THREAD}</div>
        <div class=sidebar>{ABOUT_SECTION}</div></div><div class=site-footer>{COPYRIGHT_NOTICE}</div>""",
    "no names": f"""<div class=x1>{NAV_LINKS}</div><div class=x2>{COOKIE_BANNER}</div><div class=x3><div class=x4>
        <h1>{HEADLINE}</h1>{ARTICLE_BODY_HTML}</div><div class=x5>{COMMENT_THREAD}</div></div><div class=x6>{ABOUT_SECTION}{NAV_LINKS}</div>
        {SIGN_UP_FORM}<div class=x7>{COPYRIGHT_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=3><a href=/>Gazette</a><tr><td>{NAV_LINKS}<td><h1>{HEADLINE}</h1>
        {ARTICLE_BODY_HTML}<td>{ABOUT_SECTION}<tr><td colspan=3>{COPYRIGHT_NOTICE}</table>""",
    "whole page in a form": f"<form><div id=nav>{NAV_LINKS}</div><div id=content><h1>{HEADLINE}</h1>{ARTICLE_BODY_HTML}</div></form>",
    "wrapped paragraphs": f"""<div class=k>{NAV_LINKS}</div><div class=m><h1>{HEADLINE}</h1>
        {"".join(f"<div class=w><div><p>{text}</p></div></div>" for text in ARTICLE_BLOCKS[1:])}</div>
        <div class=z>{COPYRIGHT_NOTICE}</div>""",
    "interrupted": f"""<nav>{NAV_LINKS}</nav><div class=story><h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div class=promo>{ABOUT_SECTION}</div><div class=story><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div>""",
    "nothing else": f"<h1>{HEADLINE}</h1>{ARTICLE_BODY_HTML}",
    "furniture in the article": f"""<article><h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><aside>{ABOUT_SECTION}</aside><p>{SECOND_PARAGRAPH}</p>
        {SIGN_UP_FORM}<p>{THIRD_PARAGRAPH}</p><div class=comments>{COMMENT_THREAD}</div></article>""",
}
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <h1> <hr> <br> <svg> </svg> </a> <x-y> </body> <title>".split()
MARKUP_FRAGMENTS += [
    "<p hidden>",
    "<a href=x>",
    "<![",
    "<!--",
    "-->",
    "<",
    "&#",
    "word",
    " ",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_extractor(spark)


def parse_text_blocks(html: str) -> list[str]:
    return [node.text for node in parse_page(html).nodes if node.text]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a<b>b</b> c<br>d<p><b>e<br><p>f", ["ab c d", "e", "f"]),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        (
            "<p> &lt;b&gt; &amp;amp; &#233;&#xE9;\n\t&nbsp;x &nope; &am</p>",
            ["<b> &amp; éé x &nope; &am"],
        ),
        (
            "<head><title>t</title><style>p{}</style><script>'</p>'</script><p>a<!-- b -->c",
            ["ac"],
        ),
        (
            "<p hidden>a<p style='display: none'>b</p><svg><text>c</svg><p>d<noscript>e</noscript>",
            ["d"],
        ),
        ("</div></b><ul><li>a<ul><li>b</ul><li>c</ul>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<p>cut off &amp", ["cut off &"]),
        pytest.param("<p>cut off" + "<a " * 30_000, ["cut off"], id="endless tag"),
    ],
)
def test_splits_visible_text_into_blocks(html, expected):
    assert parse_text_blocks(html) == expected


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=300)
def test_malformed_html_parses_to_valid_tree(model, html):
    nodes = parse_page(html).nodes
    assert all(
        node.parent < index < node.end <= nodes[node.parent].end
        for index, node in enumerate(nodes)
        if index
    )
    assert set(extract_main_blocks(pa.array([html]), model)[0].as_py()) <= set(
        parse_text_blocks(html)
    )


@given(
    st.lists(st.tuples(st.integers(0, 100), st.integers(-5, 5)), min_size=1, max_size=8)
)
@settings(deadline=None)
def test_decoding_finds_highest_scoring_consistent_selection(node_specs):
    parents = np.array(
        [parent_seed % max(node, 1) for node, (parent_seed, _) in enumerate(node_specs)]
    )
    logits = np.array([logit for _, logit in node_specs], float)
    children = [
        [child for child in range(1, len(node_specs)) if parents[child] == node]
        for node in range(len(node_specs))
    ]
    candidate_masks = product([False, True], repeat=len(node_specs))
    consistent_masks = [
        mask
        for mask in candidate_masks
        if all(
            mask[node] == any(mask[child] for child in child_ids)
            for node, child_ids in enumerate(children)
            if child_ids
        )
    ]
    selected_mask = tuple(select_content_nodes(parents, logits))
    assert selected_mask in consistent_masks
    assert logits @ selected_mask == max(logits @ mask for mask in consistent_masks)


def test_boosted_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(0).uniform(-1, 1, (4, 6000)).astype(np.float32)
    labels = np.hypot(features[0], features[1]) < 0.7
    trees = fit_trees(features[:, :5000], labels[:5000], count=40, depth=4)
    assert np.mean((trees.logits(features[:, 5000:]) > 0) == labels[5000:]) > 0.96


@pytest.mark.parametrize(
    "title",
    [f"{HEADLINE} | Island Gazette", "Island Gazette"],
    ids=["headline", "site name"],
)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_handwritten_layouts(model, layout, title):
    html = f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_blocks(pa.array([html]), model).to_pylist() == [ARTICLE_BLOCKS]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    result = with_main_text(
        generate_synthetic_pages(spark, 300, first_seed=10**6), model
    ).collect()
    expected, actual = (
        [set(row[column].splitlines()) for row in result]
        for column in ("main_text", "text")
    )
    true_positives = sum(
        len(expected_blocks & actual_blocks)
        for expected_blocks, actual_blocks in zip(expected, actual)
    )
    assert (
        true_positives / sum(map(len, expected)) >= 0.95
        and true_positives / sum(map(len, actual)) >= 0.95
    )


def test_sample_pages_match_reference_extraction(spark, corpus):
    pages = read_pandas(corpus, "pages").sort_values("page_id")
    texts = [brute_force.extract_article_text(html) for html in pages.html]
    assert collect_sorted_rows(run_main_text(spark, corpus)) == list(
        zip(pages.page_id, pages.url, texts, map(len, texts))
    )


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, model):
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}</nav><footer>{COPYRIGHT_NOTICE}</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<article><h1>{HEADLINE}</h1>{ARTICLE_BODY_HTML * 3000}</article>": "\n".join(
            [HEADLINE, *ARTICLE_BLOCKS[1:] * 3000]
        ),
        f"{'<div>' * 5000}<h1>{HEADLINE}</h1>{ARTICLE_BODY_HTML}": "\n".join(
            ARTICLE_BLOCKS
        ),
    }
    rows = [(html, "to be replaced") for html in [*expected, FIRST_PARAGRAPH]]
    result = with_main_text(table(spark, "html string, text string", rows), model)
    assert [row.text for row in result.collect()] == [
        *expected.values(),
        FIRST_PARAGRAPH,
    ]
    assert with_main_text(table(spark, "html string", []), model).collect() == []


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    pages = generate_synthetic_pages(spark, 12).collect()
    features = extract_node_features(Forest(page.html for page in pages))

    def fit_and_score(rows: list, num_partitions: int, max_nodes: int) -> list[float]:
        training_df = table(spark, "html string, main_text string", rows).repartition(
            num_partitions
        )
        return (
            fit_extractor(training_df, max_nodes, trees=3, depth=2)
            .logits(features)
            .tolist()
        )

    for max_nodes in (100, 200, 300):
        assert fit_and_score(pages, 1, max_nodes) == fit_and_score(
            pages[::-1], 3, max_nodes
        )


def test_model_trained_on_empty_input_extracts_no_blocks(spark):
    empty_model = fit_extractor(table(spark, "html string, main_text string", []))
    assert extract_main_blocks(
        pa.array([ARTICLE_BODY_HTML]), empty_model
    ).to_pylist() == [[]]
