import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubemill.llm import queries
from cubemill.llm.extraction import (
    BlockClassifier,
    extract_main_text,
    extract_page_text,
)
from cubemill.llm.html_blocks import extract_text_blocks
from cubemill.llm.inputs import read_table
from cubemill.llm.mincut import min_cut_source_side
from tests.llm.corpus import (
    get_executed_plan,
    prose,
    read_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic HTML pages.
FIRST, SECOND, FILLER = (prose(seed, 40) + "." for seed in range(3))
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
SEMANTIC_HTML = f"""<body class="has-sidebar"><header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header>
    <div id="cookieNotice"><p>{FILLER}</p></div>
    <main><article class="post tag-social"><header><h1><a href="/own">Title</a></h1></header>
    <p>{FIRST}<div class="ad-slot">{FILLER}</div><p>Yes.<p hidden>{FILLER}<p>{SECOND}
    <section class="comments"><article><p>{FILLER}</p></article></section></article></main>
    <aside>{FILLER}</aside><form><p>{FILLER}</p><button>Go</button></form>
    <footer>{FILLER}</footer>"""
NON_SEMANTIC_HTML = f"""<div><ul>{MENU_HTML}<li>Try our offers of the week now{MENU_HTML}</ul></div>
    <div><h1>Title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>
    <div><div><b>Reader</b><p>{FILLER}</div><div><b>Reader</b><p>{FILLER}</div></div>
    <div><div><a href="/a">About</a> | <a href="/b">Contact</a></div>
    <div>&copy; Example</div></div>"""
TABLE_LAYOUT_HTML = f"""<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{FIRST}<br><br>Yes.<br><br>{SECOND}
    <td><p>{FILLER}</table><p>We use cookies."""
SECTION_LAYOUT_HTML = f"""<div class="x1"><p>{FILLER}</div><main><h1>Title</h1>
    <section><p>{FIRST}<p>Yes.</section><section><p>{SECOND}</section>
    <div class="x2"><div><p>{FILLER}</div><ul>{MENU_HTML}</ul></div></main>"""


@st.composite
def graphs(draw):
    node_scores = draw(st.lists(st.integers(-9, 9), min_size=2, max_size=8))
    node_ids = st.integers(0, len(node_scores) - 1)
    edges = draw(
        st.lists(st.tuples(node_ids, node_ids, st.integers(0, 6)), max_size=14)
    )
    return node_scores, [edge for edge in edges if edge[0] != edge[1]]


@settings(deadline=None, max_examples=300)
@given(graphs())
def test_min_cut_returns_minimum_cost_labelling(graph):
    node_scores, edges = graph

    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    expected = min(product([False, True], repeat=len(node_scores)), key=compute_cost)
    assert tuple(min_cut_source_side(node_scores, edges)) == expected


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a \n\t<b>b</b>c &amp;lt; &#x41;&nbsp;</p>d", ["a bc &lt; A", "d"]),
        ('<script>x = "</p><p>"</script><STYLE>p {}</style >a<!-- <p>b -->c', ["ac"]),
        (
            '<p title="a > b">1 < 2<br>3<br> <br>4</i></p></p><p>5<a href=',
            ["1 < 2 3", "4", "5"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg/>d<select><option>e</select>",
            list("abcd"),
        ),
        ("a&#" + "9" * 5000 + ";<!-- never closed", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<,>,</,<!--,=,', ,p,li,a,br,html,svg,script,x,&#1;,&#0".split(",")
        )
    )
)
def test_parses_arbitrary_html_fragments(fragments):
    assert "  " not in extract_page_text("".join(fragments))


def test_extracts_only_article_with_or_without_semantic_tags(spark, data_dir):
    fitted_classifier = BlockClassifier.fit(read_table(spark, data_dir, "pages"))
    assert fitted_classifier != BlockClassifier()
    pages = (
        SEMANTIC_HTML,
        NON_SEMANTIC_HTML,
        TABLE_LAYOUT_HTML,
        SECTION_LAYOUT_HTML,
        f"<form><div id=sidebar-left>{NON_SEMANTIC_HTML}",
    )
    for classifier, page in product((BlockClassifier(), fitted_classifier), pages):
        assert extract_page_text(page, classifier) == f"Title\n{FIRST}\nYes.\n{SECOND}"


def test_neighbouring_blocks_override_classifier_prediction():
    blocks = extract_text_blocks(NON_SEMANTIC_HTML)
    log_odds_by_text = {
        block.text: score
        for block, score in zip(blocks, BlockClassifier().log_odds(blocks))
    }
    assert log_odds_by_text["Yes."] < 0 and "Yes." in extract_page_text(
        NON_SEMANTIC_HTML
    )


def test_query_returns_text_blocks_of_each_article(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_texts(spark, data_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{FIRST}" * 10_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", f"<nav>{MENU_HTML}")] * 2,
        (3, "u", deeply_nested_html),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    result_df = extract_main_text(
        pages_df.withColumn("text", pages_df.url), BlockClassifier.fit(pages_df)
    )
    expected_texts = [""] * 4 + ["\n".join([FIRST] * 10_000)]
    assert result_df["text", "n_chars", "value"].collect() == [
        (text, len(text), "theirs") for text in expected_texts
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert BlockClassifier.fit(pages_df) == BlockClassifier()
    assert extract_main_text(pages_df).collect() == []
