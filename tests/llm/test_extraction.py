"""Tests for malformed HTML parsing, exact marginal inference and main text extraction."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from cuadre.llm.dom import Tree
from cuadre.llm.extraction import extract_main_text, train_extractor
from cuadre.llm.tree_model import Forest, TreeModel
from tests.llm.corpus import sort_rows, make_text, table, collect_sorted, split_words

LABELLED_SCHEMA = "html string, main_text string"


def made_up_page(seed):
    rng = random.Random(seed)

    def make_line(max_words):
        return " ".join(split_words(make_text(rng.random(), rng.randint(2, max_words))))

    def make_elements(template, max_words):
        return "".join(
            template.format(make_line(max_words)) for _ in range(rng.randint(1, 5))
        )

    title, *paragraphs = [
        make_line(8),
        *(make_line(70) for _ in range(rng.randint(1, 8))),
    ]
    body = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    body.insert(rng.randint(0, len(body)), f'<div class="ad">{make_line(30)}</div>')
    html = (
        f"<nav><ul>{make_elements('<li><a href=/>{}</a>', 3)}</ul></nav>"
        f"<div><article><h1>{title}</h1>{''.join(body)}</article>"
        f"<section id=comments>{make_elements('<div><p>{}</p></div>', 120)}</section></div>"
        f"<footer>&copy; {make_line(9)}</footer>"
    )
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d</p><p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["a bc d", "<e> &amp; é f"],
        ),
        ("<p><b>open<br><p>next</b> one</p>tail", ["open", "next one", "tail"]),
        ("one<br>line<br> <br>two<hr>three", ["one line", "two", "three"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</Script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a>b' data-x=\"<p>\">1 < 2 <3</p>", ["1 < 2 <3"]),
        (
            "<p>a<span hidden>x</span><i style='display: none'>y</i><button>z</button>b",
            ["ab"],
        ),
        ("<div hidden><p>x</div><svg/><svg><text>y</text></svg>shown", ["shown"]),
        ("</div></p>stray<script>never closed", ["stray"]),
        ("cut<p class='x", ["cut"]),
        ("&#" + "9" * 5000 + "; &#0000000000065;", ["� A"]),
    ],
    ids=range(10),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for text in Tree(html).texts if text] == blocks


def test_infers_omitted_end_tags():
    tree = Tree(
        "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table><p>h<p>i"
    )
    depths = {
        text: depth for text, depth in zip(tree.texts, tree.depths, strict=True) if text
    }
    assert depths == {
        "a": 3,
        "b": 5,
        "c": 5,
        "d": 3,
        "e": 4,
        "f": 4,
        "g": 4,
        "h": 2,
        "i": 2,
    }


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(depths)
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        weight = np.exp(
            model.unary[nodes, states].sum() + model.pairwise[edge_states].sum()
        )
        node_beliefs[nodes, states] += weight
        np.add.at(edge_beliefs, edge_states, weight)
    actual = model.marginals(Forest(parents, depths), nodes[:, None])
    assert np.allclose(actual[0], node_beliefs / node_beliefs[0].sum())
    assert np.allclose(actual[1], edge_beliefs / node_beliefs[0].sum())


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    training_rows = [
        *map(made_up_page, range(200)),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    model = train_extractor(table(spark, training_rows, LABELLED_SCHEMA))
    html, text = made_up_page("long")
    extra_paragraphs = [
        f"Paragraph {i} of a very long article, which is read to its end."
        for i in range(20_000)
    ]
    pages = [
        *map(made_up_page, [*range(1000, 1050), 1000]),
        (
            html.replace("</article>", f"<p>{'<p>'.join(extra_paragraphs)}</article>"),
            "\n".join([text, *extra_paragraphs]),
        ),
        *(
            (empty_html, "")
            for empty_html in (None, "", " ", "<html><body></body>", "<div>" * 5000)
        ),
    ]
    pages_df = table(
        spark, ((*page, "clash") for page in pages), f"{LABELLED_SCHEMA}, text string"
    )
    assert collect_sorted(
        extract_main_text(pages_df, model), "html", "text"
    ) == sort_rows(pages)


def test_handles_empty_input(spark):
    model = train_extractor(table(spark, [], LABELLED_SCHEMA))
    assert extract_main_text(table(spark, [], LABELLED_SCHEMA), model).collect() == []
    assert collect_sorted(
        extract_main_text(table(spark, [made_up_page(0)], LABELLED_SCHEMA), model),
        "text",
    ) == [("",)]
