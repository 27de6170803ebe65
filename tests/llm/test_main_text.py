"""Tests for main text extraction. The HTML pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpus import documents, landed, generate_text
from tests.support import assert_rows_equal
from verdigrid.llm.bilstm import BiLstm
from verdigrid.llm.html_blocks import extract_text_blocks
from verdigrid.llm.learning import zero_weights
from verdigrid.llm.main_text import (
    LabellerSettings,
    extract_main_text,
    fit_block_labeller,
)
from verdigrid.llm.queries import page_articles
from verdigrid.llm.tables import SCHEMAS, read_corpus_table

ARTICLE = [
    generate_text(1, 6),
    generate_text(2, 70),
    generate_text(3, 45),
    generate_text(4, 90),
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_text(n, 2)}</a>" for n in range(5))
    + "</ul>"
)
COMMENT = f"<p>{generate_text(5, 50)}</p>"

LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><article>{COMMENT}</article></section></main><aside>{COMMENT}</aside>",
    f"<div class=cookie-notice>{COMMENT}</div><div class='page has-sidebar'><div class=post>{BODY}"
    f"<div class=ad>Buy now</div><form><p>Sign up</p></form></div><div id=sidebar>{LINKS}</div>",
    f"<body><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>All rights reserved</div>",
    f"<form><table><tr><td>{LINKS}<td><main>{BODY}</main></table></form><footer>{COMMENT}</footer>",
]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p> a\n&amp;&nbsp;<b>b</b>c <i>d</i><p>e<br>f", ["a & bc d", "e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<p hidden>a</p><p>b<button>c</button> d<div style='display: none'>e</div>",
            ["b d"],
        ),
        (
            "</div>a<![odd]><ul><li>b<li>c</ul>1 < 2 &#x1F33E; &am",
            ["a", "b", "c", "1 < 2 🌾 &am"],
        ),
        ("<p>cut<a href='x", ["cut"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["spaces", "code", "hidden", "broken", "cut", "deep"],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_network_is_bidirectional_and_gradient_matches_finite_differences():
    network = BiLstm(inputs=3, embedding=3, hidden=2)
    rng = np.random.default_rng(0)
    flat_weights = rng.normal(size=len(zero_weights(network.shapes)))
    features = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 5])
    labels = rng.integers(2, size=8)
    sample_weights = rng.random(8)

    def compute_logits(weights, inputs=features):
        return network.logits(weights, network.embed(weights, inputs), lengths)

    def compute_loss(weights):
        return sample_weights @ (
            np.logaddexp(0, compute_logits(weights)) - labels * compute_logits(weights)
        )

    perturbations = 1e-6 * np.eye(len(flat_weights))
    numerical_gradient = [
        (compute_loss(flat_weights + delta) - compute_loss(flat_weights - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = network.gradient(flat_weights, features, lengths, labels, sample_weights)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)
    changed = compute_logits(
        flat_weights, features + (np.arange(8) == 5)[:, None]
    ) != compute_logits(flat_weights)
    assert changed.tolist() == [False] * 3 + [True] * 5


def test_extracts_articles_from_unseen_layouts_and_edge_case_pages(spark, tiny_data):
    long_article = [generate_text(n, 20) for n in range(3000)]
    cases = [(page, "\n".join(ARTICLE)) for page in LAYOUTS]
    cases += [
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(long_article)}</article>",
            "\n".join(long_article),
        )
    ]
    cases += [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{COMMENT}</footer>", ""),
    ]
    rows = [(page_id, None, *case) for page_id, case in enumerate(cases)]
    rows += [(None, "https://example.com", *cases[0])] * 2
    labeller = fit_block_labeller(read_corpus_table(spark, tiny_data, "pages"))
    actual = extract_main_text(documents(spark, rows, SCHEMAS["pages"]), labeller)
    assert_rows_equal(
        actual.select("page_id", "url", "text"), [(*row[:2], row[3]) for row in rows]
    )


def test_training_includes_article_blocks_between_long_menus(spark, monkeypatch):
    original_gradient = BiLstm.gradient
    positive_examples = set()

    def spy_gradient(network, flat_weights, features, lengths, labels, sample_weights):
        positive_examples.update(row.tobytes() for row in features[labels == 1])
        return original_gradient(
            network, flat_weights, features, lengths, labels, sample_weights
        )

    monkeypatch.setattr(BiLstm, "gradient", spy_gradient)
    article = "".join(f"<p>{generate_text(n, 30)}</p>" for n in range(200))
    page = f"<nav>{LINKS * 10}</nav><article>{article}</article><footer>{LINKS * 10}</footer>"
    pages_df = documents(spark, [(1, None, page)], SCHEMAS["pages"])
    fit_block_labeller(pages_df, LabellerSettings(steps=10))
    assert len(positive_examples) >= 200


def test_query_returns_article_element_text(spark, small_data):
    expected = []
    for page in landed(small_data, "pages").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_articles(spark, small_data), expected)
