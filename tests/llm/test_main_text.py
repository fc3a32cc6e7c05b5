"""Tests for main text extraction on synthetic pages outside the decision tree's training set."""

import html
import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.corpus import documents
from windrow.llm import jobs, main_text
from windrow.llm.html_blocks import FEATURES, describe, parse_blocks

LONG_PARAGRAPH = "The wind went to the south in the evening and the glass fell fast until well after midnight, so we stayed in."
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "Boats", "Tides", "Contact")
)
PAGES = {
    f"""<title>Log</title><header><h1>Harbour Club</h1></header><nav><ul>{MENU_HTML}</ul></nav>
    <div class="cookieNotice">{LONG_PARAGRAPH}</div><article><h1>Storm   day</h1><p>{LONG_PARAGRAPH}<div class="ad">{LONG_PARAGRAPH}</div><p>Calm.
    <form><p>{LONG_PARAGRAPH}</p></form><ul><li>rope<li>oil</ul><p hidden>secret</p><section id="comments"><p>{LONG_PARAGRAPH}</section>
    </article><aside><p>{
        LONG_PARAGRAPH
    }</aside><div><p>{LONG_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}</footer>""": f"Storm day\n{LONG_PARAGRAPH}\nCalm.\nrope\noil",
    f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Storm day</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p></div>
    <div><a href="/p">Privacy</a> <a href="/t">Terms</a></div><div>© Harbour Club</div>""": (
        f"Storm day\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH} {LONG_PARAGRAPH}"
    ),
    """<article><p>Fish &amp; chips &#8211; <b>h</b>ot<br>&lt;now&gt;\n<script>document.write("</p>")</script>here
    <!-- <p>no</p> --><style>p{}</style></span></div><p><b>unclosed""": "Fish & chips – hot <now> here\nunclosed",
    f"<article>{'<div>' * 5000}{f'<p>{LONG_PARAGRAPH}' * 3000}": "\n".join(
        [LONG_PARAGRAPH] * 3000
    ),
    f"<nav>{MENU_HTML}</nav><![broken <a href=": "",
    LONG_PARAGRAPH: LONG_PARAGRAPH,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train(main_text.load_labelled_blocks(spark))


def test_extracts_only_article_text(spark, tree):
    extracted_df = main_text.extract_main_text(
        documents(spark, [*PAGES] * 2), tree, html="text"
    )
    assert [text for _, text in rows(extracted_df, "doc_id", "text")] == [
        *PAGES.values()
    ] * 2


def test_keeps_wrapped_article_but_drops_wrapped_teaser_as_boilerplate(spark, tree):
    article_html = f"<h1>Storm day</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p>"
    body_html = f'<nav>{MENU_HTML}</nav><article>{article_html}<div class="comments"><p>{LONG_PARAGRAPH}</div></article><aside>{LONG_PARAGRAPH}</aside>'
    teaser_html = (
        f"<aside><article><h1>Read next</h1><p>{LONG_PARAGRAPH}</p></article></aside>"
    )
    pages = [
        f"<form>{body_html}</form>",
        f'<div class="content-sidebar-wrap">{body_html}</div><div>© Harbour Club</div>',
        f'<article class="post comments-open">{article_html}</article><footer>{LONG_PARAGRAPH}</footer>',
        f"{teaser_html}<article>{article_html}</article>",
        f"{teaser_html}<div><ul>{MENU_HTML}</ul></div><div>{article_html}</div><div><ul>{MENU_HTML}</ul></div>",
    ]
    extracted_df = main_text.extract_main_text(
        documents(spark, pages), tree, html="text"
    )
    assert rows(extracted_df, "doc_id", "text") == [
        (i, f"Storm day\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH} {LONG_PARAGRAPH}")
        for i in range(len(pages))
    ]


def test_tree_accuracy_on_held_out_blocks(spark):
    blocks_df = main_text.load_labelled_blocks(spark)
    tree = main_text.train(blocks_df.where("n_words % 3 != 0"))
    held_out = rows(blocks_df.where("n_words % 3 = 0"))
    assert sum(
        main_text.predict_is_main(tree, features) == is_main
        for *features, is_main in held_out
    ) > 0.9 * len(held_out)


def test_extracts_articles_from_sample_pages(spark, sample_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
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

    data_dir = str(sample_data / "sf0.01")
    expected = [
        (page_id, extract_article(page))
        for page_id, page in rows(
            jobs.read_table(spark, data_dir, "pages"), "page_id", "html"
        )
    ]
    assert rows(jobs.page_texts(spark, data_dir), "page_id", "text") == expected


def test_handles_empty_input_and_empty_training_set(spark, tree):
    assert (
        rows(main_text.extract_main_text(documents(spark, []), tree, html="text")) == []
    )
    assert main_text.train(main_text.load_labelled_blocks(spark).limit(0)) is True


def test_misleading_markup_does_not_override_text_features(spark, tree):
    article_html = f"<h1>Storm day</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p>"
    legal_links = '<a href="/p">Privacy</a> | <a href="/t">Terms</a>'
    pages = [
        f'<div id="main"><ul>{MENU_HTML}</ul>{article_html}<div>{legal_links}</div></div>',
        f'<article>{article_html}<span class="ad">Buy boots now</span></article>',
        f'<article><h1>Storm <span class="ad">Buy boots now</span> day</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</article>',
        f'<article><h1>Storm day</h1><p>{LONG_PARAGRAPH}</p><section id="related-work"><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p></section></article>',
        f"<form><ul>{MENU_HTML}</ul>{article_html}<div>{legal_links}</div></form>",
        f"<form><nav>{MENU_HTML}</nav><article>{article_html.replace('h1', 'h2')}</article><aside>{LONG_PARAGRAPH}</aside></form>",
    ]
    extracted_df = main_text.extract_main_text(
        documents(spark, pages), tree, html="text"
    )
    assert rows(extracted_df, "doc_id", "text") == [
        (i, f"Storm day\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH} {LONG_PARAGRAPH}")
        for i in range(len(pages))
    ]


def test_link_density_and_word_count_drive_predictions_with_and_without_markup(tree):
    def predict_blocks(page, **overrides):
        block_features = (
            dict(zip(FEATURES, values)) | overrides
            for values in describe(parse_blocks(page))
        )
        return [
            main_text.predict_is_main(tree, list(features.values()))
            for features in block_features
        ]

    article_page = f"<article><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>"
    plain_page = f"<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}"
    assert (
        predict_blocks(article_page)
        == predict_blocks(article_page, link_density=0.25)
        == predict_blocks(plain_page)
        == [True, True]
    )
    assert predict_blocks(article_page, link_density=1) == [False, False]
    assert not predict_blocks(plain_page, n_words=5)[-1]


def test_tree_matches_exhaustive_split_search():
    def build_reference_tree(examples, depth):
        n_main = sum(is_main for _, is_main in examples)
        leaf = (
            2 * n_main >= len(examples),
            min(n_main, len(examples) - n_main) + main_text.LEAF_PENALTY,
        )
        splits = []
        for feature in range(3 if depth else 0):
            for low, high in pairwise(
                sorted({values[feature] for values, _ in examples})
            ):
                subsets = [
                    [
                        example
                        for example in examples
                        if (example[0][feature] > low) == is_above
                    ]
                    for is_above in (False, True)
                ]
                counts = [
                    (len(subset), sum(is_main for _, is_main in subset))
                    for subset in subsets
                ]
                splits.append(
                    (
                        sum(
                            n_positive * (n - n_positive) / n
                            for n, n_positive in counts
                        ),
                        feature,
                        (low + high) / 2,
                        subsets,
                    )
                )
        if not splits:
            return leaf
        _, feature, threshold, subsets = min(splits)
        subtrees, costs = zip(
            *(build_reference_tree(subset, depth - 1) for subset in subsets)
        )
        return (
            (main_text.SplitNode(feature, threshold, *subtrees), sum(costs))
            if sum(costs) < leaf[1]
            else leaf
        )

    rng = Random(1)
    features = [[rng.randrange(9) for _ in range(3)] for _ in range(400)]
    labels = [a + b > 2 * c + rng.gauss(0, 1) for a, b, c in features]
    assert main_text._build_tree(
        np.array(features), np.array(labels), 5
    ) == build_reference_tree(list(zip(features, labels)), 5)
