"""Tests for main text extraction. All pages, including their comments and adverts, are synthetic."""

from __future__ import annotations

import itertools
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.builders import make_dataframe, with_conflicting_columns
from tests.llm.site_pages import build_site_pages
from wardlake.llm.crf import LinearChainCRF, SequenceBatch
from wardlake.llm.dom import Page
from wardlake.llm.extraction import (
    label_blocks,
    generate_synthetic_pages,
    extract_main_text,
    main_texts,
    weakly_label_pages,
    train_extractor,
)
from wardlake.llm.layouts import composed_page

FIRST_PARAGRAPH = "The clinic on the hill opened a second ward this week, after two years of building work."
SECOND_PARAGRAPH = (
    "Its staff expect waiting times to halve by the spring, and more beds will follow."
)
ASIDE_TEXT = "A long sentence that reads much like the article itself, although it is no part of it at all."
MENU_HTML = '<a href="/">Home</a> <a href="/news">News</a>'
BODY_TEMPLATE = f"<h1>A new ward</h1><p>{FIRST_PARAGRAPH}</p>{{}}<h2>Next</h2><ul><li>Beds</li></ul><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
EXPECTED_ARTICLE = (
    f"A new ward\n{FIRST_PARAGRAPH}\nNext\nBeds\n{SECOND_PARAGRAPH}\nYes."
)
LAYOUTS = [
    BODY_TEMPLATE.format(""),
    f"<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><main>{BODY_TEMPLATE.format('')}</main><aside><p>{ASIDE_TEXT}</p></aside>",
    f"<article>{BODY_TEMPLATE.format(f'<div class=ad-slot>{ASIDE_TEXT}</div>')}<footer>{ASIDE_TEXT}</footer></article>",
    f"<article>{BODY_TEMPLATE.format('').replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    f"<div id='cookieBar'><p>{ASIDE_TEXT}</p></div><div class='post'>{BODY_TEMPLATE.format('')}</div><div id=footer>{ASIDE_TEXT}</div>",
    f"<article>{BODY_TEMPLATE.format('')}</article><section id='comments'><h3>Replies</h3>{f'<p>{ASIDE_TEXT}</p>' * 30}</section>",
    f"<form><div class='with-sidebar'><div>{BODY_TEMPLATE.format('')}</div><div class='sidebar'>{ASIDE_TEXT}</div></div></form>",
    f"<table><tr><td>{MENU_HTML}<td>{BODY_TEMPLATE.format('')}<tr><td>&copy; 2026 Daily</table>",
    f"<div><div>{MENU_HTML}</div><div>{BODY_TEMPLATE.format('')}</div><div><p>All rights reserved.</p></div></div>",
    f"<main>{BODY_TEMPLATE.format(f'<form><p>{ASIDE_TEXT}</p><button>Go</button></form><p style=display:none>{ASIDE_TEXT}</p>')}</main>",
    f"<div class='x1'><p>{ASIDE_TEXT}</p></div><article>{BODY_TEMPLATE.format('')}</article><div class='x2'><p>{ASIDE_TEXT}</p></div>",
    f"<main><article>{BODY_TEMPLATE.format('')}</article><section><h2>Replies</h2>{f'<p>{ASIDE_TEXT}</p>' * 9}</section></main>",
]
# Boilerplate that can appear in the middle of an article.
INLINE_BOILERPLATE = [
    f"<p id=k hidden>{ASIDE_TEXT}</p>",
    f"<div class=adcontainer><p>{ASIDE_TEXT}</p></div>",
    f"<div class=publicidade><p>{ASIDE_TEXT}</p></div>",
    f"<div data-ad-slot=7><p>{ASIDE_TEXT}</p></div>",
    f"<promo-box>{ASIDE_TEXT}</promo-box>",
    f"<noembed>{ASIDE_TEXT}</noembed>",
    f"<div class=usercomments><p>{ASIDE_TEXT}</p><p>{ASIDE_TEXT}</p></div>",
    f"<section aria-label='Comments'><p>{ASIDE_TEXT}</p></section>",
    f"<section><h3>2 Comments</h3><p>{ASIDE_TEXT}</p><p>{ASIDE_TEXT}</p></section>",
]
# Article wrappers whose tags or class names look like boilerplate.
WRAPPERS = [
    "<div class='layout has-sidebar'><article>{}</article></div>",
    "<article class='post tag-social category-legal comments-open'>{}</article>",
    "<form><div id=content>{}</div></form>",
    "<div class=sidebar-layout><main>{}</main></div>",
    "<div class=content-sidebar-wrap><article>{}</article></div>",
    "<div class=content-sidebar-wrap><div>{}</div></div>",
    "<div class='widget Blog'><div class=post>{}</div></div>",
]
OPENING = f"<h1>A new ward</h1><p>{FIRST_PARAGRAPH}</p>"
REST = f"<h2>Next</h2><ul><li>Beds</li></ul><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
# Articles with misleading ids or class names, and comment sections with neither.
MISLEADING_LAYOUTS = [
    *(
        f"<article>{OPENING}<section id={name}>{REST}</section></article>"
        for name in ("discussion", "side-effects", "legal-background", "binary-search")
    ),
    f"<article>{OPENING}{REST.replace('<p>', '<p class=paywall>')}</article>",
    f"<article>{(OPENING + REST).replace('<p>', '<p class=paywall>')}</article>",
    f"<article>{(OPENING + REST).replace('</h1>', '</h1><div class=elementor-widget-container>')}</div></article>",
    f"<div>{(OPENING + REST).replace('</h1>', '</h1><div class=elementor-widget-container>')}</div></div>",
    f"<article>{OPENING}{REST}<h3>Comments</h3><p>{ASIDE_TEXT}</p><p>{ASIDE_TEXT}</p></article>",
    f"<main>{OPENING}{REST}<div><h3>2 thoughts on this story</h3></div><ol><li><p>{ASIDE_TEXT}<li><p>{ASIDE_TEXT}</ol></main>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <b>b</B>c<br>d<p>e&nbsp;\n f &amp;amp; &#233; &lt;p&gt;",
            ["a bc d", "e f &amp; é <p>"],
        ),
        (
            "<title>t</title><script>'</p>'</script>a<!-- <p> -->b<style>p{}</style><svg/>c<svg>d</svg>",
            ["abc"],
        ),
        (
            '<div title="a>b">1 < 2<p>x</p>y</div></span></p>z<!-- never closed',
            ["1 < 2", "x", "y", "z"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><p> </p><hr>e<img alt='f",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>a <i hidden>x</i>b<span class=ad>c</span><p>d <x-icon>e</x-icon>",
            ["a b", "c", "d e"],
        ),
        (
            "<pre>a <span class=ad>b</span></pre><p><i title='not hidden'>c</i>",
            ["a b", "c"],
        ),
    ],
)
def test_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(5)
    model = LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    batch = SequenceBatch(
        rng.normal(size=(7, 4)), rng.integers(2, size=7), np.array([4, 0, 1, 2])
    )

    def score(labels):
        transition_score = sum(
            model.transitions[batch.edges[i], labels[i - 1], labels[i]]
            for i in (1, 2, 3, 6)
        )
        return (batch.features @ model.emissions)[
            range(7), labels
        ].sum() + transition_score

    scores = {labels: score(labels) for labels in itertools.product(range(3), repeat=7)}
    best_labels = model.decode(batch)
    loss, gradients = model.loss(batch, best_labels)
    assert tuple(best_labels) == max(scores, key=scores.get)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - score(best_labels)
    )
    for weights, gradient in (
        (model.emissions, gradients.emissions),
        (model.transitions, gradients.transitions),
    ):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            assert (model.loss(batch, best_labels)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_extracts_same_article_from_handwritten_layouts(model):
    assert main_texts(pa.array(LAYOUTS), model) == [EXPECTED_ARTICLE] * len(LAYOUTS)


@pytest.mark.parametrize("furniture", INLINE_BOILERPLATE)
def test_removes_inline_boilerplate(model, furniture):
    assert main_texts(
        pa.array([f"<article>{BODY_TEMPLATE.format(furniture)}</article>"]), model
    ) == [EXPECTED_ARTICLE]


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_extracts_untitled_article_inside_misleading_wrapper(model, wrapper):
    page = f"<nav>{MENU_HTML}</nav>{wrapper.format(BODY_TEMPLATE.format('').replace('h1', 'h2'))}<footer>{ASIDE_TEXT}</footer>"
    assert main_texts(pa.array([page]), model) == [EXPECTED_ARTICLE]


@pytest.mark.parametrize(
    "opening",
    [
        "<header><h2>Start</h2></header>",
        "<h2 id=related-work>Start</h2>",
        "<pre><code><span class=comment>Start</span></code></pre>",
        "<p class=commentary>Start</p>",
    ],
)
def test_keeps_article_content_with_boilerplate_like_markup(model, opening):
    page = f"<header><h1>Daily</h1></header><article>{opening}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>"
    assert main_texts(pa.array([page]), model) == [
        f"Start\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("page", MISLEADING_LAYOUTS)
def test_handles_misleading_attributes_and_unmarked_comments(model, page):
    assert main_texts(
        pa.array([f"<nav>{MENU_HTML}</nav>{page}<footer>Daily</footer>"]), model
    ) == [EXPECTED_ARTICLE]


def test_keeps_article_section_titled_comments(model):
    page = f"<article>{OPENING}<h2>Comments</h2><p>{ASIDE_TEXT}</p>{REST}</article>"
    assert main_texts(pa.array([page]), model) == [
        EXPECTED_ARTICLE.replace("Next", f"Comments\n{ASIDE_TEXT}\nNext")
    ]


def test_pickled_extractor_runs_without_package_installed(model):
    pickled_task = cloudpickle.dumps((main_texts, pa.array([LAYOUTS[2]]), model))
    script = "import pickle, sys; sys.modules['wardlake'] = None; f, *a = pickle.load(sys.stdin.buffer); print(*f(*a))"
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled_task)
        .decode()
        .strip()
        == EXPECTED_ARTICLE
    )


def test_label_blocks_handles_many_repeated_lines():
    assert (
        label_blocks(["line", "advert"] * 500, ["absent", *["line"] * 500])
        == [1, 0] * 500
    )


def test_exact_match_rate_on_held_out_pages(model):
    pages, expected = zip(*map(composed_page, range(5000, 5500)))
    assert (
        np.mean(np.array(main_texts(pa.array(pages), model)) == np.array(expected))
        >= 0.9
    )


def test_block_precision_and_recall_on_out_of_distribution_pages(model):
    pages, articles = zip(*build_site_pages())
    actual = set("\n".join(main_texts(pa.array(pages), model)).split("\n"))
    expected = set(itertools.chain(*articles))
    assert len(actual & expected) >= 0.85 * max(len(actual), len(expected))


def test_weak_labelling_requires_exactly_one_article_element(spark):
    pages = [
        {"html": html}
        for html in (LAYOUTS[2], LAYOUTS[2], LAYOUTS[0], LAYOUTS[3] * 2, None)
    ]
    assert weakly_label_pages(make_dataframe(spark, pages, "pages")).collect() == [
        (LAYOUTS[2], EXPECTED_ARTICLE)
    ]


def test_extraction_processes_full_pages_and_preserves_columns(spark, model):
    long_html = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}<p>{SECOND_PARAGRAPH}"
    nested_html = f"<article>{'<div><b>' * 20_000}<p>{FIRST_PARAGRAPH}"
    rows = [
        {"html": html}
        for html in (None, "", f"<nav>{MENU_HTML}</nav>", long_html, nested_html)
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, rows + rows[:1], "pages"), "text"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        f"{FIRST_PARAGRAPH}\n" * 20_000 + SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
        "",
    ]
