"""Tests for main-text extraction. All pages built here are synthetic."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm.extraction import MainTextExtractor
from tallycast.llm.kernels.dom import Dom
from tallycast.llm.kernels.layouts import SyntheticLayout
from tallycast.llm.kernels.main_text import decode, extract_batch
from tallycast.llm.queries import read_table
from tests.llm.corpora import generate_text, collect_sorted_tuples

FIRST, SECOND, OTHER = (
    f"{generate_text(70, seed)}, {generate_text(9, -seed)}." for seed in (1, 2, 3)
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
ARTICLE_HTML = f"<h1>Big news</h1><p>{FIRST}<h2>Part two</h2><p>{SECOND}</p><ul><li>one point<li>another</ul>"
SITES = {
    "tags": f"""<header><h1><a href=/>Daily</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under news</footer></article><section id=comments><h2>2 replies</h2><article><p>{OTHER * 4}
        </article></section></main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>""",
    "names": f"""<body class="has-sidebar"><div class=cookieBanner>{OTHER}</div><div id=menu><ul>{LINKS}</ul></div>
        <div class="post-content">{ARTICLE_HTML}<div class="ad-slot">Buy this, now.</div></div>
        <div class=comments><div><b>Ann</b><p>{OTHER}</div></div><form><label>Mail</label><input></form>""",
    "neither": f"""<div class=x1><ul>{LINKS}</ul></div><div class=x2><div class=x3>{ARTICLE_HTML}</div>
        <div class=x4><h3>More</h3><ul>{LINKS}</ul></div></div><div class=x5>All ours, since long ago.</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}</table><div><a href=/>Contact</a></div>",
}


@pytest.fixture(scope="module")
def extractor(spark, sample_folder) -> MainTextExtractor:
    return MainTextExtractor.fit_without_labels(
        read_table(spark, sample_folder, "pages")
    )


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_unseen_layouts(extractor, site):
    extracted = extract_batch(pa.array([SITES[site]]), extractor.trees).to_pylist()
    assert extracted == [f"Big news {FIRST} Part two {SECOND} one point another"]


def test_held_out_layouts_are_extracted_accurately(extractor):
    layouts = [SyntheticLayout(seed) for seed in range(10**6, 10**6 + 400)]
    extracted = "".join(
        extract_batch(
            pa.array([layout.html for layout in layouts]), extractor.trees
        ).to_pylist()
    )
    n_main_chars = sum(
        block.count("X") for layout in layouts for block in layout.main_blocks
    )
    assert extracted.count("X") > 0.98 * n_main_chars
    assert extracted.count("x") < 0.02 * n_main_chars


def test_extracts_exact_article_text_from_held_out_pages(
    spark, sample_folder, extractor
):
    pages = read_table(spark, sample_folder.replace("sf0.001", "sf0.01"), "pages")
    expected = {}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        dict(extractor.extract(pages).select("page_id", "text").collect()) == expected
    )


def test_handles_null_empty_and_long_pages(spark, extractor):
    long_html = f"<article><h1>Long</h1>{f'<p>{FIRST}' * 3000}"
    rows = [
        (None, "old"),
        ("", None),
        ("<script>x</script>", "old"),
        ("", None),
        (long_html, None),
    ]
    extracted = extractor.extract(
        spark.createDataFrame(rows, "html string, text string")
    )
    full_text = " ".join(["Long", *[FIRST] * 3000])
    assert collect_sorted_tuples(extracted) == [("", 0)] * 4 + [
        (full_text, len(full_text))
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> c<br>d\n\te<p>&lt;f&gt; &amp;amp; &#233;&nbsp;g",
            ["ab c d e", "<f> &amp; é g"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><STYLE>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div title="a>b" x=\'>\'>1 < 2</div></span><![if x]><?y?>3 <a href="',
            ["1 < 2", "3"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button><svg/>e",
            ["be"],
        ),
        (
            "<div>" * 50_000 + "deep" + "</b>" * 50_000 + "&#" + "9" * 5000,
            ["deep\ufffd"],
        ),
    ],
    ids=["text", "raw", "broken", "hidden", "deep"],
)
def test_parses_text_blocks_from_edge_case_markup(page, blocks):
    assert list(Dom(page).texts.values()) == blocks


def test_decode_finds_highest_scoring_consistent_labeling():
    rng = np.random.default_rng(0)
    labelings = np.array(list(itertools.product([False, True], repeat=9)))
    for _ in range(100):
        parents = np.array([0, *rng.integers(0, np.arange(1, 9))])
        scores = rng.normal(size=9)
        consistent = labelings[(labelings <= labelings[:, parents]).all(axis=1)]
        assert (
            decode(parents, scores).tolist()
            == consistent[(consistent @ scores).argmax()].tolist()
        )
