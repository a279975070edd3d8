"""Tests for main text extraction on synthetic pages, some of them deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pytest

from fareweather.llm import queries
from fareweather.llm.content_model import INITIAL_WEIGHTS, Forest
from fareweather.llm.main_text import (
    extract_main_text,
    fit_content_model,
    extract_main_text_batch,
)
from fareweather.llm.page_tree import PageTrees
from fareweather.llm.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_df,
    generate_random_words,
    read_table_rows,
    add_conflicting_columns,
)

FIRST, SECOND, OTHER = (
    " ".join(generate_random_words(30, seed)) + "." for seed in range(3)
)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><ul><li>Point<li>More</ul><p>{SECOND}</p>"
TEXT = f"Title\n\n{FIRST}\n\nShort.\n\nPoint\n\nMore\n\n{SECOND}"
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{OTHER}</p></aside></main><div><p>{OTHER}</p></div><footer>{OTHER}</footer>",
    "furniture inside": f"<article>{BODY}<div class='ad-slot'>{OTHER}</div><form>Name <input>"
    f"</form><p hidden>{OTHER}</p><section id=comments><article><p>{OTHER * 9}</article></section>",
    "named boxes": f"<div id=cookieNotice><p>{OTHER}</div><div class='page has-sidebar'>"
    f"<div class=post>{BODY}</div><div class=sidebar><p>{OTHER}</div></div>",
    "main only": f"<div>{LINKS}</div><main>{BODY}<div class=share>Share</div></main><div>© Us",
    "plain boxes": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}</div></div><div>© Us",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>© Us</table>",
    "bare": f"<nav>{LINKS}</nav>{BODY}<footer>© Us</footer>",
    "all in a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
}


def pages(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def weights(spark, medium_dir):
    return fit_content_model(read_table(spark, medium_dir, "pages"))


def test_query_extracts_text_blocks_from_every_article(spark, large_dir):
    expected = []
    for page in read_table_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, large_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_generalises_to_unseen_layouts(weights, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], weights) == [TEXT]


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<P>a&amp;b &lt;i&gt; &#233;&#xE9;\n\t c<BR>d<b>e</b>", "a&b <i> éé c de"),
        ("a<script>'</p><p>x'</script><style>p{}</style><!-- <p>y -->b", "ab"),
        ('<p title="a>b">1 < 2</p></div></span>tail', "1 < 2\n\ntail"),
        (
            "<header><h1>Own title</h1></header>text<!-- never closed <p>x",
            "Own title\n\ntext",
        ),
        (
            "<p>See <a href=/x>this</a> for more.<script>never closed",
            "See this for more.",
        ),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>level" * 20_000 + "<nav><p>menu", "\n\n".join(["level"] * 20_000)),
        ("<p>row" * 20_000, "\n\n".join(["row"] * 20_000)),
    ],
    ids=lambda value: value[:12],
)
def test_extraction_handles_markup_inside_article(weights, inside, text):
    assert extract_main_text_batch(
        [f"<title>No</title><article>{inside}"], weights
    ) == [text]


def test_marginals_match_brute_force_enumeration():
    trees = PageTrees()
    for page_html in ("<div><p>a</p>b</div><p>c", "d"):
        trees.add_page(page_html)
    forest = Forest(trees)
    scores = np.random.default_rng(1).normal(0, 2, (len(forest.parents), 2))
    observations = [
        forest.observed(np.array(labels))
        for labels in product([False, True], repeat=len(scores))
    ]
    expected = np.average(
        observations,
        axis=0,
        weights=[np.exp((observed * scores).sum()) for observed in observations],
    )
    np.testing.assert_allclose(forest.marginals(scores), expected, atol=1e-12)


def test_training_on_labelled_pages_overrides_initial_weights(spark):
    """These pages are labelled with the list of links as their main content."""

    def build_labelled_page(seed):
        link_texts = generate_random_words(4, seed)
        links = "".join(f"<li><a href=/x>{link_text}</a>" for link_text in link_texts)
        return f"<div><p>{OTHER}</p></div><ul>{links}</ul>", "\n\n".join(link_texts)

    labelled_df = create_df(
        spark, map(build_labelled_page, range(20)), "html string, gold string"
    )
    trained_weights = fit_content_model(labelled_df, "gold")
    page_html, expected_text = build_labelled_page(99)
    assert extract_main_text_batch([page_html], INITIAL_WEIGHTS) == [OTHER]
    assert extract_main_text_batch([page_html], trained_weights) == [expected_text]


def test_extraction_handles_edge_cases(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p"),
        *[(3, "u", "<article>a")] * 2,
    ]
    result_df = extract_main_text(
        pages(spark, rows), fit_content_model(pages(spark, rows))
    )
    assert collect_rows(result_df) == [
        (1, None, ""),
        (None, "u", ""),
        (2, "u", ""),
        *[(3, "u", "a")] * 2,
    ]


def test_extraction_handles_empty_input(spark):
    assert (
        collect_rows(
            extract_main_text(pages(spark, []), fit_content_model(pages(spark, [])))
        )
        == []
    )
