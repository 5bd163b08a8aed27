"""Test main-text extraction on synthetic HTML pages with known article text."""

import html
import random
import re

import numpy as np
import pytest

from editpulse.llm import queries
from editpulse.llm.html_text import (
    cluster_threshold,
    extract_page_text,
    main_text,
    smooth,
)
from tests.llm.corpus import prose, read_rows
from tests.tables import create_dataframe

FIRST, SECOND, OTHER = (prose(random.Random(seed), 70) for seed in range(3))
LINKS = "<ul>" + '<li><a href="/">Home page</a>' * 6 + "</ul>"
STORY = f"<h1>Title</h1><p>{FIRST}<p>Yes.<ul><li>one<li>two</ul><p>{SECOND}</p><p>End."
STORY_TEXT = f"Title\n{FIRST}\nYes.\none\ntwo\n{SECOND}\nEnd."

LAYOUTS = {
    "bare": STORY,
    "unnamed": (
        f"<div>{LINKS}</div><div><b>Sign</b> <i>in</i></div><div>{STORY}</div>"
        f"<div><img><span>Buy now</span></div><div>{LINKS}</div><div><small>© 2024</small></div>"
    ),
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div>{OTHER}</div><main><article>{STORY}"
        f"<aside>{OTHER}</aside><form>{OTHER}</form></article><section id='comments'><article>"
        f"<p>{OTHER * 9}</article></section></main><footer>{OTHER}</footer>"
    ),
    "named": (
        f"<body class='sidebar'><div class='cookieNotice'>{OTHER}</div><div class='has-sidebar'>"
        f"{STORY}<div class='ad-slot'>{OTHER}</div></div><div id='sidebar'>{OTHER}</div>"
    ),
    "unseen": (
        f"<title>{OTHER}</title><script>a = '</p>{OTHER}'</script><style>p {{}}</style>"
        f"<!-- {OTHER} --><div hidden>{OTHER}</div>{STORY}<p style='display: none'>{OTHER}"
    ),
    "one box per block": (
        f"<div>{LINKS}</div><div><h1>Title</h1></div><div>{FIRST}</div><div>Yes.</div>"
        f"<div>one</div><div>two</div><div>{SECOND}<br>End.</div><div>{LINKS}</div>"
    ),
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td><small>© 2024</small></table>",
    "all in a form": f"<form><div>{LINKS}</div><div>{STORY}</div><input></form>",
    "a form around all but the footer": f"<form><div>{STORY}</div></form><footer>{OTHER}</footer>",
    "a wrapper named after its sidebar": (
        f"<div class='content-sidebar-wrap'><div>{STORY}</div>"
        f"<div class='sidebar'><h3>More</h3>{OTHER * 9}</div></div><div>© 2024</div>"
    ),
    "an article that is open for comments": (
        f"<article class='post comments-open'>{STORY}</article>"
        f"<div id='comments'><article><h4>A reader</h4>{OTHER * 9}</article></div>"
    ),
    "an unclosed menu": f"<nav>{LINKS}<article>{STORY}</article>",
    "comments under a heading": (
        f"<div>{STORY}</div><div><h3>2 Comments</h3><div>{OTHER}</div><div>{OTHER}</div></div>"
    ),
    "comments as inner articles": f"<article>{STORY}<article>{OTHER * 9}</article></article>",
    "teasers": f"<div>{STORY}</div><article><h3><a href='/next'>Next story</a></h3></article>",
    "a title in a header": (
        f"<header><h1>Site</h1>{OTHER * 9}</header><div class='post'>"
        f"{STORY.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}</div>"
    ),
    "fallbacks": (
        f"<div>{STORY}<noscript><p>{OTHER}</p></noscript><video>{OTHER}</video>"
        f"<div role='search'>Find</div><div style='VISIBILITY: hidden'>{OTHER}</div></div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == STORY_TEXT


@pytest.mark.parametrize("title", ["h1", "h2"])
@pytest.mark.parametrize(
    "mark, teasers", [("article", 1), ("article", 30), ("main", 1)]
)
def test_keeps_dense_article_when_teasers_use_semantic_tags(title, mark, teasers):
    article_html = f"<div>{STORY.replace('h1>', f'{title}>')}</div>"
    teaser_html = f"<{mark}><p>Also worth reading today.</p></{mark}>" * teasers
    assert STORY_TEXT in extract_page_text(article_html + teaser_html)
    assert STORY_TEXT in extract_page_text(teaser_html + article_html)


def test_drops_low_density_teaser_in_article_tag():
    teaser_html = (
        "<article><img><p><b>Next:</b> <a href='/next'>another story</a></p></article>"
    )
    assert (
        extract_page_text(f"<div>{STORY}</div><div>{LINKS}</div>{teaser_html}")
        == STORY_TEXT
    )


def test_extracts_full_articles_from_sample_pages(spark, samples):
    expected = []
    for page in read_rows(samples / "sf0.1", "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.html_extraction(spark, str(samples / "sf0.1")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        LINKS: "",
        "<footer>Only a footer</footer><form>Your name <input></form>": "",
        "<p><a class='nav'>See</a> <span class='ad'>Buy</span>this": "See this",
        "<pre><span class='comment'># why</span></pre>": "# why",
        "<div class='sidebar'><h3>More</h3>Only a sidebar</div>": "",
        "<p>a <button><div>Send</div></button> b": "a b",
        "<p>Code<h2>Comments</h2><p>They say why.": "Code\nComments\nThey say why.",
        "<p>cut off" + "<a " * 100_000: "cut off",
        "<p>AT&T": "AT&T",
        "no  markup\n😀": "no markup 😀",
        "<p>a&amp;lt;&nbsp;b<b>old</b>": "a&lt; bold",
        "&#233;&#x1F600; &bogus; 1 < 2": "é😀 &bogus; 1 < 2",
        f"</div></p><![odd]><p>x &#{'9' * 5000};": "x �",
        "<div>" * 50_000 + "deep" + "</b>" * 50_000: "deep",
        f"<p>{FIRST}" * 10_000: "\n".join([FIRST] * 10_000),
    }
    pages_df = create_dataframe(spark, enumerate(cases), "text int, html string")
    actual = sorted(pages_df.select("text", main_text("html")).collect())
    assert [text for _, text in actual] == list(cases.values())


def test_gaussian_smoothing_and_cluster_threshold():
    assert smooth(np.full(5, 3.0), sigma=2) == pytest.approx(3)
    impulse_response = smooth(np.eye(15)[7], sigma=1)
    assert impulse_response[6] == pytest.approx(impulse_response[7] * np.exp(-0.5))
    assert 2 < cluster_threshold(np.array([9, 0, 1, 8, 2, 10])) < 8
