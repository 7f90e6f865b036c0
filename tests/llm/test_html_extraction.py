"""Tests for article extraction on the stored pages and on synthetic pages with other layouts."""

import html
import random
import re

import pytest

from riskloom.llm import queries
from riskloom.llm.html_extraction import (
    TokenWeights,
    find_max_sum_region,
    extract_articles,
    learn_weights,
    extract_main_text,
)
from riskloom.operators.frames import create_local_dataframe
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, read_rows

LONG_SENTENCE = (
    "A sentence that goes on for quite a number of words before it ends at last."
)
ARTICLE_HTML = f"<h1>Title</h1><p>{LONG_SENTENCE} <a href=x>A link</a> &amp; <b>bo</b>ld&#33;<p>{LONG_SENTENCE}\n\t {LONG_SENTENCE}</p>"
ARTICLE_TEXT = f"Title\n{LONG_SENTENCE} A link & bold!\n{LONG_SENTENCE} {LONG_SENTENCE}"
MENU_HTML = "<div><ul><li><a href=1>Home</a><li><a href=2>News and more</a></ul></div>"
PAGES = {
    f"<header>Site</header><main><article>{ARTICLE_HTML}<ul><li>End</ul></article><aside>{LONG_SENTENCE}</main>": f"{ARTICLE_TEXT}\nEnd",
    f"<body class='has-sidebar'>{MENU_HTML}<div>{ARTICLE_HTML}</div><div id=comments><article><p>{LONG_SENTENCE * 9}</article></div>": ARTICLE_TEXT,
    f"{MENU_HTML}<div><div>{ARTICLE_HTML}</div></div>{MENU_HTML}<div>Imprint</div>": ARTICLE_TEXT,
    f"<form><nav>Unclosed<article>{ARTICLE_HTML}<div class='adSlot'>{LONG_SENTENCE}</div><p>Last.</article></form>": f"{ARTICLE_TEXT}\nLast.",
    f"<article><header><h1>Own</h1></header><p>{LONG_SENTENCE}<footer>Tags</footer><p hidden>No</article><p>Bye": f"Own\n{LONG_SENTENCE}",
    f"<title>x</title><script>'<p>{LONG_SENTENCE}'</script><![if x]><![odd[ ]]><!-- {LONG_SENTENCE} --></b>a < b &lt;i&gt;": "a < b <i>",
    f"<div>{ARTICLE_HTML}</div><div><article>Teaser</article></div>": ARTICLE_TEXT,
    f"<form><header><h1>Site</h1></header><div>{ARTICLE_HTML}</div></form>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<h2 id=related-work>More</h2><pre><i class=comment># why</i></pre>": f"{ARTICLE_TEXT}\nMore\n# why",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>word" * 20_000: "\n".join(["word"] * 20_000),
    "cut" + "<a " * 200_000: "cut",
    "<P TITLE='a>b'>big &#"
    + "9" * 5_000
    + "; &#00065;"
    + "<!--" * 200_000: "big \ufffd A",
    "<nav>Only a menu</nav>": "",
    "": "",
}


def test_max_sum_region_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        start, stop = find_max_sum_region(scores)
        assert sum(scores[start:stop]) == max(
            sum(scores[a:b]) for a in range(16) for b in range(16)
        )
    assert find_max_sum_region([2, -9, 2]) == (0, 1)


def test_extracts_article_text_from_stored_pages(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(fragment).split())
                    for fragment in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(queries.extract_page_text(spark, data_dir), expected)


@pytest.mark.parametrize("learned", [False, True])
def test_handles_varied_layouts_and_malformed_html(spark, tiny_dir, learned):
    weights = (
        learn_weights(read_table(spark, tiny_dir, "pages"))
        if learned
        else TokenWeights()
    )
    assert bool(weights.counts) == learned
    assert all(
        (weights.weight(zone, token_type) < 0) == (token_type[0] == "<")
        for zone, token_type in weights.counts
    )
    assert [extract_main_text(page, weights) for page in PAGES] == list(PAGES.values())


def test_learns_weights_from_ground_truth_and_preserves_null_and_duplicate_rows(spark):
    quote = f"<blockquote>{LONG_SENTENCE}</blockquote>"
    page = f"{quote}<div>{LONG_SENTENCE} One.</div><div>And a short one.</div>{quote}"
    ground_truth = f"{LONG_SENTENCE} One.\nAnd a short one."
    rows = [(page_id, "u", page, ground_truth) for page_id in range(400)] + [
        (0, "u", page, ground_truth),
        (None, None, None, None),
    ]
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, html string, text string"
    ).selectExpr("*", "1 AS lot")
    assert extract_main_text(page, TokenWeights()) != ground_truth
    expected = [
        {"page_id": page_id, "url": url, "text": text or ""}
        for page_id, url, _, text in rows
    ]
    assert_same_rows(
        extract_articles(pages, learn_weights(pages, "text", max_pages=300)), expected
    )
