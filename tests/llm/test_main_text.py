import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import queries
from funnelhouse.llm.main_text import (
    max_sum_region,
    extract,
    fit,
    label_by_markup,
    main_text,
)
from funnelhouse.llm.markup import LINK_WORD, WORD
from tests.llm.corpora import random_sentence, tally

# The pages in this file are synthetic.
FIRST = random_sentence(random.Random(1), 30)
SECOND = random_sentence(random.Random(2), 25)
LINKS = "<ul>" + "<li><a href='/x'>Some link</a>" * 6 + "</ul>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
COMMENT_TEXT = random_sentence(random.Random(3), 22)
COMMENTS_HTML = f"<div class=r4><span>Reader</span><p>{COMMENT_TEXT}</p></div>" * 5

PAGES = {
    "references and spaces": (
        "<article><p> a &amp;\n b&nbsp;&#99;<b>d</b> &lt;i&gt; 1 < 2</p></article>",
        "a & b cd <i> 1 < 2",
    ),
    "blocks": (
        "<main><h1>T</h1>loose<ul><li>a<li>b</ul><p>c<br>d<p><i>e<p>f</main>",
        "T\nloose\na\nb\nc\nd\ne\nf",
    ),
    "hidden parts": (
        '<title>t</title><ARTICLE><p title="a > b">x<script>"</p>"</script><!-- <p>no --> y<style>p{}</style>'
        '<span hidden>no</span><p style="display: none">no<p>z</ARTICLE>',
        "x y\nz",
    ),
    "furniture around": (
        f"<header>{SECOND}</header><nav>{LINKS}</nav><div id='cookie-notice'>{FIRST}</div>"
        f"<article><p>Short.</p></article><aside>{FIRST}</aside>"
        f"<section class=comments><article>{FIRST * 9}</article></section><footer>{SECOND}</footer>",
        "Short.",
    ),
    "furniture inside": (
        "<article class='post tag-social'><header><h1>T</h1><p>By someone</p></header>"
        f"<p>a</p><div class='ad'>{LINKS}</div>"
        "<form><input name=q><button>Go</button></form><p>b <a href=/>c</a></p><footer>Tags</footer></article>",
        "T\na\nb c",
    ),
    "no marks": (
        f"<div>{LINKS}</div><div><h1>Head line</h1>{BODY}</div><div>{LINKS}</div><div>(c) us</div>",
        f"Head line\n{FIRST}\n{SECOND}",
    ),
    "meaningless names": (
        f"<div class=a1>{LINKS}</div><div class=b2><p>{COMMENT_TEXT}</p></div><div class=c3><h1>Head line</h1>{BODY}</div>"
        f"<div class=d4><h3>5 responses</h3>{COMMENTS_HTML}</div><div class=e5><p>{COMMENT_TEXT}</p></div>",
        f"Head line\n{FIRST}\n{SECOND}",
    ),
    "no names": (
        f"<div><h1>Head line</h1>{BODY}</div><div>{COMMENTS_HTML}</div>",
        f"Head line\n{FIRST}\n{SECOND}",
    ),
    "layout table": (
        f"<table><tr><td class=l>{LINKS}<td class=m>{BODY}<td class=r><p>{COMMENT_TEXT}</table>",
        f"{FIRST}\n{SECOND}",
    ),
    "article in parts": (
        f"<h1>A head line of six words</h1><div class=k>{BODY}</div><div class=k><p>{SECOND}</div><div>{COMMENTS_HTML}</div>",
        f"A head line of six words\n{FIRST}\n{SECOND}\n{SECOND}",
    ),
    "a remark longer than the article": (
        f"<div class=c3><h1>Head line</h1><p>{FIRST}</div><div class=r4><span>Reader</span><p>{COMMENT_TEXT} {COMMENT_TEXT}</div>",
        f"Head line\n{FIRST}",
    ),
    "more than the article in main": (
        f"<main><div class=a1>{LINKS}</div><div class=c3>{BODY}</div><div class=d4>{COMMENTS_HTML}</div></main>",
        f"{FIRST}\n{SECOND}",
    ),
    "names in camel case": (
        f"<div class='postBody hasSidebar'><p>a<div ID=topAd>{COMMENT_TEXT}</div><p>b<ol class=CommentList><li>{FIRST}</div>",
        "a\nb",
    ),
    "a form around the page": (
        f"<form><nav>{LINKS}</nav><div class=content-sidebar-wrap><article><h1>T</h1>{BODY}</article>"
        f"<div class=sidebar><p>{COMMENT_TEXT}</div></div></form>",
        f"T\n{FIRST}\n{SECOND}",
    ),
    "a header is no wrapper": (
        f"<div class=header><h1>Site</h1><p>{COMMENT_TEXT}</div><footer>{FIRST}</footer>",
        "",
    ),
    "wrapped": (
        f"<body class=sidebar><form><div class='has-sidebar'><main>{BODY}</main></div></form>",
        f"{FIRST}\n{SECOND}",
    ),
    "unclosed furniture": (
        "<article><p class=ad>Buy<p>kept<ul><li class=promo>Buy<li>too</article>",
        "kept\ntoo",
    ),
    "cut off": (f'<article>{BODY}<p class="x', f"{FIRST}\n{SECOND}"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{FIRST}</footer>", ""),
    "plain text": ("just  words", "just words"),
}


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS text", "2 AS content")


@pytest.fixture(scope="module", params=["learned", "priors"])
def weights(request, spark, sample_folder):
    pages_df = (
        queries.read_table(spark, sample_folder, "pages")
        if request.param == "learned"
        else pages(spark, [])
    )
    return fit(label_by_markup(pages_df))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_region_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[max_sum_region(scores)]) == max_sum


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        weight > 0 if kind in (WORD, LINK_WORD) else weight < 0
        for (_, kind), weight in weights.items()
    )


@pytest.mark.parametrize("name", PAGES)
def test_main_text(weights, name):
    html, expected = PAGES[name]
    assert main_text(html, weights) == expected


def test_training_on_labelled_pages_changes_extracted_text(spark):
    def make_labelled_page(seed):
        rng = random.Random(seed)
        lines = [random_sentence(rng, 1) for _ in range(15)]
        return (
            f"<div>{random_sentence(rng, 6)}</div><div>|</div><ol><li>{'</li><li>'.join(lines)}</li></ol>",
            "\n".join(lines),
        )

    labelled_df = spark.createDataFrame(
        [*map(make_labelled_page, range(100)), (None, "a"), ("a", None)],
        "html string, content string",
    )
    html, content = make_labelled_page(100)
    assert (
        main_text(html, fit(labelled_df))
        == content
        != main_text(html, fit(labelled_df.limit(0)))
    )


def test_extract_handles_edge_case_rows(spark, weights):
    malformed_html = [
        "<" * 200_000,
        "<a " * 100_000,
        '<p a="' * 50_001,
        "<!--" * 100_000,
        "</p>" * 1000,
        "<b>" * 100_000 + "deep",
        "<form>" * 20_000 + "<h1>well<p>wrapped",
    ]
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "<p>twice"),
        (3, "u", "<p>twice"),
        (4, "u", "<article>" + "<p>a b" * 50_000),
    ]
    pages_df = pages(spark, rows + [(5, "u", html) for html in malformed_html])
    expected = [
        (1, None, ""),
        (None, "u", ""),
        (3, "u", "twice"),
        (3, "u", "twice"),
        (4, "u", "\n".join(["a b"] * 50_000)),
    ]
    expected += [
        (5, "u", text)
        for text in (malformed_html[0], "", "", "", "", "deep", "well\nwrapped")
    ]
    assert tally(extract(pages_df, weights)) == Counter(expected)
    assert extract(pages(spark, []), fit(label_by_markup(pages_df))).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    rows = queries.read_table(spark, sample_folder, "pages").collect()
    expected = Counter(
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in rows
    )
    assert tally(queries.page_texts(spark, sample_folder)) == expected
