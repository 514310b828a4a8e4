"""Tests for main text extraction from synthetic HTML pages, with and without semantic markup."""

from collections import Counter

import pyarrow as pa
import pytest

from spokeledger.llm.main_text import extract_main_text
from tests.llm.support import table, with_conflicting_columns

FIRST_PARAGRAPH = (
    "The bridge was closed for a week, and the town had to find a way around it. " * 3
).strip()
LAST_PARAGRAPH = (
    "It is open to all of the traffic now, but not at night or in a storm. " * 4
).strip()
MEDIUM_PARAGRAPH = "This is a shorter remark that has the look of prose, and it is not a list of links."
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">News and more</a></ul>'
KEYWORDS = (
    "bridges roads traffic closures detours storms towns rivers ferries tunnels repairs"
)

CASES = {
    "marked article": (
        f"<html><head><title>Title</title><style>p{{}}</style><script>t='</p>'</script></head>"
        f"<body class='has-sidebar'><header><h1>Site</h1></header><nav>{LINKS}</nav><!-- note -->"
        f"<div>{LAST_PARAGRAPH}</div><article><header><h1>Bridge</h1></header><p><b>{FIRST_PARAGRAPH}<br><p>Short"
        f"<div class='ad-slot'>{MEDIUM_PARAGRAPH}</div><p>{KEYWORDS}</p><form>Sign up <input></form>"
        f"<section id='userComments'><article><p>{LAST_PARAGRAPH}</p></article></section></article>"
        f"<aside>{LAST_PARAGRAPH}</aside><footer>&copy; Someone</footer>",
        ["Bridge", FIRST_PARAGRAPH, "Short", KEYWORDS],
    ),
    "short blocks inherit": (
        f"<div>Welcome</div>{LINKS}<div>Skip</div><h2>Bridge</h2><div>{FIRST_PARAGRAPH}</div><div>Why?</div>"
        f"<div>Repairs</div><div>{LAST_PARAGRAPH}</div><div>Print</div>{LINKS}<div>Imprint</div>{LINKS}",
        ["Bridge", FIRST_PARAGRAPH, "Why?", "Repairs", LAST_PARAGRAPH],
    ),
    "nearly good blocks extend the text": (
        f"{LINKS}<div>{MEDIUM_PARAGRAPH}</div>{LINKS}<div>{FIRST_PARAGRAPH}</div><div>So</div><div>{MEDIUM_PARAGRAPH}</div>"
        f"<div>Top</div><div>{KEYWORDS}</div>",
        [FIRST_PARAGRAPH, "So", MEDIUM_PARAGRAPH],
    ),
    "link lists within the article": (
        f"<main><p>{FIRST_PARAGRAPH}</p>{LINKS}<div>More</div>{LINKS}<p>See <a href='/'>this</a> too.</main>",
        [FIRST_PARAGRAPH, "See this too."],
    ),
    "a form around the page": (
        f"<form><p>{MEDIUM_PARAGRAPH}</p><div id='content'><p>{FIRST_PARAGRAPH}</p></div></form>",
        [FIRST_PARAGRAPH],
    ),
    "a layout named after its sidebar": (
        f"<div class='content-sidebar-wrap'><article class='post comments-open'><h1>Bridge</h1>"
        f"<p>{FIRST_PARAGRAPH}</p><div class='comments'><p>{MEDIUM_PARAGRAPH}</p></div></article>"
        f"<div class='sidebar'><article><h1>Storm</h1><p>{LAST_PARAGRAPH}</p></article></div></div>",
        ["Bridge", FIRST_PARAGRAPH],
    ),
    "a titled teaser before the article": (
        f"<div class='sidebar'><article><h1>Storm</h1><p>{LAST_PARAGRAPH}</p></article></div>"
        f"<article><p>{FIRST_PARAGRAPH}</p></article>",
        [FIRST_PARAGRAPH],
    ),
    "a titled teaser beside the main text": (
        f"<main><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p></main>"
        f"<div class='sidebar'><article><h1>Storm</h1><p>{LAST_PARAGRAPH}</p></article></div>",
        ["Bridge", FIRST_PARAGRAPH],
    ),
    "prose in the main part beside an unnamed teaser": (
        f"<main><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><div>{KEYWORDS}</div></main>{LINKS}"
        f"<article>{MEDIUM_PARAGRAPH}</article>",
        ["Bridge", FIRST_PARAGRAPH, KEYWORDS, MEDIUM_PARAGRAPH],
    ),
    "unmarked prose beside an unnamed teaser": (
        f"<div>Welcome</div>{LINKS}<h1>Bridge</h1><div>{FIRST_PARAGRAPH}</div><div>Why?</div>"
        f"<div>{LAST_PARAGRAPH}</div><div>{KEYWORDS}</div><article>{MEDIUM_PARAGRAPH}</article><div>Imprint</div>",
        ["Bridge", FIRST_PARAGRAPH, "Why?", LAST_PARAGRAPH, MEDIUM_PARAGRAPH],
    ),
    "unmarked prose beside an unnamed teaser with a title": (
        f"<article><h1>Storm</h1>{MEDIUM_PARAGRAPH}</article>{LINKS}<div>{FIRST_PARAGRAPH}</div><aside>{LAST_PARAGRAPH}</aside>",
        ["Storm", MEDIUM_PARAGRAPH, FIRST_PARAGRAPH],
    ),
    "title above the article": (
        "<h1>Bridge</h1><article>Shut.</article>",
        ["Bridge", "Shut."],
    ),
    "a short page without markup": (
        f"{LINKS}<h1>Bridge</h1><p>Shut.</p>",
        ["Bridge", "Shut."],
    ),
    "references and white space": (
        "<article><p> a\n\t<i>b</i>c&nbsp; &amp;amp; &lt;p&gt; &#233;&#x21; </p></article>",
        ["a bc &amp; <p> \u00e9!"],
    ),
    "hidden and inline furniture": (
        "<article><p>Seen <span class=ad>Buy</span>here<button>Like</button><p hidden>Not"
        "<p style='display: none'>Nor<p class=notice>Neither<p>Again<noscript><p>No</noscript>",
        ["Seen here", "Again"],
    ),
    "broken markup": (
        f"<article></b></div><![what]><p>1 < 2 &#{'9' * 5_000};</p>"
        + "<div>" * 20_000
        + "deep",
        ["1 < 2 \ufffd", "deep"],
    ),
    "a very long page": ("<article>" + "<p>Line</p>" * 50_000, ["Line"] * 50_000),
    "only links": (LINKS, []),
    "empty": ("", []),
    "null": (None, []),
}


def make_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(1, name, html) for name, (html, _) in CASES.items()]
    return {
        row.url: row.text
        for row in extract_main_text(make_pages(spark, rows)).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name].split("\n") == (CASES[name][1] or [""])


def test_preserves_duplicate_rows_and_null_keys(spark):
    rows = [(None, None, "<main>a</main>"), *[(1, "u", "<main>b</main>")] * 2]
    actual = extract_main_text(
        with_conflicting_columns(make_pages(spark, rows))
    ).collect()
    assert Counter(map(tuple, actual)) == {(None, None, "a"): 1, (1, "u", "b"): 2}


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []
