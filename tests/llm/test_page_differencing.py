"""Tests for main text extraction from web pages. All sites defined here, including malformed HTML, are synthetic."""

import html
import re
from collections import Counter
from os.path import commonprefix

import pytest

from fieldclock.llm import page_differencing, queries
from fieldclock.llm.markup import parse_page
from fieldclock.llm.page_differencing import extract_main_text
from fieldclock.llm.page_layout import FURNITURE, classify_lines
from tests.llm.corpora import documents, generate_text
from tests.support import index_by_key, session_settings

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section: str, *article: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from article content."""
    blocks = [
        f"Welcome to {section}",
        article[0],
        "Share this",
        *article[1:],
        f"All rights reserved by {section}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<P>a <B>b</B>c\n\t d<br>e<p>&lt;f&gt;&nbsp; &amp;amp; &#233; &am",
            ["a bc d", "e", "<f> &amp; é &am"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y -->z',
            ["z"],
        ),
        (
            '<p title="a>b" x=\'"\'>1 < 2 <i>&</i>lt;<ul><li>c<li>d</ul></div>e',
            ["1 < 2 &lt;", "c", "d", "e"],
        ),
        ("<p>cut<a href='x", ["cut"]),
        ("<p>open<script>never closed", ["open"]),
        (f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "<a <" * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parses_lines_from_malformed_html(markup, lines):
    assert [line.text for line in parse_page(markup).lines] == lines


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>Home</nav><article>{}</article><aside>More</aside><footer>c</footer>",
        '<div class="topMenu">Home</div><div>{}<div class="ad-slot">Buy</div></div><div id="comments"><p>First</div>',
        '<form><div class="has-sidebar"><main>{}<p hidden>x</p><form><p>Subscribe</form></main></div></form>',
        "<article>{}<article><p>A reply</article><ul><li><a href=/>Next story</a></ul></article><p>Imprint",
        "<table><tr><td><a href=/>Home</a> | <a href=/a>About</a><td>{}<tr><td>Imprint</table>",
    ],
)
def test_detects_boilerplate_from_single_page_markup(layout):
    page = parse_page(
        layout.format(
            f"<h1>Title</h1><p>{generate_text(1, 30)}</p><p>See <a href=/x>this page</a></p>"
        )
    )
    content_lines = [
        line.text
        for line, role in zip(page.lines, classify_lines(page), strict=True)
        if role != FURNITURE
    ]
    assert content_lines == ["Title", generate_text(1, 30), "See this page"]


def test_removes_section_templates_regardless_of_partitioning(spark, as_on_a_cluster):
    articles = {
        page_id: [generate_text(page_id, 5), generate_text(page_id + 100, 40)]
        for page_id in range(60)
    }
    sections = ["news", "shop", "wiki"]
    urls = {i: f"https://Big.example/{sections[i % 3]}/{i}" for i in articles}
    rows = [
        (i, urls[i], make_non_semantic_page(sections[i % 3], *articles[i]))
        for i in articles
    ]
    result = index_by_key(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA)), "page_id"
    )
    assert {
        page_id: row.text.split("\n") for page_id, row in result.items()
    } == articles
    assert all(
        row.n_shared == 3 and sections[i % 3] in row.partner_path
        for i, row in result.items()
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert (
            index_by_key(
                extract_main_text(documents(spark, rows, PAGE_SCHEMA)), "page_id"
            )
            == result
        )


def test_handles_duplicate_pages_shared_quotes_and_edge_cases(spark):
    article = [generate_text(1, 5), generate_text(2, 200)]
    other_article = [generate_text(3, 5), generate_text(4, 200)]
    quote = generate_text(5, 10)
    long_page = [f"line {number}" for number in range(30_000)]
    cases = [
        *[(1, "http://a.example/story", make_non_semantic_page("a", *article), article)]
        * 2,
        (
            2,
            "https://a.example/story?utm_source=feed#top",
            make_non_semantic_page("a", *article),
            article,
        ),
        (
            3,
            "http://a.example/story/print",
            make_non_semantic_page("a", *article),
            article,
        ),
        (
            None,
            "http://a.example/view?id=2",
            make_non_semantic_page("a", *other_article),
            other_article,
        ),
        (5, "http://a.example/void", None, []),
        (6, "http://a.example/void2", "", []),
        (7, None, "<p>no address", ["no address"]),
        (8, "", "<p>no address<p>either", ["no address", "either"]),
        (9, "http://alone.example/", "<p>" + "<p>".join(long_page), long_page),
        (
            10,
            "http://b.example/1",
            f"<article><p>{quote}<p>{article[1]}</article>",
            [quote, article[1]],
        ),
        (
            11,
            "http://b.example/2",
            f"<article><p>{quote}<p>{other_article[1]}</article>",
            [quote, other_article[1]],
        ),
    ]
    result = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, "\n".join(lines)) for page_id, url, _, lines in cases]
    assert Counter(row[:3] for row in result.collect()) == Counter(expected)
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).collect() == []


def test_removes_template_from_long_runs_of_duplicate_pages(spark, as_on_a_cluster):
    article = [generate_text(1, 5), generate_text(2, 200)]
    other_article = [generate_text(3, 5), generate_text(4, 200)]
    articles = {
        f"http://few.example/story{suffix}": article
        for suffix in ("", "/amp", "/print")
    }
    articles |= {f"http://equal.example/story?sid={i}": article for i in range(1_100)}
    articles |= {
        f"http://near.example/story?sid={i}": [*article, f"Visitor {i}"]
        for i in range(1_100)
    }
    articles |= {
        f"http://{host}.example/view": other_article
        for host in ("few", "equal", "near")
    }
    rows = [
        (i, url, make_non_semantic_page("a", *lines))
        for i, (url, lines) in enumerate(articles.items())
    ]
    result = extract_main_text(documents(spark, rows, PAGE_SCHEMA)).collect()
    assert len(result) == len(articles)
    assert sum(row.text.split("\n") != articles[row.url] for row in result) == 0


def test_partner_selection_matches_brute_force(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(page_differencing, "_BLOCK_PARTS", 4)
    lines = [generate_text(seed, 8) for seed in range(400)]
    shifted_articles = [lines[i : i + 50] for i in (*range(12), *range(12, -1, -1))]
    edited_articles = [
        [*lines[100 : 100 + i], f"edit {i}", *lines[101 + i : 140]]
        for i in range(1, 30)
    ]
    extended_articles = [lines[200 : 220 + 9 * i] for i in range(12)]
    articles = [
        *shifted_articles,
        *edited_articles,
        lines[390:],
        *[lines[100:140]] * 40,
        *extended_articles,
    ]
    # Lines have the same relative order on every page, so any two pages align on all their shared lines.
    html_by_path = {
        f"/{i:03}": make_non_semantic_page("a", "Title", *article)
        for i, article in enumerate(articles)
    }
    lines_by_path = {
        path: [line.text for line in parse_page(page).lines]
        for path, page in html_by_path.items()
    }
    rows = [
        (i, f"http://a.example{path}", page)
        for i, (path, page) in enumerate(html_by_path.items())
    ]
    rows += [
        (None, f"http://copies.example/{i}", html_by_path["/000"]) for i in range(20)
    ]
    result = index_by_key(extract_main_text(documents(spark, rows, PAGE_SCHEMA)), "url")

    for path, page_lines in lines_by_path.items():
        shared = {
            other: set(page_lines) & set(other_lines)
            for other, other_lines in lines_by_path.items()
        }
        candidates = [
            other
            for other in html_by_path
            if sum(map(len, shared[other])) <= 0.9 * sum(map(len, page_lines))
        ]
        nearest = [other for other in candidates if other < path][-2:] + [
            other for other in candidates if other > path
        ][:2]
        first, second, *_ = sorted(
            nearest, key=lambda other: -len(commonprefix([path, other]))
        )
        row = result.pop(f"http://a.example{path}")
        assert row.partner_path == first
        assert row.text.split("\n") == [
            line for line in page_lines if line not in shared[first] & shared[second]
        ]
    assert [(row.partner_path, row.n_shared) for row in result.values()] == [
        (None, 0)
    ] * 20


def test_partner_selection_skips_duplicates_of_each_url_version(spark):
    old = [generate_text(1, 5), generate_text(2, 200)]
    new = [generate_text(3, 5), generate_text(4, 200)]
    pages = [
        ("a", old),
        ("a", new),
        *((f"b{i}", old) for i in range(4)),
        *((f"c{i}", new) for i in range(4)),
    ]
    rows = [
        (i, f"http://a.example/{path}", make_non_semantic_page("a", *lines))
        for i, (path, lines) in enumerate(pages)
    ]
    result = index_by_key(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA)), "page_id"
    )
    assert [result[i].text.split("\n") for i in range(len(pages))] == [
        lines for _, lines in pages
    ]
    assert (result[0].partner_path, result[1].partner_path) == ("/c0", "/b0")


def test_extracts_article_text_from_corpus_pages(spark, supplied):
    result = index_by_key(queries.page_main_text(spark, supplied), "page_id")
    for page in queries.read_corpus_table(spark, supplied, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert result.pop(page.page_id)[1:4] == (page.url, text, len(text))
    assert not result
