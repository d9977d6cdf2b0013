"""Tests for main text extraction via wrapper induction. All HTML pages are synthetic."""

import html
import re

import pytest

from tallyhouse.llm.dom import align_trees, parse_page
from tallyhouse.llm.frames import BROADCAST_THRESHOLD_KEY
from tallyhouse.llm.wrappers import extract_main_text, main_text_extraction
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, run_sql

# No semantic tags or class names distinguish content from boilerplate in this layout.
NON_SEMANTIC_LAYOUT = """<div><div>{motto}</div><div><a href=/>Home</a> <a href=/{n}>Page {n}</a></div></div>
<div><div><h1>Story {n}</h1><p>{first}<p>Sign up for our letter.<div>Print</div><p>{second}</div>
<div><p>Teaser {n}</div></div><div><p>{motto}</p><p>{motto} Imprint</p></div>"""

SEMANTIC_LAYOUT = """<html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookieNotice">{motto} {n}</div>
<main><article><header><h1>Story {n}</h1></header><p>{first}</p><div class="ad-slot">Buy {n}</div>
<script>document.write("<p>no</p>")</script><div hidden>{n}</div><div><p>{second}</div>
<form><p>Your name<button>Send</button></form><footer>Tags {n}</footer></article>
<section class="comments"><article><p>{motto} {n}</p></article></section></main>
<aside><p>{n} {motto}</p></aside>"""

SPLIT_CONTENT_LAYOUT = """<div class="top">{motto}</div><div><div><h1>Story {n}</h1></div>
<div><div>{first}</div><div>{second}</div></div></div><div>Weather {n}</div>"""


def render_page(layout: str, n: int) -> tuple[str, str]:
    """Return the HTML for page n and its expected main text."""
    first = prose(2 * n, 30)
    second = prose(2 * n + 1, 30)
    markup = layout.format(n=n, motto=prose(1000, 200), first=first, second=second)
    return markup, f"Story {n}\n{first}\n{second}"


def run_extraction(spark, rows) -> list[tuple]:
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return collect_sorted_rows(extract_main_text(pages_df).drop("url"))


def test_parses_malformed_html_and_character_references():
    markup = "<h1>A &amp;amp; B<p><b>x &lt; y&nbsp;&#233;<br>\n z<p>1 < 2 &am</i>"
    tree, blocks = parse_page(f"{markup}<ul><li>a<li>b<![x]>")
    assert [block.text for block in blocks] == [
        "A &amp; B",
        "x < y é",
        "z",
        "1 < 2 &am",
        "a",
        "b",
    ]
    assert [node.tag for node in tree] == ["body", "h1", "p", "ul", "li"]


def test_hidden_elements_and_inline_ads_do_not_split_paragraphs():
    markup = (
        "<p>a<button><div>no</div></button> b<span class=ad>no</span> c<p hidden>no<p>d"
    )
    assert [block.text for block in parse_page(markup)[1]] == ["a b c", "d"]


def test_align_trees_skips_inserted_node():
    template, _ = parse_page("<div><h2>a</h2><p>b</div><div><ul><li>c</ul></div>")
    tree, _ = parse_page("<div>new</div><div><p>b</div><div><ul><li>c</ul></div>")
    assert align_trees(tree, template) == {0: 0, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}


@pytest.mark.parametrize("lookup_bytes", [0, 10**6])
def test_induces_wrapper_per_host(spark, configure, lookup_bytes):
    configure(
        {
            BROADCAST_THRESHOLD_KEY: lookup_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    layouts = [("a", NON_SEMANTIC_LAYOUT)] * 4 + [
        ("a", f"<div>Breaking news</div>{NON_SEMANTIC_LAYOUT}"),
        ("a", SEMANTIC_LAYOUT),
    ]
    layouts += (
        [("b", SEMANTIC_LAYOUT)] * 2
        + [("c", SPLIT_CONTENT_LAYOUT)] * 3
        + [("alone", SEMANTIC_LAYOUT)]
    )
    pages = {
        n: (host, *render_page(layout, n)) for n, (host, layout) in enumerate(layouts)
    }
    rows = [
        (n, f"https://{host}.example/{n}", markup)
        for n, (host, markup, _) in pages.items()
    ]
    assert dict(run_extraction(spark, rows)) == {
        n: text for n, (_, _, text) in pages.items()
    }


def test_single_non_semantic_page_retains_boilerplate(spark):
    [(_, text)] = run_extraction(
        spark, [(1, "https://a.example/", render_page(NON_SEMANTIC_LAYOUT, 1)[0])]
    )
    assert prose(1000, 200) in text


def test_duplicate_articles_and_shared_paragraphs_are_not_treated_as_boilerplate(spark):
    def render_article(n: int, *paragraphs: str) -> str:
        return f"<div>Advert {n}</div><article><h1>Title</h1><p>{'<p>'.join(paragraphs)}</article>"

    shared = prose(0, 20)
    rows = [(n, "http://copies.example", render_article(n, shared)) for n in (1, 2, 3)]
    rows += [
        (n, "http://quotes.example", render_article(n, shared, prose(n, 40)))
        for n in (4, 5, 6)
    ]
    assert run_extraction(spark, rows) == [
        *((n, f"Title\n{shared}") for n in (1, 2, 3)),
        *((n, f"Title\n{shared}\n{prose(n, 40)}") for n in (4, 5, 6)),
    ]


def test_long_articles_without_article_tag_are_not_truncated(spark):
    paragraphs = [f"Paragraph {n:03}" for n in range(200)]
    bodies = [
        "".join(f'<{tag} class="{css_class}">{text}</{tag}>' for text in paragraphs)
        for tag, css_class in (("div", "para"), ("section", "part"))
    ]
    rows = [
        (
            n,
            f"http://{n}.example",
            f'<div><h1>T</h1></div><div class="body">{body}</div>',
        )
        for n, body in enumerate(bodies)
    ]
    assert run_extraction(spark, rows) == [
        (n, "\n".join(["T", *paragraphs])) for n in (0, 1)
    ]


def test_align_trees_matches_long_sibling_sequences():
    siblings = "<div class=para>a</div>" * 300 + "<div class=end>b</div>"
    template = parse_page(siblings)[0]
    tree = parse_page(f"<h2>new</h2>{siblings}")[0]
    assert align_trees(tree, template) == {0: 0} | {i + 1: i for i in range(1, 302)}


def test_large_tables_and_deep_nesting_do_not_affect_surrounding_text(spark):
    cells = [f"Cell {n}" for n in range(1001)]
    table = f"<table><tr><td>{'<td>'.join(cells)}</table>"
    story = prose(1, 50)
    layout = f"<nav>Menu</nav><article><h1>T</h1><p>{story}</p>{{}}</article>"
    layout += "<article class=teaser><p>Teaser</article>"
    pages = [
        ("small", layout.format(""), f"T\n{story}"),
        ("table", layout.format(table), "\n".join(["T", story, *cells])),
        ("deep", "<div>" * 2000 + layout.format(""), f"T\n{story}"),
    ]
    for n in range(3):
        markup, text = render_page(NON_SEMANTIC_LAYOUT, n)
        pages.append(
            ("all-deep", "<div>" * 2000 + markup + "<nav>Menu</nav>" * n, text)
        )
        page_cells = [f"Cell {n} {row}" for row in range(1001 + n)]
        table_layout = NON_SEMANTIC_LAYOUT.replace(
            "{second}", f"{{second}}<table><td>{'<td>'.join(page_cells)}</table>"
        )
        pages.append(
            (
                "all-tables",
                render_page(table_layout, n)[0],
                "\n".join([text, *page_cells]),
            )
        )

    rows = [
        (n, f"http://{host}.example", markup)
        for n, (host, markup, _) in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == [
        (n, text) for n, (_, _, text) in enumerate(pages)
    ]


def test_handles_nulls_duplicates_large_pages_and_empty_input(spark):
    numbers = [str(n) for n in range(30_000)]
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, None, f"just  text &#{'9' * 5000};", "just text \N{REPLACEMENT CHARACTER}"),
        *[(None, "not a url", "<p>twice", "twice")] * 2,
        (
            4,
            "http://deep.example",
            "".join(f"<div>{n}" for n in numbers),
            "\n".join(numbers),
        ),
        (
            5,
            "http://wide.example",
            "".join(f"<div>{n}</div>" for n in numbers),
            "\n".join(numbers),
        ),
    ]
    assert run_extraction(spark, [case[:3] for case in cases]) == collect_sorted_rows(
        case[::3] for case in cases
    )
    assert run_extraction(spark, []) == []


def test_main_text_extraction_on_sample_data(spark, sample_data):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    data_dir = str(sample_data / "sf0.01")
    expected = [
        (*row[:2], extract_article_text(row[2]))
        for row in collect_sorted_rows(run_sql(data_dir, "FROM pages"))
    ]
    assert collect_sorted_rows(main_text_extraction(spark, data_dir)) == [
        (*row, len(row[2])) for row in expected
    ]
