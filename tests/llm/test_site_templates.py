"""Test main text extraction on synthetic pages with known article content."""

import re
from html import unescape

from barforge.llm.queries import page_texts
from barforge.llm.site_templates import extract_main_text
from barforge.operators import skew
from tests.comparing import assert_same_rows, read_input_records
from tests.llm.corpus import collect_by_id

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_texts(spark, pages):
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        text
        for _, text in sorted(
            collect_by_id(extract_main_text(pages_df), "text", "page_id").items()
        )
    ]


def test_page_texts_match_article_content(spark, corpus_dir):
    expected = []
    for row in read_input_records(corpus_dir, "pages"):
        article = (row["html"] or "").split("<article>")[-1].split("</article>")[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append(
            {
                "page_id": row["page_id"],
                "url": row["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(page_texts(spark, corpus_dir), expected)


def test_removes_subtrees_only_on_host_where_they_repeat(spark, monkeypatch):
    def make_html(number):
        return f"<div data-x={number}>Welcome to <b>us</b></div><div><p>Story {number}<p>Tell a friend</div>"

    pages = [
        (f"https://{'A' if number % 2 else 'a'}.example/{number}", make_html(number))
        for number in range(5)
    ]
    pages += [
        ("https://b.example/", make_html(5)),
        (None, make_html(6)),
        (None, make_html(7)),
        (None, make_html(8)),
    ]
    expected = [
        f"Story {n}" if n < 5 else f"Welcome to us Story {n} Tell a friend"
        for n in range(9)
    ]
    pages.append(("https://a.example/nothing", "<div>Welcome to <b>us</b></div>"))
    expected.append("")
    assert extract_page_texts(spark, pages) == expected
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert extract_page_texts(spark, pages) == expected


def test_removes_article_template_but_keeps_quotes_and_duplicate_pages(spark):
    def make_page(body):
        return "https://a.example/", f"<article>{body}<p>Tell a friend</p></article>"

    bodies = [f"<p>Story {n}</p>" + "<p>A quote</p>" * (n < 3) for n in range(6)] + [
        "<p>Copied</p>"
    ] * 40
    assert extract_page_texts(spark, map(make_page, bodies)) == [
        " ".join(re.findall("<p>(.*?)</p>", body)) for body in bodies
    ]


def test_removes_section_specific_templates(spark, monkeypatch):
    def make_page(tag, number):
        section = number % 8
        return (
            f"https://{tag}.example/part{section}/{number}",
            f"<{tag}><p>Frame {section}<p>Story {number}</{tag}>",
        )

    cases = [
        (tag, number)
        for tag, count in (("div", 32), ("main", 32), ("article", 160))
        for number in range(count)
    ]
    pages = [make_page(*case) for case in cases]
    expected = [f"Story {number}" for _, number in cases]
    assert extract_page_texts(spark, pages) == expected
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert extract_page_texts(spark, pages) == expected


def test_removes_frequent_templates_regardless_of_page_fraction_and_path(spark):
    pages = [
        (f"https://a.example/?id={n}", f"<div>Frame {n % 6}</div><p>Story {n}")
        for n in range(6000)
    ]
    pages.append(
        (
            "https://a.example/quoting",
            "<article><div>Frame 0</div><p>is quoted</article>",
        )
    )
    assert extract_page_texts(spark, pages) == [
        *[f"Story {n}" for n in range(6000)],
        "Frame 0 is quoted",
    ]


def test_keeps_quotes_and_article_versions_in_small_sections(spark):
    pages = [(f"https://a.example/news/{n}", f"<p>Story {n}") for n in range(30)]
    pages += [
        (f"https://a.example/blog/{n}", f"<p>Post {n}" + "<p>A quote" * (n < 3))
        for n in range(6)
    ]
    pages += [
        (
            f"https://a.example/essay/{n}",
            f"<article><p>The essay<p>Version {n}</article>",
        )
        for n in range(4)
    ]
    assert extract_page_texts(spark, pages) == [
        " ".join(re.sub("<[^>]*>", " ", html).split()) for _, html in pages
    ]


def test_keeps_all_sections_when_page_has_no_article_element(spark):
    first = " ".join(["early"] * 40)
    second = " ".join(["later"] * 60)
    body = f"<section><h1>T</h1><p>{first}</p></section><section><h2>More</h2><p>{second}</p></section>"
    pages = [
        (f"//{tag}.example", f"<nav>no</nav><{tag}>{body}<p class=ad>no</p></{tag}>")
        for tag in ("main", "div")
    ]
    assert extract_page_texts(spark, pages) == [f"T {first} More {second}"] * 2


def test_handles_markup_edge_cases(spark):
    cases = {
        "<P>a<B>b</B> \n c<br>d &amp;lt; &#233;&nbsp;&bogus; 1 < 2": "ab c d &lt; é &bogus; 1 < 2",
        "<script>'</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes<!-- open": "yes",
        "<header><h1>Site</h1></header><div class='side-bar sideAd'>no</div>a<aside>no</aside>b<form>no</form>": "a b",
        "<main>no<article><header><h1>T</h1></header>x<div id=comments><article>no</article></div></article>": "T x",
        "<form><div class=with-sidebar><h1>Title</h1><p>text</p><p hidden>no</p></div></form>": "Title text",
        "<ul><li><a href=/>Home</a><li><a href=/x/>More</a></ul><p>See <a>this</a> text": "See this text",
        "<div>Buy</div><div><div><h1>T</h1>by Ann</div><p>The story as it goes</div><p>First!": (
            "Buy T by Ann The story as it goes First!"
        ),
        "<div><h2>One</h2>first part</div><div><h2>Two</h2>second part</div>": "One first part Two second part",
        "<nav>a long menu</nav><div class=has-sidebar><article><h1>T</h1></article></div>": "T",
        "<p class=ad>no<p>yes<table><tr><td class=menu>no<td>cell</table>": "yes cell",
        "<pre>x <span class=comment># note</span></pre><b><div class=ad></b>no</div>": "x # note",
        "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";": "deep \ufffd",
        "<p>word</p>" * 30_000: " ".join(["word"] * 30_000),
    }
    pages = [(f"//{number}.example", html) for number, html in enumerate(cases)]
    assert extract_page_texts(spark, pages) == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [(None, "https://a.example/", "<p>a</p><p>b</p>")] * 3, PAGES_SCHEMA
    )
    assert (
        extract_main_text(pages_df).collect()
        == [(None, "https://a.example/", "a b")] * 3
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
