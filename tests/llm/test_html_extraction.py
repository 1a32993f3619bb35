"""Tests for main-text extraction on synthetic pages, some deliberately malformed."""

import html
import re
from random import Random

import pytest

from spinmart.llm import tables
from spinmart.llm.html_extraction import extract_main_text, main_text, page_texts
from tests.llm.support import paragraph, values, write_table
from tests.support import assert_same_rows, create_local_df, collect_sorted_rows

_random = Random(1)
_PARAGRAPHS = [" ".join(paragraph(_random, 17) for _ in range(3)) for _ in range(2)]
ARTICLE_BLOCKS = ["A title", *_PARAGRAPHS, "A part", "Short.", "one", "two"]
BODY = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul>".format(
    *ARTICLE_BLOCKS
)
MENU = "<ul>" + '<li><a href="/x">Somewhere else, really.</a></li>' * 9 + "</ul>"
NOTE = paragraph(_random, 14)
ESSAY = "<p>" + paragraph(_random, 400) + "</p>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{NOTE}</header><nav>{MENU}</nav><main><article>{BODY}
        <aside>{ESSAY}</aside><footer>{NOTE}</footer></article><div>{ESSAY}</div></main>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieBanner">{ESSAY}</div>
        <div class="post">{BODY}<div class="ad-slot">{NOTE}</div><form>{NOTE}</form></div>
        <section id="comments"><article>{ESSAY}</article><article>{ESSAY}</article>
        </section></div>""",
    "no hints": f"""<div>{MENU}</div><div><div><p>{NOTE}</p></div><div>{BODY}</div>
        <div><div><p>{NOTE}</p></div><div><p>{NOTE}</p></div></div></div><p>{NOTE}</p>""",
    "comments as articles": f"<div>{BODY}</div><div><article>{ARTICLE_BLOCKS[1][:120]}</article></div>",
    "comments in main": f"<main><div>{BODY}</div><div><p>{ARTICLE_BLOCKS[1]}</p></div></main>",
    "replies below": f"<div>{BODY}<div><div><p>{NOTE}</div><div><p>{NOTE}</div></div></div>",
    "a layout table": f"<table><tr><td>{MENU}<td>{BODY}<td>{NOTE}<tr><td>{NOTE}</table>",
    "bare body": f"<body><div>{NOTE}</div>{BODY}<div>{NOTE}</div></body>",
    "a form around all": f'<form><div class="menu">{MENU}</div><div>{BODY}</div></form>',
    "an unclosed menu": f"<nav>{MENU}<article>{BODY}</article>",
    "a wrapper with a bad name": f'<div class="sidebar-layout"><div>{BODY}</div>{MENU}</div>',
    "comments under a heading": f"<article>{BODY}<section><h2>3 Comments</h2>{ESSAY}</section>",
    "comments beside the story": f"<main>{BODY}<div><h3>Leserkommentare</h3></div><ol><li>{ESSAY}",
    "comments as nested articles": f"<article>{BODY}<article>{ESSAY}</article></article>",
    "pointers under a heading": f"<article>{BODY}<div><h3>Related posts</h3><p>{NOTE}</div>",
    "names run together": f"""<article>{BODY}<div class="adbox">{NOTE}</div>
        <div class="cookiebanner">{NOTE}</div><ol id="commentlist"><li>{ESSAY}</ol></article>""",
    "names in other languages": f"""<article>{BODY}<div class="werbung">{NOTE}</div>
        <div id="comentarios">{ESSAY}</div></article>""",
    "labels": f"""<article aria-label="The search for life">{BODY}
        <div aria-label="Advertisement">{NOTE}</div><div itemprop="comment">{ESSAY}</div>
        <ins class="adsbygoogle">{NOTE}</ins><span class="sr-only">{NOTE}</span></article>""",
    "custom elements": f"""<side-nav-frame><article>{BODY}<comment-list><p>{NOTE}</comment-list>
        </article></side-nav-frame>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == "\n\n".join(ARTICLE_BLOCKS)


def test_keeps_wrapped_data_table_and_drops_linked_ad():
    table = "<div><table><tr><td>1<td>2<tr><td>3<td>4</table></div>"
    advert = '<div class="x7">New: <a href="/buy">buy this now</a></div>'
    assert extract_main_text(f"<div>{BODY}{advert}{table}</div>") == "\n\n".join(
        [*ARTICLE_BLOCKS, *"1234"]
    )


@pytest.mark.parametrize(
    "rest, kept",
    [
        (
            "<h2>Comments</h2><h3>Kim</h3><p>Nice.<h2>Outlook</h2><p>Fine.",
            ["Outlook", "Fine."],
        ),
        (f"<h3>Read more</h3>{MENU}<p>It goes on.", ["It goes on."]),
        ("<h2>Discussion</h2><p>It holds.", ["Discussion", "It holds."]),
        ("<h2>Comments in code</h2><p>They help.", ["Comments in code", "They help."]),
        ('<p class="footnote address">At <local-time>noon</local-time>.', ["At noon."]),
    ],
)
def test_keeps_content_that_resembles_or_follows_boilerplate(rest, kept):
    assert extract_main_text(f"<article>{BODY}{rest}</article>") == "\n\n".join(
        ARTICLE_BLOCKS + kept
    )


def test_keeps_short_final_section_of_multipart_article():
    page = f'<div class="part">{BODY}</div><div>{NOTE}</div><div class="part"><p>The end.</div>'
    assert extract_main_text(page) == "\n\n".join([*ARTICLE_BLOCKS, "The end."])


def test_keeps_short_page_wrapped_in_form_and_drops_plain_form():
    assert (
        extract_main_text(f"<form>{MENU}<div><h2>News</h2><p>{NOTE}</div></form>")
        == f"News\n\n{NOTE}"
    )
    assert extract_main_text(f"<form><h2>Sign in</h2><p>{NOTE}</form>") == ""


def test_handles_random_malformed_html():
    rng = Random(2)
    tags = "div p h1 h2 h3 article form li td a b section comment-list x-y".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "Comments",
        "Related",
        "a.",
    ]
    for _ in range(3_000):
        assert "<" not in extract_main_text(
            "".join(rng.choices(fragments, k=rng.randint(1, 30)))
        )


def test_selects_tag_paths_by_ratios_and_threshold():
    def make_page(first, second):
        return f'<div class="x">{first}</div><div class="y">{second}</div>'

    keywords = "<p>" + " ".join(["keyword"] * 40) + "</p>"
    sentences = "<p>" + " ".join(["Yes, it is."] * 25) + "</p>"
    for first, second in [(keywords, sentences), (sentences, keywords)]:
        assert extract_main_text(make_page(first, second)) == extract_main_text(
            sentences
        )
    assert "keyword" in extract_main_text(make_page(keywords, sentences), threshold=0.1)


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp;\n\t b&nbsp;&#x1D11E;&lt;p&gt;&eacute</p>", "a & b 𝄞<p>é"),
        (
            '<p>un<b>bro</b>ken, <a href="/" title="a > b">linked</a> text',
            "unbroken, linked text",
        ),
        (
            '<p>a<script>x = "</p>"</script><!-- <p>b --><STYLE>p{}</style > c</p>',
            "a c",
        ),
        ("<p>one<br>line<br> <br>two", "one line\n\ntwo"),
        ("<p>1 < 2 <3</p></div></b>", "1 < 2 <3"),
        (
            '<p>a<span hidden>b</span><button>c</button></p><p style="display: none">d',
            "a",
        ),
        (
            "<article><header><h1>T</h1></header><table><tr><td>1<td>2</table>",
            "T\n\n1\n\n2",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("plain words", "plain words"),
    ],
    ids=lambda value: value[:20],
)
def test_converts_markup_to_text(markup, text):
    assert extract_main_text(markup) == text


def test_handles_null_empty_large_and_deeply_nested_pages(spark):
    pages = [
        None,
        "",
        "<div>" * 50_000 + "deep",
        "<p><b>a</i>" * 100_000,
        "<a " * 100_000,
    ]
    expected = ["", "", "deep", "\n\n".join("a" * 100_000), ""]
    assert values(spark, pages, main_text("text")) == expected
    assert values(spark, [], main_text("text")) == []


def test_extracts_full_article_from_sample_pages(spark, data_root):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    data_dir = str(data_root / "sf0.01")
    pages = collect_sorted_rows(tables.pages(spark, data_dir))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_texts(spark, data_dir), expected)


def test_preserves_duplicate_rows_and_overwrites_text_column(spark, tmp_path):
    schema = "page_id bigint, url string, html string, text string"
    pages = create_local_df(spark, schema, [(None, None, "<p>𝄞", "old")] * 2)
    data_dir = write_table(tmp_path, "pages", pages)
    assert (
        collect_sorted_rows(page_texts(spark, data_dir)) == [(None, None, "𝄞", 1)] * 2
    )
