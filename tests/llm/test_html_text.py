"""Main-text extraction on pages of many builds. The pages and their reader comments are made up for the tests."""

import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.core.frames import create_literal_df
from routeloom.llm import queries
from routeloom.llm.html_text import extract_main_text, html_to_main_text
from tests.llm.corpus import generate_text, stored
from tests.support import bag, collect_by_key


def generate_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{generate_text(seed * 100 + i, 6)}, {generate_text(-seed * 100 - i, 5)}."
        for i in range(count)
    )


PARAGRAPHS = [generate_sentences(1, 5), "Yes.", generate_sentences(2, 4)]
ARTICLE = "\n".join(["Headline", *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{word}'>{word}</a>" for word in generate_text(3, 12).split()
    )
    + "</ul>"
)
NOTE = generate_sentences(4, 1)
CHATTER = "".join(
    f"<div><p>{generate_sentences(seed, 9)}</p></div>" for seed in range(5, 12)
)
COMMENTS_HTML = "".join(
    f"<div class='h'><b>someone</b><p>{generate_sentences(seed, 1)}</p></div>"
    for seed in range(30, 34)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{NOTE}</p></header><nav>{MENU}</nav><main><article><h1>Headline</h1>{BODY}
        </article><aside><p>{generate_sentences(20, 12)}</p></aside></main><footer><p>{NOTE}</p></footer>""",
    "named": f"""<div id="top-menu">{MENU}</div><div class="cookieBanner">{NOTE}</div><div class="page has-sidebar">
        <div class="post"><h2>Headline</h2>{BODY}</div><div class="sidebar"><p>{generate_sentences(21, 9)}</p></div></div>
        <div id="comments">{CHATTER}</div>""",
    "unnamed": f"""<div class="a">{MENU}</div><div class="b">{NOTE}</div><div class="c"><div class="d"><h1>Headline</h1>
        <div class="e">{BODY}</div></div><div class="f"><p>{NOTE}</p>{MENU}</div></div><p>{NOTE}</p>""",
    "unnamed comments": f"""<div class="c"><div class="d"><h1>Headline</h1>{BODY}</div><div class="g"><h3>Said</h3>
        {COMMENTS_HTML}</div></div>""",
    "unnamed comments beside the article": f"<main><article><h1>Headline</h1>{BODY}</article><div>{CHATTER}</div>",
    "teasers as articles": f"<div><h1>Headline</h1>{BODY}</div><div class='z'><article>Read, more.</article></div>",
    "table": f"""<table><tr><td class="l">{MENU}<td class="m"><h1>Headline</h1>{BODY}<td class="r">{NOTE}</table>""",
    "furniture inside the article": f"""<article><header><h1>Headline</h1></header><p>{PARAGRAPHS[0]}</p>
        <div class="ad-slot">{NOTE}</div><p>Yes.<script>let s = "<p>no</p>";</script></p><form>Your mail</form>
        <p hidden>{NOTE}</p><p>{PARAGRAPHS[2]}<span class="sponsored">Buy</span></p>{MENU}
        <section class="comments">{CHATTER}</section></article>""",
    "all in a form": f"<form><div class='nav'>{MENU}</div><div><h1>Headline</h1>{BODY}</div></form>",
    "line breaks": f"<div>{MENU}</div><div class='story'><b>Headline</b><br>{'<br><br>'.join(PARAGRAPHS)}</div>",
    "missing end tags": f"""<nav>{MENU}</nav><article><h1>Headline</h1><p><b>{"<p>".join(PARAGRAPHS)}</article>
        <footer>{NOTE}""",
    "comments told by their heading": f"<div><h1>Headline</h1>{BODY}</div><div><h3>7 Comments</h3>{CHATTER}</div>",
    "comments that follow on": f"<article><h1>Headline</h1>{BODY}<h2><b>Kommentare</b> (7)</h2>{CHATTER}</article>",
    "comments in a like section": f"""<article><h1>Headline</h1><section><h2>Comments</h2>{CHATTER}</section>
        <section>{BODY}</section></article>""",
    "comments as articles": f"<article><h1>Headline</h1>{BODY}<div><article>{CHATTER}</article></div></article>",
    "names run together or in capitals": f"""<div><h1>Headline</h1>{BODY}<ol class="commentlist"><li>{CHATTER}</ol>
        <ins class="adsbygoogle">Buy</ins><p aria-label="Advertisement">Buy</div><DIV CLASS=COMMENTS>{CHATTER}</DIV>""",
    "table without names": f"""<table><tr><td>{MENU}<td><h1>Headline</h1>{"<br>".join(PARAGRAPHS)}<td>{NOTE}
        <tr><td colspan=3>{NOTE}</table>""",
    "a form around a lesser headline": f"<form><nav>{MENU}</nav><div><h2>Headline</h2>{BODY}</div></form>",
    "names of layouts and topics": f"""<div class="content-sidebar-wrap"><article class="tag-social category-ads">
        <h2>Headline</h2>{BODY}</article><div class="sidebar">{CHATTER}</div></div>""",
    "the site's name as first heading": f"""<header><h1>Site</h1></header>
        <article><header><h2>Headline</h2><p>By someone</p></header>{BODY}</article>""",
    "a post's own header": f"<div class='post'><div class='post-header'><h1>Headline</h1></div>{BODY}</div>",
    "a deeply wrapped body": f"<div><h1>Headline</h1><div class='a'><div class='b'>{BODY}</div></div></div><p>{NOTE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Title</title><style>p {margin: 0}</style></head><body>"
    assert html_to_main_text(head + LAYOUTS[layout]) == ARTICLE


def test_decodes_entities_and_normalizes_whitespace():
    page = "<a name=top><article><h1> A&amp;B </h1>"
    page += "<p>un<i>bro</i>ken,\n\t <a href=x>linked</a> &lt;p&gt; &#233;&#x1F6EB;<!-- no --></p>"
    assert (
        html_to_main_text(f"{page}<ul><li>one<li>two</ul><pre>a\n b</pre>")
        == "A&B\nunbroken, linked <p> é🛫\none\ntwo\na b"
    )


@pytest.mark.parametrize(
    "page",
    ["", "<html></html>", f"<nav>{MENU}</nav><footer>{NOTE}</footer>", f"<div>{MENU}"],
)
def test_page_without_article_returns_empty_text(page):
    assert html_to_main_text(page) == ""


FRAGMENTS = """<p> </p> <div> </div> <li> <td> <tr> </table> <b> </b> <a> </a> <script> </script> <button> </button> <![
<![CDATA[ ]]> <!-- --> <? < > </ & &# &#x110000; <br/> <div/> <h1> <article> <header> text. ' = \x00""".split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "9" * 5000]), max_size=25))
def test_arbitrary_markup_produces_normalized_nonempty_lines(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "broken",
    [
        "<a ",
        "<!--",
        "<a b='",
        "<a = ",
        "<",
        "</",
        "<![",
        "&#1",
        "<script>",
        "<b><h2>Comments",
    ],
)
def test_unterminated_markup_avoids_quadratic_runtime(broken):
    start_time = time.process_time()
    assert (
        html_to_main_text(f"<article><p>Kept.</p></article><footer>{broken * 50_000}")
        == "Kept."
    )
    assert time.process_time() - start_time < 5


def test_handles_markup_in_quoted_attributes():
    assert (
        html_to_main_text(
            """<ARTICLE title="a > b" data-x='<p>'><svg/><P CLASS = "Ad">No.</P><p>1 < 2</p>"""
        )
        == "1 < 2"
    )


def test_extracts_edge_case_pages_without_truncation(spark):
    page = LAYOUTS["semantic"]
    long_page = f"<article>{BODY * 3000}"
    nested_page = "<div>" * 20_000 + "Deep, down."
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", page),
        (3, "u", page),
        (3, "u", page),
    ]
    rows += [(4, "u", long_page), (5, "u", nested_page)]
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 AS text", "'' AS n_chars")
    expected_texts = [
        "",
        "",
        ARTICLE,
        ARTICLE,
        ARTICLE,
        "\n".join(PARAGRAPHS * 3000),
        "Deep, down.",
    ]
    assert bag(extract_main_text(pages_df)) == Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def extract_marked_article(page: str | None) -> str:
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL)),
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_ratio_heuristics_extract_most_articles_without_semantic_markup(data_dir):
    def strip_semantic_markup(page: str) -> str:
        for tag, class_name in {"nav": "k", "article": "l", "footer": "m"}.items():
            page = page.replace(f"<{tag}>", f'<div class="{class_name}">').replace(
                f"</{tag}>", "</div>"
            )
        return page.replace('class="ad"', 'class="n"')

    pages = [page for (page,) in stored(data_dir, "pages", "html") if page]
    assert sum(
        html_to_main_text(strip_semantic_markup(page)) == extract_marked_article(page)
        for page in pages
    ) >= 0.85 * len(pages)


def test_query_extracts_article_from_every_page(spark, data_dir):
    pages = stored(data_dir, "pages", "page_id", "url", "html")
    expected = {
        page_id: (url, extract_marked_article(page), len(extract_marked_article(page)))
        for page_id, url, page in pages
    }
    assert collect_by_key(queries.page_texts(spark, data_dir)) == expected
