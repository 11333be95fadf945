"""Tests for template inference and main text extraction on synthetic sites."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import pages, generate_text
from tillroll.llm import queries
from tillroll.llm.html_extraction import infer_templates, extract_main_text
from tillroll.llm.markup import Outline
from tillroll.llm.slots import Page, nest_classes


def article(page_id: int) -> list[str]:
    quotation = ["A line that many articles quote."] * (page_id % 2)
    return [
        f"Title {page_id}",
        *(generate_text(10 * page_id + n, 40) for n in range(page_id % 4)),
        *quotation,
    ]


def make_unlabelled_page(page_id: int, blocks: list[str]) -> str:
    """Build an HTML page with no semantic markup identifying the article."""
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    return f"""<html><body><div class=a>The Daily Example <a href=/>Home</a></div>
        <div class=b><h1>{blocks[0]}</h1>{body}<p>Thank you for reading.</p>
            <div class=c><a href=/{page_id}>Next: {generate_text(page_id, 2)}</a></div></div>
        <ul>{f"<li>{generate_text(-page_id - 1000, 4)}" * (1 + page_id % 3)}</ul>
        <div class=e>All rights reserved</div></body></html>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; <b>si</b>mple&nbsp; 1 < 2 &lt;p&gt;", "plain & simple 1 < 2 <p>"),
        (
            "<title>T</title><script>a='</p>'</script><!-- <p>no --><P>a<br>b<p title='>'>c<hr>d",
            "a b\n\nc\n\nd",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>x<footer>f</footer></article>",
            "T\n\nx",
        ),
        (
            "<main><p>a<span class=ad>b</span><form>c</form><div id=comments><article>dd</article></div></main>",
            "a",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>text</p><aside>s</aside></div></form>",
            "T\n\ntext",
        ),
        (
            "<div class=t><h1>T</h1></div><div class=b><p>long text</p></div><div class=z>z</div>",
            "T\n\nlong text",
        ),
        (
            "<div><section>a</section><section>much longer</section></div>",
            "a\n\nmuch longer",
        ),
        (
            "<article><p>intro<ul><li><a href=x>one</a><li><a href=y>two</a></ul></article>",
            "intro\n\none\n\ntwo",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p hidden>x</p></div><a href='",
            "a\n\nb\n\nc",
        ),
        ("<nav>only a menu</nav><article></article>", ""),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert Page(Outline(html), ()).main_text({}) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <main> <nav> <a> <svg> <!-- <script> < = ' x &".split()
        )
    )
)
def test_malformed_html_yields_balanced_tokens_and_normalised_text(parts):
    outline = Outline("".join(parts))
    assert len(outline.tokens) == 2 * (len(outline.elements) - 1) + len(outline.blocks)
    assert "\n\n\n" not in Page(outline, ()).main_text({})


def test_valid_classes_are_ordered_and_properly_nested():
    class_by_token = {token: token // 10 for token in range(10, 60)}
    tokens = [10, 20, 99, 21, 20, 21, 30, 50, 51, 11, 31, 40, 41, 41, 40, 12]
    assert nest_classes(tokens, class_by_token) == {
        1: ((10, 11, 12), None),
        2: ((20, 21), 1),
        5: ((50, 51), 1),
    }


def test_template_locates_unlabelled_article_even_when_shorter_than_boilerplate(
    spark, join_strategy
):
    pages_df = pages(
        spark,
        [
            (n, f"http://daily.example/{n}", make_unlabelled_page(n, article(n)))
            for n in range(24)
        ],
    )
    templates_df = infer_templates(pages_df)
    actual = (
        extract_main_text(pages_df, templates_df).select("page_id", "text").collect()
    )
    assert_rows_equal(actual, [(n, "\n\n".join(article(n))) for n in range(24)])

    parents = dict(templates_df.select("class_id", "parent_id").collect())
    (root_id,) = (
        class_id for class_id, parent_id in parents.items() if parent_id is None
    )
    assert sorted(parents.values(), key=bool) == [None, root_id]


def test_preserves_duplicate_articles_and_edge_case_rows(spark):
    render_page = (
        "<nav>{}</nav><article><h1>Same</h1><p>everywhere</p></article>".format
    )
    cases = [
        (n // 2, "http://mirror.example/", render_page(n // 2), "Same\n\neverywhere")
        for n in range(12)
    ]
    cases += [
        (None, None, render_page(0), "Same\n\neverywhere"),
        (20, "no host", None, ""),
        (21, "http://x/", "", ""),
    ]
    cases += [
        (22, "http://x/", "<div>" * 20_000 + "deep", "deep"),
        (23, "http://x/", *[" ".join("w" * 10**6)] * 2),
    ]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases])).collect()
    assert_rows_equal(actual, [(page_id, url, text) for page_id, url, _, text in cases])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_every_article(spark, data_root):
    expected = []
    for page_id, url, html in queries.read_table(
        spark, data_root / "sf0.1", "pages"
    ).collect():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        queries.main_texts(spark, str(data_root / "sf0.1")).collect(), expected
    )
