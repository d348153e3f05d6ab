import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelyard.llm import queries
from pixelyard.llm.html_extraction import deduce_templates, extract_main_text
from pixelyard.llm.html_page import Page
from pixelyard.llm.html_template import Template, TokenClass
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, read_rows

SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = [
    *"<>/=\"' a&#;",
    "<p>",
    "</p>",
    "<div",
    "</div>",
    "<li>",
    "<!--",
    "<script>",
    "9" * 99,
]


def article(page_id):
    return [
        generate_text(4, seed=page_id),
        *(
            generate_text(30, seed=100 * page_id + i + 1000)
            for i in range(1 + page_id % 4)
        ),
    ]


def make_non_semantic_page(page_id):
    """Build a synthetic page without semantic markup, so detecting boilerplate requires other pages from its host."""
    title, first_paragraph, *other_paragraphs = article(page_id)
    comments = "".join(
        f"<div class=k><div class=l>{generate_text(25, seed=-page_id * 9 - i)}</div><div class=m>Answer</div></div>"
        for i in range(page_id % 3)
    )
    return (
        f"<div class=a><div class=b>The Daily Example</div><div class=c>{generate_text(3 + 200 * (page_id == 4), -page_id)}</div>"
        f"<div class=d id=story-{page_id}><h1>{title}</h1><p>{first_paragraph}</p><p>Please tell your friends.</p>"
        f"{''.join(f'<p>{paragraph}' for paragraph in other_paragraphs)}<div class=j>{comments}</div></div>"
        f"<div class=e>{generate_text(150, seed=7777)}</div></div>"
    )


def extract_without_template(markup):
    return Template().main_text(Page(markup))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain  text < 3", "plain text < 3"),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;x &amp;amp;",
            "a&b <i> é😀 x &amp;",
        ),
        ("<P>o<B>n</B>e\n line<br>two<p title='a>b'>three</p>", "one line\ntwo\nthree"),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>x --><p>kept<script>cut",
            "kept",
        ),
        ("<nav>menu</nav><footer>only furniture</footer><div class=ad>buy</div>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a<footer>f</footer></article>",
            "T\na",
        ),
        (
            "<main><h1>T</h1><p>lead<div><p>long body<p>goes on</div></main><aside>x",
            "T\nlead\nlong body\ngoes on",
        ),
        (
            "<article><p>a</p><form><p>b</form><div id=comments><article><p>long comment</article></div></article>",
            "a",
        ),
        (
            "<article><ul><li>a<li><a href=x>more</a></ul><table><tr><td>b<td>c</table><p hidden>d</article>",
            "a\nb\nc",
        ),
        (
            "<main><div class=a><p>the long part</div><div class=b><p>end</div></main><p>outside",
            "the long part\nend",
        ),
        (
            "<article class=tag-ads><h1>T</h1><p>a<article><p>reply</article></article><nav>a longer menu",
            "T\na",
        ),
        (
            "<div>offer</div><div><h1>T</h1><p>the body</div><div>imprint</div>",
            "T\nthe body",
        ),
        (
            "<table><tr><td>offer<td><h1>T</h1>the body<tr><td>imprint</table>",
            "T\nthe body",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>body <a href=x>link</a></p></div></form>",
            "T\nbody link",
        ),
    ],
)
def test_extraction_without_template_uses_markup_heuristics(markup, expected):
    assert extract_without_template(markup) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_text(parts):
    assert all(
        line == " ".join(line.split())
        for line in extract_without_template("".join(parts)).split("\n")
    )


def test_out_of_order_or_improperly_nested_token_classes_are_invalid():
    page = Page("<div><p>a</p></div><ul></ul>")
    root, div, paragraph, unordered_list = (element.role for element in page.elements)
    classes = {
        1: [root, div, div + 1, root + 1],
        2: [paragraph, paragraph + 1],
        3: [unordered_list + 1, unordered_list],
    }

    def compute_nesting():
        return Template(
            [
                TokenClass(vector, tokens, False, False)
                for vector, tokens in classes.items()
            ]
        ).nest(page)

    assert compute_nesting() == {1: (None, True), 2: (1, True), 3: (1, False)}
    classes |= {2: [paragraph, unordered_list], 3: []}
    assert compute_nesting() == {1: (None, True), 2: (1, False)}


def test_template_removes_boilerplate_from_non_semantic_pages(spark, as_if_large):
    assert all(
        extract_without_template(make_non_semantic_page(page_id))
        != "\n".join(article(page_id))
        for page_id in range(12)
    )
    long_article = [generate_text(50, seed=i) for i in range(5000)]
    duplicate_article = ["Title", *article(3)]
    duplicate_page = "<p>".join(["<div><h1>Title</h1>", *article(3)])
    rows = [
        (
            page_id,
            f"https://news.example/{page_id}",
            make_non_semantic_page(page_id),
            article(page_id),
        )
        for page_id in range(12)
    ]
    rows += [
        rows[0],
        *(
            (20 + i, "http://copies.example", duplicate_page, duplicate_article)
            for i in range(5)
        ),
        (30, "https://news.example/null", None, []),
        (31, "https://news.example/empty", "", []),
        (None, None, "<p>no address", ["no address"]),
        (
            32,
            "not a url",
            "<div>" * 3000 + "<p>" + "<p>".join(long_article),
            long_article,
        ),
    ]
    pages_df = documents(spark, [row[:3] for row in rows], SCHEMA)
    templates_df = deduce_templates(pages_df)
    assert_rows(
        extract_main_text(pages_df, templates_df),
        [(*row[:2], "\n".join(row[3])) for row in rows],
    )
    [classes] = [
        row.classes for row in templates_df.collect() if row.host == "news.example"
    ]
    [comment_class] = [
        token_class
        for token_class in classes
        if token_class.repeats and token_class.has_text
    ]
    assert comment_class.parent in {
        token_class.vector for token_class in classes if not token_class.repeats
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).count() == 0


def test_main_texts_query_extracts_article_blocks(spark, tables):
    expected = []
    for page in read_rows(tables, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, tables), expected)
