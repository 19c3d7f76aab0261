"""Test article extraction. The pages defined here, including reader comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledger_risk.llm.main_text import extract_main_text, main_text
from ledger_risk.llm.queries import page_articles
from tests.llm.support import (
    preserves_conflicting_columns,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_records, table

FIRST_PARAGRAPH = (
    "The ferry, which had been late all week, left on time, to general surprise."
)
SECOND_PARAGRAPH = (
    "Passengers, most of them commuters, said that they had not planned for it."
)
BOILERPLATE_TEXT = (
    "Nothing here, however long, wordy, or rich in commas, belongs to the article."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(f'<li><a href="/{n}">{BOILERPLATE_TEXT}</a>' for n in range(9))


def test_query_extracts_article_from_each_page(spark, sample_dir):
    results = {row.page_id: row for row in page_articles(spark, sample_dir).collect()}
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(results[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{BOILERPLATE_TEXT}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form")
        ),
        f"<noscript><p>{BOILERPLATE_TEXT}</p></noscript>",
        *(
            f'<div class="{n}"><p>{BOILERPLATE_TEXT}</div>'
            for n in ("ad", "cookie-notice", "leftSidebar")
        ),
        f'<section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 30}</section>',
        f'<div role="navigation">{BOILERPLATE_TEXT}</div>',
        f'<p hidden>{BOILERPLATE_TEXT}</p><p style="display: none">{BOILERPLATE_TEXT}</p>',
        f'<script>var a = "</p><p>{BOILERPLATE_TEXT}";</script><style>p {{}}</style><!-- <p>{BOILERPLATE_TEXT} -->',
        f'<span class="sponsored">{BOILERPLATE_TEXT}</span><select><option>{BOILERPLATE_TEXT}</select>',
        f"<div><ul>{LINKS}</ul></div>",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_and_within_article(furniture, tag):
    inner_html = f"<p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p>"
    page = (
        f"<title>Title</title><body>{furniture}<{tag}>{inner_html}</{tag}>{furniture}"
    )
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<div><div>{BODY * 3}</div></div><div><div><p>An aside</p></div></div>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
        ),
        (
            f"<h1>Ferry</h1><div>{BODY * 2}</div><p>It sank.</p><p>Top</p>",
            ["Ferry", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2, "It sank."],
        ),
        (
            f"<div><div>{BODY * 2}</div></div><div><div>{BODY}</div></div>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
        ),
        (
            f"<article><header><h1>Ferry</h1><p>By us</p></header>{BODY}",
            ["Ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<article><h2>A</h2><section><div>{BODY * 9}</div></section><p>z",
            ["A", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9, "z"],
        ),
        (
            f'<body class="nav-open"><form><div class="sidebar-layout"><main>{BODY}',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f'<div class="has-sidebar tag-ads">{BODY}</div>',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            "<article><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e</table>",
            [*"abcde"],
        ),
        (
            "<article><p><b>un<i>clo</i>sed<br>line<p> a\n\t&amp;lt; &#233;&nbsp;&#x65E5; ",
            ["unclosed line", "a &lt; é 日"],
        ),
        (
            '<article><p><a href="/">Only a link</a></p>bare<p>x</p>text</article>',
            ["Only a link", "bare", "x", "text"],
        ),
        (
            f'<article><p class="ad">{BOILERPLATE_TEXT}<p>{FIRST_PARAGRAPH}<p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f'<article><h2 id="related-work">Work</h2>{BODY}',
            ["Work", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        ('<article><pre>x <span class="comment"># one</span></pre>', ["x # one"]),
        (
            f"<b><article><p>{FIRST_PARAGRAPH}</b></p><p>{SECOND_PARAGRAPH}</p></article>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<form><div><h1>Ferry</h1>{BODY}</div></form>",
            ["Ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            f"<div>{FIRST_PARAGRAPH}<br>\n<br/>{SECOND_PARAGRAPH}<br>More.</div>",
            [FIRST_PARAGRAPH, f"{SECOND_PARAGRAPH} More."],
        ),
        ("Just text", ["Just text"]),
        (
            f"<nav>{BOILERPLATE_TEXT}</nav><ul>{LINKS}</ul><footer>{BOILERPLATE_TEXT}</footer>",
            [],
        ),
    ],
)
def test_extracts_blocks_from_various_layouts(page, blocks):
    assert main_text(page) == "\n".join(blocks)


HTML_FRAGMENTS = """
    <p> </p> <div> </div> <a> <li> <td> <article> <main> <h1> <header> <nav> </b>
    <![ <!-- &# x < >"""


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<p>🙂", "🙂"),
        ("<p>🙂", "🙂"),
        ("<p>&#" + "9" * 5000, "�"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        (BODY * 10_000, "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)),
    ]
    pages = add_conflicting_columns(
        table(spark, "html string", [(page,) for page, _ in cases]), "text"
    )
    results = collect_records(extract_main_text(pages))
    assert [(row["text"], row["n_chars"]) for row in results] == [
        (t, len(t)) for _, t in cases
    ]
    assert preserves_conflicting_columns(results)
    assert extract_main_text(pages.limit(0)).isEmpty()
