"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import sort_rows, generate_words


def make_sentence(seed, n_words=40):
    return (
        ", ".join(
            " ".join(generate_words(seed * 100 + i, 8)) for i in range(n_words // 8)
        )
        + "."
    )


A = make_sentence(1)
B = make_sentence(2)
C = make_sentence(3)
NOISE = make_sentence(4, 16)
LINKS = "".join(
    f'<li><a href="/{word}">{word}, {word} and more</a>'
    for word in generate_words(5, 30)
)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
COMMENTS = "".join(
    f'<div class="item"><p>{make_sentence(10 + i)}</p><p>Agreed.</p></div>'
    for i in range(12)
)
PAGES = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article><footer>{NOISE}</footer>",
    "named": f'<div id="cookieNotice"><p>{NOISE}</div><div class="post">{BODY}</div><div class="side_bar"><p>{NOISE}',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div>"
    f"<div><h3>More</h3><p>{NOISE}</div></div><div>Us</div>",
    "long comments": f'<div class="entry">{BODY}</div><section id="comments">{COMMENTS}</section>',
    "furniture inside": f'<article><p>{A}<div class="ad">{NOISE}</div><p>{B}<aside>{NOISE}</aside><ul>{LINKS}</ul>'
    f'<form><p>{NOISE}</p></form><p hidden>{NOISE}<p>{C}<div class="post-comments">{COMMENTS}</div></article>',
    "siblings": f'<div><div><p>{A}<p>{B}</div><div class="promo">{NOISE}</div><p>{C}</p></div>',
    "wrapped paragraphs": f"<div>{''.join(f'<div><p>{text}</p></div>' for text in (A, B, C))}</div><div>Imprint</div>",
    "table layout": f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br><br>{C}<tr><td>Imprint of the site</table>",
    "line breaks": f"<div>Welcome</div><div>{A}<br>{B}<br/>{C}</div><div>{make_sentence(6, 8)}</div>",
    "wrapping form": f'<form><div class="layout-sidebar"><div>{BODY}</div>'
    f'<div class="sidebar">{COMMENTS}</div></div></form>',
    "raw text": f'<title>{NOISE}</title><SCRIPT>a<b;"</p>"</script ><!-- <p>{NOISE} -->'
    f'<div title="a>b">{BODY}<style>p{{}}',
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_every_layout(name):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{PAGES[name]}") == f"{A} {B} {C}"
    )


def test_preserves_article_content_and_decodes_entities():
    html = f'<div class="ad">{A}</div><article><h1>A &amp; B</h1><p>w<b>or</b>d&#33;\n x&nbsp;&lt;p&gt; 1 < 2<br>y'
    html += '<ul><li>one<li><a href="#">two</a> three</ul><table><tr><td>c<td>d</table></article>'
    assert extract_page_text(html) == "A & B word! x <p> 1 < 2 y one two three c d"


def test_selects_first_container_on_tie():
    template = (
        "<div><div><div><article><p>{}</p></article><p><a>more</a></div></div></div>"
    )
    assert (
        extract_page_text(template.format("One, two.") + template.format("Six, ten."))
        == "One, two."
    )


@pytest.mark.parametrize("opening", ["<div>", "<b><p>", "<span></div>", "<i x='"])
def test_deeply_nested_or_malformed_pages_are_fully_parsed(opening):
    assert extract_page_text(f"{opening}word, " * 20_000 + "end").endswith(
        "end"
    ) or opening.endswith("'")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div",
                "a",
                "td",
                " ",
                "=",
                '"',
                "<!--",
                "&",
                "#",
                "x",
                "/",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_existing_text_column(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "Bare words", None),
        *[(3, f"<nav>{A}</nav>", "old")] * 2,
    ]
    extracted = extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string, text string").coalesce(
            2
        )
    )
    assert sort_rows(extracted.collect()) == sort_rows(
        [(1, ""), (2, ""), (None, "Bare words"), (3, ""), (3, "")]
    )
