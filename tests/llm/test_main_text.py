"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.main_text import ExtractionConfig, extract_main_text
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import generate_text, add_conflicting_columns

main_text = ExtractionConfig().main_text

ONE, TWO, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
BODY = f"<p>{ONE}</p><h2>Part</h2><p>{TWO}<p>End"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><!-- {OTHER} -->
        <main><article><header><h1>Title</h1></header><section>{BODY}</section>
        <aside><p>{OTHER}</p></aside><footer>Filed under news.</footer></article></main>
        <form><p>{OTHER}</p><input><button>Send</button></form><footer>{OTHER}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="page with-sidebar">
        <div id="cookieNotice">{OTHER}</div><div class="post"><h1>Title</h1><div class="text">{BODY}
        <div class="ad-slot">{OTHER}</div></div></div>
        <div class="right sidebar">Short, too.</div>""",
    "long comments": f"""<div><h1>Title</h1>{BODY}</div>
        <div id="comments">{f"<article><p>{OTHER}</p></article>" * 20}</div>""",
    "unnamed": f"""<div><div><ul>{LINKS}</ul></div><div>Buy now, pay later!</div>
        <div><h1>Title</h1>{BODY}</div><div><h3>More</h3><p>A teaser, in brief.</p></div></div>""",
    "meaningless names": f"""<div class="x1"><p>We use cookies. Fine?</p></div>
        <div class="x2"><h1>Title</h1>{BODY}</div><div class="x3"><p>Imprint, terms.</p></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><p>Hello, guest.<td><h1>Title</h1>{BODY}
        <tr><td>Imprint, terms.</table>""",
    "inside a form": f"<form><nav>Home</nav><div><h1>Title</h1>{BODY}</div></form>",
    "hidden": f"""<h1>Title<span hidden>a<span>b</span>c</span></h1>{BODY}
        <div style="display: none"><p>{OTHER}</p></div><noscript><p>{OTHER}</p></noscript>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == [
        "Title",
        ONE,
        "Part",
        TWO,
        "End",
    ]


def test_handles_html_entities_whitespace_inline_markup_and_short_lists():
    page = f"""<article><p>  A&amp;B &lt;p&gt;\n\t&#233;<b>t</b>&eacute;<br>on
        <a href="x">a link</a>.<p>{ONE}<ul><li>one<li>two</ul>
        <table><tr><td>cell<td>3</table><p><a href="y">All link</a>"""
    expected = ["A&B <p> été on a link.", ONE, "one", "two", "cell", "3", "All link"]
    assert main_text(page).split("\n\n") == expected


def test_prefers_short_article_over_longer_boilerplate():
    page = f'<div class="ad">{OTHER}</div><article><h1>Hi</h1><p>Yes</article><footer>{OTHER}'
    assert main_text(page) == "Hi\n\nYes"


def test_handles_deep_nesting_oversized_entities_and_unterminated_tags():
    assert main_text("<div>" * 30_000 + "Deep." + "</span>" * 30_000) == "Deep."
    assert main_text("&#" + "9" * 5000 + "; open" + "<a b='" * 100_001) == "\ufffd open"


FRAGMENTS = "< > </ <p> </p> <div <li> <a <![ <!-- &# ; = ' x <td> <svg/>".split()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_returns_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


def test_handles_edge_case_rows_long_page_and_empty_table(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "é🙂")] * 2,
        (3, "u", "<nav>Home</nav>"),
    ]
    rows.append((4, "u", f"<p>{ONE}" * 5000))
    long_text = "\n\n".join([ONE] * 5000)
    assert_rows(
        extract_main_text(
            add_conflicting_columns(
                literal_table(spark, rows, schema), "text", "n_chars"
            )
        ),
        [
            *[
                (1, None, "", 0),
                (None, "u", "", 0),
                (2, "u", "é🙂", 2),
                (2, "u", "é🙂", 2),
            ],
            *[(3, "u", "", 0), (4, "u", long_text, len(long_text))],
        ],
    )
    assert extract_main_text(literal_table(spark, [], schema)).isEmpty()
