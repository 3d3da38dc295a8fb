"""Tests for HTML text extraction. The inline pages, including the malformed ones, are synthetic."""

import random
import re
from collections import Counter
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthgrid.llm.html_layout import Layout
from hearthgrid.llm.html_text import page_texts, with_visible_text
from hearthgrid.llm.html_tree import Page
from tests.llm.corpus import read_rows, table, with_colliding_columns

RENDERINGS = {
    # Whitespace
    "<h1>Title</h1><p>one\n  <b>bold</b>ly<p>two<br>three<div>a</div><div>b</div>": (
        "Title\n\none boldly\n\ntwo\nthree\n\na\nb"
    ),
    "a <i> b </i> c&nbsp;&nbsp;d &amp; &#x41;&shy;e": "a b c  d & Ae",
    "<p></p><div><p>only</p></div><p> </p>": "only",
    "x<pre>\n  keep\n\n <b>this</b></pre>y": "x\n\n  keep\n\n this\n\ny",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<div style='display:inline'>a</div>b<span style='display: block'>c</span>": "ab\nc",
    # Lists
    "<ul><li>a<li>b<ol start=9><li>c<br>more<li>d<li value=2>e</ol><li>f</ul>": (
        "- a\n- b\n  9. c\n     more\n  10. d\n  2. e\n- f"
    ),
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote><p>a<p>b</blockquote>": "term\n  meaning\nother\n\n  a\n\n  b",
    # Tables
    "<table><caption>Stock</caption><tr><th>Name<th>N<tr><td>longer name<td align=right>7<tr><td>漢字<td>100</table>": (
        "Stock\nName         N\nlonger name    7\n漢字         100"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<tr><td>one<br>two<td><td>z</table>after": (
        "a    b  c\n     wide cell\none     z\ntwo\n\nafter"
    ),
    "<table>stray<tr><td><table><tr><td>a<td>b</table><td>c</div></table><td>d": "stray\na  b  c\n\nd",
    # Visibility
    "<head><title>t</title><script>'</p>'</script><meta charset=x>shown<!-- no --><template><p>no</template>": "shown",
    "a<p hidden>no<p>b<span style='color:red; DISPLAY: none !important'>no</span>": "a\n\nb",
    "<div style='visibility:hidden'>no <i style='visibility:visible'>yes</i></div><b style=opacity:0>no</b>": "yes",
    "<p style='font-size:0px'>no <i style='font-size:0.5em'>yes</i>": "yes",
    "<p class='x ad'>no<p id=g>no<p class=m>yes<style>/* } */.ad,p#g{display:none}@media print{.m{display:none}}": (
        "yes"
    ),
    "<details><summary>more</summary>no<p>no</details><details open>yes</details><dialog>no</dialog>": "more\nyes",
    "<ul><li hidden>no<li>yes</ul><table><tr hidden><td>no<tr><td>too</table>": "- yes\n\ntoo",
    "Name<input value='Jo Doe'><input type=HIDDEN value=no><input type=submit value=Send>": "Name Jo Doe Send",
    # Misnested tags
    "<p><b hidden>no<p>also</b>yes<ul><li><i hidden>no<li>no</ul></i>too": "yes\n\ntoo",
    "<table><td><b hidden>no<td>yes</table><p><a hidden>no</p><a>too": "yes\n\ntoo",
    "<b>one<p>two</b> three</p>1 < 2": "one\n\ntwo three\n\n1 < 2",
}
TAGS = "p div b a li ul ol table tr td th tbody caption h1 pre dd br select option button blockquote".split()


@pytest.mark.parametrize(("html", "text"), RENDERINGS.items())
def test_text_matches_browser_rendering(html, text):
    assert Layout(Page(html)).text == text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = Layout(Page("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))).text
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/![]-&#;='\" x9",
                "<![",
                "<td colspan=",
                "<style>",
                "{",
                "}",
                "<ol start=",
            ]
        )
    )
)
def test_arbitrary_input_parses_without_error(fragments):
    assert isinstance(Layout(Page("".join(fragments))).text, str)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><tr><td>", "<td colspan=999 rowspan=999>"]
)
def test_extreme_nesting_and_width_preserve_all_text(opening):
    assert Layout(Page("<table>" + f"{opening}word " * 2000)).text.count("word") == 2000


@pytest.mark.parametrize("opening", ["<font>", "<div>", "<table><td>"])
def test_rendering_is_independent_of_nesting_depth(opening):
    page = "<div hidden><p>secret</div><table><tr><td>12<td>34<tr><td>56<td>78</table><ol><li>a<li>b</ol>"
    assert {Layout(Page(opening * depth + page)).text for depth in (5, 5000)} == {
        "12  34\n56  78\n\n1. a\n2. b"
    }


def test_wide_tables_preserve_rows_and_columns():
    assert (
        Layout(Page("<table>" + f"<tr>{'<td>x' * 650}" * 2)).text.splitlines()
        == ["  ".join("x" * 650)] * 2
    )
    wide_cell_page = Page(f"<table><tr><td>{'x' * 100}<td>a<tr><td>x<td>b")
    assert [len(line) for line in Layout(wide_cell_page).text.splitlines()] == [
        103,
        103,
    ]
    assert [
        len(line) for line in Layout(wide_cell_page, widest_column=10).text.splitlines()
    ] == [103, 13]


def random_block(
    rng: random.Random, depth: int, in_list: bool = False
) -> tuple[str, list[str]]:
    """Return random HTML with optional end tags omitted, and its expected text lines.

    A leading or trailing empty line represents a margin.
    """

    def generate_children(within_list: bool = in_list) -> tuple[str, list[str]]:
        children = [
            random_block(rng, depth - 1, within_list) for _ in range(rng.randint(1, 3))
        ]
        text = re.sub(
            "\n{3,}", "\n\n", "\n".join(line for _, lines in children for line in lines)
        )
        return "".join(html for html, _ in children), text.strip("\n").split("\n")

    tag = rng.choice(["p", "div", *["ol", "ul", "blockquote", "table"] * bool(depth)])
    if tag in ("p", "div"):
        word = "w" * rng.randint(1, 6)
        margin = [""] * (tag == "p")
        return f"<{tag}> {word}\n<b>in<i hidden>no</i>line</b> </{tag}>", [
            *margin,
            f"{word} inline",
            *margin,
        ]
    if tag == "blockquote":
        html, lines = generate_children()
        return f"<blockquote>{html}</blockquote>", [
            "",
            *(f"  {line}".rstrip() for line in lines),
            "",
        ]
    if tag == "table":
        rows = [[generate_children(), generate_children()] for _ in range(2)]
        width = max(len(line) for (_, lines), _ in rows for line in lines)
        pairs = [
            pair
            for (_, left), (_, right) in rows
            for pair in zip_longest(left, right, fillvalue="")
        ]
        html = "".join(f"<tr><td>{left}<td>{right}" for (left, _), (right, _) in rows)
        return f"<table>{html}</table>", [
            "",
            *(f"{left:{width}}  {right}".rstrip() for left, right in pairs),
            "",
        ]
    items = [generate_children(True) for _ in range(2)]
    margin = [""] * (not in_list)
    rendered = []
    for marker, (_, lines) in zip(["1. ", "2. "] if tag == "ol" else ["- "] * 2, items):
        rendered += [
            marker + lines[0],
            *((" " * len(marker) + line).rstrip() for line in lines[1:]),
        ]
    return f"<{tag}>{''.join(f'<li>{html}' for html, _ in items)}</{tag}>", [
        *margin,
        *rendered,
        *margin,
    ]


def test_generated_pages_match_expected_layout():
    for seed in range(300):
        html, lines = random_block(random.Random(seed), depth=3)
        assert Layout(Page(html)).text == "\n".join(lines).strip("\n"), html


@pytest.mark.parametrize(
    "unclosed", ["<a x='", "<!--", "<a ", "<![", "<script>", "<p x=" + "y" * 9]
)
def test_unterminated_markup_parses_in_linear_time(unclosed):
    assert (
        Layout(Page(f"text &#{'9' * 5000};" + unclosed * 200_000)).text == "text \ufffd"
    )


def test_handles_null_empty_and_large_pages(spark, plan):
    htmls = [None, "", "<title> A \n b </title>x", "<p>word " * 50_000 + "end"]
    pages = with_colliding_columns(
        table(spark, "pages", [(None, None, html) for html in htmls] * 2),
        "text",
        "page",
    )

    texts = with_visible_text(pages)

    assert (
        plan(texts).count("ArrowEvalPython") == 1
        and with_visible_text(pages.limit(0)).isEmpty()
    )
    expected = zip(
        htmls,
        [None, None, "A b", None],
        ["", "", "x", "word\n\n" * 49_999 + "word end"],
    )
    assert Counter(texts.select("html", "title", "text").collect()) == dict.fromkeys(
        expected, 2
    )


def test_sample_pages_keep_content_and_drop_scripts_and_styles(spark, sample_dir):
    texts = {row.page_id: row.text for row in page_texts(spark, sample_dir).collect()}
    assert len(texts) == len(read_rows(sample_dir, "pages"))
    assert all(
        "©" in text and "track(" not in text and "margin:" not in text
        for text in texts.values()
    )


@pytest.mark.parametrize(
    ("sheet", "body", "text"),
    [
        (
            ".tab{display:none} .tab.open{display:block}",
            "<p class=tab>a<p class='open tab'>b",
            "b",
        ),
        (".x{display:none} .y{display:block}", "<p class='y x'>a<p class=x>b", "a"),
        (
            "#top{display:block} p.x.y{display:none}",
            "<p id=top class='x y'>a<p class='x y'>b",
            "a",
        ),
        (".x{display:none !important}", "<p class=x style='display:block'>a<p>b", "b"),
        ("#top{display:none}", "<p id=top style='display:block'>a", "a"),
        (
            "NAV .sub{display:none}",
            "<nav><b><i class=sub>a</i>b</b></nav><i class=sub>c</i>",
            "b\nc",
        ),
        (
            "div>b i{display:none}",
            "<div><b><u><b><i>a</i></b></u></b><u><b><i>b</i></b></u></div>",
            "b",
        ),
        (
            ".dark > body.home > p{display:none}",
            "<html class=dark><body class=home><p>a</p><div><p>b",
            "b",
        ),
        ("p:hover, p[lang], p + p{display:none}", "<p>a", "a"),
        (
            "body{display:none} div *{display:block}",
            "<div><b>a</b><b>b</b><script>c</script></div>",
            "a\nb",
        ),
        (
            "@media print, only screen {.x{display:none}} p{opacity:1}",
            "<p class=x>a<p>b",
            "b",
        ),
        (
            "@media (max-width:600px){p{display:none}} @media (min-width:48em){i{display:none}}",
            "<p>a<i>b</i>",
            "a",
        ),
        (
            "@media not print{@media all{i{display:none}}} @media print{@media all{p{display:none}}}",
            "<p>a<i>b",
            "a",
        ),
        ("<!-- .x{display:none} -->", "<p class=x>a<p>b", "b"),
    ],
)
def test_css_rules_cascade_by_importance_specificity_and_order(sheet, body, text):
    assert Layout(Page(f"<style>{sheet}</style>{body}")).text == text


def test_descendant_selectors_are_checked_only_under_matching_ancestors():
    # Checking every rule against every paragraph would take 400 million steps.
    sheet = "".join(f".c{i} p{{display:none}}" for i in range(20_000))
    page = f"<style>{sheet}</style><div class=c7><p>hidden</div>{'<p>a' * 20_000}"
    assert Layout(Page(page)).text.split() == ["a"] * 20_000


@pytest.mark.parametrize(
    ("attributes", "markers"),
    [
        ("type=a start=25", "y. z. aa."),
        ("type=I start=1993", "MCMXCIII. MCMXCIV. MCMXCV."),
        ("reversed", "3. 2. 1."),
        ("type=i reversed start=1", "i. 0. -1."),
    ],
)
def test_ordered_list_markers_respect_type_start_and_reversed(attributes, markers):
    assert (
        Layout(Page(f"<ol {attributes}><li>x<li hidden>x<li>x<li>x</ol>")).text.split()[
            ::2
        ]
        == markers.split()
    )
