"""Tests for HTML text extraction. The pages are synthetic, and many are deliberately malformed."""

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtrail.llm import queries
from termtrail.llm.html_text import extract_text, render
from tests.support import load, physical_plan, rows

PAGES = {
    "<h1>A  title</h1><p>one\n<b>t</b>wo<p>three<div>a</div><div>b": (
        "A title\n\none two\n\nthree\n\na\nb"
    ),
    "a<br>b<br><br>c<br><p>d</br>e</p>f</p>g": "a\nb\n\nc\n\nd\ne\n\nf\n\ng",
    "<b><p>bold</b> plain</p>after": "bold plain\n\nafter",
    "&lt;a&gt; &amp &#x41;&nbsp;&nbsp;b 1 < 2": "<a> & A  b 1 < 2",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e</ol><li>f</ul>g": (
        "* a\n* b\n  c\n  9. d\n  10. e\n* f\n\ng"
    ),
    "<dl><dt>term<dd>gloss<dt>next</dl><blockquote>q": "term\n    gloss\nnext\n\n    q",
    "x<pre>\n a  b\n\n  c</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<title>t</title><script>a='</p><p>'</script><!-- <p>c --><template><p>t</template>x": "x",
    "<p hidden>a<p style='color:red; DISPLAY: None'>b<p>c<dialog>d</dialog>": "c",
    "a<span style='visibility:hidden'>b<i style='visibility:visible'>c</i></span>": "a c",
    "<p class='a x'>1<p id=y>2<p class=z>3"
    "<style>.x,#y{display:none}@media print{.z{display:none}}": "3",
    "<details><summary>s</summary>no</details><details open>yes</details>": "s\nyes",
    "<ul><li style='display:inline'>a<li style='display:inline'>b": "a b",
    "<a title='x>y' href=z>link</a><svg><path/><text>drawn</text></svg><a href='cut": "linkdrawn",
    "<table><caption>C<tr><th>name<th>n<tr><td>x<td align=right>1<tr><td>日本語<td>200": (
        "C\nname    n\nx         1\n日本語  200"
    ),
    "<table><td rowspan=2>tall<td>a<br>bb<td>c<tr><td colspan=2>wide cell<td>d</table>after": (
        "tall  a   c\n      bb\n      wide cell  d\n\nafter"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><tr hidden><td>no": (
        "stray\na  b   c\n   dd  e"
    ),
    "<div><table><tbody><td>a</div>b<td hidden>no<td>c<tfoot><td>d": "ab  c\nd",
}
TAGS = "p div b li ul ol table tr td th tbody caption pre br h1 a dd form span option".split()


@pytest.mark.parametrize("html", PAGES)
def test_renders_expected_layout(html):
    assert render(html) == PAGES[html]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS), st.booleans())
    )
)
def test_malformed_html_renders_each_visible_word_once(tags):
    html = "".join(
        f"<{slash}{tag}>" + f"w{n};" * has_text
        for n, (slash, tag, has_text) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+;", render(html))) == sorted(
        re.findall(r"w\d+;", html)
    )


@pytest.mark.parametrize(
    "tags", ["<div>", "<table><td>", "<td colspan=999>", "<ul><li>", "</b>"]
)
def test_long_and_deeply_nested_pages_are_not_truncated(tags):
    assert render("<table>" + f"{tags}x" * 10_000).count("x") == 10_000


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<b><div>"])
@pytest.mark.parametrize("depth", [127, 128, 3000])
def test_handles_hidden_elements_ordered_lists_and_tables_at_any_depth(opening, depth):
    assert render(opening * depth + "<div hidden><p>x</p></div>y") == "y"
    assert render(opening * depth + "<ol start=3><li>a<li>b</ol>") == "3. a\n4. b"
    assert (
        render(opening * depth + "<table><td>a<td>b<tr><td>ccc<td>d")
        == "a    b\nccc  d"
    )


def test_deeply_nested_lists_and_tables_keep_their_layout():
    assert render("<ol><li>x" * 600) == "\n".join(
        "   " * n + "1. x" for n in range(600)
    )
    assert render("<table><td>a<td>x" * 600) == "\n\n".join(
        "   " * n + "a  x" for n in range(600)
    )


@pytest.mark.parametrize(
    "piece", ["<a b='", "<!--", "<a", "<![", "<style>{", "&#9", "9"]
)
def test_handles_unterminated_markup(piece):
    assert render("x &#" + piece * 100_000).startswith("x")


def test_extract_text_handles_edge_cases_without_shuffle(spark):
    pages = [(None, None, "old"), (1, "", "old"), (2, "<p>a", None), (2, "<p>a", None)]
    result_df = extract_text(
        spark.createDataFrame(pages, "page_id long, html string, text string")
    )
    assert rows(result_df.drop("html")) == [(1, ""), (2, "a"), (2, "a"), (None, None)]
    assert rows(extract_text(result_df.limit(0))) == []
    assert "Exchange" not in physical_plan(result_df)


class VisibleTextParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.text, self._hidden = "", False
        self.feed(html + "<p>")

    def handle_starttag(self, tag, attrs):
        self.text += "*" * (tag == "li")
        self._hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self._hidden = False

    def handle_data(self, data):
        self.text += "" if self._hidden else "".join(data.split())


def test_sample_page_text_matches_stdlib_parser(spark, sample_dir):
    text_by_id = {
        row.page_id: row.text for row in queries.html_text(spark, sample_dir).collect()
    }
    for page in load(sample_dir, "pages"):
        assert (
            "".join(text_by_id[page.page_id].split())
            == VisibleTextParser(page.html).text
        )
