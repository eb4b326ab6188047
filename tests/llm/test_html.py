import re

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.html_text import render

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n <b>t</b>wo <i> three </i></p><div>a</div><div>b</div>": (
        "Top\n\none two three\n\na\nb"
    ),
    "a<br>b<br/><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p>one<p><b>two<div>three</div>four": "one\n\ntwo\n\nthree\nfour",
    "x<pre>\n a  b\n\n  <b>c</b></pre>y": "x\n\n a  b\n\n  c\n\ny",
    "&lt;p&gt; &amp;amp; &copy &#x1F600; a&nbsp;&nbsp;b 1 < 2 <3": "<p> &amp; © 😀 a  b 1 < 2 <3",
    "<a title='a > b' href=\"x>y\">link</a><!-- <p>no</p> --><?pi?><!-->!": "link!",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=1>f</ol><li><li><p>g</ul>after": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  1. f\n\n- g\n\nafter"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  meaning\nnext\n\n  said"
    ),
    "<table><caption>Stock<thead><tr><th>Item<th>N<tbody><td>Armchair<td>12<tr><td>東京<td>3": (
        "Stock\nItem     | N\nArmchair | 12\n東京     | 3"
    ),
    "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g<br>h</table>": (
        "a | bb | c\n  | d  | e\nf |    | g\n  |    | h"
    ),
    "<table>stray<tr><td><p>one<p>two<td><table><td>x<td>y</table></table>": (
        "stray\n\none\n\ntwo\n\nx | y"
    ),
    "<td>no</td> <tr>table": "no table",
    "<select><option>a<option>b</select><textarea><b>&lt;</textarea>": "a\nb\n<b><",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>p{}</style><meta name=no></head>yes",
    "<script>var no = '</p><!--';</SCRIPT >yes<script>no",
    "<div hidden><div>no</div>no</div>yes<!-- no",
    "<p style='color:red; DISPLAY : none !important'>no<p>yes",
    "<span style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</span>",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog><dialog open>yes",
    "<details>no<summary>yes</summary><p>no</details>",
    "<svg><title/><desc>no</desc><text>yes</text></svg><video><p>no</video>",
    "<img hidden alt=no><input type=hidden value=no>yes<a href='no",
    "<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>",
]
UNBALANCED_TAGS = [
    "<div>",
    "<b><p>",
    "<ul><li>",
    "<table><td>",
    "</i>",
    "<td colspan=999 rowspan=999>",
]
TAGS = "a b br caption dd div h1 li ol p pre table tbody td th tr ul".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_extracts_only_visible_text(html):
    assert render(html)[1] == "yes"


def test_extracts_first_page_title():
    page = "<svg><title>icon</title></svg><title> A &amp;\nB </title><title>C"
    assert render(page) == ("A & B", "")
    assert render("") == (None, "")


@examples(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=30
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("piece", [*UNBALANCED_TAGS, "&#" + "9" * 99])
def test_long_and_deeply_nested_pages_are_not_truncated(piece):
    assert (
        render("&#" + "9" * 5000 + "<table>" + f"{piece} word " * 5000)[1].count("word")
        == 5000
    )


def test_sample_pages_preserve_text_and_strip_markup(spark, small_source):
    for page in jobs.page_texts(spark, small_source).collect():
        assert page.text.startswith("- ") and "\n\n©" in page.text
        assert page.title in " ".join(page.text.split()) and "track(" not in page.text
