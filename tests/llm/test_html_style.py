"""Tests for CSS handling and list numbering, using synthetic HTML pages."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.html_text import render

BODY = '<p>one <span id="x" class="ad wide">two</span> three'
SHOWN, HIDDEN = "one two three", "one three"


def extract_text(html):
    return render(html)[1]


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        (".ad{display:none}", HIDDEN),
        ("#x { VISIBILITY : Hidden }", HIDDEN),
        ("b, SPAN.wide.ad {color:red; display:none}", HIDDEN),
        (".ad{display:none", HIDDEN),
        ("<!-- @import 'a;b'; .ad{content:'}'; display:none} -->", HIDDEN),
        (".AD, .ad.narrow, b.ad, #ad {display:none}", SHOWN),
        ("/* .ad{display:none} */", SHOWN),
        (".ad::after{display:none}", SHOWN),
    ],
)
def test_rule_hides_only_matching_elements(sheet, expected):
    assert extract_text(f"<style>{sheet}</style>{BODY}") == expected


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        (".ad{display:none} .wide{display:inline}", SHOWN),
        (".wide{display:inline} .ad{display:none}", HIDDEN),
        ("#x{display:none} span.ad.wide{display:inline}", HIDDEN),
        ("span{display:none !important} #x{display:inline}", HIDDEN),
        (".ad{display:none; display:inline}", SHOWN),
        ("p{visibility:hidden} .ad{visibility:visible}", "two"),
    ],
)
def test_cascade_resolves_by_importance_then_specificity_then_order(sheet, expected):
    assert extract_text(f"<style>{sheet}</style>{BODY}") == expected


def test_inline_style_overrides_rules_unless_important():
    body = '<b id="x" style="display:inline">word</b>'
    assert extract_text("<style>#x{display:none}</style>" + body) == "word"
    assert extract_text("<style>b{display:none!important}</style>" + body) == ""


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        ("@media screen, print {.ad{display:none}}", HIDDEN),
        ("@media print {.ad{display:none}}", SHOWN),
        ("@media print {b{color:red}} .ad{display:none}", HIDDEN),
        (".ad{display:none} @media print {.ad{display:block}}", HIDDEN),
        (".ad{display:none} p:hover .ad{display:block}", HIDDEN),
        ("@media screen and (max-width:9em) {.ad{display:none}}", SHOWN),
        (".ad{display:none} @media (min-width:9em) {.ad{display:block}}", SHOWN),
        ("nav .ad{display:none}", SHOWN),
        ("nav { .ad{display:none} }", SHOWN),
        ("b:not(.a, .ad, .c){display:none}", SHOWN),
        (".ad{display:none} p > .ad{display:block}", SHOWN),
    ],
)
def test_preserves_text_when_rule_match_is_ambiguous(sheet, expected):
    assert extract_text(f"<style>{sheet}</style>{BODY}") == expected


def test_stylesheet_applies_at_any_position_unless_inert():
    sheet = "<style>.ad{display:none}</style>"
    assert extract_text(BODY + sheet) == HIDDEN
    assert extract_text(BODY + sheet.replace("<style", '<style media="print"')) == SHOWN
    for inert_wrapper in (
        "<template>{}</template>",
        "<noscript>{}</noscript>",
        "<!-- {} -->",
    ):
        assert extract_text(inert_wrapper.format(sheet) + BODY) == SHOWN


def test_styles_control_line_breaks_and_whitespace():
    sheet = "<style>.line{display:block} code{white-space:pre} pre{white-space:normal}</style>"
    assert extract_text(sheet + '<i class="line">a</i><i class="line">b</i>') == "a\nb"
    assert (
        extract_text(sheet + "<code>a\n  b</code><pre>c\n  d</pre>") == "a\n  b\n\nc d"
    )


@pytest.mark.parametrize(
    ("attributes", "labels"),
    [
        ('type="a" start="26"', "z aa ab"),
        ('type="A" start="0"', "0 A B"),
        ('type="i" start="3"', "iii iv v"),
        ('type="I" start="3998"', "MMMCMXCVIII MMMCMXCIX 4000"),
        ("reversed", "3 2 1"),
        ('reversed start="1"', "1 0 -1"),
    ],
)
def test_ordered_list_numbering_respects_attributes(attributes, labels):
    lines = extract_text(f"<ol {attributes}><li>x<li>x<li hidden>y<li>x</ol>").split(
        "\n"
    )
    assert lines == [f"{label}. x" for label in labels.split()]


def test_selector_matching_is_not_quadratic():
    indices = range(20_000)
    sheet = "".join(f".item.n{i}{{display:none}}" for i in indices[1:])
    body = "".join(f'<b class="item n{i}">{i}</b>' for i in indices)
    start_time = time.process_time()
    assert extract_text(f"<style>{sheet}</style>{body}") == "0"
    assert time.process_time() - start_time < 15


@given(
    st.lists(
        st.sampled_from([*"{};:,.#*'\"\\( ", "/*", "@media ", "b", "display:block"])
    )
)
def test_malformed_stylesheet_without_hiding_rules_preserves_words(fragments):
    assert (
        extract_text(f"<style>{''.join(fragments)}</style>{BODY}").split()
        == SHOWN.split()
    )
