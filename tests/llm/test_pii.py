"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastbook.llm.pii import find_spans, redact_pii, redacted, with_pii
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_edge_case_rows,
)


def passes_luhn(digits):
    doubled = [
        int(d) * (1 + position % 2) for position, d in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


PII_FRAGMENTS = [
    *"a@.+- (1é🙂",
    "b.c",
    "a@b",
    "255",
    "256",
    "007",
    "1.2.",
    "+1 555",
    "4111 1111 1111 1111",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*PII_FRAGMENTS, " dot ", "[at]", "one", "\u200b"]), max_size=14
    )
)
def test_unobfuscated_spans_equal_leftmost_regex_matches(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_spans(text) if not span.disguised] == plain_spans(
        text
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo dot doe AT mail DOT example DOT org"),
        ("email", "jo(at)example(.)org"),
        ("email", "jо＠ехаmple．org"),
        ("email", "jo\u200b@exam\u00adple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏 １１１１–1111–1111"),
        ("phone", "plus one (five five five) 555 zero one nine nine"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"🙂 two ｗords\u200b, then: {disguise}, and nine more"
    (span,) = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "someone ate at nine",
        "a dot on version 1.2.3",
        "Москва 2018",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize("run", ["a", "7", "0.", "a@", " at a", "one ", "+1"])
def test_long_repetitive_input_takes_linear_time(run):
    assert find_spans(run * 100_000 + ", jo@example.org")[-1].kind == "email"


def test_overlapping_spans_merge_into_one_placeholder():
    assert redacted("to jo@192.0.2.1 or +1 555 555 0199.") == "to [EMAIL] or [PHONE]."


def test_handles_edge_case_rows(spark):
    assert all(
        row.pii == []
        for row in collect_edge_case_rows(
            with_pii(make_edge_case_documents(spark, "pii")), "pii"
        )
    )
    collect_edge_case_rows(redact_pii(make_edge_case_documents(spark)))
    assert (
        with_pii(make_documents(spark, [])).isEmpty()
        and redact_pii(make_documents(spark, [])).isEmpty()
    )


def test_detects_and_redacts_pii_in_dataframe(spark):
    docs = make_documents(spark, ["🙂 jo@example.org, jo at example dot org"])
    assert with_pii(docs).first().pii == [
        ("email", 2, 16, False),
        ("email", 18, 39, True),
    ]
    assert redact_pii(docs).first() == (0, "🙂 [EMAIL], [EMAIL]")
