"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, and again after deobfuscation. Matches from the second pass are mapped
back, so all spans are code point offsets into the original text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from mastbook.llm.deobfuscation import normalise
from mastbook.llm.documents import map_text_batches

PII_KINDS = ("email", "ip", "card", "phone")

# Emails are matched outwards from the @, and IP addresses only from the start of a number.
# This finds the leftmost matches in linear time, even on long runs of letters or digits.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = regex.compile(r"[A-Za-z0-9._%+-]+", regex.REVERSE)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = (
    "pii array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match at ``start:end``. ``disguised`` means it was only found after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def with_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column of spans, sorted by start, then kind (in ``PII_KINDS`` order), then end.

    Spans of different kinds may overlap, as may obfuscated and plain spans. Null and empty texts
    have no spans. Runtime is linear in text length. Each input row is returned once with its other
    columns unchanged; an existing ``pii`` column is replaced.
    """

    def find_batch_spans(texts: pa.Array) -> list:
        return [pa.array(map(find_spans, texts.to_pylist()), pa.list_(_SPAN_TYPE))]

    return map_text_batches(docs, find_batch_spans, _SPANS_SCHEMA)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [pa.array(map(redacted, texts.to_pylist()), pa.string())]

    redacted_docs = map_text_batches(
        docs.select(struct("*").alias("document"), "text"),
        redact_batch,
        "masked string",
    )
    text = when(col("document.text").isNotNull(), col("masked"))
    return redacted_docs.select(
        col("document").withField("text", text).alias("row")
    ).select("row.*")


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in ``text``."""
    plain_matches = set(_find_identifiers(text))
    normalised, deobfuscated_matches = normalise(text), set()
    if normalised.steps:
        matches = _find_identifiers(normalised.text)
        deobfuscated_matches = {
            (kind, *normalised.source_span(start, end)) for kind, start, end in matches
        }
    spans = [
        Span(*span, disguised=span not in plain_matches)
        for span in plain_matches | deobfuscated_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def redacted(text: str) -> str:
    """Return ``text`` with its PII replaced by placeholders."""
    parts, last_end = [], 0
    for span in find_spans(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping any that fail validation."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield "email", local_part.start(), last_end
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
