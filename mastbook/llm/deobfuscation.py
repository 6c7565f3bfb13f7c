"""Transducers that deobfuscate text and track character offsets back to the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
CONFUSABLES = dict(
    zip(
        "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。｡",
        "aeijopcsyxABEIJKMHOPCSTX" "aikvoptuABEZHIKMNOPTYX" "------..",
        strict=True,
    )
)
# The soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_DIGIT = f"(?:{'|'.join(DIGIT_NAMES)})"
_BRACKETED = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?"
_DOT = rf"(?:{_BRACKETED.format('dot|[.]')}| dot )"
# A bare "at" is only treated as @ when an obfuscated dot follows in the same domain name.
_AT = rf"{_BRACKETED.format('at|@')}| @ | at (?=[a-z0-9.-]++{_DOT}[a-z0-9])"
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII


class Edit(NamedTuple):
    """Maps the output span ``start:end`` to the input span ``source_start:source_end``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with the result of calling ``output`` on it."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the ordered list of edits."""
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text, with the edits from each transducer that changed it."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to the original text."""
        for edits in reversed(self.steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str) -> NormalisedText:
    """Normalise homoglyphs, then obfuscated "at" and "dot", then spelled-out digits and "plus"."""
    steps = []
    for transducer in _build_transducers():
        text, edits = transducer.apply(text)
        if edits:
            steps.append(edits)
    return NormalisedText(text, steps)


def _get_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``offset``."""
    n_preceding = bisect_right(edits, offset, key=lambda edit: edit.start)
    if n_preceding:
        edit = edits[n_preceding - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1


@cache
def _build_transducers() -> list[Transducer]:
    homoglyphs = _build_homoglyph_map()
    # A Basic Multilingual Plane (BMP) character class compiles to a lookup table. Other characters
    # are rare, so match them as one range and check them against `homoglyphs`.
    bmp_chars = "".join(char for char in homoglyphs if char <= "\uffff")
    return [
        Transducer(
            re.compile(f"[{bmp_chars}\U00010000-\U0001ffff]"),
            lambda m: homoglyphs.get(m[0], m[0]),
        ),
        Transducer(re.compile(_AT, _IGNORE_CASE_FLAGS), lambda _: "@"),
        Transducer(
            re.compile(rf"{_DOT}(?=[a-z0-9])", _IGNORE_CASE_FLAGS), lambda _: "."
        ),
        Transducer(
            re.compile(
                rf"(?u:\b)({_DIGIT})(?u:\b)(?:[ -](?={_DIGIT}\b))?", _IGNORE_CASE_FLAGS
            ),
            lambda match: str(DIGIT_NAMES.index(match[1].lower())),
        ),
        Transducer(re.compile(r"\bplus ?(?=[0-9])", _IGNORE_CASE_FLAGS), lambda _: "+"),
    ]


def _build_homoglyph_map() -> dict[str, str]:
    """Map confusables, Unicode digits and NFKC variants to ASCII, and invisible characters to ''."""
    ascii_map = {}
    for char in map(chr, range(0x80, 0x20000)):
        normalised = (
            str(int(char)) if char.isdecimal() else unicodedata.normalize("NFKC", char)
        )
        if len(normalised) == 1 and normalised.isascii():
            ascii_map[char] = normalised
    return ascii_map | CONFUSABLES | dict.fromkeys(INVISIBLE_CHARS, "")
