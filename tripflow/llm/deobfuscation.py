"""Deobfuscate addresses and numbers in text, tracking character offsets back to the original."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter
from urllib.parse import unquote

# Maps Cyrillic letters, Greek letters and Unicode punctuation to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅ", "aeopcyxijsdqwABEKMHOPCTXIJS")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict(zip("。‐‒–−", ".----")),
}

# The names of 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
REPEAT_COUNTS = {"double": 2, "triple": 3}

# Only treated as numeric next to an unambiguous digit name: "un" is also the French article.
AMBIGUOUS_WORDS = {"un", "oh", "plus", *REPEAT_COUNTS}

# Letters commonly substituted for digits within a number.
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")


@dataclass(frozen=True)
class Alignment:
    """Offset mapping for one rewrite: ordered edits as ``(new_start, new_end, old_start, old_end)``."""

    edits: list[tuple[int, int, int, int]]

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        num_edits = bisect_right(self.edits, position, key=itemgetter(0))
        _, end, old_start, old_end = (
            self.edits[num_edits - 1] if num_edits else (0, 0, 0, 0)
        )
        if position < end:
            return old_start, old_end
        return old_end + position - end, old_end + position - end + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


@dataclass(frozen=True)
class Transducer:
    """A regex substitution that records the offsets of its edits."""

    pattern: re.Pattern
    replace: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = self.replace(match[0])
            if replacement != match[0]:
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), Alignment(edits)


def _normalise_character(character: str) -> str:
    """Return a character's ASCII equivalent if it has one. Drop invisible characters and leave the rest unchanged."""
    if unicodedata.category(character) == "Cf":
        return ""
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    normalised = unicodedata.normalize("NFKC", character)
    normalised = HOMOGLYPHS.get(normalised, normalised)
    return normalised if normalised.isascii() else character


def _words_to_digits(spelled: str) -> str:
    """Convert consecutive digit names to digits, e.g. "plus four double two" to "+422"."""
    words = re.split("[ -]", spelled.lower())
    if set(words) <= AMBIGUOUS_WORDS:
        return spelled
    repeats = (REPEAT_COUNTS.get(prev_word, 1) for prev_word in [None, *words])
    return "".join(
        DIGITS.get(word, "+") * count
        for word, count in zip(words, repeats)
        if word not in REPEAT_COUNTS
    )


def _letters_to_digits(group: str) -> str:
    return group if group.isalpha() else group.translate(DIGIT_HOMOGLYPHS)


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_FLAGS = re.ASCII | re.IGNORECASE
_LETTER = "[a-zÀ-ɏ]"
_DIGIT_NAME = (
    rf"(?:(?:{'|'.join(REPEAT_COUNTS)})[ -])?(?:{'|'.join(DIGITS)})(?!{_LETTER})"
)
_DIGIT_GROUP = "[0-9OoIl](?<![0-9A-Za-zÀ-ɏ].)[0-9OoIl]++(?![A-Za-zÀ-ɏ])"
_DOT = _bracketed_pattern(r"dot|punkt|punto|point|\.") + r"| (?<=\w )dot (?=\w)"
_LABEL = "[a-z0-9-]{1,63}"

# A bare "at" is treated as an ordinary word unless the following hostname also contains an obfuscated dot.
_AT = (
    _bracketed_pattern("at|arroba|arobase|@")
    + rf"| @ | at (?=(?:{_LABEL}\.){{0,8}}{_LABEL}(?:{_DOT}))"
)

# Anything except ASCII, accented Latin letters and CJK ideographs, which need no normalisation.
_UNUSUAL_CHAR = "[^\x00-\x7fÀ-ɏ一-鿿]"

# Numeric HTML character references, plus named entities and URL escapes for symbols in addresses and numbers.
_ESCAPE = "&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(?:commat|period|plus|nbsp);|%(?:40|2[BbEe])"

TRANSDUCERS = (
    Transducer(re.compile(_ESCAPE), lambda escape: html.unescape(unquote(escape))),
    Transducer(re.compile(_UNUSUAL_CHAR), _normalise_character),
    Transducer(
        re.compile(
            rf"(?<!{_LETTER})(?:plus )?{_DIGIT_NAME}(?:[ -]{_DIGIT_NAME})*+", _FLAGS
        ),
        _words_to_digits,
    ),
    Transducer(re.compile(_DIGIT_GROUP), _letters_to_digits),
    Transducer(re.compile(_AT, _FLAGS), lambda _: "@"),
    Transducer(re.compile(_DOT, _FLAGS), lambda _: "."),
)

# RE2-compatible prefilter: if a text has no digits and no match, the transducers cannot produce a digit or an @.
OBFUSCATION_PREFILTER_PATTERN = "|".join(
    [
        _ESCAPE,
        _UNUSUAL_CHAR,
        rf"(?:^|[^a-zA-Z])(?i:{'|'.join(name for name in DIGITS if name not in AMBIGUOUS_WORDS)}|dot)(?:$|[^a-zA-Z])",
        r"[\[({<] ?(?:[a-zA-Z]{2,7}|\.) ?[\])}>]",
    ]
)


@dataclass(frozen=True)
class DeobfuscatedText:
    """The text after all transducers have been applied, with the alignment from each step."""

    text: str
    alignments: list[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the original."""
        for alignment in reversed(self.alignments):
            start, end = alignment.source_span(start, end)
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Decode escapes, normalise homoglyphs, then restore obfuscated digits, @ signs and dots."""
    alignments = []
    for transducer in TRANSDUCERS:
        text, alignment = transducer.apply(text)
        alignments.append(alignment)
    return DeobfuscatedText(text, alignments)
