"""Detect and redact PII: email addresses, IPv4 addresses, card numbers and international phone numbers.

The same detectors run on both the original and the deobfuscated text. Matches found only after deobfuscation are
mapped back to their original offsets and added to the result. Every detector runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_texts
from tripflow.llm.deobfuscation import OBFUSCATION_PREFILTER_PATTERN, deobfuscate
from tripflow.operators.frames import unique_column_name

PII_TYPES = ("email", "ip", "card", "phone")
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match covering code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    """Check for 16 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


NUMBER_DETECTORS = {
    "ip": (IPV4_PATTERN, _is_ip),
    "card": (DIGIT_GROUPS_PATTERN, _is_card),
    "phone": (
        INTERNATIONAL_PHONE_PATTERN,
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. A forward search is quadratic on long words."""
    search_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type, skipping those that fail validation."""
    yield from _find_email_spans(text)
    for pii_type, (pattern, is_valid) in NUMBER_DETECTORS.items():
        yield from (
            Span(pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_obfuscated_spans(text: str) -> Iterator[Span]:
    """Yield source spans of matches altered by deobfuscation. Prices such as "2 @ 3.50" do not count as emails."""
    deobfuscated = deobfuscate(text)
    for pii_type, start, end, _ in (
        find_plain_spans(deobfuscated.text) if deobfuscated.text != text else ()
    ):
        matched_text, (source_start, source_end) = deobfuscated.text[
            start:end
        ], deobfuscated.source_span(start, end)
        if matched_text != text[source_start:source_end] and (
            pii_type != "email" or matched_text[-2:].isalpha()
        ):
            yield Span(pii_type, source_start, source_end)


def all_spans(text: str) -> list[Span]:
    """Return all plain and obfuscated spans, sorted in ``PII_TYPES`` order and then by position."""
    plain = set(find_plain_spans(text))
    obfuscated = {
        span._replace(disguised=True)
        for span in _find_obfuscated_spans(text)
        if span not in plain
    }
    return sorted(
        plain | obfuscated,
        key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end),
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for pii_type, start, end, _ in sorted(
        spans, key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{pii_type.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def masked(text: str) -> str | None:
    """Return the text with PII redacted, or None if it contains no PII.

    Redaction repeats until no matches remain, since a number may only pass validation once an adjacent one is removed.
    """
    original = text
    while spans := all_spans(text):
        text = _redact_spans(text, spans)
    return None if text is original else text


def _map_candidate_texts(
    func: Callable[[str], object], texts: pa.Array, default: object
) -> list:
    """Apply ``func`` to texts that match a single-pass regex prefilter for PII, using ``default`` for the rest."""
    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_PREFILTER_PATTERN}"
    ).to_pylist()
    return [
        func(texts[i].as_py()) if is_candidate else default
        for i, is_candidate in enumerate(candidate_mask)
    ]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the PII matches from :func:`all_spans`.

    All rows, including duplicates, are preserved and searched in full. Null or empty text has no spans. An existing
    ``spans`` column is overwritten. Empty input produces an empty result.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
    spans = map_texts(
        lambda texts: pa.array(
            _map_candidate_texts(all_spans, texts, []), pa.list_(span_type)
        ),
        SPANS_TYPE,
    )
    return docs.withColumn("spans", spans)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    All rows and columns are preserved. Texts without PII, including null and empty texts, are unchanged. If an
    ``n_chars`` column exists, it is updated for redacted texts.
    """
    temp_col = unique_column_name(docs, "masked")
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    redacted_text = map_texts(
        lambda texts: pa.array(_map_candidate_texts(masked, texts, None), pa.string()),
        "string",
    )
    return docs.withColumn(temp_col, redacted_text).withColumns(updates).drop(temp_col)
