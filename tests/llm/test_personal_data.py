"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import samples
from tripflow.llm import queries
from tripflow.llm.deobfuscation import deobfuscate
from tripflow.llm.personal_data import (
    PII_TYPES,
    _map_candidate_texts,
    all_spans,
    find_personal_data,
    masked,
    redact_personal_data,
)

TEXT_FRAGMENTS = [
    *"a1@.+-_ (9)é",
    "4111",
    "1111",
    "255",
    "256",
    "007",
    ".1",
    "x.y",
    "@b.co",
    "+49 30",
]
OBFUSCATED_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    " (DOT) ",
    "<.>",
    "one ",
    "Fünf ",
    "un ",
    "plus ",
    "＠",
    "１",
    "​",
    "о",
    "co",
]
OBFUSCATED_FRAGMENTS += [
    "&#64;",
    "&#x200b;",
    "&commat;",
    "%2E",
    "oh ",
    "double ",
    "O",
    "l",
]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(d) * (1 + n % 2))))
            for n, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_regex_spans(text: str) -> list[tuple]:
    def get_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19
            and is_luhn_valid(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in all_spans(text) if not span.disguised
    ] == reference_regex_spans(text)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*"ab. -", *OBFUSCATED_FRAGMENTS]), max_size=20).map(
        "".join
    )
)
def test_candidate_prefilter_has_no_false_negatives(text):
    assert _map_candidate_texts(all_spans, pa.array([text]), []) == [all_spans(text)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS + OBFUSCATED_FRAGMENTS + ["Q"]), max_size=25
    ).map("".join)
)
def test_offsets_map_to_source_in_order_and_masking_removes_all_pii(text):
    normalized = deobfuscate(text)
    spans = [normalized.source_span(i, i + 1) for i in range(len(normalized.text))]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(text) for start, end in spans
    )
    assert all(
        text[slice(*span)] == "Q"
        for span, character in zip(spans, normalized.text)
        if character == "Q"
    )
    assert all_spans(masked(text) or text) == []


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim dot lee at mail dot example dot org"),
        ("email", "kim(AT)example.org"),
        ("email", "kim @ example.org"),
        ("email", "ｋｉｍ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "kim@еxаmple.оrg"),
        ("email", "k​im@​example.org"),
        ("email", "&#107;im&#x40;example&period;or&#103;"),
        ("email", "kim%40example%2Eorg"),
        ("email", "kim&#65312;example.org"),
        ("ip", "lO0.0.2O.1OO"),
        ("card", "4lll 1I1I 1111 111l"),
        ("card", "four triple one 1111 1111 double-one double one"),
        ("phone", "plus one two oh two triple five oh one four three"),
        ("phone", "%2B1&nbsp;202&nbsp;555&nbsp;O143"),
        ("ip", "one nine two dot zero dot two dot four-four"),
        ("ip", "192[.]0[.]2[.]44"),
        ("card", "four one one one 1111 1111 eins eins eins eins"),
        ("card", "𝟒𝟏𝟏𝟏 ١١١١–1111 ①①①①"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+33 un deux trois 45 67 89"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguise):
    prefix = "😀 ﬁne​, two cafés: "
    text = f"{prefix}{disguise}, thanks"
    assert all_spans(text) == [(kind, len(prefix), len(prefix + disguise), True)]
    assert masked(text) == f"{prefix}[{kind.upper()}], thanks"


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org.",
        "2 @ 3.50 each",
        "one or two, at nine on the dot",
        "un un un " * 9,
        "oh " * 16,
        "999.1.1.1",
        "II.III.lo.lol",
        "5%40.25 &#0; &#9999999; &#xD800;",
    ],
)
def test_text_without_pii_is_not_masked(text):
    assert masked(text) is None


def test_reports_both_plain_span_and_enclosing_obfuscated_span():
    assert all_spans("l92.0.2.1OO") == [("ip", 0, 11, True), ("ip", 1, 9, False)]


def test_scans_adversarial_input_in_linear_time():
    start_time = time.perf_counter()
    for fragment in (
        "a",
        "7",
        "@a",
        "1.",
        "one ",
        " at a",
        "+1 ",
        "[ ",
        "1O",
        "&#1",
        "double ",
    ):
        all_spans(fragment * 100_000 + "@")
    assert time.perf_counter() - start_time < 20


def test_query_reports_unobfuscated_spans(spark, corpus):
    def build_expected_row(doc):
        spans = reference_regex_spans(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_same_rows(
        queries.personal_data_spans(spark, corpus.folder),
        map(build_expected_row, corpus.documents().collect()),
    )


def test_redaction_merges_overlapping_spans_and_updates_n_chars(spark):
    docs = samples.documents(
        spark, ["é kim@192.0.2.4 or +1 202 555 0143!", "clean"]
    ).selectExpr("*", "-1L AS n_chars")
    assert_same_rows(
        redact_personal_data(docs),
        [(0, "é [EMAIL] or [PHONE]!", None, 21), (1, "clean", None, -1)],
    )


def test_detects_pii_at_end_of_long_text(spark):
    docs = samples.documents(spark, [samples.LONG_TEXT + " a[at]b.org"])
    length = len(samples.LONG_TEXT)
    assert find_personal_data(docs).first().spans == [
        ("email", length + 1, length + 11, True)
    ]


def test_spans_stay_aligned_with_rows_across_batches(spark):
    texts = [f"{'é ' * (9000 + n)}{'a@b.org' * (n % 2)}" for n in range(100)]
    result = find_personal_data(samples.documents(spark, texts).coalesce(1)).select(
        "doc_id", "spans"
    )
    assert_same_rows(result, enumerate(map(all_spans, texts)))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_personal_data(odd_docs).select("doc_id", "spans"),
        [(row[0], []) for row in samples.EDGE_CASE_ROWS],
    )
    assert_same_rows(redact_personal_data(odd_docs), odd_docs)
    assert (
        find_personal_data(no_docs).collect()
        == redact_personal_data(no_docs).collect()
        == []
    )
