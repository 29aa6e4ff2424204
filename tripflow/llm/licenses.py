"""Recognising the licences that documents state, to decide what may be trained on.

A text is cut into sentences, each is normalised and replaced by the identifiers of the known licence sentences in
it, and that sequence is matched against ordered rules (German, Manabe and Inoue, "A Sentence-Matching Method for
Automatic License Identification of Source Code Files", 2010). It is all built-in functions within one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.license_rules import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)
from tripflow.operators.frames import unique_column_name, with_column_no_pushdown

UNKNOWN = "unknown"

# Notices are wrapped at any word, so a line feed ends a sentence only before a line without words.
SENTENCE_END = r"[.!?]\s|\n[ \t\r*#/;-]*+\n"


def _has_keyword(lower_case: Column, keywords: Sequence[str]) -> Column:
    return lower_case.rlike("|".join(keywords))


def _normalise_sentence(sentence: Column) -> Column:
    spaced = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
    return F.replace(spaced, F.lit("licenc"), F.lit("licens"))


def _match_sentence_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """The identifiers of the patterns in a normalised sentence, in the order in which they begin."""
    places = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
            F.lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    found = F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))
    return F.array_join(found["name"], " ")


def _identifier_sequence(
    text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """The identifiers of the text's sentences, joined by spaces. List numbers and the like are no sentences."""
    sentences = F.filter(
        F.split(F.lower(text), SENTENCE_END),
        lambda sentence: sentence.rlike(r"\p{L}{2}"),
    )
    candidates = F.transform(
        sentences,
        lambda each: F.when(_has_keyword(each, keywords), _normalise_sentence(each)),
    )
    known = F.transform(
        candidates,
        lambda each: F.when(each.isNotNull(), _match_sentence_patterns(each, patterns)),
    )
    sequence = F.array_join(
        F.transform(known, lambda each: F.when(each != "", each).otherwise(UNKNOWN)),
        " ",
    )
    shortened = F.regexp_replace(sequence, rf"\b{UNKNOWN}(?: {UNKNOWN}\b)++", UNKNOWN)
    return F.when(_has_keyword(F.lower(text), keywords), shortened).otherwise("")


def _match_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """The numbers of the rules that match. Each in turn replaces the identifiers that it matches by its number."""
    marked = F.concat(sequence, F.lit(" "))
    for number, rule in enumerate(rules):
        steps = [
            f"(?:{name[:-1]} )?" if name.endswith("?") else f"{name} "
            for name in rule.sentences.split()
        ]
        marked = F.regexp_replace(marked, rf"\b{''.join(steps)}", f"#{number} ")
    numbers = F.regexp_extract_all(marked, F.lit(r"#(\d+)")).cast("array<int>")
    return F.when(sequence == "", F.array()).otherwise(numbers)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """The documents with all ``licenses`` that they state, strictest first, and that ``license`` with its ``terms``.

    ``license_sentences`` lists the known sentences in order. If it has entries while ``licenses`` has none, the
    notice is incomplete or unusual and deserves a look.

    Every row is kept and scanned whole, repeats included. Without a notice, as in a null or empty text, the lists
    are empty and the other two columns null. Among equally strict licences the earlier rule wins. Input columns
    with the four names are replaced, and no documents give no rows.
    """
    unknown = {
        name.rstrip("?") for rule in rules for name in rule.sentences.split()
    } - sentences.keys()
    if unknown:
        raise ValueError(
            f"Rules use sentences that have no pattern: {', '.join(sorted(unknown))}"
        )
    outcomes = F.array(
        *(
            F.struct(
                *map(F.lit, (TERMS.index(rule.terms), number, rule.license, rule.terms))
            )
            for number, rule in enumerate(rules)
        )
    ).cast("array<struct<strictness: int, rule: int, license: string, terms: string>>")

    sequence = unique_column_name(docs, "sequence")
    stated = unique_column_name(docs, "stated")
    scanned = with_column_no_pushdown(
        docs, sequence, _identifier_sequence(F.col("text"), sentences, keywords)
    )
    matched = F.transform(
        _match_rules(F.col(sequence), rules), lambda number: outcomes[number]
    )
    strictest = F.get(stated, 0)
    results = {
        "license": strictest["license"],
        "terms": strictest["terms"],
        "licenses": F.array_distinct(F.col(stated)["license"]),
        "license_sentences": F.array_remove(
            F.regexp_extract_all(sequence, F.lit(r"(\w+)")), UNKNOWN
        ),
    }
    return (
        with_column_no_pushdown(scanned, stated, F.sort_array(matched))
        .withColumns(results)
        .drop(sequence, stated)
    )
