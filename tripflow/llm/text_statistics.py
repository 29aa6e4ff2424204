"""Text quality counts and ratios for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tripflow.llm.words import (
    WHITESPACE,
    TokenizedBatch,
    hash_spans,
    hash_windows,
    mix64,
)

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

# Byte values counted by each metric. UTF-8 continuation bytes are excluded so that each character counts once.
BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITESPACE and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".",
    "n_commas": b",;:",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
COUNTS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_open_lines",
    "n_repeat_words",
    "n_recurring_words",
    "n_stutters",
    "n_short_words",
    "n_marked_words",
)

# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "open_line_share": ("n_open_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "recurring_share": ("n_recurring_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "marked_word_share": ("n_marked_words", "n_words"),
}


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within each text. A hash that occurs n times yields n - 1 pairs."""
    keys = mix64(hashes, text_indices)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_positions], order[duplicate_positions + 1]


def _ends_with_any(words: TokenizedBatch, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))[
        np.frombuffer(words.data, np.uint8)[words.ends - 1]
    ]


def _byte_counts(words: TokenizedBatch) -> dict[str, np.ndarray]:
    texts = np.split(np.frombuffer(words.data, np.uint8), words.text_starts[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in texts])
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in BYTE_CLASSES.items()
    }


def _select_lines_by_metric(
    words: TokenizedBatch, text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each line metric to the last-word indices of its matching lines. Blank lines are excluded."""
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    cumulative_words = np.searchsorted(words.starts, ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    last_words = cumulative_words[has_words] - 1
    _, duplicates = _find_duplicate_hash_pairs(
        hash_spans(words.data, starts[has_words], ends[has_words]),
        text_indices[last_words],
    )
    ends_sentence = _ends_with_any(words, ".!?\"'")[last_words]
    return {
        "n_lines": last_words,
        "n_dup_lines": last_words[duplicates],
        "n_open_lines": last_words[~ends_sentence],
    }


def _select_words_by_metric(
    words: TokenizedBatch, text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each word metric to its matching words, as indices or a boolean mask."""
    hashes = words.hashes()
    remaining = words.remaining()
    window_starts = np.flatnonzero(remaining >= REPEAT_WINDOW)
    duplicate_pairs = _find_duplicate_hash_pairs(
        hash_windows(hashes, range(REPEAT_WINDOW))[window_starts],
        text_indices[window_starts],
    )
    in_repeated_ngram = np.zeros(len(hashes), bool)
    in_repeated_ngram[
        window_starts[np.concatenate(duplicate_pairs), None] + np.arange(REPEAT_WINDOW)
    ] = True
    return {
        "n_repeat_words": in_repeated_ngram,
        "n_recurring_words": _find_duplicate_hash_pairs(hashes, text_indices)[1],
        "n_stutters": (hashes == np.roll(hashes, -1)) & (remaining > 1),
        "n_short_words": words.ends - words.starts <= SHORT_WORD_BYTES,
        "n_marked_words": _ends_with_any(words, string.punctuation),
    }


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text. Words are split on ASCII whitespace and lines on line feeds.

    In addition to the ``BYTE_CLASSES``: ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an
    earlier line and ``n_open_lines`` lack terminal punctuation. ``n_repeat_words`` counts words in a repeated trigram,
    ``n_recurring_words`` words that duplicate an earlier word, ``n_stutters`` words that equal the next word,
    ``n_short_words`` words of at most ``SHORT_WORD_BYTES``, and ``n_marked_words`` words that end in punctuation.
    """
    words = TokenizedBatch.of(texts)
    text_indices = words.owners()
    counts = {"n_words": words.counts(), **_byte_counts(words)}
    for name, selection in (
        _select_lines_by_metric(words, text_indices)
        | _select_words_by_metric(words, text_indices)
    ).items():
        counts[name] = np.bincount(text_indices[selection], minlength=len(texts))
    return counts


def compute_ratio(counts: dict[str, np.ndarray], name: str) -> np.ndarray:
    """Compute the named ratio from ``RATIOS``. Texts with no words get 0."""
    numerator, denominator = RATIOS[name]
    return counts[numerator] / np.maximum(counts[denominator], 1)
