import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import samples
from tripflow.llm import queries
from tripflow.llm.token_counts import (
    count_tokens,
    load_encoder,
    split_at_boundaries,
    count_tokens_per_text,
)

TOKENIZER_FILES = [
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
    "byte_bpe_multi_50k.tiktoken",
]
TEXT_FRAGMENTS = [
    *"aZ9'.,;é語。😀́  \x1c\x85\t\n▁_",
    " ",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(name: str):
    return load_encoder(tokenizer_file(name).suffix, tokenizer_file(name).read_bytes())


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILES[0])))
    docs = [(row[0], row[1] or "") for row in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(name, texts):
    assert count_tokens_per_text(encoder(name), texts, 1, 16).tolist() == encoder(
        name
    ).lengths(texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_texts_are_split_into_chunks(name):
    assert (
        max(
            map(
                len,
                split_at_boundaries(samples.LONG_TEXT, encoder(name).boundary, 1000),
            )
        )
        < 1100
    )


def test_query_matches_reference_tokenizer_on_unsplit_texts(spark, corpus):
    expected = [
        (*row, row[2] > 1024)
        for row in reference_token_counts(corpus.documents().collect())
    ]
    assert_same_rows(queries.token_counts(spark, corpus.folder), expected)


def test_count_tokens_handles_edge_case_rows(odd_docs):
    counts_df = count_tokens(odd_docs, tokenizer_file(TOKENIZER_FILES[0]))
    assert counts_df.columns == odd_docs.columns
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        reference_token_counts(samples.EDGE_CASE_ROWS),
    )


def test_sentencepiece_runs_in_spark_tasks(spark):
    text = samples.generate_text(1, 5000)
    model_path = tokenizer_file("piece_bpe_32k.model")
    expected = len(SentencePieceProcessor(model_file=str(model_path)).encode(text))
    assert (
        count_tokens(samples.documents(spark, [text]), model_path).first().n_tokens
        == expected
    )


def test_count_tokens_handles_empty_input(no_docs):
    assert count_tokens(no_docs, tokenizer_file(TOKENIZER_FILES[0])).collect() == []


def test_rejects_unsupported_tokenizer_format(no_docs):
    with pytest.raises(ValueError):
        count_tokens(no_docs, "vocabulary.txt")
