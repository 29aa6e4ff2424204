import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.llm.batches import batch_slices, map_texts
from tripflow.llm.words import HashIndex, TokenizedBatch

TEXTS = st.lists(st.text("ab\x00é😀 \t\n\x0b ", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = TokenizedBatch.of(pa.array(texts))
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert batch.counts().tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = batch.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_word_hash_depends_on_order_of_eight_byte_chunks():
    assert (
        len(
            set(
                TokenizedBatch.of(
                    pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"])
                ).hashes()
            )
        )
        == 2
    )


def test_normalised_words_ignore_case_and_punctuation():
    hashes = TokenizedBatch.normalised(
        pa.array(["“ÉTÉ”, it’s—¿fine?", "été it s fine"])
    ).hashes()
    assert hashes[:4].tolist() == hashes[4:].tolist()


@given(st.lists(st.integers(0, 30)))
def test_batch_slices_cover_all_items_and_respect_size_limit(sizes):
    batches = [sizes[batch_slice] for batch_slice in batch_slices(sizes, 20)]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 20 or len(batch) == 1 for batch in batches)


@given(st.sets(st.integers(-200, 200)), st.lists(st.integers(-2000, 2000)))
def test_hash_index_finds_exactly_the_known_hashes(known_hashes, query_hashes):
    index = HashIndex(np.array(sorted(known_hashes), np.int64))
    query_pos, index_pos = index.find(np.array(query_hashes, np.int64))
    assert [(i, h) for i, h in enumerate(query_hashes) if h in known_hashes] == list(
        zip(query_pos, index.known[index_pos])
    )


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_utf8_df.select(
            map_texts(lambda texts: pa.array(texts.to_pylist()), "string")
        ).first()[0]
        == "a�b"
    )
