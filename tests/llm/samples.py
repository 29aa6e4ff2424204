"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import create_small_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "row_hash other_doc_id other_row_hash key number bitmap "
    "label features score predicted size count node digest component set row "
    "sequence stated license spans masked severity grade n_tokens n_bytes counts kept stream start block seed a.b c`d"
).split()


def generate_text(seed: int, num_words: int = 100) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or en dí ba ste".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return (
        "".join(
            word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
        ).rstrip(" ,.\n")
        + "."
    )


def replace_words(text: str, places, prefix: str = "changed") -> str:
    return " ".join(
        f"{prefix}{index}" if index in places else word
        for index, word in enumerate(text.split())
    )


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (id, text[, source]) tuples, or from plain texts, which get sequential IDs."""
    return create_small_df(
        spark,
        [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)],
        DOCUMENT_SCHEMA,
    )


def labels(spark, rows, label_col: str = "quality") -> DataFrame:
    return create_small_df(spark, rows, {"doc_id": "bigint", label_col: "int"})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


LONG_TEXT = generate_text(99, 150_000)
EDGE_CASE_ROWS = [
    (1, generate_text(1), "web"),
    (1, generate_text(1), "web"),
    (1, generate_text(2), "books"),
    (None, generate_text(3), None),
    (None, None, None),
    (2, None, "web"),
    (3, "", "web"),
    (4, " \t\n", ""),
    (5, "one", None),
    (-6, LONG_TEXT, "books"),
    (7, "x" * 600_000, "web"),
    (8, "\x00 \x1a 😀 ", "web"),
]


def write_corpus(corpus_dir, docs=(), label_rows=(), benchmark_rows=()) -> str:
    """Write a corpus of documents (id, text, source), labels (id, quality, toxic) and benchmark items (id, text)."""
    int64 = pa.int64()
    int32 = pa.int32()
    string = pa.string()
    doc_rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in docs
    ]
    for name, rows, columns in (
        (
            "documents",
            doc_rows,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        ("labels", label_rows, {"doc_id": int64, "quality": int32, "toxic": int32}),
        ("benchmark", benchmark_rows, {"item_id": int64, "text": string}),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
