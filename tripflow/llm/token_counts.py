"""Count tokens per document, to budget training runs and find texts that exceed a context window.

Long texts are split at boundaries where the tokenizer would split anyway. The chunks are encoded in batches of
similar byte size and tasks return only the counts, so memory scales with the batch size, not the longest text.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import batch_slices, text_batch_slices, sanitise_text

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split boundaries. Matched text is dropped because SentencePiece prepends its own space to each input.
AFTER_WORD = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[,.;，。、])")
BEFORE_SINGLE_SPACE = re.compile(r"(?<=[^\W_])(?= [^\W_])")
AT_SINGLE_SPACE = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

# Limits for the per-task token count cache.
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_CHARS = 40

PROBE_TEXT = "It's one of the 12 000 cafés, in a  row; isn't it?\n\n  Of course 3.5 is.\t日本語、中文。 And so on "


@dataclass(frozen=True)
class Encoder:
    """Tokenizer wrapper. ``lengths`` counts the tokens of each text in a batch. No token spans a ``boundary``."""

    lengths: Callable[[list[str]], list[int]]
    boundary: re.Pattern | None
    known: dict[str, int] = field(default_factory=dict)


def _load_json_encoder(model: bytes) -> Encoder:
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    config = json.loads(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    boundary = (
        AFTER_WORD
        if is_byte_level and not config.get("normalizer")
        else BEFORE_SINGLE_SPACE
    )
    if any(
        token["rstrip"] or boundary.search(token["content"])
        for token in config.get("added_tokens", [])
    ):
        boundary = None
    return Encoder(
        lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ),
        boundary,
    )


def _load_sentencepiece_encoder(model: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    has_multiword_tokens = any(
        "▁" in processor.id_to_piece(piece_id).lstrip("▁")
        for piece_id in range(len(processor))
    )
    boundary = None if has_multiword_tokens else AT_SINGLE_SPACE
    return Encoder(
        lambda texts: list(map(len, processor.encode(texts, num_threads=1))), boundary
    )


def _load_tiktoken_encoder(model: bytes) -> Encoder:
    from tiktoken import Encoding

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, model.splitlines())
    }
    encoding = Encoding(
        "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(
        lambda texts: [len(encoding.encode_ordinary(text)) for text in texts],
        AFTER_WORD,
    )


LOADERS = {
    ".json": _load_json_encoder,
    ".model": _load_sentencepiece_encoder,
    ".tiktoken": _load_tiktoken_encoder,
}


def split_at_boundaries(
    text: str, boundary: re.Pattern | None, chunk_chars: int
) -> Iterator[str]:
    """Yield chunks ending at the first boundary after ``chunk_chars`` characters, then the unsplit remainder."""
    start = 0
    while boundary and (match := boundary.search(text, start + chunk_chars)):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def load_encoder(suffix: str, model: bytes) -> Encoder:
    """Load an encoder from a tokenizer file. Splitting is disabled if it changes the probe text's token count."""
    encoder = LOADERS[suffix](model)
    unsplit_count, *chunk_counts = encoder.lengths(
        [PROBE_TEXT, *split_at_boundaries(PROBE_TEXT, encoder.boundary, 1)]
    )
    return (
        encoder
        if unsplit_count == sum(chunk_counts)
        else Encoder(encoder.lengths, None)
    )


def _count_batch_tokens(encoder: Encoder, chunks: list[str]) -> list[int]:
    """Count the tokens in each chunk of a batch, reusing cached counts for the segments between boundaries."""
    if not encoder.boundary:
        return encoder.lengths(chunks)
    cache = encoder.known
    segments_per_chunk = list(map(encoder.boundary.split, chunks))
    if len(cache) > MAX_CACHED_SEGMENTS:
        cache.clear()
    uncached = list(set().union(*segments_per_chunk).difference(cache))
    cache.update(zip(uncached, encoder.lengths(uncached)))
    token_counts = [
        sum(map(cache.__getitem__, segments)) for segments in segments_per_chunk
    ]
    for segment in uncached:
        if len(segment) > MAX_CACHED_SEGMENT_CHARS:
            del cache[segment]
    return token_counts


def count_tokens_per_text(
    encoder: Encoder, texts: list[str], chunk_chars: int, batch_bytes: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    chunks_per_text = [
        list(split_at_boundaries(text, encoder.boundary, chunk_chars)) for text in texts
    ]
    chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
    batches = batch_slices([len(chunk.encode()) for chunk in chunks], batch_bytes)
    token_counts = np.concatenate(
        [_count_batch_tokens(encoder, chunks[batch]) for batch in batches]
    )
    return np.add.reduceat(
        token_counts, np.cumsum([0, *map(len, chunks_per_text[:-1])])
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_chars: int = 8192,
    batch_bytes: int = 64 * 1024,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, counted without BOS/EOS tokens, padding or truncation.

    ``tokenizer_file`` is a ``.json``, ``.model`` or ``.tiktoken`` file on the driver. Special tokens that appear
    in a text get the default handling of the corresponding tokenizer library.

    All rows are kept, including duplicates. Null or empty text gets 0 in both columns. Very long texts are counted
    exactly, in chunks where safe boundaries exist. Existing columns with these names are overwritten, and empty
    input returns no rows.
    """
    suffix = Path(tokenizer_file).suffix
    if suffix not in LOADERS:
        raise ValueError(
            f"A tokenizer file ends in one of {', '.join(LOADERS)}: {tokenizer_file}"
        )
    if chunk_chars < 1:
        raise ValueError("piece_chars must be positive.")
    model = Path(tokenizer_file).read_bytes()

    def count_partition_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or load_encoder(suffix, model)
            sub_batches = (
                texts[row_slice].to_pylist() for row_slice in text_batch_slices(texts)
            )
            yield pa.array(
                np.concatenate(
                    [
                        count_tokens_per_text(
                            encoder, sub_batch, chunk_chars, batch_bytes
                        )
                        for sub_batch in sub_batches
                    ]
                )
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": F.arrow_udf(count_partition_tokens, "bigint")(sanitise_text()),
        }
    )
