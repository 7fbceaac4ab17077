"""Token counting over Arrow batches, without storing or returning the tokens.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
resulting boundaries. Splitting texts at guaranteed boundaries therefore preserves token counts.
Regardless of text length, the encoder then receives only short pieces, deduplicated within each
block and batched by byte size.
"""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymart.llm.batches import (
    split_at_offsets,
    flatten_to_bytes,
    map_texts,
    sizes_to_offsets,
    text_blocks,
)

_BLOCK_BYTES = 2**21
_ENCODER_BYTES = 2**15
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(text: str | Column, path: str) -> Column:
    """Count a text's tokens using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    No special tokens are added, truncation and padding are disabled, and special-token strings
    in the text get the library's default handling. Null is treated as empty. Executors do not
    need access to the file. Texts are split only for plain byte-level BPE, since other tokenizers
    have no known safe split points.
    """
    model_path = Path(path)
    return map_texts(
        text,
        partial(_count_batch_tokens, model_path.suffix, model_path.read_bytes()),
        "long",
    )


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, keeping duplicates and null IDs."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), token_count("text", path).alias("n_tokens")
    )


def _count_batch_tokens(suffix: str, model: bytes, texts: pa.Array) -> pa.Array:
    counter = counter_for(suffix, model)
    counts = [counter(block) for block in text_blocks(texts, _BLOCK_BYTES)]
    return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))


@lru_cache(maxsize=1)
def counter_for(suffix: str, model: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Build a token counter from a serialized tokenizer, cached per worker."""
    if suffix == ".model":
        encode = partial(
            SentencePieceProcessor(model_proto=model).encode, num_threads=1
        )
        return partial(_encoded_lengths, encode)
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    safe_splits = _safe_cuts(json.loads(model))
    if safe_splits is None:
        return partial(_encoded_lengths, encode)
    return _PiecewiseCounter(encode, safe_splits)


def _encoded_lengths(
    encode: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = []
    for batch in text_blocks(texts, _ENCODER_BYTES):
        lengths += map(
            len, encode([text.decode(errors="replace") for text in batch.to_pylist()])
        )
    return np.array(lengths, np.int64)


def _safe_cuts(config: dict) -> np.ndarray | None:
    """Return a mask of the byte pairs that the tokenizer always splits, or None if unknown."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    is_letter, is_digit, is_space = (
        np.isin(np.arange(256), list(characters.encode()))
        for characters in (string.ascii_letters, string.digits, string.whitespace)
    )
    is_ascii = np.arange(256) < 0x80
    is_visible = np.arange(256) > 0x20
    is_safe = np.outer(is_visible, is_space)
    is_safe |= np.outer(is_letter, is_ascii & ~is_letter) | np.outer(
        is_digit, is_ascii & ~is_digit
    )
    for token in added_tokens:
        content = list(token["content"].encode())
        is_safe[content[:-1], content[1:]] = False
    return is_safe.ravel()


class _PiecewiseCounter:
    """Sums token counts over the pieces of each text, with a bounded cache for short pieces."""

    def __init__(self, encode: Callable[[list[str]], list], safe_splits: np.ndarray):
        self._encode = encode
        self._safe_cuts = safe_splits
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(texts)
        split_offsets = self._cuts(data, offsets)
        pieces = pc.dictionary_encode(split_at_offsets(data, split_offsets))
        lengths = self._lengths(pieces.dictionary)[pieces.indices.to_numpy()]
        return np.diff(
            sizes_to_offsets(lengths)[np.searchsorted(split_offsets, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._safe_cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] >= 0x80)) + 2
        is_split[
            after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
        ] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _lengths(self, distinct_pieces: pa.Array) -> np.ndarray:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        lengths = np.array([self._known.get(piece, -1) for piece in pieces], np.int64)
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = _encoded_lengths(
            self._encode, distinct_pieces.take(cache_misses)
        )
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known.clear()
        for piece, length in zip(pieces[cache_misses], lengths[cache_misses].tolist()):
            if len(piece) <= _MAX_CACHED_PIECE_BYTES:
                self._known[piece] = length
        return lengths
