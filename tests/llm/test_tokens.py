"""Tests that token counts match the tokenizer libraries' counts for unsplit text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymart.llm.tokens import count_tokens, counter_for, tokenizer_file
from tests.llm.corpora import create_corpus, sort_rows, generate_text

BYTE_BPE_PATH = tokenizer_file("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0    　'.!<|éà漢。🙂²",
    *["  ", "\n\n", "the", "s", "ll", "12", "<|endoftext|>"],
]
ROWS = [
    (1, generate_text(1, 300, "south")),
    *[(2, "it's   42nd,\n\n isn't it  <|endoftext|> ")] * 2,
    (3, None),
    (4, ""),
    (5, "x" * 5000),
    (6, generate_text(6, 20_000, "east")),
    (None, "".join(EDGE_CASE_FRAGMENTS)),
]


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    reference_counter = make_reference_token_counter(tokenizer_file(name))
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in ROWS
    ]
    result_df = count_tokens(
        create_corpus(spark, ROWS).coalesce(2), tokenizer_file(name)
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_chunking_preserves_token_counts():
    chunked_counter = counter_for(".json", Path(BYTE_BPE_PATH).read_bytes())
    reference_counter = make_reference_token_counter(BYTE_BPE_PATH)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def assert_counts_match(texts):
        assert chunked_counter(pa.array(texts)).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()
