"""Tests for token counting against full-text encoding by the tokenizers library."""

import os
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlens.llm import reports
from meterlens.llm.token_counts import TokenCountTable, TokenCounter, count_tokens
from tests.llm.support import (
    sort_rows,
    build_edge_case_rows,
    get_executed_plan,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows

fragment_strategy = st.sampled_from(
    [" ", "  ", "\n", "'s", "'", "<|endoftext|>", "<|", " the", "7", "\0"]
)
text_strategy = st.lists(fragment_strategy | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def definition() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], reports.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoded_length(definition):
    tokenizer = Tokenizer.from_file(str(definition))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(definition) -> TokenCounter:
    return TokenCounter(
        definition.read_text(), TokenCountTable({b" the": 1, b" ": 1}), cache_size=4
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("a\0é", max_size=7), st.integers(1, 15)),
    st.lists(st.text("a\0é")),
)
def test_token_count_table_matches_dict_lookup(token_counts, extra_keys):
    lookup_table = TokenCountTable(
        {pre_token.encode(): n for pre_token, n in token_counts.items()}
    )
    keys = [*token_counts, *extra_keys]
    assert lookup_table.get([key.encode() for key in keys]).tolist() == [
        token_counts.get(key, 0) for key in keys
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(text_strategy))
def test_counts_match_full_text_encoding(counter, encoded_length, batch):
    actual = counter.count([text.encode() for text in batch])
    assert actual.tolist() == list(map(encoded_length, batch))


def test_pre_tokens_split_at_character_class_and_text_boundaries(counter):
    batch = ["It's 42 thé, ok", "", "go<|endoftext|>\n\non"]
    pre_tokens, offsets = counter.pre_tokens([text.encode() for text in batch])
    expected = ["It", "'s", " 42", " thé", ",", " ok", "go", "<|endoftext|>", "\n\non"]
    assert [pre_token.decode() for pre_token in pre_tokens.to_pylist()] == expected
    assert offsets.tolist() == [0, 6, 6, 9]


def test_counts_match_for_all_short_sequences_of_boundary_fragments(
    counter, encoded_length
):
    fragments = [
        " ",
        "\n",
        "\u00a0",
        "'",
        "s",
        "re",
        "é",
        "1",
        "!",
        "<|",
        "endoftext|>",
    ]
    batch = list(map("".join, product(fragments, repeat=4)))
    actual = counter.count([text.encode() for text in batch])
    assert actual.tolist() == list(map(encoded_length, batch))


def test_counts_match_for_unicode_version_dependent_characters(counter, encoded_length):
    code_points = [*range(0x3100), *range(0xA700, 0xA800), *range(0x10000, 0x33500, 29)]
    batch = [f"a{chr(code)}'s {chr(code)}1  {chr(code)}." for code in code_points]
    actual = counter.count([text.encode() for text in batch])
    assert actual.tolist() == list(map(encoded_length, batch))


def test_counts_edge_case_rows_with_small_table_and_cache(
    spark, definition, encoded_length
):
    records = [*build_edge_case_rows(), (1, "so <|endoftext|> it's  long\n\n" * 60_000)]
    docs_df = with_conflicting_columns(table(spark, records))
    result_df = count_tokens(
        docs_df, str(definition), table_size=3, sample_bytes=500, cache_size=2
    )
    expected = [
        (doc_id, len((text or "").encode()), encoded_length(text), "own")
        for doc_id, text in records
    ]
    assert rows(result_df, "doc_id", "n_bytes", "n_tokens", "score") == sort_rows(
        expected
    )


def test_rejects_unsupported_tokenizer(spark, definition):
    with pytest.raises(ValueError, match="only plain byte-level"):
        count_tokens(table(spark, []), str(definition.with_name("word_bpe_49k.json")))


def test_report_is_exact_and_avoids_shuffle(spark, sample_data, encoded_length):
    report_df = reports.token_counts(spark, sample_data)
    assert "Exchange" not in get_executed_plan(report_df)
    assert rows(report_df) == [
        (doc_id, len(text.encode()), n_tokens := encoded_length(text), n_tokens > 512)
        for doc_id, text in sorted(
            read_table_rows(sample_data, "documents", "doc_id", "text")
        )
    ]
