"""Tests for repeated passage removal and the FM-index against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.llm import reports
from meterlens.llm.fm_index import FMIndex, WaveletTree
from meterlens.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    generate_random_words,
    digest,
    sort_rows,
    build_edge_case_rows,
    read_table_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

sequences_strategy = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=12), st.integers(-2, 4))
)


def brute_force_substring_dedup(records: list[tuple], window: int) -> list[tuple]:
    """Remove windows seen under a lower ID; return ``(doc_id, n_words, n_removed, kept_text)``."""

    def sliding_windows(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids, results = {}, []
    for doc_id, text in sort_rows(records):
        words, removed_positions = split_words(text), set()
        for i, passage in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            if first_doc_ids.setdefault(passage, doc_id) < doc_id:
                removed_positions.update(range(i, i + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return sort_rows(results)


def flat(sequences: list[tuple]) -> tuple[np.ndarray, ...]:
    columns = (
        [symbol for symbols, _ in sequences for symbol in symbols],
        [len(symbols) for symbols, _ in sequences],
        [doc_id for _, doc_id in sequences],
    )
    return tuple(np.array(values, np.int64) for values in columns)


@settings(deadline=None)
@given(st.lists(st.integers(0, 70), min_size=1, max_size=200), st.data())
def test_wavelet_tree_range_count_and_minimum(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    tree = WaveletTree(np.array(values))
    bounds = np.array([[start], [end]])
    low, high = tree.to_leaves(np.array(values[:1]), bounds)
    assert high - low == values[start:end].count(values[0])
    assert tree.smallest(bounds) == min(values[start:end])


@settings(deadline=None, max_examples=300)
@given(sequences_strategy.filter(bool), sequences_strategy, st.integers(1, 9))
def test_matching_statistics_match_brute_force(corpus, queries, depth):
    def find_longest_match(symbols: list[int], query_id: int) -> tuple[int, int]:
        for length in range(min(depth, len(symbols)), 0, -1):
            doc_ids = [
                doc_id
                for sequence, doc_id in corpus
                for i in range(len(sequence))
                if doc_id < query_id and sequence[i : i + length] == symbols[:length]
            ]
            if doc_ids:
                return length, min(doc_ids)
        return 0, 0

    actual = FMIndex(*flat(corpus), depth).matching_statistics(*flat(queries))
    expected = [
        find_longest_match(text[i:], query_id)
        for text, query_id in queries
        for i in range(len(text))
    ]
    assert list(zip(*actual)) == expected


def test_removes_passages_of_at_least_fifty_words_from_later_documents_only(spark):
    rng = random.Random(0)
    shared_words = generate_random_words(rng, 60)
    other_words = generate_random_words(rng, 55)
    texts = {
        1: shared_words,
        2: ["a", *shared_words[:49], "b"],
        3: ["a", *shared_words[5:55], "b"],
        4: other_words + other_words,
        5: [word.upper() for word in shared_words],
        6: [*shared_words[:50], "c", *other_words],
    }
    docs_df = table(
        spark, [(doc_id, "\n\t ".join(words)) for doc_id, words in texts.items()]
    )
    result_df = remove_repeated_passages(with_conflicting_columns(docs_df)).filter(
        "n_removed > 0"
    )
    assert rows(
        result_df, "doc_id", "n_words", "removed_spans", "kept_text", "row", "`a.b`"
    ) == [
        (3, 52, [(1, 51)], "a b", "own", "own"),
        (6, 106, [(0, 50), (51, 106)], "c", "own", "own"),
    ]


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (1, {}),
        (7, {"shard_passages": 20}),
        (12, {"shard_passages": 50, "anchor_passages": 3}),
    ],
)
def test_random_and_edge_case_rows_match_brute_force(spark, overlapped, window, limits):
    rng = random.Random(1)
    shared_words = generate_random_words(rng, 30)
    texts = [generate_random_words(rng, rng.randrange(80), 3) for _ in range(40)]
    texts += [
        generate_random_words(rng, 9)
        + shared_words[rng.randrange(9) :]
        + generate_random_words(rng, 9)
        for _ in range(30)
    ]
    texts += [
        ["again"] * 300,
        ["again"] * 20,
        *[shared_words] * 300,
        *[generate_random_words(rng, 30_000)] * 2,
    ]
    records = [(rng.randrange(-500, 500), " ".join(words)) for words in texts]
    records += [(None, " ".join(shared_words)), *build_edge_case_rows()]

    def assert_matches_brute_force(window, limits):
        result_df = remove_repeated_passages(table(spark, records), window, **limits)
        columns = ("doc_id", "n_words", "n_removed", "kept_text")
        assert rows(result_df, *columns) == brute_force_substring_dedup(records, window)

    overlapped(assert_matches_brute_force)


def test_report_matches_brute_force(spark, sample_data):
    expected = brute_force_substring_dedup(
        read_table_rows(sample_data, "documents", "doc_id", "text"), 50
    )
    report_df = reports.substring_dedup(spark, sample_data).drop("removed_spans")
    assert rows(report_df) == [
        (*counts, digest(kept_text)) for *counts, kept_text in expected
    ]
