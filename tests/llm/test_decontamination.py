"""Test benchmark decontamination and Wu-Manber search against brute-force references."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.llm import reports
from meterlens.llm.decontamination import drop_contaminated, find_contamination
from meterlens.llm.wu_manber import WuManber
from tests.llm.support import (
    generate_random_words,
    digest,
    sort_rows,
    build_edge_case_rows,
    get_executed_plan,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(records: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` by looking up every n-gram of up to ten words."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        lowered = (text or "").encode().lower().decode()
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in records:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(item_ids - {None})
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(map(str, matched_ids)))
        )
    return sort_rows(results)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1400), st.integers(1, 90))), st.integers(0, 1500)
)
def test_wu_manber_finds_all_occurrences(patterns, length):
    source = bytes(random.Random(0).choices(b"ab\0", [9, 1, 1], k=1500))
    starts, sizes = np.array(patterns, np.int64).reshape(-1, 2).T
    text = source[:length]
    assert sorted(WuManber(source, starts, starts + sizes).find(text)) == [
        (offset, pattern_id)
        for offset in range(length)
        for pattern_id, (start, size) in enumerate(patterns)
        if text.startswith(source[start : start + size], offset)
    ]


def test_matches_ten_whole_words_ignoring_ascii_case_and_punctuation(spark):
    items = [
        (9, "a b c d e f g h i j k"),
        (10, "B c d e f g h i j k"),
        (11, "Été"),
        (12, "..."),
    ]
    records = [
        (1, "x A, b_c (d) e\nf g h i J! y"),
        (2, "a b c d e f g h i"),
        (3, "j k xa b c d e f g h i j"),
        (4, "été b c d e f g h i j k y Été"),
    ]
    docs = with_conflicting_columns(table(spark, records))
    benchmark = table(spark, items, ITEM_SCHEMA)
    assert rows(
        find_contamination(docs, benchmark), "doc_id", "hit_spans", "item_ids"
    ) == [
        (1, [(1, 11)], ["9"]),
        (2, [], []),
        (3, [], []),
        (4, [(1, 11), (12, 13)], ["10", "11", "9"]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df, "doc_id", "n_words") == [(2, "own"), (3, "own")]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_random_and_edge_case_rows_match_brute_force_across_shard_sizes(
    spark, shard_bytes
):
    rng = random.Random(0)
    items = [
        (n % 17, " ".join(generate_random_words(rng, rng.randrange(4, 16), 3)))
        for n in range(25)
    ]
    items += [
        items[0],
        (None, "no id"),
        (30, None),
        (31, ""),
        (32, "X"),
        (33, "w" * 70_000),
    ]
    records = [
        (n, " ".join(generate_random_words(rng, rng.randrange(200), 3)))
        for n in range(50)
    ]
    records += [
        *build_edge_case_rows(),
        (60, " ".join(generate_random_words(rng, 400_000, 9))),
    ]
    benchmark = table(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        table(spark, records), benchmark, shard_bytes=shard_bytes
    )
    assert rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_contamination(records, items)


def test_empty_benchmark_drops_no_rows(spark):
    clean_df = drop_contaminated(
        table(spark, build_edge_case_rows()), table(spark, [], ITEM_SCHEMA)
    )
    assert rows(clean_df) == sort_rows(build_edge_case_rows())


def test_report_matches_brute_force_without_shuffle(spark, sample_data):
    records = read_table_rows(sample_data, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        records, read_table_rows(sample_data, "benchmark", "item_id", "text")
    )
    report = reports.benchmark_contamination(spark, sample_data).drop("hit_spans")
    assert "Exchange" not in get_executed_plan(report)
    assert rows(report) == [
        (doc_id, n_words, n_hit, len(ids), digest(",".join(ids)), n_hit > 0)
        for doc_id, n_words, n_hit, ids in expected
    ]
