"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from meterlens.llm import reports
from meterlens.llm.bk_trees import BKForest
from meterlens.llm.near_duplicates import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from meterlens.llm.staging import materialize
from tests.llm.support import (
    generate_random_words,
    sort_rows,
    build_edge_case_rows,
    get_executed_plan,
    read_table_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64(" ".join(words[start : start + 3]).encode(), seed=42).intdigest()
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def brute_force_near_duplicates(records: list[tuple], radius: int = 2) -> list[tuple]:
    doc_hashes = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in sort_rows(records)
    ]
    unique_hashes = {value for _, value in doc_hashes}
    components = {}
    for doc_id, value in doc_hashes:
        frontier = {value} - components.keys()
        while frontier:
            components[current := frontier.pop()] = doc_id
            frontier |= {
                v
                for v in unique_hashes - components.keys()
                if (v ^ current).bit_count() <= radius
            }
    return sort_rows((doc_id, value, components[value]) for doc_id, value in doc_hashes)


@settings(deadline=None)
@given(st.text("aAÉé \n\u00a0", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 2), st.integers(-64, 63)), min_size=1),
    st.integers(0, 4),
)
def test_bk_forest_finds_neighbors_within_radius_in_same_shard(entries, radius):
    shards, values = np.array(list(entries)).T
    matches = BKForest(shards, values).search(shards, values ^ 1, radius)
    assert sorted(map(tuple, matches.T)) == sorted(
        (a ^ 1, b)
        for shard, a in entries
        for other_shard, b in entries
        if shard == other_shard and ((a ^ 1 ^ b) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize(
    "limits",
    [
        SimHashConfig(),
        SimHashConfig(max_distance=3, shard_size=8),
        SimHashConfig(shard_size=4, broadcast_size=0),
    ],
    ids=["small shards", "broadcast trees", "divided shards"],
)
def test_edit_chains_and_edge_case_rows_match_brute_force(spark, overlapped, limits):
    rng, texts = random.Random(0), []
    for _ in range(3):
        words = generate_random_words(rng, 400)
        for _ in range(50):
            words[rng.randrange(400)] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    texts += ["one text that is copied very often"] * 600
    records = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *build_edge_case_rows(),
    ]

    def check_groups(limits):
        groups_df = near_duplicate_groups(
            with_conflicting_columns(table(spark, records)), limits
        )
        unsigned_rows = sort_rows(
            (doc_id, value % 2**64, group_id)
            for doc_id, value, group_id in rows(groups_df)
        )
        assert unsigned_rows == brute_force_near_duplicates(
            records, limits.max_distance
        )
        assert (
            len({group_id for *_, group_id in unsigned_rows})
            < len({v for _, v, _ in unsigned_rows}) - 30
        )

    overlapped(check_groups)


def test_keeps_one_row_per_group(spark):
    expected = [(1, "a b c"), (1, "other words"), (4, None), (None, "alone")]
    records = [*expected, *expected, (2, "A  b\nc"), (None, "a b c"), (5, " ")]
    docs = with_conflicting_columns(table(spark, records))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id", "text") == expected


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs = materialize(
        table(spark, [(1, "a b c"), (2, "A B C"), (3, "other words")]), "copies"
    )
    deduped_df = drop_near_duplicates(docs)
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    assert rows(deduped_df, "doc_id") == [(1,), (3,)]


def test_heavily_duplicated_rows_are_salted(spark, as_if_large):
    records = [(1, "a b c"), (None, "A B C")] * 1000 + [(2, "other words")]
    deduped_df = drop_near_duplicates(table(spark, records))
    assert "salt" in get_executed_plan(deduped_df)
    assert rows(deduped_df) == [(1, "a b c"), (2, "other words")]


def test_report_matches_brute_force(spark, sample_data):
    expected = brute_force_near_duplicates(
        read_table_rows(sample_data, "documents", "doc_id", "text")
    )
    report = reports.simhash_groups(spark, sample_data)
    assert rows(report) == [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
