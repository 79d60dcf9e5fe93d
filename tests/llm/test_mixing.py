"""Test source mixing against a sequential earliest-deadline-first (EDF) scheduler."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlens.llm import reports
from meterlens.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    temperature_weights,
    write_shards,
)
from meterlens.llm.staging import read
from tests.llm.support import read_table_rows, table, with_conflicting_columns
from tests.support import rows

SOURCE_SCHEMA = "doc_id BIGINT, source STRING"


def build_corpus(spark, **sizes: int):
    return table(spark, list(enumerate(Counter(sizes).elements())), SOURCE_SCHEMA)


def order_weights_by_priority(weights, docs) -> dict:
    """Collect a weights DataFrame into a dict, with sources in tie-breaking order."""
    sizes = Counter(source for (source,) in rows(docs, "source"))
    return dict(
        sorted(rows(weights), key=lambda row: (-row[1], -sizes[row[0]], row[0] or ""))
    )


def schedule_earliest_deadline_first(weights: dict, n_slots: int) -> list[tuple]:
    """Return ``(slot, source, block, release, deadline)`` rows, checking deviation after each slot."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        windows = {
            s: (floor(block_counts[s] / w), ceil((block_counts[s] + 1) / w))
            for s, w in shares.items()
        }
        chosen = min(
            (s for s in shares if windows[s][0] <= slot), key=lambda s: windows[s][1]
        )
        schedule.append((slot, chosen, block_counts[chosen], *windows[chosen]))
        block_counts[chosen] += 1
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
    return schedule


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 7},
        {"c": 2, "b": 2, "a": 2},
        {"a": 31, "b": 17, "c": 5, "d": 2},
        # Without release times, the highest-weight source would get more than two blocks ahead.
        {"a": 6, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1},
    ],
)
def test_block_schedule_matches_reference_scheduler(spark, overlapped, weights):
    def check_schedule(weights):
        docs = build_corpus(spark, a=900, b=40, c=70, d=13, e=20, f=500)
        mixed = mix_sources(docs, weights, block_docs=3, n_slots=130).cache()
        blocks = mixed.select(
            "slot", "source", "block", "release", "deadline"
        ).distinct()
        assert rows(blocks) == schedule_earliest_deadline_first(weights, 130)
        assert rows(mixed, "position") == [(position,) for position in range(390)]

    overlapped(check_schedule)


def test_uses_all_documents_by_default_and_repeats_small_sources_up_to_max_epochs(
    spark,
):
    docs = build_corpus(spark, big=60, small=25, tiny=2, unweighted=5)
    mixed = mix_sources(
        docs, {"big": 1, "small": 1, "tiny": 1}, block_docs=1, max_epochs=3
    )
    assert rows(
        mixed.groupBy("source", "epoch").agg(F.count("*"), F.count_distinct("doc_id"))
    ) == [
        ("big", 0, 60, 60),
        *(("small", epoch, n, n) for epoch, n in enumerate([25, 25, 10])),
        *(("tiny", epoch, 2, 2) for epoch in range(3)),
    ]


def test_default_weights_do_not_exhaust_small_sources_under_skew(spark):
    docs = build_corpus(spark, dominant=10_000, small=100)
    assert order_weights_by_priority(
        temperature_weights(docs, max_epochs=20), docs
    ) == {"dominant": 909, "small": 91}
    weights = temperature_weights(docs)
    assert order_weights_by_priority(weights, docs) == {"dominant": 909, "small": 36}
    mixed = mix_sources(docs, weights)
    blocks = rows(
        mixed.select("slot", "source", "block", "release", "deadline").distinct()
    )
    assert blocks == schedule_earliest_deadline_first(
        order_weights_by_priority(weights, docs), 1300
    )


def test_many_equal_sources_are_mixed_round_robin_for_one_epoch(spark):
    docs = build_corpus(spark, **{f"s{n}": 3 for n in range(1000)})
    mixed = mix_sources(docs, temperature_weights(docs), block_docs=1)
    names = sorted(f"s{n}" for n in range(1000))
    assert rows(mixed, "slot", "source", "epoch") == [
        (n, names[n % 1000], 0) for n in range(3000)
    ]


def test_many_unequal_sources_preserve_proportions_and_deadlines(spark):
    docs = build_corpus(spark, **{f"s{n}": (n % 4 + 1) ** 2 for n in range(240)})
    weights = temperature_weights(docs)
    assert order_weights_by_priority(weights, docs) == {
        f"s{n}": 20 * (n % 4 + 1) for n in range(240)
    }
    mixed = mix_sources(docs, weights, block_docs=1, n_slots=700)
    blocks = rows(mixed, "slot", "source", "block", "release", "deadline")
    assert blocks == schedule_earliest_deadline_first(
        order_weights_by_priority(weights, docs), 700
    )


def test_order_depends_on_seed_not_partitioning(spark):
    docs = build_corpus(spark, a=300, b=100)
    weights = {"a": 3, "b": 1}
    baseline = rows(mix_sources(docs, weights))
    assert rows(mix_sources(docs.repartition(7), weights)) == baseline
    assert rows(mix_sources(docs, weights, seed=1)) != baseline


def test_shards_are_written_in_position_order(spark, tmp_path):
    mixed = mix_sources(build_corpus(spark, a=60, b=20), {"a": 3, "b": 1}, block_docs=2)
    write_shards(mixed, str(tmp_path / "mix"), shard_positions=32)
    files = sorted(tmp_path.glob("mix/shard=*/*.parquet"))
    positions = [pq.ParquetFile(file).read()["position"].to_pylist() for file in files]
    assert positions == [list(range(32)), list(range(32, 64)), list(range(64, 80))]


def test_handles_nulls_duplicates_and_unlisted_sources(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "a"),
        (3, None),
        (4, "b"),
        (5, "c"),
        (None,),
    ]
    docs = with_conflicting_columns(table(spark, records, SOURCE_SCHEMA))
    assert order_weights_by_priority(temperature_weights(docs), docs) == {
        "a": 369,
        None: 261,
        "b": 185,
        "c": 185,
    }
    assert mix_sources(docs, temperature_weights(docs)).filter(
        "epoch = 0"
    ).count() == len(records)
    mixed = mix_sources(docs, {"a": 5, OTHER_SOURCES: 5}, block_docs=2)
    assert rows(
        mixed, "position", "slot", F.col("source").eqNullSafe("a"), "`a.b`"
    ) == [(position, position // 2, position % 4 < 2, "own") for position in range(8)]


@pytest.mark.parametrize("weights", [{"a": 0}, {"a": 10_000, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(table(spark, [], SOURCE_SCHEMA), weights)


def test_report_includes_all_documents_and_follows_weights(spark, sample_data):
    mixed = reports.source_mix(spark, sample_data).cache()
    assert rows(mixed.filter("epoch = 0"), "doc_id", "source") == sorted(
        read_table_rows(sample_data, "documents", "doc_id", "source")
    )
    blocks = rows(
        mixed.select("slot", "source", "block", "release", "deadline").distinct()
    )
    docs = read(spark, sample_data)
    weights = order_weights_by_priority(temperature_weights(docs), docs)
    assert blocks == schedule_earliest_deadline_first(weights, len(blocks))
