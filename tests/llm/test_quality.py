"""Test quality metrics against a Python reference, and filtering on synthetic and labelled data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.llm import reports
from meterlens.llm.quality import (
    common_words,
    drop_low_quality,
    jensen_shannon_distance,
    quality_report,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_random_words,
    sort_rows,
    build_edge_case_rows,
    read_table_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_prose(
    rng: random.Random, n_words: int, stopwords: str = "the of and to"
) -> list[str]:
    """Generate synthetic words, about 40% of which are stopwords."""
    rare_words = ("".join(rng.choices("abcdefghé", k=6)) for _ in range(n_words))
    return [
        rng.choice(stopwords.split()) if rng.random() < 0.4 else word
        for word in rare_words
    ]


def test_base_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng, five_gram = random.Random(0), "a b c d e"
    texts = [
        " ".join(generate_random_words(rng, rng.randrange(60), 3)) for _ in range(40)
    ]
    texts += [" ".join([five_gram, *map(str, range(n)), five_gram]) for n in (39, 40)]
    texts += [" ".join(map(str, range(n))) for n in (9, 10)]
    texts += [
        "a\n\n \n \na\na\r\n<b> #|\na",
        " ".join(generate_random_words(rng, 100_000, 30)),
    ]
    records = [*enumerate(texts), *build_edge_case_rows()]
    report = quality_report(
        with_conflicting_columns(table(spark, records, DOCUMENT_SCHEMA))
    )
    assert rows(report, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (n, *compute_base_metrics(t)) for n, t in records
    )
    assert [compute_base_metrics(text)[-1] for text in texts[40:44]] == [
        True,
        False,
        True,
        False,
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [([2, 2], [0.5, 0.5]), ([3, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])]
    distances = (
        jensen_shannon_distance(F.lit(counts), F.lit(probs)) for counts, probs in cases
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (0, 1, partial_overlap_distance)
    )


def test_common_words_ranks_by_document_frequency_then_alphabetically(spark):
    records = [(1, "z z z z c b", "x"), (2, "c a", "x"), (3, "q", "y"), (4, "z", None)]
    assert rows(common_words(table(spark, records, DOCUMENT_SCHEMA), 2)) == [
        ("x", ["a", "c"]),
        ("y", ["q"]),
    ]


def test_drops_low_quality_duplicates_that_outnumber_clean_documents(spark):
    rng = random.Random(1)
    clean_records = [(n, " ".join(generate_prose(rng, 200)), "en") for n in range(30)]
    clean_records += [
        (n, " ".join(generate_prose(rng, 200, "der die und")), "de")
        for n in range(30, 45)
    ]
    clean_records += [
        clean_records[0],
        (None, " ".join(generate_prose(rng, 200)), "en"),
        (50, " ".join(generate_prose(rng, 12)).upper(), "en"),
        (51, " ".join(generate_prose(rng, 200)).upper(), "too few for a reference"),
        (52, " ".join(generate_prose(rng, 200)), None),
    ]
    symbol_heavy_text = " ### ".join(generate_prose(rng, 200))
    junk_records = [(n, symbol_heavy_text, "en") for n in range(100, 200)]
    junk_records += [
        (0, " ".join(generate_prose(rng, 200)).upper(), "en"),
        (60, clean_records[30][1], "en"),
        (None,),
    ]
    docs = with_conflicting_columns(
        table(spark, clean_records + junk_records, DOCUMENT_SCHEMA)
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "text", "lang") == sort_rows(clean_records)


def test_char_distance_tolerance_depends_on_character_count(spark):
    # The menu is synthetic low-quality text. Its character distance is just over the threshold,
    # and the word distribution check does not apply to it.
    rng = random.Random(2)
    clean_records = [(n, " ".join(generate_prose(rng, 200))) for n in range(30)]
    menu_text = " | ".join(" ".join(generate_prose(rng, 2)) for _ in range(32)) + " |||"
    report = quality_report(
        table(spark, [*clean_records, (30, menu_text)], DOCUMENT_SCHEMA)
    )
    *clean_rows, (_, kept, distance, n_words) = rows(
        report, "doc_id", "kept", "char_distance", "n_words"
    )
    assert 0.2**2 < distance**2 < 0.2**2 + 5 / (8 * math.log(2) * n_words)
    assert not kept and all(row[1] for row in clean_rows)


def test_report_matches_reference_metrics_and_labels(spark, sample_data):
    report = (
        reports.quality_divergence(spark, sample_data).toPandas().set_index("doc_id")
    )
    for doc_id, text in read_table_rows(sample_data, "documents", "doc_id", "text"):
        assert tuple(
            report.loc[doc_id, list(BASE_METRIC_COLUMNS)]
        ) == compute_base_metrics(text)
    assert not (report.kept & report.base_failed).any()
    ids, labels = np.array(
        read_table_rows(sample_data, "labels", "doc_id", "quality")
    ).T
    labelled = report.loc[ids]
    assert labelled.kept[(labels == 1) & ~labelled.base_failed].mean() >= 0.99
    assert labelled.kept[labels == 0].mean() <= 0.15
