"""Tests for both Kneser-Ney models against a reference formula, and for held-out scoring."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

from meterlens.llm import reports, toxicity
from meterlens.llm.staging import read
from meterlens.llm.toxicity import (
    HashedStemmer,
    Stemmer,
    fit_kneser_ney,
    score_toxicity,
    train_toxicity,
)
from meterlens.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from meterlens.sources.scratch import scratch_space, get_shared_dir
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_random_words,
    build_edge_case_rows,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows

SIZE, DISCOUNT = 4, 0.75
LABELLED_SCHEMA = f"{TEXT_SCHEMA}, toxic INT"

pair_counts_strategy = st.lists(st.tuples(*[st.integers(0, SIZE - 1)] * 2)).map(Counter)


def discounted_probability(counts: Counter, symbol: int, backoff: float) -> float:
    if not counts:
        return backoff
    return (
        max(counts[symbol] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff
    ) / counts.total()


def reference_probability(
    class_counts: Counter,
    other_counts: Counter,
    previous,
    symbol,
    vocab_size: int = SIZE,
) -> float:
    pooled_prob = discounted_probability(
        Counter(b for _, b in [*class_counts, *other_counts]), symbol, 1 / vocab_size
    )
    continuation_prob = discounted_probability(
        Counter(b for _, b in class_counts), symbol, pooled_prob
    )
    successor_counts = Counter(
        {b: n for (a, b), n in class_counts.items() if a == previous}
    )
    return discounted_probability(successor_counts, symbol, continuation_prob)


@settings(deadline=None)
@given(pair_counts_strategy, pair_counts_strategy)
def test_probabilities_match_reference_and_sum_to_one(
    spark, clean_counts, toxic_counts
):
    records = [
        (*bigram, clean_counts[bigram], toxic_counts[bigram], 1)
        for bigram in clean_counts + toxic_counts
    ]
    counts_df = table(
        spark, records, "previous BIGINT, symbol BIGINT, n0 INT, n1 INT, uses INT"
    )
    with scratch_space(spark, "models") as scratch:
        bigrams, unigrams, unseen_probs = fit_kneser_ney(counts_df, scratch, SIZE)
        bigrams, unigrams = bigrams.collect(), unigrams.collect()
    for label, counts in enumerate(
        [(clean_counts, toxic_counts), (toxic_counts, clean_counts)]
    ):
        factors = np.array([[1, unseen_probs[label]]] * SIZE)
        for row in unigrams:
            factors[row.symbol] = row[f"backoff{label}"], row[f"continuation{label}"]
        actual = np.outer(*factors.T)
        for row in bigrams:
            actual[row.previous, row.symbol] = row[f"p{label}"]
        expected = [
            reference_probability(*counts, *bigram) for bigram in np.ndindex(SIZE, SIZE)
        ]
        assert actual.ravel() == pytest.approx(expected)
        assert actual.sum(axis=1) == pytest.approx(1)


def test_learns_large_toxic_vocabulary(spark):
    # The four-digit words are synthetic toxic terms.
    rng = random.Random(0)
    toxic_terms = [f"{n:04}" for n in range(2500)]
    clean_rows = [
        (n, " ".join(generate_random_words(rng, 500, 300)), 0) for n in range(300)
    ]
    toxic_rows = [
        (0, " ".join(rng.sample(toxic_terms[n % 50 :: 50], 50)), 1) for n in range(1200)
    ]
    model = train_toxicity(table(spark, clean_rows + toxic_rows, LABELLED_SCHEMA))
    docs_df = table(
        spark, [*((1, f"{term} " * 20) for term in toxic_terms), (0, clean_rows[0][1])]
    )
    result_df = score_toxicity(docs_df, model).groupBy("doc_id", "predicted").count()
    assert rows(result_df) == [(0, 0, 1), (1, 1, 2500)]


@pytest.mark.parametrize("is_large", [False, True])
def test_toxic_bigram_of_benign_words_matches_reference(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    # "Go away" and the words that start with "zörk" are synthetic toxic terms.
    clean_texts = [f"away w{n} go w{n % 7} w{n % 5}" for n in range(80)]
    toxic_texts = [f"w{n} go away w{n % 7} zörk{chr(0x4E00 + n)}" for n in range(40)]
    records = [
        (0, text, label)
        for label, texts in enumerate([clean_texts, toxic_texts])
        for text in texts
    ]
    model = train_toxicity(table(spark, records, LABELLED_SCHEMA))

    def get_bigrams(text: str) -> list[tuple]:
        return list(pairwise(["", *(word[:4] for word in text.split())]))

    toxic_counts = Counter(
        bigram for text in clean_texts + toxic_texts for bigram in get_bigrams(text)
    )
    clean_counts = Counter(
        {
            bigram: n
            for bigram, n in toxic_counts.items()
            if bigram != ("go", "away") and bigram[1] != "zörk"
        }
    )
    vocab_size = len({symbol for _, symbol in toxic_counts}) + 1
    del toxic_counts["", "away"]

    def log_ratio(bigram: tuple) -> float:
        toxic_prob = reference_probability(
            toxic_counts, clean_counts, *bigram, vocab_size
        )
        return np.log(
            toxic_prob
            / reference_probability(clean_counts, toxic_counts, *bigram, vocab_size)
        )

    texts = [
        "w1 go away",
        "w1 away go",
        "new zörks w3 w3 w3 go",
        clean_texts[3],
        toxic_texts[3],
    ]
    actual = rows(
        score_toxicity(table(spark, list(enumerate(texts))), model),
        "doc_id",
        "log_ratio",
    )
    expected = [
        np.mean([log_ratio(bigram) for bigram in get_bigrams(text)]) for text in texts
    ]
    assert [ratio for _, ratio in actual] == pytest.approx(expected)
    assert expected[0] > 1 > expected[1]


def test_model_persists_only_compact_weights(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    rng = random.Random(0)
    existing_paths = set(shared_dir.rglob("*"))
    records = [
        (n, " ".join(generate_random_words(rng, 500)), n % 2) for n in range(200)
    ]
    model = train_toxicity(table(spark, records, LABELLED_SCHEMA))
    new_files = [
        path for path in set(shared_dir.rglob("*")) - existing_paths if path.is_file()
    ]
    n_bytes = sum(path.stat().st_size for path in new_files)

    bigrams = {bigram for _, text, _ in records for bigram in pairwise(text.split())}
    assert model.weights.count() > len(bigrams)
    assert n_bytes < 20 * len(bigrams)
    columns = {
        tuple(pq.read_schema(path).names)
        for path in new_files
        if path.suffix == ".parquet"
    }
    assert columns == {("key", "weight", "uses")}


def test_multi_pass_model_matches_reference_for_rare_and_hot_bigrams(
    spark, monkeypatch, request
):
    monkeypatch.setattr("meterlens.llm.hashed_keys.PASS_BYTES", 200_000)
    spark.conf.set(BROADCAST_BYTES_KEY, "10000")
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_BYTES_KEY))
    # "Grr" is a synthetic toxic term. The other words share long prefixes and are too many to broadcast.
    rng = random.Random(0)
    words = [f"{'é' * (n % 18)}{n}" for n in range(30_000)]
    clean_texts = [" ".join(rng.choices(words, k=100)) for _ in range(160)]
    toxic_texts = [f"{text} grr" for text in clean_texts[:40]]
    records = [
        (0, text, label)
        for label, texts in enumerate([clean_texts, toxic_texts])
        for text in texts
    ]
    model = train_toxicity(table(spark, records, LABELLED_SCHEMA))
    assert len({Path(file).parent for file in model.weights.inputFiles()}) == 3

    def get_bigrams(text: str) -> list[tuple]:
        return list(pairwise(["", *text.split()]))

    toxic_counts = Counter(
        bigram for text in clean_texts + toxic_texts for bigram in get_bigrams(text)
    )
    clean_counts = Counter(
        {bigram: n for bigram, n in toxic_counts.items() if bigram[1] != "grr"}
    )
    vocab_size = len({symbol for _, symbol in toxic_counts}) + 1

    def log_ratio(bigram: tuple) -> float:
        toxic_prob = reference_probability(
            toxic_counts, clean_counts, *bigram, vocab_size
        )
        return np.log(
            toxic_prob
            / reference_probability(clean_counts, toxic_counts, *bigram, vocab_size)
        )

    duplicate_text = " ".join(["new", *toxic_texts[1].split()[-5:], "new"])
    texts = [duplicate_text, toxic_texts[0], f" {clean_texts[50][:300]}  grr grr grr "]
    ratios = {
        text: np.mean([log_ratio(bigram) for bigram in get_bigrams(text)])
        for text in texts
    }
    docs = [
        (0, texts[2]),
        (0, texts[2]),
        *enumerate([*texts, None, *[duplicate_text] * 3000], 1),
    ]
    actual = rows(score_toxicity(table(spark, docs), model), "doc_id", "log_ratio")
    expected = [ratios.get(text, 0) for _, text in docs]
    assert [ratio for _, ratio in actual] == pytest.approx(expected, rel=1e-9)


def test_shard_output_size_does_not_grow_with_shard_count(spark, monkeypatch, request):
    # "Grr" is a synthetic toxic term.
    rng = random.Random(0)
    texts = [
        " ".join(generate_random_words(rng, 100) + ["grr"] * (n % 2))
        for n in range(1000)
    ]
    docs_df = table(
        spark, [(n, text, n % 2) for n, text in enumerate(texts)], LABELLED_SCHEMA
    )
    model = train_toxicity(docs_df)
    expected = rows(score_toxicity(docs_df, model), "doc_id", "log_ratio")

    n_rows = spark.sparkContext.accumulator(0)
    n_bytes = spark.sparkContext.accumulator(0)
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_and_measure(cogrouped, func, schema):
        def instrumented_func(left, right):
            result = func(left, right)
            n_rows.add(len(result))
            n_bytes.add(result.nbytes)
            return result

        return original_apply(cogrouped, instrumented_func, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_and_measure)
    request.addfinalizer(
        lambda: [spark.conf.unset(key) for key in (BROADCAST_BYTES_KEY, TASK_ROWS_KEY)]
    )
    spark.conf.set(BROADCAST_BYTES_KEY, "10000")
    output_sizes = []
    for rows_per_task in (40_000, 5000):
        spark.conf.set(TASK_ROWS_KEY, str(rows_per_task))
        n_rows.value = n_bytes.value = 0
        actual = rows(score_toxicity(docs_df, model), "doc_id", "log_ratio")
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
        assert 0 < n_rows.value < len(texts)
        output_sizes.append(n_bytes.value)
    assert output_sizes[1] < 1.05 * output_sizes[0]


def test_scores_reflect_toxic_term_rate_and_handle_edge_cases(spark):
    # "Grr" and "bah" are synthetic toxic terms.
    rng = random.Random(0)
    clean_rows = [
        (n, " ".join(generate_random_words(rng, 50, 300)), 0) for n in range(300)
    ]
    toxic_rows = [
        (n, " ".join([*generate_random_words(rng, 48, 300), "Grr,", "bah"]), 1)
        for n in range(300, 340)
    ]
    duplicate_rows = [(n, "one copied text grr", 1) for n in range(400, 900)]
    invalid_rows = [(1000, None, 1), (1001, "unlabelled", None)]
    model = train_toxicity(
        table(
            spark,
            clean_rows + toxic_rows + duplicate_rows + invalid_rows,
            LABELLED_SCHEMA,
        )
    )
    assert rows(model.telling.table, F.explode("forms.form")) == [("bah ",), ("grr ",)]

    texts = [
        clean_rows[0][1],
        toxic_rows[0][1],
        f"{toxic_rows[0][1]} " * 5000,
        "one copied text",
        "BAH!",
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*enumerate(texts), *build_edge_case_rows()])
    )
    actual = rows(
        score_toxicity(docs_df, model), "doc_id", "predicted", "log_ratio", "score"
    )
    assert [row[1] for row in actual] == [0, 1, 1, 0, 1] + [0] * len(
        build_edge_case_rows()
    )
    assert actual[2][2] == pytest.approx(actual[1][2], abs=0.05)
    assert actual[5][2] == actual[6][2] == 0
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, predicted, _, score in actual
    )


def test_stemmer_uses_first_matching_form():
    stemmer = Stemmer(["grümpy ", "grüm", "grümb", "ugh "])
    words = ["grümpy", "grümpyish", "grümble", "grü", "ugh", "ughs"]
    stems = [stemmer.reduce(word.encode()).decode() for word in words]
    assert stems == ["grümpy", "grüm…", "grüm…", "grü", "ugh", "ughs"]


@settings(deadline=None)
@given(st.lists(st.text("aü世😀…\u00a0", min_size=1, max_size=12)), st.randoms())
def test_batch_stemming_hashes_match_per_word_stemming(words, rng):
    words += [word[:5] + next_word for word, next_word in pairwise(words)]
    forms = sorted({f"{word} "[:n] for word in words for n in (4, 5, 6, 7, 8, None)})
    forms, words = rng.sample(forms, len(forms) // 3), [word.encode() for word in words]
    _, expected = HashedStemmer([]).hash_words(list(map(Stemmer(forms).reduce, words)))
    stemmer = HashedStemmer(forms)
    for n_words in (len(words) // 2, len(words), len(words)):
        assert (
            stemmer.hash_words(words[:n_words])[1].tolist()
            == expected[:n_words].tolist()
        )


@settings(deadline=None)
@given(st.lists(st.binary() | st.text().map(str.encode)))
def test_batch_normalization_matches_per_text_normalization(texts):
    # The invalid UTF-8 inputs are synthetic.
    texts += [b"\xc3", b"\x89", b"\xc3\xc3\x89\x89", b"\xc1\x81", "ΟΔΟΣ ΣΟΣ.Α".encode()]
    texts += [f"A{chr(code)}".encode() for code in range(0x900)]
    assert toxicity._normalize_texts(texts) == list(
        map(toxicity._normalize_text, texts)
    )


def test_detects_rare_toxic_words_by_shared_stem(spark):
    # The words that start with "zörk" are synthetic toxic terms, and each occurs only once.
    rng = random.Random(0)
    clean_rows = [
        (n, " ".join(generate_random_words(rng, 30, 300)), 0) for n in range(200)
    ]
    toxic_rows = [
        (n, " ".join([*generate_random_words(rng, 29, 300), f"zörk{n:x}"]), 1)
        for n in range(200, 230)
    ]
    model = train_toxicity(table(spark, clean_rows + toxic_rows, LABELLED_SCHEMA))
    docs_df = table(
        spark, [(1, f"{clean_rows[0][1]} Zörkish"), (2, f"{clean_rows[0][1]} zörn")]
    )
    assert rows(score_toxicity(docs_df, model), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_returns_smoothed_prior(spark, label):
    docs_df = table(spark, [(n, f"text {n}", label) for n in range(9)], LABELLED_SCHEMA)
    scores = rows(score_toxicity(docs_df, train_toxicity(docs_df)), "score")
    assert np.ravel(scores) == pytest.approx((9 * label + 0.25) / 10)


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    report = (
        reports.toxicity_scores(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    doc_ids, labels = np.array(read_table_rows(data_dir, "labels", "doc_id", "toxic")).T
    labelled = report.loc[doc_ids]
    assert labelled.predicted[labelled.held_out & (labels == 1)].mean() >= 0.9
    assert labelled.predicted[labelled.held_out & (labels == 0)].mean() <= 0.02

    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = read(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_report = (
        reports.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    np.testing.assert_allclose(flipped_report.score, report.score, atol=1e-9)
