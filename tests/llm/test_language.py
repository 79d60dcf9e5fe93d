"""Test code lengths against a reference PPM coder, and language ID on held-out documents."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlens.llm import reports
from meterlens.llm.language import (
    ContextTree,
    LanguageModels,
    identify_language,
    train_language_models,
)
from meterlens.llm.staging import bounded_sample, read
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    build_edge_case_rows,
    read_table_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows

text_strategy = st.text("ab é", max_size=30).map(str.encode)


def extract_ngrams(text: bytes, order: int) -> list[bytes]:
    padded = b"\xff" * order + text
    return [padded[start : start + order + 1] for start in range(len(text))]


def build_context_tree(train_texts: list[bytes], order: int) -> ContextTree:
    counts = Counter(
        int.from_bytes(ngram, "big")
        for text in train_texts
        for ngram in extract_ngrams(text, order)
    )
    return ContextTree(np.array(list(counts)), np.array(list(counts.values())), order)


def reference_ppm_bits(train_texts: list[bytes], text: bytes, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusion."""
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for train_text in train_texts
        for ngram in extract_ngrams(train_text, order)
    ):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    bits = 0.0
    for ngram, frequency in Counter(extract_ngrams(text, order)).items():
        excluded, probability = set(), 1.0
        for byte_counts in filter(
            None, (counts_by_context[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            probability *= byte_counts.get(ngram[-1], len(byte_counts)) / total
            if ngram[-1] in byte_counts:
                break
            excluded.update(byte_counts)
        else:
            probability /= 256 - len(excluded)
        bits -= frequency * math.log2(probability)
    return bits


@settings(deadline=None)
@given(
    st.lists(text_strategy.filter(bool), min_size=1),
    st.lists(text_strategy),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_ppm(train_texts, eval_texts, order):
    eval_texts = [*eval_texts, b"unseen"]
    actual = LanguageModels(
        order, {"x": build_context_tree(train_texts, order)}
    ).code_lengths(eval_texts)
    assert actual[:, 0] == pytest.approx(
        [reference_ppm_bits(train_texts, text, order) for text in eval_texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"xxa", b"xyz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(
        -build_context_tree([b"abracadabra"], 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_code_length_of_multi_chunk_text_matches_reference():
    text = bytes(random.Random(0).choices(b"abc ", k=1_200_000))
    actual = LanguageModels(2, {"x": build_context_tree([b"a cab"], 2)}).code_lengths(
        [b"a", text, b""]
    )
    assert actual[1:, 0] == pytest.approx(
        [reference_ppm_bits([b"a cab"], text, 2), 0], rel=1e-12
    )


def test_handles_edge_case_rows_and_ties(spark):
    train_records = [
        (1, "xxx x", "b"),
        (2, "xxx x", "a"),
        (3, "www w", "c"),
        (4, None, "d"),
        (5, "x"),
    ]
    models = train_language_models(table(spark, train_records, DOCUMENT_SCHEMA))
    assert list(models.trees) == ["a", "b", "c"]
    predictions = identify_language(
        with_conflicting_columns(table(spark, build_edge_case_rows())), models
    ).collect()
    by_text = {row.text: (row.lang_pred, row.score, row.kept) for row in predictions}
    assert len(predictions) == len(build_edge_case_rows())
    assert {by_text[text] for text in (None, "", "1234 !!")} == {("und", 0, "own")}
    assert by_text["x"] == ("a", pytest.approx(0.5, abs=0.01), "own")
    assert by_text["w" * 70_000] == ("c", 1, "own")


def test_bounded_sample_respects_limit_with_heavily_duplicated_text(spark):
    records = [(n, "x" * 100, "big") for n in range(3000)] + [(-1, "y" * 9, "small")]
    sample = bounded_sample(
        table(spark, records, DOCUMENT_SCHEMA), F.col("lang"), 10_000, 2
    )
    assert rows(sample.groupBy("label").agg(F.sum(F.length("text")))) == [
        ("big", 5000),
        ("small", 9),
    ]
    with pytest.raises(ValueError, match="distinct labels"):
        bounded_sample(table(spark, records, DOCUMENT_SCHEMA), F.col("lang"), 10_000)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    labels = dict(read_table_rows(sample_data, "documents", "doc_id", "lang"))
    predictions = rows(reports.language_id(spark, sample_data))
    assert [row[:2] for row in predictions] == [
        (n, crc32(b"%d" % n) % 5 == 0) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [labels[n] == lang for n, held_out, lang, *_ in predictions if held_out]
        )
        >= 0.98
    )

    masked_lang = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    docs = read(spark, sample_data).withColumn("lang", masked_lang).repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(reports.language_id(spark, str(tmp_path))) == predictions
