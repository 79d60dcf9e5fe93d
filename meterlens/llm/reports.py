"""Compact reports that run each corpus operator over the full tables in a dataset directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``benchmark`` (item_id, text). Where an operator returns texts or lists, the report
contains their SHA-256 hash so that two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.columns import is_held_out
from meterlens.llm.decontamination import find_contamination
from meterlens.llm.language import identify_language, train_language_models
from meterlens.llm.mixing import mix_sources, temperature_weights
from meterlens.llm.near_duplicates import near_duplicate_groups
from meterlens.llm.quality import quality_report
from meterlens.llm.secrets import GENERIC_RULES, find_secrets
from meterlens.llm.staging import read
from meterlens.llm.substrings import remove_repeated_passages
from meterlens.llm.token_counts import count_tokens
from meterlens.llm.toxicity import score_toxicity, train_toxicity
from meterlens.operators.joins import join_lookup
from meterlens.sources.scratch import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not ``held_out``."""
    docs = read(spark, data_dir)
    predictions = identify_language(
        docs, train_language_models(docs.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "code_bits")


def secret_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's generic finding counts by kind, their hash, and all finding spans.

    Pass a persistent ``ledger`` directory to scan incrementally across runs.
    """
    docs = read(spark, data_dir).select("doc_id", "text")
    scanned = find_secrets(docs, ledger or create_scratch_dir(spark, "ledger"))
    kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, distances from its language's references, and pass flags."""
    return quality_report(read(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document by deduplicating 50-grams against earlier ones."""
    kept_sha256 = F.sha2("kept_text", 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_sha256, "removed_spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labeled documents that are not ``held_out``."""
    docs = read(spark, data_dir).select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").distinct()
    model = train_toxicity(join_lookup(docs, labels.filter(~is_held_out()), "doc_id"))
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "log_ratio"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``limit`` tokens.

    The default tokenizer is loaded from the local directory set in ``TOKENIZER_DIR``.
    """
    if tokenizer_file is None:
        tokenizer_file = (
            f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
        )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    counts = count_tokens(read(spark, data_dir), tokenizer_file)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the items they match."""
    contamination = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the first document in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(read(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a read order for all documents, weighting sources by the square root of their size."""
    docs = read(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, temperature_weights(docs))
