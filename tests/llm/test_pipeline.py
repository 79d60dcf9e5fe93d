"""Test the pipeline stages, empty-input handling and executor-side behavior of the operators."""

import pickle
import random
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from meterlens.llm import reports
from meterlens.llm.__main__ import main
from meterlens.llm.decontamination import BenchmarkShard
from meterlens.llm.staging import materialize
from meterlens.llm.tasks import rebatch_by_key
from meterlens.sources.scratch import get_shared_dir
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    build_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.test_quality import generate_prose
from tests.support import rows

REPORTS = (
    reports.language_id,
    reports.secret_scan,
    reports.quality_divergence,
    reports.substring_dedup,
    reports.toxicity_scores,
    reports.token_counts,
    reports.source_mix,
    reports.benchmark_contamination,
    reports.simhash_groups,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-documents")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id BIGINT, toxic INT",
        "benchmark": "item_id BIGINT, text STRING",
    }
    for name, schema in schemas.items():
        table(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_no_rows(spark, no_documents, overlapped, report):
    assert overlapped(lambda report: report(spark, no_documents).collect()) == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_prose(rng, 200)) for _ in range(23)]
    leaked_passage = " ".join(generate_prose(rng, 10))
    # This is a fake password.
    texts[20] += " password=notarealpassword"
    texts[21] += f" {leaked_passage}"
    texts[22] = texts[22].upper()
    texts += [texts[0], texts[1].replace(" ", "\n", 3)]
    records = [
        (n, text, "en", ["a", "b", None][n % 3], len(text))
        for n, text in enumerate(texts)
    ]
    benchmark = table(spark, [(1, leaked_passage)], "item_id BIGINT, text STRING")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = with_conflicting_columns(
        table(spark, [*records, records[2], *build_edge_case_rows()], DOCUMENT_SCHEMA)
    )
    expected_ids_per_stage = [
        sorted([*range(22), 2, 23, 24]),
        range(22),
        range(21),
        range(21),
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        output_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert output_df.dtypes == docs.dtypes
        assert rows(output_df, "doc_id", "kept") == [
            (doc_id, "own") for doc_id in expected_ids
        ]
        docs = output_df

    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).cache()
    texts[20] = texts[20][:-25] + "*" * 25
    assert rows(mixed.filter("epoch = 0"), "doc_id", "text") == list(
        enumerate(texts[:21])
    )
    assert mixed.select("position").distinct().count() == mixed.count()


def test_pipeline_retains_most_documents_and_redacts_secrets(spark, data_root):
    mixed = corpus_pipeline.run(spark, str(data_root / "sf0.001")).filter("epoch = 0")
    assert 120 < mixed.count() == mixed.select("text").distinct().count() < 200
    assert mixed.filter(
        "text RLIKE '[0-9a-f]{16}' OR length(text) <> n_chars"
    ).isEmpty()


def test_intermediate_tables_are_cleaned_up_between_stages(
    spark, data_root, monkeypatch
):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    tables_per_stage = []

    def record_staged_tables(spark, docs, sf_dir):
        tables_per_stage.append(
            [path.stem for path in shared_dir.glob("look*/*.parquet")]
        )
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"look{n}", record_staged_tables) for n in range(4)],
    )
    assert corpus_pipeline.run(spark, str(data_root / "sf0.001")).count() == 200
    assert tables_per_stage == [[], ["look0"], ["look1"], ["look2"]]


def test_cli_saves_report(spark, data_root, tmp_path):
    main(
        [
            "benchmark_contamination",
            str(data_root / "sf0.001"),
            "--save",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 200


def test_pickled_model_runs_without_package_installed(tmp_path):
    pickled_model = cloudpickle.dumps(BenchmarkShard([("1", b"a b")], 10))
    script = (
        "import pickle, sys; sys.modules['meterlens'] = None;"
        "pickle.dump(pickle.load(sys.stdin.buffer).hits([b'x a b']), sys.stdout.buffer)"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_model, cwd=tmp_path
    )
    assert pickle.loads(output) == [(3, [1, 2], ["1"])]


def test_rebatch_by_key_does_not_split_groups():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 1, 4])
    batches = pa.table({"key": keys}).to_batches(4)
    assert [len(batch) for batch in rebatch_by_key(batches, "key", 3)] == [10, 4, 5]
