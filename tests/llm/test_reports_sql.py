"""Test the substring deduplication and contamination reports, including spans, against SQL."""

import random

import pytest

from meterlens.llm import reports, reports_sql
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support import run_sql

SQL_BY_REPORT = {
    reports.substring_dedup: reports_sql.SUBSTRING_DEDUP,
    reports.benchmark_contamination: reports_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def borderline_data(spark, tmp_path_factory) -> str:
    """Write edge-case texts and synthetic texts with overlaps just under or over the window size."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("borderline")
    passage = generate_random_words(rng, 60)
    texts = [
        " ".join([*passage[:n], *generate_random_words(rng, 5)])
        for n in (60, 51, 50, 49, 11, 10, 9)
    ]
    texts += [
        f"{texts[2]} {texts[2]}",
        texts[0].upper(),
        texts[0].replace(" ", "\t"),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (10, " ".join(passage[:12])),
        (9, " ".join(passage[1:11])),
        (9, "X!"),
        (None, "1234"),
    ]
    table(spark, list(enumerate(texts))).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = table(
        spark, [*items, items[0], (1, None)], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", SQL_BY_REPORT)
@pytest.mark.parametrize("data", ["sample_data", "borderline_data"])
def test_report_matches_reference_sql(spark, request, data, report):
    data_dir = request.getfixturevalue(data)
    actual = report(spark, data_dir).toArrow()
    expected = run_sql(SQL_BY_REPORT[report], data_dir)
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )
