"""Test that operators clean up their intermediate tables in the shared directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from meterlens.llm.substrings import remove_repeated_passages
from meterlens.llm.tool_calls import link_tool_calls
from meterlens.llm.toxicity import train_toxicity
from meterlens.sources.scratch import get_shared_dir
from tests.llm.support import TEXT_SCHEMA, table
from tests.support import rows


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the tables written during the test that still exist."""
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.glob("*/*.parquet"))
    return lambda: {
        path.stem for path in set(shared_dir.glob("*/*.parquet")) - existing_paths
    }


def test_substring_dedup_retains_only_spans_table(spark, new_tables):
    deduped_df = remove_repeated_passages(
        table(spark, [(1, "a b c"), (2, "a b d")]), window=2
    )
    assert new_tables() == {"repeats"}
    assert rows(deduped_df, "doc_id", "kept_text") == [(1, "a b c"), (2, "d")]


def test_toxicity_training_cleans_up_staged_training_data(spark, new_tables):
    train_toxicity(
        table(spark, [(1, "calm", 0), (2, "grr", 1)], f"{TEXT_SCHEMA}, toxic INT")
    )
    assert new_tables() == set()


def test_link_tool_calls_retains_only_final_events_table(spark, new_tables):
    # The chat turn is synthetic.
    chat = table(
        spark, [(1, 0, "user", "hi")], "conv_id INT, turn INT, role STRING, text STRING"
    )
    events = link_tool_calls(chat, {"search": {"type": "object"}})
    assert new_tables() == {"tool-events"}
    assert rows(events, "kind") == [("message",)]
