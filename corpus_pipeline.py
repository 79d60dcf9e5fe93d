"""Five-stage pipeline that builds a training mix from raw documents using ``meterlens.llm``.

Each stage takes the Spark session, the previous stage's output and the dataset directory. The first
four stages return exactly their input columns, whatever their names. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlens.llm.decontamination import drop_contaminated
from meterlens.llm.mixing import mix_sources, temperature_weights
from meterlens.llm.near_duplicates import SimHashConfig, drop_near_duplicates
from meterlens.llm.quality import drop_low_quality
from meterlens.llm.secrets import redact_secrets
from meterlens.llm.staging import read, materialize
from meterlens.sources.filesystem import Location
from meterlens.sources.scratch import create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null or empty text. Keep duplicates."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null text never matches."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets character by character so ``n_chars`` stays valid. No rows are dropped."""
    return redact_secrets(docs, create_scratch_dir(spark, "ledger"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document its positions in a mix that weights sources by the root of their size.

    Documents with no source are treated as a separate source. See ``mix_sources`` for the added
    columns.
    """
    return mix_sources(docs, temperature_weights(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output to shared storage.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs, previous_dir = read(spark, sf_dir), None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), name, stage_dir)
        if previous_dir:
            Location(spark, previous_dir).delete()
        previous_dir = stage_dir
    return docs
