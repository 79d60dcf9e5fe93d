"""Interleave sources in given proportions using Pfair scheduling.

Each source's documents are shuffled and split into blocks, and the mix takes one block per slot.
Block ``k`` (zero-based) of a source with share ``w`` is released at slot ``floor(k / w)`` and due
by ``ceil((k + 1) / w)``. Each slot goes to the released block with the earliest deadline, so after
any number of slots every source is less than one block from its share (Baruah et al.,
"Proportionate Progress: A Notion of Fairness in Resource Allocation", 1996).

With integer weights the schedule is periodic, and its period is the sum of the weights. Only one
period is computed, with sources of equal weight scheduled round-robin as a single group, so the
cost does not depend on the size of the group. Each block's slot is then derived from that period.
All per-document and per-source processing uses Spark built-ins.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.llm.columns import index_range
from meterlens.llm.staging import materialize
from meterlens.operators.joins import join_lookup

# Catch-all key in a weights mapping for sources without an explicit weight, including null sources.
OTHER_SOURCES = None

# Maximum period when weights are given as a mapping. A weights DataFrame has no such limit.
MAX_PERIOD = 10_000

# Minimum mean weight per source, so that rounding preserves proportions for any number of sources.
_PARTS_PER_SOURCE = 50

# Up to this many epochs, repeated data trains a model almost as well as new data (Muennighoff et
# al., "Scaling Data-Constrained Language Models", 2023).
MAX_EPOCHS = 4

# Each source is ranked within ranges of its shuffle key: minimum range count and target range size.
_MIN_RANGES = 256
_DOCS_PER_RANGE = 20_000


def temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    period: int = 1000,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return ``(source, weight)`` per source, proportional to a power of its document count.

    Weights are integer shares of ``period``, which is extended when there are many sources. An
    exponent below 1 upsamples small sources, capped at what they can supply in ``max_epochs`` so
    that they last for the whole mix. Only a source too small for the minimum weight of 1 is
    exhausted early. Null is treated as a regular source. Empty input gives no weights.
    """
    sizes_df = materialize(docs.groupBy("source").count(), "sources")
    size = F.col("count")
    n_sources, normalizer = sizes_df.agg(F.count("*"), F.sum(size**exponent)).first()
    raw_weight = (
        max(period, _PARTS_PER_SOURCE * n_sources) * size**exponent / (normalizer or 1)
    )
    target_weight = F.greatest(F.rint(raw_weight).cast("bigint"), F.lit(1))
    max_sizes = sizes_df.groupBy(target_weight).agg(F.max(size)).collect()
    docs_per_weight = max(
        (Fraction(n, weight) for weight, n in max_sizes), default=Fraction(1)
    )
    weight_cap = _floor_div(
        max_epochs * size * docs_per_weight.denominator, docs_per_weight.numerator
    )
    return sizes_df.select(
        "source",
        F.least(target_weight, F.greatest(weight_cap, F.lit(1))).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, int],
    block_docs: int = 8,
    n_slots: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, to be read in ``position`` order.

    Also adds the zero-based ``epoch`` and the source's ``block`` with its ``release``, ``deadline``
    and ``slot``. The mix spans ``n_slots``, by default enough to use every document. An exhausted
    source starts a new epoch, and after ``max_epochs`` its positions are left empty.

    ``weights`` is a DataFrame with one ``(source, weight)`` row per source, or a mapping. Sources
    without a weight are excluded unless the mapping contains ``OTHER_SOURCES``. Deadline ties are
    broken by mapping order, or for a DataFrame by larger weight, then larger source, then name.

    Duplicate rows and null ids are treated as regular documents; rows of a source that share an id
    get adjacent ranks in arbitrary order. Texts are never inspected. Empty input gives an empty
    mix, and other columns pass through unless their name matches an added column.
    """
    spark, source = docs.sparkSession, F.col("source")
    if isinstance(weights, Mapping):
        source = F.when(source.isin(list(weights)), source)
    added_cols = ("epoch", "block", "release", "deadline", "slot", "position")
    keyed_df = docs.drop(*added_cols).select(
        F.struct("*").alias("doc"),
        _source_join_key(source),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    bucketed_df, ranges_df = _assign_ranges(keyed_df)
    streams_df = _build_streams(weights, ranges_df)
    group_aggs = F.max("weight"), F.count("*").alias("size"), F.max("n_docs")
    groups = sorted(streams_df.groupBy("group").agg(*group_aggs).collect())

    if min([block_docs, max_epochs, *(group[1] for group in groups)]) < 1:
        raise ValueError("weights, block size and epochs must be positive")
    divisor = math.gcd(*(group[1] for group in groups))
    shares = [(weight // divisor, size) for _, weight, size, _ in groups]
    *offsets, period = accumulate((share * size for share, size in shares), initial=0)
    if isinstance(weights, Mapping) and period > MAX_PERIOD:
        raise ValueError(
            f"weights that add up to more than {MAX_PERIOD} must be given as a table"
        )
    if n_slots is None:
        block_counts = (-(-n_docs // block_docs) for *_, n_docs in groups)
        n_slots = max(
            (
                -(-n * period // share_size[0])
                for n, share_size in zip(block_counts, shares)
            ),
            default=0,
        )

    layout = [
        (group[0], *share_size, offset)
        for group, share_size, offset in zip(groups, shares, offsets)
    ]
    layout = _create_dataframe(
        spark, layout, "group BIGINT, share BIGINT, size BIGINT, first BIGINT"
    )
    ranges_df = ranges_df.join(streams_df.join(F.broadcast(layout), "group"), "stream")
    rank_in_range = F.row_number().over(
        Window.partitionBy("stream", "range").orderBy("draw")
    )
    ranked_df = bucketed_df.join(ranges_df, ["stream", "range"]).withColumn(
        "rank", F.col("offset") + rank_in_range
    )
    repeated_df = ranked_df.withColumn(
        "epoch", F.explode(index_range(F.lit(0), F.lit(max_epochs)))
    )

    stream_index = F.col("rank") - 1 + F.col("epoch") * F.col("n_docs")
    block = _floor_div(stream_index, block_docs)
    share = F.col("share")
    entry = F.col("first") + block % share * F.col("size") + F.col("member")
    repeated_df = join_lookup(
        repeated_df.withColumn("entry", entry), _build_schedule(spark, shares), "entry"
    )
    slot = _floor_div(block, share) * period + F.col("place")
    return repeated_df.where(slot < n_slots).select(
        "doc.*",
        "epoch",
        block.alias("block"),
        _floor_div(block * period, share).alias("release"),
        _floor_div((block + 1) * period + share - 1, share).alias("deadline"),
        slot.alias("slot"),
        (slot * block_docs + stream_index % block_docs).alias("position"),
    )


def write_shards(
    mixed_df: DataFrame, path: str, shard_positions: int = 100_000
) -> None:
    """Write the result of :func:`mix_sources` to a new directory for a trainer to read in order.

    Each ``shard=N`` partition is a single Parquet file covering ``shard_positions`` positions,
    sorted by position. An existing ``shard`` column is replaced. An empty mix has no partitions.
    """
    sharded_df = mixed_df.withColumn(
        "shard", _floor_div(F.col("position"), shard_positions)
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _source_join_key(source: Column) -> Column:
    """Return a null-safe join key for the source."""
    return F.struct(source.cast("string").alias("source")).alias("stream")


def _build_streams(
    weights: DataFrame | Mapping[str | None, int], ranges_df: DataFrame
) -> DataFrame:
    """Return ``(stream, weight, n_docs, group, member)``; the lowest group, then member, wins ties."""
    sizes_df = ranges_df.groupBy("stream").agg(F.sum("count").alias("n_docs"))

    def with_doc_counts(weights_df: DataFrame, *extra_cols: str) -> DataFrame:
        keyed_df = weights_df.select(
            _source_join_key(F.col("source")), "weight", *extra_cols
        )
        return keyed_df.join(sizes_df, "stream", "left").fillna(0)

    if isinstance(weights, DataFrame):
        window = Window.partitionBy("weight").orderBy(F.desc("n_docs"), "stream")
        group_cols = {
            "group": -F.col("weight"),
            "member": F.row_number().over(window) - 1,
        }
        return materialize(with_doc_counts(weights).withColumns(group_cols), "streams")
    records = [
        (name, weight, group, member)
        for group, (weight, names) in enumerate(groupby(weights, weights.get))
        for member, name in enumerate(names)
    ]
    schema = "source STRING, weight BIGINT, group BIGINT, member BIGINT"
    return with_doc_counts(
        _create_dataframe(ranges_df.sparkSession, records, schema), "group", "member"
    )


def _assign_ranges(keyed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a ``range`` column, and ``(stream, range, count, offset)``.

    Ranges bucket the shuffle key ``draw``. Each range is ranked independently and then offset by
    the sizes of the preceding ranges, so a large source never ends up in a single task.
    """
    n_ranges = max(keyed_df.count() // _DOCS_PER_RANGE, _MIN_RANGES)
    bucketed_df = keyed_df.withColumn(
        "range", F.shiftright("draw", 64 - (n_ranges - 1).bit_length())
    )
    counts_df = materialize(bucketed_df.groupBy("stream", "range").count(), "ranges")
    running_total = F.sum("count").over(Window.partitionBy("stream").orderBy("range"))
    return bucketed_df, counts_df.withColumn("offset", running_total - F.col("count"))


def _build_schedule(spark: SparkSession, shares: list[tuple[int, int]]) -> DataFrame:
    """Return ``(entry, place)``: each block's slot in a period, indexed by group, block, member."""
    runs_df = _create_dataframe(
        spark, list(_schedule_runs(shares)), "entry BIGINT, place BIGINT, length BIGINT"
    )
    steps_df = runs_df.withColumn(
        "step", F.explode(index_range(F.lit(0), F.col("length")))
    )
    return steps_df.select(
        *((F.col(name) + F.col("step")).alias(name) for name in ("entry", "place"))
    )


def _schedule_runs(shares: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Schedule ``(share, size)`` groups earliest-deadline-first as ``(entry, slot, length)`` runs."""
    *offsets, period = accumulate((share * size for share, size in shares), initial=0)
    waiting = [(0, group) for group in range(len(shares))]
    released = []
    slot, n_scheduled = 0, [0] * len(shares)
    while slot < period:
        while waiting and waiting[0][0] <= slot:
            _, group = heapq.heappop(waiting)
            share, size = shares[group]
            heapq.heappush(
                released,
                (-(-(n_scheduled[group] // size + 1) * period // share), group),
            )
        _, group = heapq.heappop(released)
        share, size = shares[group]
        length = min(
            size - n_scheduled[group] % size,
            (waiting[0][0] if waiting else period) - slot,
        )
        yield offsets[group] + n_scheduled[group], slot, length
        slot, n_scheduled[group] = slot + length, n_scheduled[group] + length
        heapq.heappush(waiting, (n_scheduled[group] // size * period // share, group))


def _create_dataframe(
    spark: SparkSession, records: list[tuple], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [[record[i] for record in records] for i in range(len(arrow_schema))]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema))


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without floating-point error."""
    return F.call_function("div", dividend, F.lit(divisor))
