"""Shared streaming infrastructure: file sources, checkpointing and micro-batch merging."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from meterlens.functions import ColumnOrName
from meterlens.functions.clock import local_date, month_number
from meterlens.sources.dataset import load_table
from meterlens.sources.filesystem import Location
from meterlens.sources.store import PartitionedStore
from meterlens.sources.tables import read_parquet, get_table_path, write_parquet

MAX_FILES_PER_BATCH = 10_000

# Maximum number of micro-batches to accumulate before compacting them into the table.
COMPACTION_INTERVAL = 50


def build_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int
) -> DataStreamReader:
    """Build a file stream reader that commits a backlog in batches of at most ``max_files``.

    ``maxFileAge`` is raised because by default Spark skips files whose modification time is more
    than a week older than that of the newest file it has seen.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the named table as a stream from a Parquet directory or a single Parquet file."""
    schema = read_parquet(spark, path, name).schema.toDDL()
    if Location(spark, path).is_file():
        # The file source only accepts a single file if its path is a glob pattern.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return build_file_stream_reader(spark, schema, max_files).parquet(path)


class PersistedStream(ABC):
    """Base class for streams that maintain a table and its checkpoint under ``output``.

    The table is partitioned by ``period``: the local ``month`` (YYYYMM) or ``day`` (YYYYMMDD).
    Prefer daily partitions for a large fleet with frequent batches, since a merge rewrites every
    affected partition.
    """

    inputs: tuple[str, ...]
    """Names of the streaming input tables, in the order :meth:`start` expects their streams."""

    static_inputs: tuple[str, ...] = ()
    """Names of the static tables, which are read once, in the order the constructor expects."""

    table: str
    schema: str

    def __init__(self, spark: SparkSession, output: str, *, period: str = "month"):
        if period not in ("month", "day"):
            raise ValueError(f"a period is 'month' or 'day', not {period!r}")
        self.spark = spark
        self.output = output
        self.period = period
        self.store = self.open_table(self.table, self.schema)
        period_file = Location(spark, f"{output}/period")
        if not period_file.exists():
            period_file.create(period.encode())
        elif period_file.read_bytes().decode() != period:
            raise ValueError(f"the tables in {output} are not partitioned by {period}")

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Select the relevant rows from the inputs and return them as a single stream."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Persist a micro-batch. Must be idempotent, as the last batch is replayed on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's current result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        ``every`` is the trigger interval. Without it, the query processes all available input and
        then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.select(*streams)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def open_table(self, name: str, schema: str) -> PartitionedStore:
        path = get_table_path(self.output, name)
        return PartitionedStore(self.spark, path, f"{schema}, period INT", "period")

    def period_of(self, date: ColumnOrName) -> Column:
        """Return the partition value for a local date."""
        month = month_number(date)
        return month if self.period == "month" else month * 100 + F.dayofmonth(date)

    def touched_by(self, readings: DataFrame) -> list[int]:
        """Return the distinct periods that ``readings`` fall in."""
        period = self.period_of(local_date("datetime"))
        return self.store.touched_by(readings.select(period.alias("period")))


class MergingStream(PersistedStream):
    """A stream that reduces each batch to partial aggregates, which can be merged in any order.

    Each batch writes only its own aggregates to a numbered directory under ``pending``, so its cost
    depends on the batch size rather than the table size. :meth:`current` merges pending aggregates
    on read. Every ``compact_every`` batches they are compacted into the affected partitions, and
    their directories are reused. With ``compact_every=1``, the table's plain Parquet files are
    always up to date.

    The batch ID is committed with each pending write or compaction, so that replayed batches can
    be detected.
    """

    compact_every = COMPACTION_INTERVAL

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        compact_every: int | None = None,
        **options,
    ):
        super().__init__(spark, output, **options)
        self.compact_every = compact_every or self.compact_every

    @abstractmethod
    def summarise(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch of readings to the partial aggregates needed to update the table."""

    @abstractmethod
    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        """Return the merged rows of the affected partitions, with a ``period`` partition column."""

    def affected(self, periods: list[int]) -> list[int]:
        """Return the partitions that readings in the given periods can modify."""
        return periods

    def publish(self, periods: list[int] | None) -> None:
        """Refresh derived outputs for the given periods, or for the whole table if ``None``."""

    def current(self) -> DataFrame:
        """Return the table with all committed batches, merging only the affected partitions."""
        committed = self.store.progress
        if not committed or not committed.get("n_pending"):
            return self.store.read()
        merged = self.merge(
            self.store.read(committed["periods"]).drop("period"), self._pending()
        )
        return self.store.read(
            self.store.partitions() - set(committed["periods"])
        ).unionByName(merged)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        committed = self.store.progress
        if committed and (
            query_id != committed["query"] or batch_id < committed["batch"]
        ):
            raise RuntimeError(
                f"the checkpoint in {self.output} does not fit the table beside it"
            )
        if committed is None or batch_id > committed["batch"]:
            self._commit(batch, {"query": query_id, "batch": batch_id})
        if not self.store.progress.get("n_pending"):
            self.publish(self.store.progress["periods"])

    def _commit(self, batch: DataFrame, progress: dict) -> None:
        committed = self.store.progress
        partials = self.summarise(batch)
        periods = None
        if committed:
            n_pending = committed.get("n_pending", 0)
            pending_periods = committed["periods"] if n_pending else []
            periods = sorted({*pending_periods, *self.affected(self.touched_by(batch))})
            if n_pending + 1 < self.compact_every:
                write_parquet(partials, self._pending_folder(n_pending))
                self.store.record(
                    progress | {"periods": periods, "n_pending": n_pending + 1}
                )
                return
            if n_pending:
                partials = partials.unionByName(self._pending())
        merged = self.merge(self.store.read(periods).drop("period"), partials)
        self.store.replace(merged, periods or (), progress | {"periods": periods})

    def _pending(self) -> DataFrame:
        paths = map(self._pending_folder, range(self.store.progress["n_pending"]))
        return self.spark.read.parquet(*paths)

    def _pending_folder(self, index: int) -> str:
        return f"{self.output}/pending/{index}"


def follow_dataset(
    kind: type[PersistedStream],
    spark: SparkSession,
    data_set: str,
    output: str,
    every: str | None = None,
    period: str = "month",
    max_files: int = MAX_FILES_PER_BATCH,
    compact_every: int | None = None,
) -> DataFrame:
    """Run a stream over the files that arrive in a dataset's tables and return its result.

    ``every`` is the trigger interval, such as ``'5 minutes'``. Without it, the stream processes all
    available input and then stops.
    """
    static_tables = (load_table(spark, data_set, name) for name in kind.static_inputs)
    merge_options = (
        {"compact_every": compact_every} if issubclass(kind, MergingStream) else {}
    )
    stream = kind(spark, output, *static_tables, period=period, **merge_options)
    input_streams = (
        read_table_stream(spark, get_table_path(data_set, name), name, max_files)
        for name in kind.inputs
    )
    stream.start(*input_streams, every=every).awaitTermination()
    return stream.result()
