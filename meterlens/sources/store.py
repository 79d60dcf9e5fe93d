"""A partitioned Parquet table with crash-safe partition replacement."""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.filesystem import Location
from meterlens.sources.tables import write_parquet


class PartitionedStore:
    """A single-writer plain Parquet table, partitioned by one integer column.

    Each change is written once to a staging directory, committed to a journal, and then renamed
    into place. Opening the store rolls a committed change forward and ignores an uncommitted one,
    so a crash at any point neither loses nor duplicates rows. The initial load skips staging
    because there is no existing data to protect.

    A run deletes only the partitions and journal entries that it wrote itself. When a partition
    from an earlier run is replaced, it is archived under ``_replaced``, which readers ignore.

    ``progress`` is a small JSON value that is committed atomically with each change. Jobs use it to
    track what they have already merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition: str = "month",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._root = Location(spark, path)
        self._journal = self._root / "_journal"
        self._own_partitions: set[int] = set()
        self._own_note: Location | None = None
        entries = [name for name in self._journal.names() if name.isdigit()]
        self._version = int(entries[-1]) if entries else 0
        self._state = (
            json.loads((self._journal / entries[-1]).read_bytes()) if entries else {}
        )
        if "staged" in self._state:
            self._publish()

    @property
    def progress(self):
        """The progress value of the latest commit, or ``None`` before the first commit."""
        return self._state.get("progress")

    def partitions(self) -> set[int]:
        """Return the stored partition values, ignoring output of an incomplete initial load."""
        return set() if self._state.get("loading") else self._partitions_in(self._root)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing the files of any others."""
        stored = self.partitions()
        selected = stored if partitions is None else stored & set(partitions)
        paths = [(self._root / self._name(value)).path for value in sorted(selected)]
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``.

        The collected result is small: at most one value per partition directory.
        """
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def replace(
        self, df: DataFrame, partitions: Collection[int] = (), progress=None
    ) -> None:
        """Replace the partitions present in ``df`` and leave all others unchanged.

        ``df`` may be derived from the store itself. Any partition listed in ``partitions`` that
        has no rows in ``df`` is emptied.
        """
        existing = self._partitions_in(self._root)
        if not existing:
            self._note(progress=self.progress, loading=True)
            self.refresh(df)
            self._note(progress=progress)
            self._own_partitions = self.partitions()
            return

        replaced = (
            existing if self._state.get("loading") else existing & set(partitions)
        )
        change_id = uuid.uuid4().hex
        staging_dir = self._root / f"_staged/{change_id}"
        write_parquet(df, staging_dir.path, [self.partition])
        written = self._partitions_in(staging_dir)
        self._note(
            progress=progress, staged=change_id, emptied=sorted(replaced - written)
        )
        self._publish()
        self._own_partitions |= written
        staging_dir.delete()

    def record(self, progress) -> None:
        """Commit a new ``progress`` value without modifying any data."""
        self._note(**{**self._state, "progress": progress})

    def refresh(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df`` without staging. Use only for recomputable data."""
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. Not atomic: a crash may leave a partial write."""
        self._write(df, "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, partitionBy=self.partition, compression="snappy")

    def _publish(self) -> None:
        """Rename the committed change's remaining staged partitions into place. Idempotent."""
        change_id = self._state["staged"]
        staging_dir = self._root / f"_staged/{change_id}"
        staged_partitions = self._partitions_in(staging_dir)
        for value in sorted(staged_partitions | set(self._state["emptied"])):
            name = self._name(value)
            partition_dir = self._root / name
            if value in self._own_partitions:
                partition_dir.delete()
            elif partition_dir.exists():
                partition_dir.move_to(self._root / f"_replaced/{change_id}/{name}")
            if value in staged_partitions:
                (staging_dir / name).move_to(partition_dir)
        self._note(progress=self.progress)

    def _note(self, **state) -> None:
        entry = self._journal / f"{self._version + 1:012d}"
        entry.create(json.dumps(state).encode())
        if self._own_note:
            self._own_note.delete()
        self._own_note, self._version, self._state = entry, self._version + 1, state

    def _name(self, value: int) -> str:
        return f"{self.partition}={value}"

    def _partitions_in(self, directory: Location) -> set[int]:
        prefix = f"{self.partition}="
        return {
            int(name[len(prefix) :])
            for name in directory.names()
            if name.startswith(prefix)
        }
