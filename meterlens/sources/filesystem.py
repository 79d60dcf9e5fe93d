"""Directory listings and small metadata files on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, normalised so that equivalent paths compare equal."""
        return self.filesystem.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.filesystem.isFile(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.filesystem.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_bytes(self) -> bytes:
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent_dir}/.{name}.draft")
        stream = self.filesystem.create(temp_file.hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.filesystem.rename(temp_file.hadoop_path, self.hadoop_path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self.filesystem.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the same run."""
        self.filesystem.delete(self.hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, for readers that treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_no_path_overlap(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if the directories are the same, so a job cannot overwrite its input."""
    if Location(spark, input_dir).uri() == Location(spark, output_dir).uri():
        raise ValueError(f"the output folder must not be the input folder {input_dir}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker that :func:`is_complete` checks for."""
    Location(spark, f"{path}/_SUCCESS").create(b"")
