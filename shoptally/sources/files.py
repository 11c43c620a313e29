"""File streaming and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shoptally.session import configure

BATCH_BYTES_PER_CORE = 256 * 2**20


def file_stream(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with the cluster's parallelism."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        configure(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
    )


class Folder:
    """Hadoop FileSystem wrapper for listing, small-file I/O and renames under a path. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(".").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def qualified_path(self) -> str:
        """The normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at(".")).toString().rstrip("/")

    def exists(self, rel_path: str) -> bool:
        return self._files.exists(self._at(rel_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or []
        )
        return ["/".join(path.split("/")[-depth:]) for path in matches]

    def file_count(self, rel_path: str) -> int:
        """Count the files under a subfolder without fetching their names."""
        return self._files.getContentSummary(self._at(rel_path)).getFileCount()

    def byte_count(self, rel_path: str) -> int:
        """Return the total size in bytes of the files under a subfolder."""
        return self._files.getContentSummary(self._at(rel_path)).getLength()

    def make(self, rel_path: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._at(rel_path))

    def move(self, source: str, target: str) -> None:
        """Rename a subfolder, or move it into ``target`` if that already exists."""
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def read_text(self, rel_path: str) -> str:
        stream = self._files.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_bytes(self, rel_path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(rel_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, rel_path: str, content: str) -> bool:
        """Atomically create a text file and its parent folder. Return False if that folder already exists.

        A file rename may overwrite its target, but a folder rename never does on a local disk or
        HDFS: if two writers race, the loser's staging folder is moved inside the winner's folder.
        """
        folder, filename = posixpath.split(rel_path)
        staging_folder = f"{folder}.{uuid.uuid4().hex}.draft"
        self.create_bytes(f"{staging_folder}/{filename}", content.encode())
        if self.exists(folder):
            return False
        self.move(staging_folder, folder)
        return not self.exists(f"{folder}/{posixpath.basename(staging_folder)}")

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")
