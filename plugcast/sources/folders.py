"""Atomic directory writes on any Hadoop file system.

Data is written to a hidden staging path and renamed on completion. An existing directory is
therefore committed, and a restarted job can skip it. Existing output is never overwritten.
"""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A Hadoop file system path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.hadoop_path.getParent().toString() or ".")

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of entries that start with ``prefix``, with the prefix removed."""
        entries = self.filesystem.listStatus(self.hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, creating parent directories as needed."""
        self.filesystem.mkdirs(target.parent.hadoop_path)
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def create_once(self, write_fn: Callable[[str], None]) -> None:
        """Create this path atomically by calling ``write_fn`` on a staging path; no-op if it exists."""
        if self.exists():
            return
        staging = self.parent / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging.path)
            staging.move_to(self)
        except Exception:
            staging.filesystem.delete(staging.hadoop_path, True)
            raise

    def read_text(self) -> str:
        """Read a small UTF-8 file at this path."""
        with closing(self.filesystem.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text_once(self, text: str) -> None:
        """Write a small UTF-8 file at this path, unless it already exists."""

        def write_text(path: str) -> None:
            with closing(
                self.filesystem.create(Folder(self.spark, path).hadoop_path)
            ) as stream:
                stream.write(text.encode())

        self.create_once(write_text)

    def identity(self) -> str:
        """Get or create a persistent random ID that distinguishes this directory's loads from others."""
        id_file = self / "_id"
        id_file.create_text_once(uuid.uuid4().hex)
        return id_file.read_text()

    def write_new(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back. The directory must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        return self.stage(df)

    def stage(self, df: DataFrame) -> DataFrame:
        """Read this directory as Parquet, first materializing ``df`` only if it does not exist yet."""
        self.create_once(df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path)
