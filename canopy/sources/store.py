"""A folder of Parquet tables: where jobs write their outputs and read them back.

Writing a result and reading it back cuts the lineage: later stages start from
files in the shared folder instead of recomputing the plan, and a lost executor
only costs the tasks of the stage that was running.  A table counts as written
only once Spark's commit marker ``_SUCCESS`` exists, so a half-written table
from a stopped run is never mistaken for a finished one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Store:
    """Parquet tables under one root folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(f"{self.path(name)}/_SUCCESS")
        return bool(fs.exists(p))

    def exists_folder(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return bool(fs.exists(p))

    def write(
        self, name: str, df: DataFrame, mode: str = "overwrite", partition_by: str | None = None, compression: str | None = None
    ) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back from the files.

        ``partition_by`` splits the table into one folder per value of that
        column, so a filter on it reads only the matching folders.  Such a table
        has no file at all while it is empty, so its schema is kept beside it.
        ``compression`` names a Parquet codec other than the session's.
        """
        writer = df.write.mode(mode)
        if compression is not None:
            writer = writer.option("compression", compression)
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
            self.write_text(f"{name}.schema", df.schema.json())
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if self.has_marker(f"{name}.schema"):
            reader = reader.schema(StructType.fromJson(json.loads(self.read_text(f"{name}.schema"))))
        return reader.parquet(self.path(name))

    def names(self, name: str) -> list[str]:
        """Names of what lies in a folder; none if it doesn't exist."""
        fs, p = self._fs_path(self.path(name))
        return [str(s.getPath().getName()) for s in fs.listStatus(p)] if fs.exists(p) else []

    def read_text(self, name: str) -> str:
        """The one line of a marker file."""
        fs, p = self._fs_path(self.path(name))
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def materializer(self, prefix: str, compression: str | None = None):
        """A ``materialize(name, df)`` callback writing under ``prefix``."""

        def materialize(name: str, df: DataFrame) -> DataFrame:
            return self.write(f"{prefix}/{name}", df, compression=compression)

        return materialize

    def write_text(self, name: str, text: str) -> None:
        """Write a small marker file (e.g. a completion record)."""
        fs, p = self._fs_path(self.path(name))
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def has_marker(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return bool(fs.exists(p))
