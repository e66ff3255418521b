"""Versioned Parquet tables that publish a new version only after a complete write.

Plain Parquet folders support neither UPDATE nor an atomic replace, and
overwriting a folder that the same plan reads deletes the input first.  The
store therefore never writes into a folder it reads: every write goes to a
fresh version folder ``<root>/<table>/<version>-<id>``.  Spark's job commit
creates ``_SUCCESS`` in it only after every task has committed, and readers
take the highest committed version.  A failed or stopped write leaves an
uncommitted folder that no reader sees, so the previous version stays
readable.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITTED = "_SUCCESS"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` planned in the JVM.

    ``createDataFrame([], schema)`` would scan a Python-side RDD and start
    Python workers in every job that reads it.
    """
    from pyspark.sql import functions as F

    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A few rows as a DataFrame planned in the JVM, which needs no Python worker to be written."""
    from pyspark.sql import functions as F

    def value(v: object, field: T.StructField) -> Column:
        return F.lit(v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v).cast(field.dataType).alias(field.name)

    structs = [F.struct(*[value(v, field) for v, field in zip(row, schema.fields, strict=True)]) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs))) if structs else empty_table(spark, schema)


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for intermediate tables: ``spark.checkpoint.dir``.

    It is read from the session and never guessed, because a folder local to
    one machine is invisible to the executors of a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class TableStore:
    """A folder of named, versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> TableStore:
        """A new, empty store under the shared folder of the session."""
        return cls(spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}")

    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed(self, name: str) -> list[tuple[int, str]]:
        """Committed versions of ``name`` as ``(version, folder)``, oldest first."""
        fs, hpath = self._hadoop_path(self.table_path(name))
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            if not status.isDirectory():
                continue
            folder = status.getPath()
            label = folder.getName()
            head = label.split("-", 1)[0]
            if not head.isdigit():
                continue
            if fs.exists(folder.suffix("/" + _COMMITTED)):
                found.append((int(head), f"{self.table_path(name)}/{label}"))
        found.sort()
        return found

    def version(self, name: str) -> int | None:
        """Highest committed version of ``name``, or None when the table does not exist."""
        versions = self.committed(name)
        return versions[-1][0] if versions else None

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def _folder(self, name: str, version: int | None) -> str | None:
        versions = self.committed(name)
        if version is not None:
            versions = [v for v in versions if v[0] <= version]
        if not versions:
            return None
        top = versions[-1][0]
        # A version written twice (a retried batch) holds the same rows; take the first folder.
        return min(folder for v, folder in versions if v == top)

    def _read(self, folders: list[str], schema: T.StructType, part: str | None) -> DataFrame:
        if part is not None:
            folders = [f"{folder}/{part}" for folder in folders]
            # A version without rows of this part has no folder for it.
            folders = [folder for folder in folders if (found := self._hadoop_path(folder))[0].exists(found[1])]
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, name: str, schema: T.StructType, version: int | None = None, part: str | None = None) -> DataFrame:
        """Rows of the newest committed version (at most ``version``); a missing table reads as empty.

        ``part`` is ``column=value`` of the column that the table was split by, and reads only these rows.
        """
        folder = self._folder(name, version)
        return self._read([] if folder is None else [folder], schema, part)

    def read_all(
        self, name: str, schema: T.StructType, after: int = 0, until: int | None = None, part: str | None = None
    ) -> DataFrame:
        """Rows of all committed versions above ``after``, for a table whose versions each hold only what they add."""
        # Of a version written twice the first folder counts, as in ``read``.
        folders = {v: folder for v, folder in reversed(self.committed(name)) if v > after and (until is None or v <= until)}
        return self._read(list(folders.values()), schema, part)

    def read_folder(self, folder: str, schema: T.StructType) -> DataFrame:
        """Rows of the Parquet files in any folder; a missing one reads as empty."""
        fs, path = self._hadoop_path(folder)
        return self._read([folder] if fs.exists(path) else [], schema, None)

    def move_files(self, name: str, version: int, folder: str) -> None:
        """Move the files of a committed version into ``folder``, for readers that know no versions.

        A version's files never change, so a stopped move is finished by calling this again.
        """
        fs, target = self._hadoop_path(folder)
        fs.mkdirs(target)
        for written in (written for number, written in self.committed(name) if number == version):
            for status in fs.listStatus(self._hadoop_path(written)[1]):
                file = status.getPath()
                if file.getName().startswith("part-") and not fs.rename(file, target):
                    raise OSError(f"could not move {file} to {folder}")

    def write(self, df: DataFrame, name: str, version: int | None = None, split_by: str | None = None) -> int:
        """Write ``df`` as a new version of ``name`` and return its number.

        The version becomes visible only when Spark commits the write job.
        ``df`` may be derived from the current version of the same table.  With
        ``split_by`` rows are stored apart by the value of that column.
        """
        if version is None:
            version = (self.version(name) or 0) + 1
        folder = f"{self.table_path(name)}/{version:010d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder, partitionBy=split_by)
        return version
