"""Utilities for shared storage folders and intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.literals import literal_rows

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = hadoop_path(self)
        return file_system.exists(path)

    def required(self) -> "Folder":
        """Return this folder, raising if it is missing so a mistyped path is not read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"There is no folder {self.path}.")
        return self

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path."""
        file_system, path = hadoop_path(self)
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def is_file(self) -> bool:
        file_system, path = hadoop_path(self)
        return file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = hadoop_path(self)
        if not file_system.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid a slow Py4J call per entry.
        paths = _get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined = (
            _get_jvm_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [entry.rpartition("/")[2] for entry in joined.split("\0") if entry]

    def read(self, schema: str) -> DataFrame:
        """Read the folder as Parquet, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def replace_partitions(self, rows: DataFrame, column: str) -> None:
        """Write ``rows`` partitioned by ``column``, overwriting only the affected partitions.

        Spark stages the new files and swaps them in only after all tasks have succeeded.
        """
        writer = rows.write.partitionBy(column).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def partition(self, column: str, value: str) -> "Folder":
        """Return the partition folder ``column=value``."""
        if not re.fullmatch(r"[\w.-]+", value, re.ASCII):
            raise ValueError(
                f"{value!r} is not a name of letters, digits, '_', '.' and '-'."
            )
        return self / f"{column}={value}"

    def replace_partition(self, rows: DataFrame, column: str, value: str) -> None:
        """Overwrite one partition like :meth:`replace_partitions`, even if ``rows`` is empty."""
        partition = self.partition(column, value)
        files_before = set(partition.names())
        self.replace_partitions(rows.withColumn(column, F.lit(value)), column)
        if set(partition.names()) == files_before:
            rows.limit(0).write.mode("overwrite").parquet(partition.path)


def hadoop_path(folder: Folder):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a folder."""
    path = _get_jvm_class(folder.spark, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = Folder(spark, _checkpoint_root(spark)) / f"{label}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder.qualified()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics, so that it
    broadcasts the result exactly when it is small enough.
    """
    return _write_and_scan(rows, create_scratch_folder(rows.sparkSession, label))


class Workspace:
    """A context manager for intermediate results, which are deleted when replaced or on exit."""

    def __init__(self) -> None:
        self._folders: dict[str, Folder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        while self._folders:
            _remove_scratch(self._folders.popitem()[1])

    def store(
        self, rows: DataFrame, label: str, compression: str = "snappy"
    ) -> DataFrame:
        """Write ``rows`` like :func:`materialize`, then delete any older result for ``label``."""
        folder = create_scratch_folder(rows.sparkSession, label)
        materialized = _write_and_scan(rows, folder, compression)
        if label in self._folders:
            _remove_scratch(self._folders[label])
        self._folders[label] = folder
        return materialized


@contextmanager
def cached(rows: DataFrame, only_if: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    with ExitStack() as stack:
        if only_if:
            stack.callback(rows.persist().unpersist)
        yield rows


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _write_and_scan(
    rows: DataFrame, folder: Folder, compression: str = "snappy"
) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_scratch(folder: Folder) -> None:
    """Delete a folder created by :func:`create_scratch_folder`."""
    file_system, path = hadoop_path(folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()
