"""Scratch directories shared by all executors, and the file system helpers the jobs need."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadbay.errors import SetupError
from loadbay.sizing import fits_broadcast, is_plain_scan

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Distinguishes this process's directories from those of other processes.
RUN_ID = uuid.uuid4().hex[-16:]

# Paths this process created and is allowed to delete, excluding scratch directories.
_owned_paths: set[str] = set()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise SetupError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_id() -> str:
    return uuid.uuid4().hex[-16:]


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, grouped by application so old directories can be expired."""
    return f"{shared_root(spark)}/loadbay/{spark.sparkContext.applicationId}/{label}-{new_id()}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file. Only one of several concurrent callers gets True."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system has a check-then-create race, so two callers could succeed.
        local_file = fs.pathToFile(hadoop_path)
        local_file.getParentFile().mkdirs()
        return local_file.createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def touch(spark: SparkSession, path: str) -> None:
    """Update an empty file's modification time. On object stores this requires rewriting it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        fs.pathToFile(hadoop_path).setLastModified(time.time_ns() // 10**6)
    else:
        fs.create(hadoop_path, True).close()


def seconds_since_modified(spark: SparkSession, path: str) -> float | None:
    """Return the seconds since the file was last modified, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        if fs.exists(hadoop_path):
            return (
                time.time() - fs.getFileStatus(hadoop_path).getModificationTime() / 1000
            )
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
    return None


def register_owned_path(path: str) -> str:
    """Register a file or directory as created by this process. It must not have existed before."""
    _owned_paths.add(path)
    return path


def remove_owned_path(spark: SparkSession, path: str) -> bool:
    """Delete a path at or under one registered by this process. Return False for any other path."""
    parts = path.split("/")
    depths = (depth for depth in range(1, len(parts) + 1) if ".." not in parts[depth:])
    if _owned_paths.isdisjoint("/".join(parts[:depth]) for depth in depths):
        return False
    _owned_paths.discard(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this context.

    Shuffle files would otherwise fill the executors' disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchSpace:
    """A temp directory for materializing DataFrames to truncate lineage and survive executor loss.

    As a context manager it deletes the directory on exit. Operators that return a lazy result
    use it without ``with``, and their data is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        if parent is None:
            self.folder = new_folder_path(spark, "scratch")
        else:
            self.folder = f"{parent.rstrip('/')}/scratch-{new_id()}"

    def path(self) -> str:
        """Return a unique path for a new dataset in the scratch directory."""
        self.remove_at_exit()
        return f"{self.folder}/{new_id()}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(self, df: DataFrame, *metrics: Column) -> tuple:
        """Like ``keep``, but also return the values of ``metrics``, observed in the same pass."""
        observation = Observation()
        aliased = (
            metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
        )
        materialized_df = self.keep(df.observe(observation, *aliased))
        return materialized_df, *observation.get.values()

    def sized(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` unless it is already broadcastable, so joins use its actual size.

        Spark estimates the result of a filter or aggregation to be about as large as its input,
        and would shuffle a whole table to look up a handful of rows.
        """
        return df if fits_broadcast(df) else self.keep(df)

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a plain scan, which is cheap and deterministic to reread."""
    return df if is_plain_scan(df) else ScratchSpace(df.sparkSession).keep(df)
