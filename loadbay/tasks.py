"""Package distribution and shared file access for Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import storage

Batches = Iterator[pa.RecordBatch]

_applications_with_package: set[str] = set()
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors even if it is only installed on the driver."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if sc.applicationId not in _applications_with_package:
            path = f"{storage.ScratchSpace(spark).path()}.zip"
            storage.write_bytes(spark, path, _zip_package())
            sc.addPyFile(storage.uri(spark, path))
            _applications_with_package.add(sc.applicationId)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors, then apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded URI, as returned by ``storage.uri``, to a filesystem and path."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_uri(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)
