"""Helpers for passing text batches to Python workers and returning Arrow arrays."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.errors import TargetExistsError
from loadbay.llm.words import SLICE_BYTES, iter_text_slices
from loadbay.operators.distribute import repartition_for_write
from loadbay.tasks import Batches, map_batches

BATCH_BYTES = 4_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning if there are too few splits for all cores."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return repartition_for_write(texts)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices of whole texts; it must return the columns of ``schema``."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]))
        release_memory()

    return map_batches(df, process_partition, schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to ``BATCH_BYTES`` plus one row.

    By default, a text batch can reach tens of megabytes. Each task holds several off-heap copies,
    which count against the executor's limited memory overhead.
    """
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def release_memory() -> None:
    """Release unused Arrow memory so reused Python workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_value_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for tasks to write files into, and return its URI."""
    if storage.exists(spark, f"{folder}/manifest"):
        raise TargetExistsError(f"{folder} already holds an output")
    storage.make_folder(spark, folder)
    return storage.uri(spark, folder)
