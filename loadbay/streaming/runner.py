"""File stream readers, and a runner that writes each micro-batch as a load."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.frames import sql_string_literal
from loadbay.sizing import n_cores

# Limit the micro-batch size, which also bounds how much data a single key can send to one task.
BYTES_PER_BATCH = 64 * 1024**3
FILES_PER_BATCH = 10_000

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def file_stream_reader(spark: SparkSession, file_format: str) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.format(file_format).option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the ``*.parquet`` files that arrive in a directory or its subdirectories."""
    reader = file_stream_reader(spark, "parquet").schema(schema)
    return reader.options(
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
        maxBytesPerTrigger=bytes_per_batch,
    ).load(path)


@dataclass(frozen=True)
class Runner:
    """Runs a streaming query with a checkpoint location and an optional trigger interval.

    Without ``every`` (such as ``"5 minutes"``) it processes the available files and returns.
    With it the query runs until it is stopped through ``spark.streams``.
    """

    checkpoint: str
    every: str | None = None

    def run(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        poll: Callable[[], None] | None = None,
    ) -> None:
        """Call ``write_batch`` with each micro-batch and a load id that is stable across replays.

        The load id includes the query id, so a restart with a new checkpoint is not mistaken for
        a replay. If ``every`` is set, ``poll`` is called once per trigger interval.
        """
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, f"{query_id.result()}.{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _stream_defaults(df.sparkSession):
            query = writer.start(checkpointLocation=self.checkpoint)
            query_id.set_result(str(query.id))
            if poll and self.every:
                interval = df.sparkSession.sql(
                    f"SELECT INTERVAL {sql_string_literal(self.every)}"
                ).head()[0]
                try:
                    while not query.awaitTermination(interval.total_seconds()):
                        poll()
                finally:
                    query.stop()
            query.awaitTermination()

    def run_on_new_files(
        self, listing_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> None:
        """Like ``run``, but each batch holds the new rows of a ``list_folder`` listing.

        Spark's file source skips some file names, so newly discovered paths are appended to a
        file log in the checkpoint directory, and the stream reads that log instead.
        """
        spark = listing_df.sparkSession
        log_path = f"{self.checkpoint}/announced"

        def log_new_files() -> None:
            seen_df = spark.read.schema(listing_df.schema).parquet(log_path)
            new_df = listing_df.join(seen_df, "file_path", "left_anti").hint(
                "rebalance"
            )
            with storage.ScratchSpace(spark) as scratch:
                new_df, n_new = scratch.keep_measured(new_df, F.count("*"))
                if n_new:
                    writer = new_df.write.option("maxRecordsPerFile", FILES_PER_BATCH)
                    writer.parquet(log_path, "append")

        storage.make_folder(spark, log_path)
        log_new_files()
        reader = file_stream_reader(spark, "parquet").option("maxFilesPerTrigger", 1)
        self.run(
            reader.schema(listing_df.schema).load(log_path),
            write_batch,
            poll=log_new_files,
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys the session has not set.

    These streams use no watermark, because rows count however late they arrive and one clock reset
    to 2036 would make all other rows late. State is therefore unbounded and is stored on disk.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Otherwise Spark launches one listing task per file in a batch.
        _LISTING_PARALLELISM_CONF: str(n_cores(spark)),
    }
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        # Each shuffle partition has its own state store, and AQE cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(n_cores(spark))
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
