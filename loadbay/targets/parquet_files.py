"""Write Parquet datasets with balanced, configurable file sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.chunks import chunk_of
from loadbay.operators.joins import join_lookup
from loadbay.sizing import ceil_div, estimate_scan_tasks, shuffle_tasks
from loadbay.storage import ScratchSpace

_MAX_WRITERS_PER_SHARD = 4096


def write_balanced_shards(df: DataFrame, folder: str, n_shards: int) -> DataFrame:
    """Write evenly sized shards, partitioned by ``share_no``, and return the written data.

    Round-robin partitioning avoids key skew. Large inputs use multiple tasks per shard.
    """
    writers_per_shard = min(
        ceil_div(estimate_scan_tasks(df), n_shards), _MAX_WRITERS_PER_SHARD
    )
    repartitioned_df = df.repartition(n_shards * writers_per_shard)
    sharded_df = repartitioned_df.withColumn(
        "share_no", F.spark_partition_id() % n_shards
    )
    sharded_df.write.parquet(folder, partitionBy="share_no", compression="snappy")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def write_compacted_files(
    df: DataFrame, folder: str, partition_col: str, rows_per_file: int
) -> None:
    """Write each ``partition_col`` partition as the fewest files of at most ``rows_per_file`` rows.

    Rows are numbered per partition value without a global sort: each task numbers its rows, and a
    running sum of task row counts gives the offsets. A single shuffle then co-locates the rows of
    each output file, so a skewed partition is written by as many tasks as it has files.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        numbered_df = scratch.keep(
            df.sortWithinPartitions(partition_col).withColumns(
                {
                    "_task": F.spark_partition_id(),
                    "_ordinal": F.monotonically_increasing_id(),
                }
            )
        )
        running_count = F.sum("n_rows").over(
            Window.partitionBy(partition_col).orderBy("_task")
        )
        offsets_df = (
            numbered_df.groupBy(partition_col, "_task")
            .agg(F.count("*").alias("n_rows"), F.min("_ordinal").alias("first"))
            .select(
                partition_col,
                "_task",
                (running_count - F.col("n_rows") - F.col("first")).alias("_shift"),
            )
        )
        n_tasks = shuffle_tasks(numbered_df)
        file_index = chunk_of(F.col("_ordinal") + F.col("_shift"), rows_per_file)
        # Only the last file per partition value can be partial, so rollover adds no extra files.
        (
            join_lookup(
                numbered_df, scratch.sized(offsets_df), [partition_col, "_task"]
            )
            .repartitionById(
                n_tasks,
                F.pmod(F.hash(partition_col) + file_index, F.lit(n_tasks)).cast("int"),
            )
            .drop("_task", "_ordinal", "_shift")
            .write.option("maxRecordsPerFile", rows_per_file)
            .parquet(folder, partitionBy=partition_col, compression="snappy")
        )
