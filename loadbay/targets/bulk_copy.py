"""Bulk loading into PostgreSQL with ``COPY``, which is much faster than inserts."""

from collections.abc import Callable, Iterator
from io import BytesIO
from typing import Any

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame

from loadbay.sources.database import sql_name


def copy_rows(df: DataFrame, table: str, connect: Callable[[], Any]) -> int:
    """Stream each partition into the table as one transaction, and return the total row count.

    ``connect`` opens a psycopg connection and is called on the executors. Arrow quotes all strings
    and leaves nulls unquoted, which is how ``COPY`` distinguishes an empty string from null.
    """
    columns = ", ".join(map(sql_name, df.columns))
    statement = f"COPY {table} ({columns}) FROM STDIN (FORMAT csv, ENCODING 'UTF8')"

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        with connect() as connection, connection.cursor().copy(statement) as stream:
            for batch in batches:
                buffer = BytesIO()
                csv.write_csv(batch, buffer, csv.WriteOptions(include_header=False))
                stream.write(buffer.getvalue())
                n_rows += batch.num_rows
        yield pa.record_batch({"n_rows": [n_rows]})

    # Sum on the driver: summing in Spark adds a shuffle, and losing its output would rerun COPY.
    return sum(
        n_rows for (n_rows,) in df.mapInArrow(copy_partition, "n_rows bigint").collect()
    )
