import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.llm.tasks import BATCH_BYTES, small_batches

TEXT_BYTES = 100_000


def get_arrow_batch_sizes(spark):
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)]})

    texts_df = spark.range(0, 150, 1, 1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    return [
        row.n_rows for row in texts_df.mapInArrow(count_rows, "n_rows bigint").collect()
    ]


def test_small_batches_limits_arrow_batch_size_for_long_texts(spark):
    with small_batches(spark):
        batch_sizes = get_arrow_batch_sizes(spark)
    assert sum(batch_sizes) == 150 and max(batch_sizes) <= BATCH_BYTES // TEXT_BYTES + 1


def test_small_batches_restores_batch_size_after_exception(spark):
    with pytest.raises(RuntimeError), small_batches(spark):
        raise RuntimeError
    assert get_arrow_batch_sizes(spark) == [150]
