import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from loadbay.plans.sandbox import Sandbox
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so limiting the JIT to the C1 compiler is faster.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Together, these two settings let tests share Spark's codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The data spans a DST transition in this zone, which exposes unintended conversions.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory):
    """Return a directory of the sf0.001 tables with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(f"{data_root}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def large_tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def sandbox(spark):
    return Sandbox(spark)


@pytest.fixture(params=["catalog", "database"])
def new_target(request, sandbox):
    """Return a target factory, parametrized over catalog and database tables."""
    return sandbox.table if request.param == "catalog" else sandbox.database_table


@contextmanager
def _temporary_conf(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with _temporary_conf(spark, overrides):
        yield


@pytest.fixture
def one_shuffle_partition(spark):
    """Use a single shuffle partition to simulate a session tuned for much smaller inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def tiny_splits(spark):
    """Read files in 4 KB splits. Small files share a task, and Arrow batches span files."""
    overrides = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "128",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with _temporary_conf(spark, overrides):
        yield
