"""An isolated namespace and folder for a single plan run."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loadbay import storage
from loadbay.connection import URL_SETTING, Database
from loadbay.errors import SetupError
from loadbay.jobs.load import load
from loadbay.targets import CatalogTable, DatabaseTable

INITIAL_LOAD_ID = "start"


class Sandbox:
    """An isolated ``product_<id>`` catalog and database namespace, used in place of ``product``.

    Files are written to the cluster's shared folder. The database comes from the session config;
    a local-mode session with none configured falls back to an embedded database.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.namespace = f"product_{storage.new_id()}"
        self.folder = storage.new_folder_path(spark, "sandbox")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        *,
        holding: DataFrame | None = None,
        day_column: str | None = None,
    ) -> CatalogTable:
        """Return a catalog table handle. Create and seed the table only if ``holding`` is given."""
        table = CatalogTable(
            self.spark,
            f"{self.namespace}.{name}",
            warehouse=self.folder,
            day_column=day_column,
        )
        if holding is not None:
            load(holding, table, load_id=INITIAL_LOAD_ID)
        return table

    def database_table(
        self, name: str, *, holding: DataFrame | None = None
    ) -> DatabaseTable:
        """Return a database table handle. Create and seed the table only if ``holding`` is given."""
        database = Database.from_session(self.spark) or _start_embedded_database(
            self.spark
        )
        table = DatabaseTable(self.spark, database, f"{self.namespace}.{name}")
        if holding is not None:
            load(holding, table, load_id=INITIAL_LOAD_ID)
        return table


@cache
def _start_embedded_database(spark: SparkSession) -> Database:
    if not storage.is_local_mode(spark):
        raise SetupError(
            f"executors cannot share an embedded database; set {URL_SETTING}"
        )
    scratch = storage.ScratchSpace(spark, parent=f"file:{tempfile.gettempdir()}")
    scratch.remove_at_exit()
    derby_home = scratch.folder.removeprefix("file:")
    database = Database.embedded(f"{derby_home}/database")
    jvm_system = spark._jvm.java.lang.System
    # The database is discarded when the process exits, so commits need not sync to disk.
    derby_properties = {
        "derby.stream.error.file": f"{derby_home}/derby.log",
        "derby.system.durability": "test",
        "derby.storage.logBufferSize": str(2**20),
        "derby.storage.logSwitchInterval": str(2**27),
        "derby.storage.checkpointInterval": str(2**27),
    }
    for key, value in derby_properties.items():
        jvm_system.setProperty(key, value)
    try:
        with database.transaction(spark):
            return database
    finally:
        for key in derby_properties:
            jvm_system.clearProperty(key)
