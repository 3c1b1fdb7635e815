"""Loadbay: validated, restartable batch loads of Parquet and CSV files into tables with Spark."""

from loadbay.connection import Database
from loadbay.jobs.csv_loads import load_csv_folder
from loadbay.jobs.load import LoadResult, ensure_target, load
from loadbay.products import PRODUCT_LAYOUT
from loadbay.targets import CatalogTable, DatabaseTable, Target
from loadbay.targets.csv_files import export_csv

__all__ = [
    "PRODUCT_LAYOUT",
    "CatalogTable",
    "Database",
    "DatabaseTable",
    "LoadResult",
    "Target",
    "ensure_target",
    "export_csv",
    "load",
    "load_csv_folder",
]
