"""Load targets: catalog tables, database tables and file directories."""

from loadbay.targets.base import Entry, Staged, TableName, Target
from loadbay.targets.catalog import CatalogTable
from loadbay.targets.database import DatabaseTable

__all__ = ["CatalogTable", "DatabaseTable", "Entry", "Staged", "TableName", "Target"]
