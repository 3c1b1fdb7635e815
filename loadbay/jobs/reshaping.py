"""Loads whose source and target schemas differ: schema evolution, flattening and normalization."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from loadbay.errors import CheckFailedError, SchemaMismatchError
from loadbay.frames import column, run_concurrently, union_all
from loadbay.jobs.load import LoadResult, with_writer_lock, load, load_targets
from loadbay.operators.joins import join_lookup
from loadbay.operators.layouts import require_matching_schema
from loadbay.sizing import shuffle_partitions
from loadbay.targets import CatalogTable, Entry, Target
from loadbay.targets.csv_files import find_csv_unsupported_columns


@dataclass(frozen=True)
class SchemaChange:
    """Columns ``added`` to the target, ``absent`` from the source, and ``left_out`` as nested."""

    added: list[str]
    absent: list[str]
    left_out: list[str]


@with_writer_lock("table")
def append_widening(
    rows: DataFrame, table: CatalogTable, *, load_id: str | None = None
) -> SchemaChange:
    """Append rows with schema evolution, first adding their new scalar columns to the table.

    Existing rows are not rewritten. A type mismatch in a shared column raises an error.
    """
    schema = table.layout()
    require_matching_schema(schema, rows.schema, "wrong_type")
    new_fields = StructType(
        [field for field in rows.schema if field.name not in schema.names]
    )
    unsupported = find_csv_unsupported_columns(new_fields)
    added_fields = StructType(
        [field for field in new_fields if field.name not in unsupported]
    )
    missing = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in rows.columns
    }
    change = SchemaChange(added_fields.names, list(missing), unsupported)
    if change.added:
        table.add_columns(added_fields)
    result = load(
        rows.drop(*unsupported).withColumns(missing), table, "append", load_id=load_id
    )
    table.record(Entry(result.load_id, "layout_compared", detail=str(change)))
    return change


def _flatten_column(col: Column, data_type: DataType, name: str) -> list[Column]:
    if isinstance(data_type, (ArrayType, MapType)):
        raise SchemaMismatchError(
            f"{name} is a map, or a list within another nested column"
        )
    if isinstance(data_type, StructType):
        nested = (
            _flatten_column(col[f.name], f.dataType, f"{name}_{f.name}")
            for f in data_type
        )
        return [flat_col for field_columns in nested for flat_col in field_columns]
    if isinstance(data_type, BinaryType):
        return [F.lower(F.hex(col)).alias(f"{name.removesuffix('_bytes')}_hex")]
    return [col.alias(name)]


@dataclass(frozen=True)
class ChildTable:
    """The target for an exploded array column, with its position and value column names."""

    target: Target
    position: str
    value: str


def load_flattened(
    rows: DataFrame,
    key: str,
    parent: Target,
    children: Mapping[str, ChildTable],
    mode: str = "overwrite",
    *,
    load_id: str | None = None,
) -> LoadResult:
    """Load nested rows into flat tables compatible with CSV and any database.

    In the parent table, structs become ``<struct>_<field>`` columns, binary values become hex
    strings and arrays become their length, ``n_<array>``. Each array needs an entry in
    ``children``; its child table gets one row per element with the parent's ``key``.
    """
    loads, parent_columns = {}, []
    for field in rows.schema:
        col = column(field.name)
        if not isinstance(field.dataType, ArrayType):
            parent_columns += _flatten_column(col, field.dataType, field.name)
            continue
        if field.name not in children:
            raise SchemaMismatchError(
                f"the list column {field.name} has no child table"
            )
        child = children[field.name]
        parent_columns.append(F.array_size(col).alias(f"n_{field.name}"))
        exploded = rows.select(key, F.posexplode(col).alias(child.position, "_element"))
        child_columns = _flatten_column(
            F.col("_element"), field.dataType.elementType, child.value
        )
        loads[child.target] = exploded.select(key, child.position, *child_columns)
    loads[parent] = rows.select(*parent_columns)
    return load_targets(loads, mode, load_id=load_id)[parent]


@dataclass(frozen=True)
class LookupTable:
    """A table that maps each distinct value of a string column to a stable surrogate key."""

    target: Target
    id_column: str
    text_column: str

    def add_unseen(self, rows: DataFrame) -> None:
        """Insert new values with IDs greater than the current maximum.

        Each of the n partitions assigns every n-th ID, which keeps IDs small and avoids a sort.
        """
        new_values = rows.select(self.text_column).dropna().distinct()
        max_id = 0
        n_partitions = shuffle_partitions(rows.sparkSession)
        partition_id = F.spark_partition_id()
        row_index = F.monotonically_increasing_id() - F.shiftleft(
            partition_id.cast("bigint"), 33
        )
        with self.target.writing() as writer:
            if writer.exists():
                existing = writer.read()
                new_values = new_values.join(existing, self.text_column, "left_anti")
                max_id = existing.select(F.max(self.id_column)).first()[0] or 0
            new_id = (row_index * n_partitions + partition_id + max_id + 1).alias(
                self.id_column
            )
            load(
                new_values.coalesce(n_partitions).select(new_id, self.text_column),
                writer,
                "append",
            )


def load_normalized(
    rows: DataFrame,
    facts: Target,
    lookups: Sequence[LookupTable],
    *,
    load_id: str | None = None,
) -> LoadResult:
    """Append rows to a narrow fact table, replacing strings with surrogate keys from ``lookups``.

    Lookup tables are updated first, so an interrupted run at worst leaves unreferenced IDs. A null
    value maps to a null ID.
    """
    run_concurrently(
        facts.spark, *(partial(lookup.add_unseen, rows) for lookup in lookups)
    )
    text_columns = [lookup.text_column for lookup in lookups]
    normalized = _look_up(rows, lookups, text_columns).drop(*text_columns)

    def check_referential_integrity(staged: DataFrame) -> None:
        orphans = (
            staged.select(lookup.id_column)
            .dropna()
            .distinct()
            .join(lookup.target.read(), lookup.id_column, "left_anti")
            .toDF("id")
            for lookup in lookups
        )
        if n_orphans := union_all(orphans).count():
            raise CheckFailedError(
                f"{n_orphans} ids in {facts.name} have no lookup row"
            )

    return load(
        normalized, facts, "append", load_id=load_id, check=check_referential_integrity
    )


def denormalize_facts(facts: DataFrame, lookups: Sequence[LookupTable]) -> DataFrame:
    """Join facts to their lookup tables to restore the string columns."""
    return _look_up(facts, lookups, [lookup.id_column for lookup in lookups])


def _look_up(
    rows: DataFrame, lookups: Sequence[LookupTable], join_keys: Sequence[str]
) -> DataFrame:
    joined = rows
    for lookup, join_key in zip(lookups, join_keys):
        joined = join_lookup(joined, lookup.target.read(), [join_key], keys_from=rows)
    return joined
