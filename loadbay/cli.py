"""The command line: one command per job, for cron or any scheduler to call."""

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.connection import PASSWORD_ENV_VAR, Database
from loadbay.errors import CheckFailedError, LoadError, SetupError
from loadbay.functions.csv_text import BACKSLASH_QUOTES, DOUBLED_QUOTES
from loadbay.jobs.chunked import ChunkedLoad
from loadbay.jobs.csv_loads import load_csv_folder, load_new_csv_files
from loadbay.jobs.direct import direct_load
from loadbay.jobs.incremental import load_unrecorded_deliveries, run_daily_loads
from loadbay.jobs.landing_loads import load_landing_folder
from loadbay.jobs.load import RETRIES, RETRY_DELAY_SECONDS, SAVE_MODES, with_retries
from loadbay.jobs.reclaim import reclaim_space
from loadbay.jobs.staged import STAGED_RECORDS_PER_FILE, staged_load
from loadbay.jobs.upkeep import take_back_load
from loadbay.operators.csv_checks import Header
from loadbay.operators.layouts import select_schema_columns
from loadbay.operators.reconcile import count_differences
from loadbay.plans import all_plans
from loadbay.products import PRODUCT_LAYOUT, PRODUCT_TABLE, RUN_HOUR
from loadbay.sources.landing import audit_landing_folder, list_landing_folder
from loadbay.sources.parquet import scan_parquet
from loadbay.storage import new_id
from loadbay.streaming.ingest import ingest_landed_files
from loadbay.streaming.runner import Runner
from loadbay.targets import CatalogTable, DatabaseTable, Target
from loadbay.targets.csv_files import DEFAULT_RECORDS_PER_FILE, export_csv

Arguments = argparse.Namespace


def _build_target(spark: SparkSession, args: Arguments, suffix: str = "") -> Target:
    """The named table, or with a suffix one of the bookkeeping tables beside it."""
    database = Database.from_session(spark)
    if args.jdbc_url:
        password = os.environ.get(PASSWORD_ENV_VAR)
        database = Database(
            args.jdbc_url, args.jdbc_user, password, args.max_connections
        )
    if database is None:
        return CatalogTable(spark, args.table + suffix)
    database = replace(database, use_copy=args.copy)
    return DatabaseTable(
        spark, database, args.table + suffix, keep_definition=args.keep_definition
    )


def _parse_schema(args: Arguments) -> StructType | None:
    if args.layout == "products":
        return PRODUCT_LAYOUT
    return StructType.fromDDL(args.layout) if args.layout else None


def _rows(spark: SparkSession, args: Arguments) -> DataFrame:
    needed = (layout := _parse_schema(args)) and layout.names
    return scan_parquet(
        spark, args.source, needed=needed, merge_schemas=args.merge_schemas
    )


def direct(spark: SparkSession, args: Arguments) -> object:
    """Load Parquet files straight into a table, in one go or in chunks."""
    rows = _rows(spark, args)
    target = _build_target(spark, args)
    settings = {
        "mode": args.mode,
        "layout": _parse_schema(args),
        "load_id": args.load_id,
    }
    if args.chunk_size is None:
        return direct_load(rows, target, verify_content=args.verify, **settings)
    return ChunkedLoad(
        rows, target, args.chunk_size, order_by=args.order_by, **settings
    ).run()


def staged(spark: SparkSession, args: Arguments) -> object:
    """Load Parquet files into a table through size-capped CSV files."""
    return staged_load(
        _rows(spark, args),
        args.staging,
        _build_target(spark, args),
        args.mode,
        layout=_parse_schema(args),
        max_records_per_file=args.max_records_per_file,
        n_writers=args.writers,
        file_log=_build_target(spark, args, "_staged_files"),
        load_id=args.load_id,
    )


def export(spark: SparkSession, args: Arguments) -> object:
    """Turn Parquet files into size-capped CSV files for a bulk loader."""
    rows = _rows(spark, args)
    layout = _parse_schema(args)
    rows = select_schema_columns(rows, layout) if layout else rows
    sizes = {
        "max_records_per_file": args.max_records_per_file,
        "n_writers": args.writers,
    }
    export_csv(rows, args.output, mode=args.mode, **sizes)
    return {"folder": args.output}


def load_csv(spark: SparkSession, args: Arguments) -> object:
    """Append a folder's CSV files, each wholly or not at all; bad ones go to <table>_rejects."""
    return load_csv_folder(
        args.folder,
        _build_target(spark, args),
        _build_target(spark, args, "_rejects"),
        _parse_schema(args),
        quoting=BACKSLASH_QUOTES if args.backslash_escapes else DOUBLED_QUOTES,
        header=Header(args.header),
        strict=args.strict,
        file_log=_build_target(spark, args, "_csv_outcomes"),
        load_id=args.load_id,
    )


def new_csv(spark: SparkSession, args: Arguments) -> object:
    """Append the CSV files that <table>_csv_files does not list yet, or note there why not."""
    target = _build_target(spark, args)
    file_log = _build_target(spark, args, "_csv_files")
    return {
        "n_files": load_new_csv_files(
            args.folder, target, file_log, _parse_schema(args)
        )
    }


def daily(spark: SparkSession, args: Arguments) -> object:
    """Carry out the daily 01:00 UTC runs that are due; they are logged in <table>_runs."""
    last_due = (datetime.now(timezone.utc) - timedelta(hours=RUN_HOUR)).date()
    if args.last and args.last > last_due:
        raise SetupError(f"the run of {args.last} is not due yet")
    result = run_daily_loads(
        None,
        list_landing_folder(spark, args.folder),
        _build_target(spark, args),
        _build_target(spark, args, "_runs"),
        _parse_schema(args),
        first_run=args.first,
        last_run=args.last or last_due,
    )
    return result or {"outcome": "nothing_due"}


def new_files(spark: SparkSession, args: Arguments) -> object:
    """Append the landed files that <table>_manifest does not list yet."""
    target = _build_target(spark, args)
    manifest = _build_target(spark, args, "_manifest")
    deliveries = list_landing_folder(spark, args.folder)
    result = load_unrecorded_deliveries(
        None, deliveries, target, manifest, _parse_schema(args)
    )
    return result or {"outcome": "nothing_due"}


def load_landing(spark: SparkSession, args: Arguments) -> object:
    """Append the sound landed files, going past bad ones; <table>_landed_files tells of each."""
    target = _build_target(spark, args)
    file_log = _build_target(spark, args, "_landed_files")
    result = load_landing_folder(args.folder, target, file_log, _parse_schema(args))
    return result or {"outcome": "nothing_due"}


def audit(spark: SparkSession, args: Arguments) -> object:
    """List the landed files whose footers do not show exactly the expected columns."""
    report = audit_landing_folder(spark, args.folder, _parse_schema(args))
    return _output_report(report.filter("verdict <> 'ok'"), args)


def stream(spark: SparkSession, args: Arguments) -> object:
    """Append Parquet files as they land in a folder, each exactly once."""
    runner = Runner(args.checkpoint, args.every)
    ingest_landed_files(
        args.folder, _build_target(spark, args), _parse_schema(args), runner
    )
    return {"outcome": "caught_up"}


def reconcile(spark: SparkSession, args: Arguments) -> object:
    """Fail unless a table holds exactly the rows of some Parquet files."""
    held = _build_target(spark, args).read()
    source = select_schema_columns(
        scan_parquet(spark, args.source, needed=held.columns), held.schema
    )
    if n_different := count_differences(source, held):
        raise CheckFailedError(
            f"{args.table} and the source differ by {n_different} rows"
        )
    return {"n_different": 0}


def count(spark: SparkSession, args: Arguments) -> object:
    """Count a table's rows."""
    return {"n_rows": _build_target(spark, args).count()}


def journal(spark: SparkSession, args: Arguments) -> object:
    """Show the latest entries of a table's journal."""
    entries = (
        _build_target(spark, args).journal().orderBy("recorded_at", ascending=False)
    )
    return [entry.asDict() for entry in entries.take(args.last)]


def take_back(spark: SparkSession, args: Arguments) -> object:
    """Remove one load's rows from a catalog table."""
    return {"rows_removed": take_back_load(CatalogTable(spark, args.table), args.load)}


def unused(spark: SparkSession, args: Arguments) -> object:
    """List the folders of a catalog table that overwrites and failed loads have left behind."""
    report = reclaim_space(CatalogTable(spark, args.table))
    return _output_report(report.filter("state IN ('replaced', 'abandoned')"), args)


def dismiss_writer(spark: SparkSession, args: Arguments) -> object:
    """Give up a table's hung writer, so that the next load can start and that one cannot end."""
    _build_target(spark, args).dismiss_writer()
    return {"outcome": "free"}


def plan(spark: SparkSession, args: Arguments) -> object:
    """Run a ready-made report or rehearsal over a folder of the plant's tables."""
    return _output_report(all_plans()[args.name](spark, args.data_dir), args)


def _output_report(report: DataFrame, args: Arguments) -> object:
    if args.output:
        report.write.parquet(args.output)
        return {"folder": args.output}
    report.show(truncate=80)
    return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("loadbay", description=__doc__)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.set_defaults(retries=0, retry_delay=0)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *groups: Callable, **defaults: object) -> Callable:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for group in groups:
            group(sub.add_argument)
        sub.set_defaults(run=run, **defaults)
        return sub.add_argument

    add = command(direct, _source, _table, _load, mode="overwrite")
    add("--chunk-size", type=int, help="commit this many rows at a time")
    add(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="the order of the chunks",
    )
    add(
        "--verify",
        action="store_true",
        help="compare the rows themselves before publishing",
    )

    add = command(staged, _source, _writers, _table, _load, mode="append")
    add("--staging", required=True, metavar="FOLDER")
    add("--max-records-per-file", type=int, default=STAGED_RECORDS_PER_FILE)

    add = command(export, _source, _writers, mode="overwrite")
    add("--output", required=True, metavar="FOLDER")
    add("--max-records-per-file", type=int, default=DEFAULT_RECORDS_PER_FILE)

    add = command(load_csv, _folder, _table, _load)
    add(
        "--header",
        choices=[header.value for header in Header],
        default=Header.SKIP.value,
    )
    add(
        "--backslash-escapes",
        action="store_true",
        help='quotes are written \\" instead of ""',
    )
    add("--strict", action="store_true", help="load nothing if any file is bad")

    add = command(daily, _folder, _table, _retries)
    add("--first", type=date.fromisoformat, metavar="DAY")
    add("--last", type=date.fromisoformat, metavar="DAY")

    command(new_files, _folder, _table, _retries)
    command(new_csv, _folder, _table, _retries)
    command(load_landing, _folder, _table, _retries)
    command(audit, _folder, _report)

    add = command(stream, _folder, _table, _retries)
    add("--checkpoint", required=True, metavar="FOLDER")
    add("--every", metavar="INTERVAL", help='keep running, such as "5 minutes"')

    command(reconcile, _table)("source", nargs="+")
    command(count, _table)
    command(journal, _table)("--last", type=int, default=20)

    add = command(take_back)
    add("load", metavar="LOAD_ID")
    add("--table", default=PRODUCT_TABLE)

    command(unused, _report)("--table", default=PRODUCT_TABLE)
    command(dismiss_writer, _table)

    add = command(plan, _report)
    add("name", choices=sorted(all_plans()), metavar="NAME")
    add("data_dir")
    return parser


def _report(add: Callable) -> None:
    add(
        "--output",
        metavar="FOLDER",
        help="write the whole result instead of showing its start",
    )


def _source(add: Callable) -> None:
    add("source", nargs="+", help="Parquet files, folders or patterns")
    add(
        "--layout",
        help='"products" or column definitions; by default the source\'s own',
    )
    add("--mode", choices=SAVE_MODES)
    add(
        "--merge-schemas",
        action="store_true",
        help="take the columns of all files, not of one",
    )


def _writers(add: Callable) -> None:
    add("--writers", type=int, help="the least number of tasks that write files")


def _folder(add: Callable) -> None:
    add("folder")
    add(
        "--layout",
        default="products",
        help='"products" (the default) or column definitions',
    )


def _table(add: Callable) -> None:
    add("--table", default=PRODUCT_TABLE, metavar="SCHEMA.TABLE")
    add("--jdbc-url", help="the table's database; without one it is in Spark's catalog")
    add("--jdbc-user", help=f"the password is taken from ${PASSWORD_ENV_VAR}")
    add("--max-connections", type=int, default=Database.max_connections)
    add(
        "--copy",
        action="store_true",
        help="send rows to PostgreSQL by COPY; needs psycopg",
    )
    add(
        "--keep-definition",
        action="store_true",
        help="overwrite by refilling the database table",
    )


def _retries(add: Callable) -> None:
    add("--retries", type=int, default=RETRIES)
    add("--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS")


def _load(add: Callable) -> None:
    add(
        "--load-id",
        default=new_id(),
        help="a load with this id is carried out only once",
    )
    _retries(add)


def run(spark: SparkSession, args: Arguments) -> int:
    """Carry out a parsed command, print its result as JSON, and return the exit code."""
    try:
        result = with_retries(
            lambda: args.run(spark, args), args.retries, args.retry_delay
        )
    except (LoadError, AnalysisException) as error:
        print(f"loadbay: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    settings = {
        "spark.ui.enabled": "false",
        **dict(item.split("=", 1) for item in args.conf),
    }
    # Catalog tables have to outlive the process, which takes a metastore.
    builder = (
        SparkSession.builder.appName("loadbay").enableHiveSupport().config(map=settings)
    )
    with builder.getOrCreate() as spark:
        return run(spark, args)
