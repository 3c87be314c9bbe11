"""The command line: `python -m shelflake <command> SOURCE OUTPUT`."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shelflake import schemas
from shelflake.jobs import bronze, gold, scoring, silver
from shelflake.jobs.bronze_archive import IncrementalBronzeTable
from shelflake.jobs.dashboard import publish_dashboard
from shelflake.jobs.inventory_store import InventoryStore, SupplierScores
from shelflake.jobs.medallion import LAYERS, MedallionRun
from shelflake.jobs.sales_ledger import RestatedSales
from shelflake.jobs.sales_medallion import SalesMedallion
from shelflake.plans.segmentation import TooFewPointsError
from shelflake.queries.catalog import get_all_queries
from shelflake.session import build_session
from shelflake.sources.folders import MissingInputError
from shelflake.sources.run_log import current_run_time
from shelflake.sources.tables import MissingColumnsError, read_parquet, write_parquet
from shelflake.sources.warehouse import LoadCheckError
from shelflake.streaming.base import read_landing_stream
from shelflake.streaming.inventory import (
    CategoryKpiStream,
    LowStockAlertStream,
    QualityMonitorStream,
)
from shelflake.streaming.segments import AdaptiveSegmentStream, SegmentAssignmentStream
from shelflake.streaming.transactions import (
    BronzeStream,
    SilverStream,
    StoreSalesStream,
)

_POS_STREAMS = {
    "bronze": BronzeStream,
    "silver": SilverStream,
    "store-sales": StoreSalesStream,
}
_CDC_STREAMS = {
    "low-stock-alerts": LowStockAlertStream,
    "quality-monitor": QualityMonitorStream,
}
# Faults of the input, which get one line of explanation rather than a stack trace.
_INPUT_ERRORS = (
    MissingInputError,
    MissingColumnsError,
    silver.UnreadablePriceError,
    TooFewPointsError,
    LoadCheckError,
)

Command = Callable[[SparkSession, Namespace], None]


def bronze_files(spark: SparkSession, args: Namespace) -> None:
    """Store CSV files as text, whatever their headers."""
    bronze.ingest_files(
        spark,
        args.source,
        args.output,
        args.run_time,
        bronze.FEEDS[args.expect],
        args.format,
    )


def bronze_landing(spark: SparkSession, args: Namespace) -> None:
    """Store the CSV files in a landing folder's transactions and inventory subfolders as text."""
    bronze.ingest_landing(spark, args.source, args.output, args.run_time)


def bronze_new_files(spark: SparkSession, args: Namespace) -> None:
    """Add the CSV files that are not loaded yet; a file sent again replaces the earlier one."""
    added = IncrementalBronzeTable(spark, args.output).load_folder(
        args.source, args.run_time
    )
    print(f"{added} rows added")


def bronze_exports(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of till exports as bronze CSV files."""
    bronze.load_till_exports(spark, args.source, args.output, args.run_time)


def silver_inventory(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw stock list."""
    rows = silver.clean_inventory(
        spark, args.source, args.output, args.run_time, args.strict, args.format
    )
    if args.export_csv:
        silver.export_silver_csv(rows, args.output, args.run_time)
    if args.keep_rejected:
        silver.quarantine_inventory(spark, args.source, args.output, args.format)


def silver_transactions(spark: SparkSession, args: Namespace) -> None:
    """Clean the till exports."""
    silver.clean_transactions(
        spark, args.source, args.output, args.run_time, args.format
    )
    if args.keep_rejected:
        silver.quarantine_transactions(spark, args.source, args.output, args.format)


def unify_sales(spark: SparkSession, args: Namespace) -> None:
    """Clean the till exports and the web shop's purchases into one table."""
    silver.unify_transactions(
        spark, args.source, args.web, args.output, args.run_time, args.format
    )


def sales_from_files(spark: SparkSession, args: Namespace) -> None:
    """Run bronze and silver from transaction files of either layout."""
    stored = f"{args.output}/bronze"
    bronze.ingest_files(
        spark, args.source, stored, args.run_time, source_format=args.format
    )
    silver.clean_transaction_files(spark, stored, args.run_time, args.output)


def refresh_sales(spark: SparkSession, args: Namespace) -> None:
    """Take new and re-sent transaction files through bronze and silver into the daily sales."""
    SalesMedallion(spark, args.output).refresh_from_folder(args.source, args.run_time)


def gold_basic(spark: SparkSession, args: Namespace) -> None:
    """Publish the three KPI tables of all silver rows."""
    gold.publish_basic(spark, args.source, args.output, args.run_time, args.format)


def gold_full(spark: SparkSession, args: Namespace) -> None:
    """Publish the KPI and segment tables of the cleaned silver rows, and load the warehouse."""
    totals = gold.publish_full(
        spark,
        args.source,
        args.output,
        args.run_time,
        args.database,
        args.format,
        args.guarded,
    )
    totals.show(truncate=False)


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Offer the exported tables of gold-full to a warehouse, which refuses those that do not fit its columns."""
    report = gold.load_warehouse(
        spark, args.source, args.output, args.run_time, args.database
    )
    report.select(
        "table_name", "rows_offered", "table_loaded", "rows_stored"
    ).distinct().show(truncate=False)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's measures and chart feeds from the output of gold-full."""
    publish_dashboard(spark, args.source, args.output, args.run_time)


def medallion(spark: SparkSession, args: Namespace) -> None:
    """Run bronze, silver and gold from inventory files. Give the same --run-time again to resume."""
    MedallionRun(spark, args.source, args.output, args.run_time, args.format).run(
        args.layer
    )


def segment_files(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved product segmentation to inventory files."""
    scoring.segment_files(
        spark, args.source, args.model, args.output, args.run_time, args.format
    )


def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge inventory changes into a stored silver table, and refresh the supplier scores."""
    changes = read_parquet(
        spark, args.source, schemas.INVENTORY_UPDATES_SCHEMA, "inventory changes"
    )
    store = InventoryStore(spark, f"{args.output}/inventory")
    store.create(silver.read_silver(spark, args.silver))
    store.merge(changes)
    SupplierScores(store, f"{args.output}/supplier_scores").refresh()
    print(f"The table is at version {store.table.version()}")


def merge_sales(spark: SparkSession, args: Namespace) -> None:
    """Merge till exports into the daily sales per category, and mark the published figures that change."""
    exports = read_parquet(
        spark, args.source, schemas.STORE_TRANSACTIONS_SCHEMA, "till exports"
    )
    months = RestatedSales(spark, args.output, args.published_at).merge(exports)
    print(f"Months rewritten: {', '.join(months) or 'none'}")


def stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the till exports that land in a folder."""
    landing = read_landing_stream(spark, args.source, schemas.STORE_TRANSACTIONS_SCHEMA)
    _POS_STREAMS[args.table](spark, args.output).start(
        landing, args.every
    ).awaitTermination()


def stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the inventory changes that land in a folder."""
    landing = read_landing_stream(spark, args.source, schemas.INVENTORY_UPDATES_SCHEMA)
    _CDC_STREAMS[args.table](spark, args.output).start(
        landing, args.every
    ).awaitTermination()


def stream_category_kpi(spark: SparkSession, args: Namespace) -> None:
    """Keep the category KPIs live from the inventory changes that land in a folder."""
    landing = read_landing_stream(spark, args.source, schemas.INVENTORY_UPDATES_SCHEMA)
    job = CategoryKpiStream(spark, args.output, silver.read_silver(spark, args.silver))
    job.start(landing, args.every).awaitTermination()


def stream_segments(spark: SparkSession, args: Namespace) -> None:
    """Keep the product segments current from the inventory changes that land in a folder."""
    landing = read_landing_stream(spark, args.source, schemas.INVENTORY_UPDATES_SCHEMA)
    job = (AdaptiveSegmentStream if args.adapt else SegmentAssignmentStream)(
        spark, args.output, args.model
    )
    job.start(landing, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of landed tables."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        path = f"{args.output}/{args.name}"
        print(f"{write_parquet(result, path)} rows written to {path}")
    else:
        result.show(truncate=40)


def _utc_moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelflake",
        description="Bronze, silver and gold layers for retail sales and stock.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Command) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    def job(run: Command, default_format: str | None = None) -> ArgumentParser:
        command = add(run)
        command.add_argument("source", help="file, folder or pattern to read")
        command.add_argument("output", help="folder for the job's tables")
        if default_format:
            command.add_argument(
                "--format",
                choices=["csv", "parquet"],
                default=default_format,
                help="of the source",
            )
        return command

    def batch(run: Command, default_format: str | None = None) -> ArgumentParser:
        command = job(run, default_format)
        command.add_argument(
            "--run-time",
            default=current_run_time(),
            help="stamped on the rows (default: now, UTC)",
        )
        return command

    def stream(run: Command) -> ArgumentParser:
        command = job(run)
        command.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute' (default: catch up)",
        )
        return command

    batch(bronze_files, "csv").add_argument(
        "--expect", choices=bronze.FEEDS, default="transactions", help="the header"
    )
    batch(bronze_landing)
    batch(bronze_new_files)
    batch(bronze_exports)

    inventory = batch(silver_inventory, "parquet")
    inventory.add_argument(
        "--strict", action="store_true", help="stop if a price is unreadable"
    )
    inventory.add_argument(
        "--export-csv", action="store_true", help="also write the result as CSV files"
    )
    for cleaning in (inventory, batch(silver_transactions, "parquet")):
        cleaning.add_argument(
            "--keep-rejected",
            action="store_true",
            help="also store the dropped rows, with reasons",
        )
    batch(unify_sales, "parquet").add_argument(
        "--web", required=True, help="the web shop's purchases"
    )
    batch(sales_from_files, "csv")
    batch(refresh_sales)

    batch(gold_basic, "parquet")
    full = batch(gold_full, "parquet")
    full.add_argument(
        "--guarded",
        action="store_true",
        help="refuse tables with values outside their column's range",
    )
    for loading in (full, batch(load_warehouse)):
        loading.add_argument(
            "--database", default=gold.DEFAULT_DATABASE, help="[catalog.]database"
        )
    batch(dashboard)
    batch(medallion, "csv").add_argument(
        "--layer", choices=LAYERS, help="run only this layer"
    )
    batch(segment_files, "csv").add_argument(
        "--model", required=True, help="a product model saved by gold-full"
    )

    job(merge_changes).add_argument(
        "--silver", required=True, help="the silver inventory to begin from"
    )
    job(merge_sales).add_argument(
        "--published-at", type=_utc_moment, required=True, help="the cut-off, in UTC"
    )
    stream(stream_sales).add_argument("--table", choices=_POS_STREAMS, required=True)
    stream(stream_changes).add_argument("--table", choices=_CDC_STREAMS, required=True)
    stream(stream_category_kpi).add_argument(
        "--silver", required=True, help="the silver inventory to begin from"
    )
    segments = stream(stream_segments)
    segments.add_argument(
        "--model", required=True, help="a product model saved by gold-full"
    )
    segments.add_argument(
        "--adapt",
        action="store_true",
        help="move the centres instead of assigning products",
    )

    ready_made = add(query)
    ready_made.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    ready_made.add_argument("data_dir", help="folder with the landed tables")
    ready_made.add_argument(
        "--output",
        help="folder in which to store the result, instead of showing its first rows",
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_all_queries().items():
            print(f"{name}: {function.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelflake").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except _INPUT_ERRORS as fault:
        print(f"shelflake: {fault}", file=sys.stderr)
        return 1
    return 0
