"""Command line for the batch jobs, the streams and the queries.

The exit status is 0 on success, 1 if the data stopped the job, and 3 if a data test failed.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerlens.catalog import all_queries
from buyerlens.errors import DataError
from buyerlens.plans import bronze, deliveries, gold, incremental, silver
from buyerlens.plans.publish import is_invalid, publish_features
from buyerlens.plans.purge import RETENTION_DAYS, purge_expired
from buyerlens.reports import dashboard
from buyerlens.session import build_session
from buyerlens.sources.csv_files import csv_scan
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.warehouse import GOLD, Warehouse
from buyerlens.streaming.catalog import FEED_SCHEMAS, STREAMS
from buyerlens.streaming.feeds import read_feed
from buyerlens.tables import TABLE_KEYS

SUCCESS, BAD_DATA, FAILED_TESTS = 0, 1, 3

log = logging.getLogger(__name__)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.suffix)


def _build_layout(args: argparse.Namespace) -> bronze.Layout:
    return bronze.Layout(args.pattern, args.single_line)


def _show(df: DataFrame) -> int:
    df.show(40, truncate=60)
    return SUCCESS


def _show_test_report(report: DataFrame) -> int:
    _show(report)
    return SUCCESS if report.filter("NOT passed").isEmpty() else FAILED_TESTS


def ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean the CSV exports into one Bronze folder per table."""
    return _show(
        bronze.ingest(spark, args.source, args.bronze, layout=_build_layout(args))
    )


def load_silver(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean the CSV exports into Bronze, replace Silver and audit its keys."""
    return _show(
        silver.load_silver(
            _build_warehouse(spark, args),
            args.source,
            _build_layout(args),
            args.retry_pause,
        )
    )


def build_gold(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the Gold feature tables from Silver and run the data tests."""
    return _show_test_report(gold.build_gold(_build_warehouse(spark, args)))


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run load-silver and, if that passes, build-gold."""
    return _show_test_report(
        gold.refresh(
            _build_warehouse(spark, args),
            args.source,
            _build_layout(args),
            args.retry_pause,
        )
    )


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests on the stored tables, without rebuilding any."""
    return _show_test_report(gold.check_tables(_build_warehouse(spark, args)))


def update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply later order versions to the live copies of the orders and the feature table."""
    warehouse = _build_warehouse(spark, args)
    return _show(
        dashboard.kpi_summary(
            incremental.update_warehouse(warehouse, csv_scan(spark, args.updates))
        )
    )


def load_deliveries(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the new CSV drops of the second sales channel into Silver."""
    return _show(
        deliveries.load_deliveries(
            _build_warehouse(spark, args),
            spark.read.parquet(args.files),
            args.retry_pause,
        )
    )


def purge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Erase the persons who have long stopped buying from Bronze, Silver and Gold."""
    return _show_test_report(purge_expired(_build_warehouse(spark, args), args.days))


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the feature table if no row of it is violating, and keep the last good version otherwise."""
    warehouse = _build_warehouse(spark, args)
    features = (
        incremental.live_tables(warehouse)[0].read()
        if args.live
        else warehouse.read(GOLD, "customer_360")
    )
    decision = publish_features(
        warehouse, features.filter(~is_invalid()) if args.sound_rows else features
    )
    log.info("%d rows, %d of them violating; published: %s", *decision)
    return SUCCESS if decision.published else FAILED_TESTS


def kpis(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the dashboard's figures from the stored feature table."""
    features = _build_warehouse(spark, args).read(GOLD, "customer_360")
    _show(dashboard.kpi_summary(features))
    return _show(dashboard.top_states(features, args.states))


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the Parquet files that land in FEEDS/<table>."""
    job, feeds, fixed_table = STREAMS[args.job]
    fixed = (
        [fixed_table(silver.read_silver(_build_warehouse(spark, args)))]
        if fixed_table
        else []
    )
    sources = [
        read_feed(spark, f"{args.feeds}/{name}", FEED_SCHEMAS[name]) for name in feeds
    ]
    output = f"{args.warehouse}/streams/{args.job}"
    job(spark, output, *fixed).start(
        *sources, interval=args.interval
    ).awaitTermination()
    return SUCCESS


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a query on a folder of raw exports in Parquet, or on a warehouse."""
    result = all_queries()[args.name](
        spark, args.folder, **({"output": args.output} if args.output else {})
    )
    return _show(
        parquet_sink(result, f"{args.save}/{args.name}") if args.save else result
    )


def _has_output_param(name: str) -> bool:
    return "output" in inspect.signature(all_queries()[name]).parameters


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("source", help="folder of the CSV exports")
    source.add_argument(
        "--pattern",
        default=bronze.Layout.pattern,
        help="a table's file, folder or glob (%(default)s)",
    )
    source.add_argument(
        "--single-line",
        action="append",
        default=[],
        choices=TABLE_KEYS,
        metavar="TABLE",
        help="a table in which no field spans lines, so that many tasks can read one file; may be repeated",
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "warehouse", help="folder that holds bronze, silver and gold"
    )
    warehouse.add_argument(
        "--suffix", default="", help="added to the silver and gold namespaces"
    )
    retry = argparse.ArgumentParser(add_help=False)
    retry.add_argument(
        "--retry-pause",
        type=float,
        default=silver.RETRY_DELAY_SECONDS,
        help="in seconds (%(default)s)",
    )

    parser = argparse.ArgumentParser(prog="buyerlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(ingest, source).add_argument("bronze", help="folder for the clean tables")
    command(load_silver, source, warehouse, retry)
    command(build_gold, warehouse)
    command(refresh, source, warehouse, retry)
    command(check, warehouse)
    command(update, warehouse).add_argument(
        "updates", help="CSV file, folder or glob of order versions"
    )
    command(load_deliveries, warehouse, retry).add_argument(
        "files", help="Parquet table of the landed files"
    )
    command(purge, warehouse).add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="how long to keep a person"
    )
    command(kpis, warehouse).add_argument(
        "--states", type=int, default=5, help="how many leading states to show"
    )

    publishing = command(publish, warehouse)
    publishing.add_argument(
        "--live", action="store_true", help="include the updates since Gold was built"
    )
    publishing.add_argument(
        "--sound-rows",
        action="store_true",
        help="offer the table without its violating rows",
    )

    streaming = command(stream, warehouse)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("feeds", help="folder with one subfolder per feed")
    streaming.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )

    querying = command(query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    querying.add_argument("folder")
    querying.add_argument("--save", help="store the result as Parquet in SAVE/<name>")
    querying.add_argument(
        "--output",
        help="folder for the tables or model that the query stores on its way",
    )
    commands.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:34}{function.__doc__}")
        return SUCCESS
    if args.command == "query" and args.output and not _has_output_param(args.name):
        parser.error(f"{args.name} takes no --output; use --save for its result")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buyerlens").setLevel(logging.INFO)
    try:
        return args.run(build_session(), args)
    except DataError as error:
        log.error("%s", error)
        return BAD_DATA
