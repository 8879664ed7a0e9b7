"""Load a retail sales warehouse from CSV extracts, validate it and report on it."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import LAYERS, QUERIES, TABLES, create_views
from starloom.model.feeds import FEEDS
from starloom.model.table import Table
from starloom.plans.steps import LoadResult
from starloom.quality.feeds import field_profile, overlong_text
from starloom.runs.load import load_warehouse, migrate_warehouse
from starloom.session import build_session
from starloom.sources.deliveries import read_deliveries
from starloom.sources.warehouse import Warehouse
from starloom.staging.glance import preview
from starloom.staging.load import Delivery, FeedFiles, stage_files
from starloom.staging.rows import rejected_rows
from starloom.star.compaction import compact_sales
from starloom.star.repairs import relink_late_members, restate_sales
from starloom.streaming.deliveries import stream_staging

# Exit code for a load that completed but rejected at least one delivery.
EXIT_REJECTED = 3

_FEEDS = {feed.name: feed for feed in FEEDS}
_INSPECTIONS = {
    "preview": preview,
    "fields": field_profile,
    "widths": overlong_text,
    "rejects": rejected_rows,
}
_REPAIRS = {"relink": relink_late_members, "restate": restate_sales}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    return args.command(build_session(args.master), args) or 0


def _load(spark: SparkSession, args: Namespace) -> int:
    """Stage extract files, then update the core layer and the star schema."""
    report = load_warehouse(
        spark, args.warehouse, _get_feed_files(args), args.run_at, args.full
    )
    _print_tables(report.tables)
    return _print_deliveries(report.deliveries)


def _stage(spark: SparkSession, args: Namespace) -> int:
    """Stage extract files only."""
    return _print_deliveries(
        stage_files(_open_warehouse(spark, args), _get_feed_files(args), args.full)
    )


def _load_layer(spark: SparkSession, args: Namespace) -> None:
    """Load one layer, or only selected tables and their upstream dependencies."""
    plan = LAYERS[args.layer]
    tables = [TABLES[name] for name in args.tables] or plan.tables
    if invalid_tables := [table.name for table in tables if table not in plan.tables]:
        raise SystemExit(
            f"the {args.layer} layer does not load {', '.join(invalid_tables)}"
        )
    _print_tables(plan.needed_for(*tables).run(_open_warehouse(spark, args)))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stage files as they arrive in a directory, quarantining invalid rows individually."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = _FEEDS[args.feed]
    stream_staging(warehouse, feed, args.inbox, args.every).awaitTermination()


def _attach(spark: SparkSession, args: Namespace) -> None:
    """Attach exported Parquet data to a table without copying it."""
    Warehouse(spark, args.warehouse).attach(TABLES[args.table], args.path)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate an existing warehouse from a directory of its exported tables."""
    _print_tables(migrate_warehouse(spark, args.exports, args.warehouse, args.run_at))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Relink facts to late-arriving dimension members, or restate them after core corrections."""
    print(_REPAIRS[args.repair](_open_warehouse(spark, args)).message)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small loads in the monthly partitions of the sales fact table."""
    print(
        f"months merged={len(compact_sales(_open_warehouse(spark, args), args.most_loads))}"
    )


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Inspect extract files before loading them."""
    feed = _FEEDS[args.feed]
    raw_df = read_deliveries(spark, feed, args.paths)
    _write_or_show(_INSPECTIONS[args.inspection](raw_df, feed), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check or trial load on a warehouse or a directory of exported tables."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the warehouse's tables and its run_log."""
    create_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.run_at)


def _get_feed_files(args: Namespace) -> FeedFiles:
    return {feed: paths for feed in FEEDS if (paths := getattr(args, feed.name))}


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _print_tables(results: Mapping[Table, LoadResult]) -> None:
    for table, result in results.items():
        print(f"{table.name}: {result.message}")


def _print_deliveries(deliveries: Sequence[Delivery]) -> int:
    for delivery in deliveries:
        print(f"{delivery.feed.name} {delivery.day}: {delivery.log_entry().message}")
    return EXIT_REJECTED if any(delivery.error for delivery in deliveries) else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("starloom", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_args, run_at_args, file_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    run_at_args.add_argument(
        "--run-at", type=datetime.fromisoformat, help="by default now, in UTC"
    )
    for name in _FEEDS:
        file_args.add_argument(
            f"--{name}", nargs="+", metavar="PATH", help="files, folders or globs"
        )
    file_args.add_argument(
        "--full", action="store_true", help="replace staging instead of adding"
    )
    output_args.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )

    add_command("load", _load, warehouse_args, file_args, run_at_args)
    add_command("stage", _stage, warehouse_args, file_args, run_at_args)

    layer = add_command("layer", _load_layer, warehouse_args, run_at_args)
    layer.add_argument("layer", choices=LAYERS)
    layer.add_argument(
        "--tables", nargs="+", choices=TABLES, default=[], metavar="TABLE"
    )

    watch = add_command("watch", _watch, warehouse_args)
    watch.add_argument("feed", choices=_FEEDS)
    watch.add_argument("inbox")
    watch.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )

    attach = add_command("attach", _attach, warehouse_args)
    attach.add_argument(
        "table", choices=TABLES, metavar="table", help="one of %(choices)s"
    )
    attach.add_argument("path")

    add_command("take-over", _migrate, warehouse_args, run_at_args).add_argument(
        "exports"
    )
    add_command("repair", _repair, warehouse_args, run_at_args).add_argument(
        "repair", choices=_REPAIRS
    )

    compact = add_command("compact", _compact, warehouse_args, run_at_args)
    compact.add_argument(
        "--most-loads", type=int, default=1, help="leave such months as they are"
    )

    inspect = add_command("inspect", _inspect, output_args)
    inspect.add_argument("inspection", choices=_INSPECTIONS)
    inspect.add_argument("feed", choices=_FEEDS)
    inspect.add_argument("paths", nargs="+")

    query = add_command("query", _query, output_args)
    query.add_argument("folder")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in QUERIES.items()
    )

    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    return parser
