"""Command-line interface. Run ``python -m reportlake <command> --help`` for usage."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reportlake.analytics import queries as analytics
from reportlake.identity import queries as identity
from reportlake.incremental import queries as incremental
from reportlake.models import queries as models
from reportlake.plans import queries as plans
from reportlake.plans import runs, steps
from reportlake.plans.inspection import query_reports
from reportlake.quality import queries as quality
from reportlake.schemas import PRODUCTS, REPORT_SCHEMA
from reportlake.sources.delimited import read_lines
from reportlake.sources.workbooks import read_workbook_folder
from reportlake.storage.lake import CURATED, Lake
from reportlake.streaming import queries as streaming
from reportlake.streaming.ingest import FolderWatch

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        quality,
        identity,
        incremental,
        analytics,
        streaming,
        models,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
_FOLDER_READERS = {"workbook_files": read_workbook_folder, "workload_lines": read_lines}


def _get_load_options(args: argparse.Namespace) -> dict:
    return {
        "warehouse_location": args.location,
        "run_id": args.run_id,
        "strict": args.strict,
        "allow_missing": args.allow_missing,
    }


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    locations = (args.workbooks, args.lake, args.source)
    return runs.run_extraction(spark, *locations, allow_missing=args.allow_missing)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return runs.run_lake(
        spark, args.lake, args.source, args.schema, **_get_load_options(args)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    locations = (args.workbooks, args.lake, args.source, args.schema)
    return runs.run_all(spark, *locations, **_get_load_options(args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, args.lake, args.source)
    curated = {
        product: lake.read(CURATED, product, REPORT_SCHEMA) for product in PRODUCTS
    }
    return query_reports(spark, curated, args.statement)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    watcher = FolderWatch(spark, args.into, args.workbooks)
    watcher.poll()
    while args.every:
        time.sleep(args.every.total_seconds())
        watcher.poll()
    return watcher.refused.read()


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _FOLDER_READERS[args.table](spark, args.folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.tables)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    session.add_argument("--output", help="write the result to this new Parquet folder")
    session.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    workbooks = argparse.ArgumentParser(add_help=False)
    workbooks.add_argument(
        "--workbooks", required=True, help="folder of delivered .XLS files"
    )

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake", required=True, help="root of the lake, as a path or URI"
    )
    lake.add_argument(
        "--source", required=True, help="name of the source inside each zone"
    )

    lake_write = argparse.ArgumentParser(add_help=False, parents=[lake])
    lake_write.add_argument(
        "--allow-missing",
        action="store_true",
        help="go on although a product has no file",
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--schema", required=True, help="catalog schema of the three tables"
    )
    warehouse.add_argument(
        "--location", help="where the schema's files go if it is new"
    )
    warehouse.add_argument("--run-id", help="names the run; give it again to resume")
    warehouse.add_argument(
        "--strict", action="store_true", help="publish nothing on any null"
    )

    parser = argparse.ArgumentParser(prog="reportlake")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *options
    ) -> argparse.ArgumentParser:
        parents = [*options, session]
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=handler)
        return subparser

    add_command(
        "extract",
        _extract,
        "extract workbooks into the WORKLOAD zone",
        workbooks,
        lake_write,
    )
    add_command(
        "load",
        _load,
        "take WORKLOAD text through to the warehouse",
        lake_write,
        warehouse,
    )
    add_command("run", _run, "extract, then load", workbooks, lake_write, warehouse)
    sql = add_command(
        "sql", _sql, "run SQL over tb_colocaciones and tb_depositos", lake
    )
    sql.add_argument("statement")
    watch = add_command("watch", _watch, "extract workbooks as they arrive", workbooks)
    watch.add_argument(
        "--into", required=True, help="folder for the rows and the checkpoint"
    )
    watch.add_argument(
        "--every",
        type=pd.Timedelta,
        help="such as '5 minutes'; without it, stop once caught up",
    )
    pack = add_command(
        "pack", _pack, "turn a folder of delivered files into an input table"
    )
    pack.add_argument("table", choices=_FOLDER_READERS)
    pack.add_argument("folder")
    query = add_command("query", _query, "run a named query on a folder of tables")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )
    commands.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a strict load published nothing."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:<28} {inspect.getdoc(function)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reportlake").setLevel(logging.INFO)
    settings = {"spark.ui.enabled": "false"} | dict(args.conf)
    spark = (
        SparkSession.builder.appName("reportlake").config(map=settings).getOrCreate()
    )
    result = args.job(spark, args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return int("published" in result.columns and not result.first().published)
