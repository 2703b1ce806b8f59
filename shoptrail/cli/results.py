"""CLI commands for printing or exporting results."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.batch import INCREMENTAL_TABLES
from shoptrail.cli.live import AD_REPORTS, VISIT_REPORTS, WORD_REPORTS
from shoptrail.queries import all_queries
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.storage import Folder
from shoptrail.streaming.blacklist import Blacklist

_STORED_RESULTS = {
    "dashboard": TableStore,
    "blacklist": Blacklist,
    **AD_REPORTS,
    **VISIT_REPORTS,
    **WORD_REPORTS,
    **INCREMENTAL_TABLES,
}


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export a snapshot of a streaming report, the blacklist or an incremental table."""
    _write_or_show(
        _STORED_RESULTS[args.name](Folder(spark, args.folder).required()).read(), args
    )


def show_options(options: ArgumentParser) -> None:
    options.add_argument(
        "name", choices=_STORED_RESULTS, metavar="name", help="one of %(choices)s"
    )
    options.add_argument(
        "--folder", required=True, help="the folder in which it is kept"
    )
    _add_output_options(options)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def query_options(options: ArgumentParser) -> None:
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    _add_output_options(options)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _add_output_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="a new folder for the result, instead of printing it"
    )
    options.add_argument("--rows", type=int, default=20, help="how many rows to print")
