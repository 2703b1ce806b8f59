"""Run the shop's batch and streaming jobs."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.cli import batch, live, results
from shoptrail.session import build_session
from shoptrail.sources.schemas import SchemaError

# Maps each subcommand to its handler and the function that registers its arguments.
_COMMANDS = {
    "load": (batch.load, batch.load_options),
    "load-days": (batch.load_days, batch.load_days_options),
    "merge": (batch.merge, batch.merge_options),
    "validate": (batch.validate, batch.table_options),
    "reports": (batch.reports, batch.reports_options),
    "restate": (batch.restate, batch.restate_options),
    "dashboard": (live.dashboard, live.dashboard_options),
    "ads": (live.ads, live.ads_options),
    "visits": (live.visits, live.visits_options),
    "words": (live.words, live.words_options),
    "show": (results.show, results.show_options),
    "query": (results.query, results.query_options),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand in ``argv``, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.run(spark or build_session(f"shoptrail {args.command}", spark_conf), args)
    except (SchemaError, FileNotFoundError, NotADirectoryError) as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, add_options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        add_options(subparser)
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark KEY=VALUE"
        )
        subparser.set_defaults(run=handler)
    return parser
