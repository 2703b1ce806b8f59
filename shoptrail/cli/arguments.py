"""CLI arguments shared by multiple commands."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.storage import Folder
from shoptrail.streaming.blacklist import Blacklist


def json_file(path: str) -> dict:
    """Load settings from a JSON file, which keeps passwords out of the process list."""
    try:
        return json.loads(Path(path).read_text("utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error


def add_blacklist_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--blacklist", required=True, help="the folder of blocked users"
    )
    parser.add_argument(
        "--seed-list", help="a Parquet table of further ones, which is only read"
    )


def blacklist_from_args(spark: SparkSession, args: Namespace) -> Blacklist:
    seed_folder = Folder(spark, args.seed_list) if args.seed_list else None
    return Blacklist(Folder(spark, args.blacklist), seed_folder)
