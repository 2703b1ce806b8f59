"""CLI commands for batch loading, validation and reporting."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.arguments import (
    add_blacklist_options,
    json_file,
    blacklist_from_args,
)
from shoptrail.conditions import DEFAULT_CONDITION, Condition
from shoptrail.functions.actions import KINDS
from shoptrail.jobs.incremental import ActiveUsers, AdTotals, UserProfiles
from shoptrail.jobs.reports import TableNames, run_reports
from shoptrail.jobs.restatement import restate_counts
from shoptrail.jobs.validation import validate_visits
from shoptrail.jobs.warehouse import DailyVisitLog, load_warehouse
from shoptrail.sinks.keyed_store import TableStore
from shoptrail.sinks.results import (
    DatabaseTables,
    ParquetTables,
    ResultTables,
    WarehouseTables,
)
from shoptrail.sources.schemas import (
    AD_LOG,
    CITIES,
    PRODUCTS,
    USERS,
    VISITS,
    TableSchema,
)
from shoptrail.sources.tables import Tables, read_table
from shoptrail.storage import Folder

INCREMENTAL_TABLES = {
    "profiles": UserProfiles,
    "active-users": ActiveUsers,
    "ad-totals": AdTotals,
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the visit log and its three lookup tables in a warehouse database."""
    load_warehouse(
        Tables(spark, args.data), WarehouseTables(spark, args.database, args.location)
    )


def load_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    options.add_argument("--database", required=True, help="the database to load into")
    options.add_argument("--location", help="where to create the database if it is new")


def load_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the visit log's daily partitions for the dates present in a delivery."""
    visits_df = read_table(spark, args.input, VISITS)
    DailyVisitLog(Folder(spark, args.folder)).load(visits_df, args.delivery)


def load_days_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--input", required=True, help="Parquet visits that hold whole days"
    )
    options.add_argument(
        "--delivery", required=True, help="a name for their undated rows"
    )
    options.add_argument("--folder", required=True, help="the folder of the stored log")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of visits or ad records into an incremental table, unless already applied."""
    input_df = read_table(
        spark, args.input, AD_LOG if args.table == "ad-totals" else VISITS
    )
    INCREMENTAL_TABLES[args.table](Folder(spark, args.folder)).apply(
        input_df, args.load
    )


def merge_options(options: ArgumentParser) -> None:
    options.add_argument("table", choices=INCREMENTAL_TABLES)
    options.add_argument(
        "--input", required=True, help="the load's Parquet file or folder"
    )
    options.add_argument(
        "--load", required=True, type=int, help="the load's consecutive number"
    )
    options.add_argument(
        "--folder", required=True, help="the folder of the stored table"
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate published ad counts to exclude duplicate records and clicks from blocked users."""
    store = TableStore(Folder(spark, args.folder).required())
    restate_counts(
        read_table(spark, args.input, AD_LOG), blacklist_from_args(spark, args), store
    )


def restate_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--input", required=True, help="all records that the dashboard has read"
    )
    options.add_argument("--folder", required=True, help="the dashboard's folder")
    add_blacklist_options(options)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Print the number of visits failing each data quality rule and save the failed rows."""
    validate_visits(
        *_read_inputs(spark, args), _create_result_tables(spark, args)
    ).show()


def table_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="the folder of <table>.parquet inputs")
    source.add_argument("--database", help="the warehouse database of the inputs")
    options.add_argument(
        "--daily-log", help="take the visits from this folder of load-days"
    )
    target = options.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="the folder for Parquet result tables")
    target.add_argument("--jdbc-url", help="the database for result tables")
    options.add_argument(
        "--jdbc-options", type=json_file, help="a JSON file: user, password, ..."
    )
    options.add_argument(
        "--refill",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="empty these, do not drop them",
    )


def reports(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four standard report tables and print the run's task id."""
    condition = (
        DEFAULT_CONDITION
        if args.request is None
        else Condition.from_request(args.request)
    )
    inputs = _read_inputs(spark, args)
    sink = _create_result_tables(spark, args)
    print(
        run_reports(
            *inputs, sink, condition, args.session_kinds, TableNames(*args.tables)
        )
    )


def reports_options(options: ArgumentParser) -> None:
    table_options(options)
    options.add_argument(
        "--request", type=json_file, help="a JSON file of filters and page flow"
    )
    options.add_argument(
        "--session-kinds",
        nargs="+",
        choices=KINDS,
        default=KINDS,
        help="what ranks a session",
    )
    options.add_argument(
        "--tables",
        nargs=4,
        default=(),
        metavar=TableNames._fields,
        help="result table names",
    )


def _read_inputs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Read the visits, users, cities and products tables, in that order."""

    def read_input(table: TableSchema) -> DataFrame:
        if table is VISITS and args.daily_log:
            return DailyVisitLog(Folder(spark, args.daily_log).required()).read()
        if args.data:
            return Tables(spark, args.data).read(table)
        return WarehouseTables(spark, args.database).read(table.name)

    return [read_input(table) for table in (VISITS, USERS, CITIES, PRODUCTS)]


def _create_result_tables(spark: SparkSession, args: Namespace) -> ResultTables:
    if args.output:
        return ParquetTables(Folder(spark, args.output))
    return DatabaseTables(spark, args.jdbc_url, args.jdbc_options or {}, args.refill)
