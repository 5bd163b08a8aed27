"""Command-line interface. Exposes each job as a subcommand and its keyword arguments as options."""

import inspect
import logging
import typing
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from editpulse import jobs, streaming
from editpulse.session import build_session
from editpulse.sources.boundaries import read_boundaries
from editpulse.sources.tables import (
    RAW_TABLES,
    read_table,
    register_views,
    require_snapshot,
    table_path,
)
from editpulse.storage.location import Location
from editpulse.storage.tables import read_stored_table, list_superseded_folders
from editpulse.warehouse import Warehouse

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in (jobs, streaming)
    for name in module.__all__
}

# Help text for each option, shared by all jobs that accept it.
OPTION_HELP = {
    "after": "count only days later than this",
    "archives": "also publish the tile archives",
    "area_zoom": "the zoom of the tile that an archive covers",
    "continent": "the continent to report on",
    "continents": "the continents to compare",
    "count": "how many to list or to find",
    "cutoff": "the moment from which changesets are new",
    "days": "how many days to forecast",
    "ds": "the snapshot, as yyyy-MM-dd; where one is read, also 'latest'",
    "end": "the day after the last",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
    "first": "score those who started on this day or later, and learn from the others",
    "geojson": "the file to read",
    "incremental": "read only the history files that are new since the last run",
    "inputs": "catalog tables to read as the changesets, the history and the roster",
    "iterations": "how many steps to take",
    "km": "the greatest distance from a campus",
    "last": "score those who started on this day or earlier",
    "lengths": "the lengths of the windows in days",
    "min_days": "the mapping days that make an active contributor",
    "min_mappers": "the fewest mappers that make an event",
    "moment": "count only edits made before this",
    "name": "the table's folder",
    "new": "the later snapshot",
    "old": "the earlier snapshot",
    "output": "the folder to write to; by default a new one in the shared folder",
    "parts": "over how many archives the features of an area and period are spread",
    "period": "the time that an archive covers: year, month or day",
    "query": "the statement to run",
    "recent_days": "for how many days after an upload a member counts as active",
    "resolution": "the H3 resolution, from 0 to 15",
    "share": "the share of all uses from which a tag is sure to be listed",
    "site": "the website's data folder",
    "start": "the first day",
    "table": "the snapshot table's name in the catalog",
    "threshold": "the score from which a changeset is unusual",
    "today": "the day that the report is made for; by default that of the snapshot",
    "view": "the name of the temporary view",
    "views": "jobs whose results the statement uses as views",
    "year": "the calendar year to report on",
    "zoom": "the zoom of the tiles to group by",
    "zooms": "the zooms of the tiles to group by",
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def sql(
    spark: SparkSession, data_dir: str, query: str, views: tuple[str, ...] = ()
) -> DataFrame:
    """Run a Spark SQL query on the tables in ``data_dir`` and the job results named in ``views``."""
    register_views(spark, data_dir)
    for name in views:
        JOBS[name](spark, data_dir).createOrReplaceTempView(name)
    return spark.sql(query)


def import_countries(spark: SparkSession, data_dir: str, geojson: str) -> DataFrame:
    """Create the ``countries`` table in ``data_dir`` from a GeoJSON admin-0 layer."""
    read_boundaries(spark, geojson).write.parquet(table_path(data_dir, "countries"))
    return read_table(spark, data_dir, "countries").drop("rings")


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    inputs: tuple[str, ...] = RAW_TABLES,
    table: str | None = None,
) -> DataFrame:
    """Load a snapshot from three catalog tables and return yearly totals for all snapshots."""
    warehouse = Warehouse(spark, *inputs, output=data_dir, table=table)
    warehouse.load()
    return warehouse.report()


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table maintained by a merge or streaming job from that job's output directory."""
    return read_stored_table(Location(spark, data_dir) / name)


def stored_leftovers(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a stored table's superseded directories, which are safe to delete."""
    folders = list_superseded_folders(Location(spark, data_dir) / name)
    return spark.createDataFrame(
        [(str(x), x.size()) for x in folders], "folder string, bytes long"
    )


_UTILITY_COMMANDS = (
    sql,
    import_countries,
    warehouse_load,
    stored_table,
    stored_leftovers,
)
COMMANDS = JOBS | {command.__name__: command for command in _UTILITY_COMMANDS}


def _validate_snapshots(spark: SparkSession, job_name: str, options: dict) -> None:
    """Check that the snapshots exist, so a typo cannot overwrite valid output with empty files."""
    # The initial load creates its snapshot, and streaming jobs wait for theirs to appear.
    if job_name != "snapshot_first_load" and job_name not in streaming.__all__:
        for ds in filter(None, map(options.get, ("ds", "old", "new"))):
            require_snapshot(spark, options["data_dir"], ds)


def _add_option(
    parser: ArgumentParser, param: inspect.Parameter, help_text: str
) -> None:
    """Add a CLI option for a parameter annotated as ``T``, ``T | None`` or ``tuple[T, ...]``."""
    arg_type = next(iter(typing.get_args(param.annotation)), param.annotation)
    kwargs = (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    if typing.get_origin(param.annotation) is tuple:
        kwargs["nargs"] = "+"
    if param.default is param.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = param.default
    if kwargs.get("default"):
        help_text += f" (default: {param.default})"
    parser.add_argument("--" + param.name.replace("_", "-"), help=help_text, **kwargs)


def _add_common_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="store the result as new Parquet files"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def build_parser(
    commands: Mapping[str, Job], option_help: Mapping[str, str]
) -> ArgumentParser:
    parser = ArgumentParser("editpulse", description="Analytics on members' map edits.")
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    for name, job in commands.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param, option_help.get(param.name, ""))
        _add_common_options(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Job] = COMMANDS,
    more_options: Mapping[str, str] | None = None,
) -> None:
    options = vars(
        build_parser(commands, OPTION_HELP | (more_options or {})).parse_args(argv)
    )
    job_name, save_path, num_rows, conf = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("editpulse").setLevel(logging.INFO)

    spark = build_session(overrides=dict(setting.split("=", 1) for setting in conf))
    _validate_snapshots(spark, job_name, options)
    result = commands[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(num_rows, truncate=60)
