"""The command line: ``python -m skyledger <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import maintain
from skyledger.jobs.analyse import analyse, run_sql
from skyledger.jobs.convert import convert
from skyledger.jobs.export import export
from skyledger.jobs.resume import ResumableConversion
from skyledger.operators.deliveries import file_quality
from skyledger.plans.registry import PLANS
from skyledger.schema import LOADED_AT
from skyledger.session import build_session
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.store import Layout, Store
from skyledger.streaming import daily, readings, temperatures
from skyledger.streaming.conversion import start_conversion
from skyledger.streaming.running import read_observation_stream
from skyledger.years import YearRange, YearRangeError, parse_year

_LAYOUTS = {"station": Layout.BY_STATION, "year": Layout.BY_YEAR}

# How to start each streaming job, and how to read what it has saved.
_STREAM_JOBS = {
    "yearly-max": (temperatures.start_yearly_max, temperatures.read_yearly_max),
    "latest-temperature": (
        temperatures.start_latest_temperature,
        temperatures.read_latest_temperature,
    ),
    "record-alerts": (
        temperatures.start_record_alerts,
        temperatures.read_record_alerts,
    ),
    "daily-temperature": (daily.start_daily_temperature, daily.read_daily_temperature),
    "late-rows": (daily.start_late_rows, daily.read_late_rows),
    "distinct-readings": (
        readings.start_distinct_readings,
        readings.read_distinct_readings,
    ),
    "reporting-periods": (
        readings.start_reporting_periods,
        readings.read_reporting_periods,
    ),
}
_JOBS_REQUIRING_COMPLETE_LOADS = {"record-alerts", "daily-temperature"}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Check the arguments, and only then start Spark and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "first_year" in args:
        try:
            YearRange(args.first_year, args.last_year)
        except YearRangeError as error:
            parser.error(str(error))
    if "plan" in args and not dict(args.parameter).keys() <= _get_string_parameters(
        args.plan
    ):
        parser.error(
            f"the parameters of {args.plan} are {sorted(_get_string_parameters(args.plan))}"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    result = args.command(build_session(args.master), args)
    if result is None:
        return 0
    if args.schema:
        result.printSchema()
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _get_string_parameters(plan: str) -> set[str]:
    """The optional parameters of a plan that can be given as text."""
    _, _, *options = inspect.signature(PLANS[plan]).parameters.values()
    return {p.name for p in options if str in (p.annotation, *get_args(p.annotation))}


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, _LAYOUTS[args.layout], args.compression)


def _read_station_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.text(args.station_file).toDF("station_id")


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the requested years and stations of a raw folder to a store."""
    convert(
        spark,
        args.years,
        args.stations or _read_station_list(spark, args),
        args.raw,
        args.store,
        gzipped=args.gzipped,
        fail_on_short_line=args.fail_on_short_line,
        quarantine_dir=args.quarantine,
        layout=_LAYOUTS[args.layout],
        compression=args.compression,
        regroup=not args.no_shuffle,
    )


def _convert_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert every file that is not converted yet. Safe to stop and to run again."""
    ResumableConversion(
        RawFolder(spark, args.raw), _open_store(spark, args), args.progress
    ).run()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert files as they land, as a stream."""
    lines = RawFolder(spark, args.raw).stream()
    quarantine = Quarantine(spark, args.quarantine)
    query = start_conversion(
        lines, _open_store(spark, args), quarantine, args.progress, args.every
    )
    query.awaitTermination()


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the lines and defects of each file in a raw folder."""
    raw = RawFolder(spark, args.raw)
    return file_quality(raw.files(), raw.read_numbered())


def _replace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let the files of a raw folder replace their station-years in a store."""
    maintain.replace_station_years(
        _open_store(spark, args), RawFolder(spark, args.raw).read()
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the lines of a raw folder into a store hour by hour."""
    raw = RawFolder(spark, args.raw)
    merged = maintain.upsert_lines(
        _open_store(spark, args), raw.read_numbered(), raw.files()
    )
    return merged.groupBy("action").count()


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old years and stations that are no longer listed into a compressed archive."""
    maintain.retire(
        _open_store(spark, args),
        args.archive,
        args.keep_from,
        _read_station_list(spark, args),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a store with one row per station and hour, in few files."""
    maintain.compact(Store(spark, args.store), args.target)


def _to_typed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a store with numbers in place of text."""
    stored = Store(spark, args.store).read(LOADED_AT)
    maintain.migrate_to_typed(stored, args.target, _LAYOUTS[args.layout])


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the hourly values of a store as fixed-width text files."""
    export(Store(spark, args.store).read(LOADED_AT), args.target)


def _yearly_max(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the highest temperature per year and usaf."""
    report = analyse(
        spark, args.store, args.first_year, args.last_year, strict=args.strict
    )
    return report.maxima.orderBy("year", "usaf")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the views stored_readings and valid_temperatures."""
    stored = Store(spark, args.store).read(LOADED_AT)
    return run_sql(stored, args.statement, dict(args.parameter))


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from the Parquet files of observations that land in an inbox."""
    start, read = _STREAM_JOBS[args.job]
    batch_bytes = (
        None if args.job in _JOBS_REQUIRING_COMPLETE_LOADS else args.batch_bytes
    )
    stream = read_observation_stream(spark, args.inbox, batch_bytes)
    start(stream, args.table, args.every).awaitTermination()
    return read(spark, args.table)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made plan over a data folder."""
    return PLANS[args.plan](spark, args.data, **dict(args.parameter))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather observations on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    writes = argparse.ArgumentParser(add_help=False)
    writes.add_argument(
        "--layout", choices=_LAYOUTS, default="station", help="of a new store"
    )
    writes.add_argument("--compression", default="none", help="ORC codec, such as zstd")
    reports = argparse.ArgumentParser(add_help=False)
    reports.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    reports.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    reports.add_argument(
        "--schema", action="store_true", help="print the result's columns"
    )
    streams = argparse.ArgumentParser(add_help=False)
    streams.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    parameters = argparse.ArgumentParser(add_help=False)
    parameters.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    def add(command: Command, options: list[argparse.ArgumentParser], *folders: str):
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, parents=options, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(folder, help=f"the {folder} folder")
        return sub

    sub = add(_convert, [writes], "raw", "store")
    sub.add_argument("--years", type=parse_year, nargs="+", required=True)
    stations = sub.add_mutually_exclusive_group(required=True)
    stations.add_argument("--stations", nargs="+", metavar="USAF-WBAN")
    stations.add_argument(
        "--station-file", help="a text file with one station id per line"
    )
    sub.add_argument(
        "--gzipped", action="store_true", help="read .gz files and skip broken ones"
    )
    sub.add_argument("--fail-on-short-line", action="store_true")
    sub.add_argument(
        "--no-shuffle", action="store_true", help="faster, but writes more files"
    )
    sub.add_argument("--quarantine", help="keep the dropped lines in this folder")

    sub = add(_yearly_max, [reports], "store")
    sub.add_argument("first_year", type=parse_year)
    sub.add_argument("last_year", type=parse_year)
    sub.add_argument(
        "--strict", action="store_true", help="fail at an unreadable temperature"
    )

    add(_convert_all, [writes], "raw", "store", "progress")
    add(_watch, [writes, streams], "raw", "store", "quarantine", "progress")
    sub = add(_stream, [streams, reports], "inbox", "table")
    sub.add_argument("--job", choices=_STREAM_JOBS, required=True)
    sub.add_argument(
        "--batch-bytes", type=int, default=16 * 2**30, help="where loads may be split"
    )
    add(_inspect, [reports], "raw")
    add(_replace, [writes], "raw", "store")
    add(_upsert, [writes, reports], "raw", "store")
    sub = add(_retire, [writes], "store", "archive")
    sub.add_argument(
        "--keep-from", type=parse_year, required=True, help="the first year to keep"
    )
    sub.add_argument(
        "--station-file", required=True, help="the ids to keep, one per line"
    )
    add(_compact, [], "store", "target")
    add(_export, [], "store", "target")
    sub = add(_to_typed, [], "store", "target")
    sub.add_argument("--layout", choices=_LAYOUTS, default="year", help="of the copy")

    sub = add(_sql, [parameters, reports], "store")
    sub.add_argument("statement")

    sub = add(_run, [parameters, reports])
    sub.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    sub.add_argument("data", help="the data folder")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{n}\n    {plan.__doc__.splitlines()[0]}" for n, plan in PLANS.items()
    )
    return parser
