"""Run the loading, search and reporting jobs against a store. A failed job exits with a non-zero status."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from meterloom.jobs import (
    archiving,
    erasing,
    loading,
    reporting,
    searching,
    summarizing,
)
from meterloom.operators.baselines import BASELINE_WEEKS
from meterloom.operators.lookback import LookBack
from meterloom.operators.search import Search
from meterloom.operators.summary import REPORT_LABELS, ReportLayout
from meterloom.session import build_session
from meterloom.sources.lines import Delivery, read_lines
from meterloom.sources.relations import Relation
from meterloom.sources.tables import Store, open_hourly_archive
from meterloom.streaming.loads import JournaledReadings, LiveReadings, WatchedFolder
from meterloom.streaming.tables import LiveTable, read_feed

log = logging.getLogger(__name__)

_SOURCE_HELP = "a Parquet path, or a .json file with the format, options and columns of any Spark source"
_OPTIONS = {
    "--store": dict(required=True, help="root folder of the stored tables"),
    "--buckets": dict(
        type=int,
        help="meter buckets per date of new tables; by default they follow the cluster's size",
    ),
    "--table": dict(
        required=True,
        choices=["readings", "daily_summary", "daily_usage", "hourly_load"],
    ),
    "--allow-skipped": dict(
        action="store_true", help="only log the delivered files that cannot be loaded"
    ),
    "--every": dict(
        help="keep running and look for input at this interval, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int, default=1000),
    "--journal": dict(
        action="store_true", help="keep a load journal with control totals"
    ),
    "--file-name": dict(
        help="write the report as one file of this name, in account order"
    ),
    "--input": dict(required=True, help="folder of delivered CSV files"),
    "--output": dict(required=True, help="folder for the result"),
    "--records": dict(required=True, help=_SOURCE_HELP),
    "--customers": dict(required=True, help=_SOURCE_HELP),
    "--weather": dict(required=True, help=_SOURCE_HELP),
    "--requests": dict(required=True, help=_SOURCE_HELP),
    "--as-of": dict(
        required=True, type=date.fromisoformat, help="the date to look back from"
    ),
    "--count": dict(type=int, default=60, help="number of steps back"),
    "--increment": dict(type=int, default=1, help="days per step"),
    "--weeks": dict(
        type=int, default=BASELINE_WEEKS, help="number of same weekdays to average"
    ),
    "--meters": dict(nargs="+", help="only these meters"),
    "--dates": dict(
        required=True, nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    ),
    "--dayparts": dict(
        nargs=2, type=int, default=(None, None), metavar=("FIRST", "LAST")
    ),
    "--kwh": dict(nargs=2, type=Decimal, default=(None, None), metavar=("LOW", "HIGH")),
    "--extreme": dict(
        choices=["lowest", "highest"], help="only this reading of each meter-day"
    ),
    "--feed": dict(
        required=True, help="folder in which Parquet files of numbered lines arrive"
    ),
    "--archive": dict(required=True, help="folder of the hourly archive"),
    "--before": dict(
        required=True, type=date.fromisoformat, help="the first date that stays"
    ),
    "--labels": dict(
        nargs=len(REPORT_LABELS),
        default=REPORT_LABELS,
        help="the report's column labels",
    ),
    "--date-format": dict(
        help="Spark pattern for the report's dates, if not yyyy/MM/dd"
    ),
    "--between-steps": dict(
        action="store_true", help="also report the days between the steps"
    ),
}
_LOOKBACK_OPTIONS = ("--as-of", "--count", "--increment")
_INPUT_OPTIONS = ("--input", "--allow-skipped")
_STREAM_OPTIONS = ("--every", "--files-per-batch")
_LAYOUT_OPTIONS = ("--labels", "--date-format", "--output")
_EXPORT_OPTIONS = (*_LAYOUT_OPTIONS, "--file-name")


def load_history(args: argparse.Namespace, store: Store) -> None:
    """Backfill the readings table with the current readings from an archive of raw records."""
    loading.load_history(_read_source(args.records, "meter_readings", store), store)


def load_intervals(args: argparse.Namespace, store: Store) -> None:
    """Load interval CSV files into the readings table."""
    loading.load_interval_files(_build_delivery(args), store)


def screen_intervals(args: argparse.Namespace, store: Store) -> None:
    """Load plausible meter-days from interval CSV files, quarantine the rest, and write the screening results."""
    loading.screen_interval_lines(
        read_lines(store.spark, _build_delivery(args)), store
    ).write.parquet(args.output)


def watch_intervals(args: argparse.Namespace, store: Store) -> None:
    """Incrementally load new interval CSV files from a directory. With --every, keep polling for new files."""
    _run_stream(WatchedFolder(_build_delivery(args), store, args.files_per_batch), args)


def load_feed(args: argparse.Namespace, store: Store) -> None:
    """Stream the numbered interval lines that have arrived since the last run into the readings table."""
    lines = read_feed(store.spark, args.feed, "interval_lines", args.files_per_batch)
    _run_stream(
        JournaledReadings(lines, store) if args.journal else LiveReadings(lines, store),
        args,
    )


def rebucket(args: argparse.Namespace, store: Store) -> None:
    """Rewrite a table with the bucket count used for new tables."""
    table = getattr(store, args.table)
    table.rebucket(table.new_buckets)


def archive(args: argparse.Namespace, store: Store) -> None:
    """Move old readings into an hourly archive."""
    archiving.archive_readings(
        store.readings, open_hourly_archive(store.spark, args.archive), args.before
    )


def erase_former(args: argparse.Namespace, store: Store) -> None:
    """Delete meters no longer in the customer list from the readings and summary tables, and write an audit receipt."""
    result = erasing.erase_former_meters(
        _read_customers(args, store), store.readings, store.daily_summary
    )
    result.receipt.write.parquet(args.output)


def load_summaries(args: argparse.Namespace, store: Store) -> None:
    """Load daily-summary CSV files into the summary table."""
    loading.load_summary_files(_build_delivery(args), store)


def search(args: argparse.Namespace, store: Store) -> None:
    """Search the stored readings and write the matches to a new Parquet table."""
    criteria = Search(
        tuple(args.dates), tuple(args.dayparts), tuple(args.kwh), args.extreme
    )
    searching.search_readings(store, criteria, args.meters).write.parquet(args.output)


def answer_searches(args: argparse.Namespace, store: Store) -> None:
    """Run a table of search requests and write the results to a new Parquet table."""
    searching.answer_searches(
        _read_source(args.requests, "search_requests", store), store
    ).write.parquet(args.output)


def answer_lookbacks(args: argparse.Namespace, store: Store) -> None:
    """Run a table of lookback requests and write the results to a new Parquet table."""
    searching.answer_lookbacks(
        _read_source(args.requests, "lookback_requests", store), store
    ).write.parquet(args.output)


def fetch_summary(args: argparse.Namespace, store: Store) -> None:
    """Write a date range of the summary table, with all its columns, as a new Parquet table."""
    searching.fetch_summary(store, *args.dates, args.meters).write.parquet(args.output)


def summarize(args: argparse.Namespace, store: Store) -> None:
    """Aggregate stored readings over a lookback window and upsert the results into the summary table."""
    summarizing.summarize(
        store.readings.read(),
        _read_customers(args, store),
        _build_lookback(args),
        store,
        args.meters,
    )


def merge_weather(args: argparse.Namespace, store: Store) -> None:
    """Set the temperatures in the summary table from the weather."""
    summarizing.merge_weather(
        _read_weather(args, store),
        _read_customers(args, store),
        _build_lookback(args),
        store,
    )


def baseline(args: argparse.Namespace, store: Store) -> None:
    """Store each listed meter's average usage on the same weekday in the weeks before a date."""
    readings = store.readings.read()
    customers = _read_customers(args, store)
    summarizing.store_weekday_baseline(
        readings, customers, args.as_of, args.weeks, store
    )


def settle(args: argparse.Namespace, store: Store) -> None:
    """Store each account's hourly load for settlement."""
    sources = (
        store.readings.read(),
        _read_customers(args, store),
        store.daily_summary.read(),
    )
    summarizing.store_hourly_load(*sources, *args.dates, store)


def report(args: argparse.Namespace, store: Store) -> None:
    """Compute lookback usage, merge weather data, store the summary and export the usage report."""
    sources = (
        store.readings.read(),
        _read_customers(args, store),
        _read_weather(args, store),
    )
    run_report = (
        reporting.run_stepped_report
        if args.between_steps
        else reporting.run_usage_report
    )
    run_report(
        *sources,
        _build_lookback(args),
        store,
        args.output,
        args.meters,
        _build_report_layout(args)
    )


def load_and_report(args: argparse.Namespace, store: Store) -> None:
    """Load interval CSV files, then generate the usage report from the updated readings."""
    sources = (
        read_lines(store.spark, _build_delivery(args)),
        _read_customers(args, store),
        _read_weather(args, store),
    )
    reporting.load_and_report(
        *sources, _build_lookback(args), store, args.output, _build_report_layout(args)
    )


def export(args: argparse.Namespace, store: Store) -> None:
    """Export a date range of the summary table as the usage report."""
    reporting.export_summary(
        store.daily_summary.read(),
        *args.dates,
        args.output,
        args.meters,
        _build_report_layout(args)
    )


def export_accounts(args: argparse.Namespace, store: Store) -> None:
    """Export a date range of the summary table as one usage report per account."""
    manifest = reporting.export_account_files(
        store.daily_summary.read(), *args.dates, args.output, _build_report_layout(args)
    )
    log.info("Saved reports for %d accounts in %s", manifest.count(), args.output)


_COMMANDS: dict[Callable[[argparse.Namespace, Store], None], tuple[str, ...]] = {
    load_history: ("--records",),
    load_intervals: _INPUT_OPTIONS,
    screen_intervals: (*_INPUT_OPTIONS, "--output"),
    watch_intervals: (*_INPUT_OPTIONS, *_STREAM_OPTIONS),
    load_feed: ("--feed", "--journal", *_STREAM_OPTIONS),
    rebucket: ("--table",),
    archive: ("--archive", "--before"),
    erase_former: ("--customers", "--output"),
    load_summaries: _INPUT_OPTIONS,
    search: ("--dates", "--dayparts", "--kwh", "--extreme", "--meters", "--output"),
    answer_searches: ("--requests", "--output"),
    answer_lookbacks: ("--requests", "--output"),
    fetch_summary: ("--dates", "--meters", "--output"),
    summarize: ("--customers", *_LOOKBACK_OPTIONS, "--meters"),
    merge_weather: ("--customers", "--weather", *_LOOKBACK_OPTIONS),
    baseline: ("--customers", "--as-of", "--weeks"),
    settle: ("--customers", "--dates"),
    report: (
        "--customers",
        "--weather",
        *_LOOKBACK_OPTIONS,
        "--between-steps",
        "--meters",
        *_EXPORT_OPTIONS,
    ),
    load_and_report: (
        *_INPUT_OPTIONS,
        "--customers",
        "--weather",
        *_LOOKBACK_OPTIONS,
        *_EXPORT_OPTIONS,
    ),
    export: ("--dates", "--meters", *_EXPORT_OPTIONS),
    export_accounts: ("--dates", *_LAYOUT_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="meterloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--store", "--buckets", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    args.job(args, Store(build_session(), args.store, args.buckets))
    log.info("Finished.")


def _read_source(location: str, table_name: str, store: Store) -> DataFrame:
    if location.endswith(".json"):
        return Relation(**json.loads(Path(location).read_text(encoding="utf-8"))).read(
            store.spark, table_name
        )
    return Relation("parquet", {"path": location}).read(store.spark, table_name)


def _build_delivery(args: argparse.Namespace) -> Delivery:
    return Delivery(args.input, strict=not args.allow_skipped)


def _run_stream(table: LiveTable, args: argparse.Namespace) -> None:
    for _ in table.follow(
        **({"processingTime": args.every} if args.every else {"availableNow": True})
    ):
        pass


def _read_customers(args: argparse.Namespace, store: Store) -> DataFrame:
    return _read_source(args.customers, "customer_meters", store)


def _read_weather(args: argparse.Namespace, store: Store) -> DataFrame:
    return _read_source(args.weather, "customer_weather", store)


def _build_lookback(args: argparse.Namespace) -> LookBack:
    return LookBack(args.as_of, args.count, args.increment)


def _build_report_layout(args: argparse.Namespace) -> ReportLayout:
    return ReportLayout(
        tuple(args.labels), args.date_format, getattr(args, "file_name", None)
    )
