"""Command-line interface: `python -m tidemill <job> --input ... --output ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tidemill.plans.all_jobs import run_jobs
from tidemill.plans.banks import queries as bank_queries
from tidemill.plans.banks.pages import get_latest_fetches, validate_pages
from tidemill.plans.banks.report import (
    EXCLUDED_STATES,
    ReportOptions,
    publish_bank_report,
)
from tidemill.plans.landing import land_responses, build_user_api_requests
from tidemill.plans.orders import cleaning, files, models
from tidemill.plans.orders import queries as order_queries
from tidemill.plans.orders.audit import quarantine_lines
from tidemill.plans.orders.bookings import BookingStore
from tidemill.plans.orders.loading import MonthlyOrders, OrderLoader
from tidemill.plans.orders.packed import publish_messages
from tidemill.plans.orders.repair import RepairableOrders
from tidemill.plans.users import maintenance, publish
from tidemill.plans.users import queries as user_queries
from tidemill.plans.users.responses import validate_responses
from tidemill.plans.users.retention import RetainedSightings
from tidemill.session import build_session
from tidemill.sources import FetchPolicy, UnusableInputError, read_lines, read_table
from tidemill.streaming import banks as bank_streams
from tidemill.streaming import orders as order_streams
from tidemill.streaming import users as user_streams
from tidemill.streaming.matching import start_booking_matches
from tidemill.streaming.runtime import StreamJob, await_termination

log = logging.getLogger(__name__)

QUERIES = {
    name: query
    for module in (bank_queries, user_queries, order_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "clean-orders": order_streams.start_clean_orders,
    "order-dedup": order_streams.start_order_dedup,
    "hourly-orders": order_streams.start_hourly_counts,
    "booking-matches": start_booking_matches,
    "provider-counts": user_streams.start_provider_counts,
    "user-export": user_streams.start_user_export,
    "current-users": user_streams.start_current_users,
    "closure-register": bank_streams.start_closure_register,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "--input": {
        "required": True,
        "help": "the table, or the folder of tables, to read",
    },
    "--output": {"required": True, "help": "the folder under which the job writes"},
    "--as-of": {
        "type": _instant,
        "help": "the load instant, in UTC unless stated (default: now)",
    },
    "--strict": {"action": "store_true", "help": "stop on unusable input"},
    "--single-file": {"action": "store_true", "help": "write the CSV as one file"},
    "--many-files": {
        "dest": "one_file",
        "action": "store_false",
        "help": "let a large export folder have several files, written in parallel",
    },
    "--file-each": {
        "action": "store_true",
        "help": "give each page or array a file of its own",
    },
    "--sort": {
        "action": "store_true",
        "help": "order by state ascending and city descending",
    },
    "--exclude-states": {"nargs": "*", "default": EXCLUDED_STATES, "metavar": "STATE"},
    "--rows-per-page": {"type": int, "default": ReportOptions.rows_per_page},
    "--latest": {
        "action": "store_true",
        "help": "use only the last fetch of each address",
    },
    "--pdf": {"action": "store_true", "help": "write the report as PDF too"},
    "--input-format": {
        "choices": ["lines", "text", "multiline", "feed"],
        "default": "lines",
        "help": "a table of export lines, the tab-separated files themselves, such files with "
        "quoted fields that span lines, or the order feed",
    },
    "--drop-junk": {
        "action": "store_true",
        "help": "drop orders with a junk ticket type",
    },
    "--upper-codes": {"action": "store_true", "help": "upper-case codes and routes"},
    "--all-return-dates": {
        "action": "store_true",
        "help": "keep every readable return date",
    },
    "--rescue-dates": {
        "action": "store_true",
        "help": "also read dotted and time-stamped dates",
    },
    "--array-size": {
        "type": int,
        "default": 10_000,
        "help": "the most records in one array",
    },
    "--batch": {"required": True, "help": "the batch's name; a known name is skipped"},
    "--run": {"required": True, "type": int, "help": "the number of this load"},
    "--load-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the date of this load",
    },
    "--redo": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "replace only the departure months of these days and those between",
    },
    "--cutoff": {
        "required": True,
        "type": _instant,
        "help": "accounts not seen since then go",
    },
    "--train-before": {
        "required": True,
        "type": _instant,
        "help": "later orders are held out",
    },
    "--user-api": {"help": "the address of the user API"},
    "--calls": {
        "type": int,
        "default": 1,
        "help": "the number of calls to the user API",
    },
    "--bank-lists": {
        "nargs": "*",
        "default": [],
        "metavar": "URL",
        "help": "list pages to fetch",
    },
    "--schemes": {
        "nargs": "+",
        "default": FetchPolicy.schemes,
        "help": "the allowed URL schemes",
    },
    "--catch-up": {"action": "store_true", "help": "stop once the inbox has been read"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of those listed below",
    },
    "stream": {"choices": list(STREAMS)},
}


def _bank_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the bank report from fetched pages."""
    options = ReportOptions(
        as_of=args.as_of,
        excluded_states=args.exclude_states,
        sort=args.sort,
        rows_per_page=args.rows_per_page,
        file_each=args.file_each,
        pdf=args.pdf,
    )
    pages = read_table(spark, args.input, "bank_pages")
    selected_pages = get_latest_fetches(pages) if args.latest else pages
    publish_bank_report(selected_pages, args.output, options, args.strict)


def _provider_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish user counts by gender and email provider as CSV."""
    responses = read_table(spark, args.input, "user_payloads")
    publish.publish_provider_counts(
        responses, args.output, args.single_file, args.strict
    )


def _user_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish flattened user records as Parquet, partitioned by gender and state."""
    responses = read_table(spark, args.input, "user_payloads")
    publish.publish_user_export(
        responses, args.output, args.as_of, strict=args.strict, one_file=args.one_file
    )


def _users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the provider counts and user export from a single read of the responses."""
    responses = read_table(spark, args.input, "user_payloads")
    options = {
        "single_file": args.single_file,
        "strict": args.strict,
        "one_file": args.one_file,
    }
    publish.publish_users(responses, args.output, args.as_of, **options)


def _cleaning_options(args: argparse.Namespace) -> cleaning.CleaningOptions:
    return cleaning.CleaningOptions(
        drop_ticket_types=cleaning.JUNK_TICKET_TYPES if args.drop_junk else (),
        upper_codes=args.upper_codes,
        return_date_gate=(
            None if args.all_return_dates else cleaning.RETURN_DATE_FILTER_PATTERN
        ),
        rescue_dates=args.rescue_dates,
    )


def _clean_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish cleaned orders as JSON records."""
    if args.input_format == "feed":
        fields = read_table(spark, args.input, "flight_orders").drop(
            "ordered_at", "received_at"
        )
    elif args.input_format == "text":
        fields = cleaning.extract_order_fields(
            read_lines(spark, args.input).select("line")
        )
    elif args.input_format == "multiline":
        records = files.read_multiline_records(spark, args.input, args.output)
        fields = cleaning.extract_order_fields(records.select("line"))
    else:
        fields = cleaning.extract_order_fields(
            read_table(spark, args.input, "order_lines").select("line")
        )
    cleaning.publish_orders(
        cleaning.clean_fields(fields, _cleaning_options(args)), args.output
    )


def _order_arrays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each file's cleaned orders as JSON arrays, preserving line order."""
    lines = read_table(spark, args.input, "order_lines")
    cleaning.publish_order_arrays(lines, args.output, args.array_size, args.file_each)


def _order_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of raw order files to numbered lines, JSON arrays and quarantined rows."""
    files.publish_order_files(
        spark, args.input, args.output, args.array_size, args.file_each
    )


def _packed_bookings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish packed booking messages as JSON records."""
    publish_messages(
        read_table(spark, args.input, "packed_bookings"), args.output, args.strict
    )


def _all_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the bank, user and order jobs, resuming where an earlier run stopped."""
    for completed_job in run_jobs(
        spark, args.input, args.output, args.as_of, args.one_file
    ):
        log.info("finished %s", completed_job)


def _validate_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine invalid bank pages."""
    validate_pages(
        read_table(spark, args.input, "bank_pages"), args.output, args.strict
    )


def _validate_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine invalid API responses."""
    validate_responses(
        read_table(spark, args.input, "user_payloads"), args.output, args.strict
    )


def _quarantine_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine export lines rejected during cleaning."""
    quarantine_lines(read_table(spark, args.input, "order_lines"), args.output)


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new order files."""
    OrderLoader(spark, args.output).load(
        args.run, read_table(spark, args.input, "order_lines")
    )


def _repair_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a batch of export lines, then repair and reload quarantined lines."""
    table = RepairableOrders(spark, args.output)
    table.load(args.batch, read_table(spark, args.input, "order_lines"))
    table.reload()
    table.orders.compact_if_due()


def _monthly_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write cleaned orders partitioned by departure month, or backfill a range of months."""
    lines = read_table(spark, args.input, "order_lines")
    table = MonthlyOrders(spark, args.output)
    if args.redo:
        table.backfill(lines, *args.redo, _cleaning_options(args))
    else:
        table.store(lines, _cleaning_options(args))


def _merge_bookings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of the order feed into the current bookings table."""
    store = BookingStore(spark, args.output)
    store.merge(args.batch, read_table(spark, args.input, "flight_orders"))
    store.table.compact_if_due()


def _merge_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of user records into the current users export."""
    export = maintenance.open_current_export(spark, args.output)
    maintenance.upsert_account_records(
        export, args.batch, read_table(spark, args.input, "user_records")
    )
    export.compact_if_due()


def _store_sightings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all user records to an export that supports purging inactive accounts."""
    RetainedSightings(spark, args.output).store(
        read_table(spark, args.input, "user_records")
    )


def _erase_lapsed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Permanently delete the stored records of accounts not seen since the cutoff."""
    RetainedSightings(spark, args.output).erase_lapsed(args.cutoff)


def _update_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update account counts by gender and provider from one load of user records."""
    counts = maintenance.ProviderCounts(spark, args.output)
    counts.load(args.load_date, read_table(spark, args.input, "user_records"))
    counts.publish()
    counts.accounts.compact_if_due()


def _train_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the promotion, cabin and route models, and write their predictions."""
    feed = read_table(spark, args.input, "flight_orders")
    predictions = {
        "promo_scores": models.promo_propensity(feed, args.train_before, args.output),
        "imputed_cabins": models.impute_cabins(feed, args.train_before, args.output),
        "route_segments": models.segment_routes(feed, args.output),
    }
    for name, df in predictions.items():
        df.write.parquet(f"{args.output}/{name}", mode="overwrite")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables and write the result as Parquet."""
    result = QUERIES[args.query](spark, args.input)
    result.write.parquet(f"{args.output}/queries/{args.query}", mode="overwrite")


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the live sources and append the responses to landing tables in the output folder."""
    policy = FetchPolicy(schemes=tuple(args.schemes))
    if args.user_api:
        user_requests = build_user_api_requests(spark, args.user_api, args.calls)
        land_responses(user_requests, args.output, "user_payloads", policy)
    if args.bank_lists:
        bank_requests = spark.createDataFrame(
            [(url,) for url in args.bank_lists], "url string"
        )
        land_responses(bank_requests, args.output, "bank_pages", policy)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on an input folder."""
    await_termination(
        STREAMS[args.stream](StreamJob(spark, args.input, args.output, args.catch_up))
    )


_CLEANING_SWITCHES = "--drop-junk --upper-codes --all-return-dates --rescue-dates"
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "bank-report": (
        _bank_report,
        "--input --as-of --strict --sort --exclude-states --rows-per-page --file-each "
        "--latest --pdf",
    ),
    "provider-counts": (_provider_counts, "--input --strict --single-file"),
    "user-export": (_user_export, "--input --as-of --strict --many-files"),
    "users": (_users, "--input --as-of --strict --single-file --many-files"),
    "clean-orders": (_clean_orders, f"--input --input-format {_CLEANING_SWITCHES}"),
    "order-arrays": (_order_arrays, "--input --array-size --file-each"),
    "order-files": (_order_files, "--input --array-size --file-each"),
    "packed-bookings": (_packed_bookings, "--input --strict"),
    "all": (_all_jobs, "--input --as-of --many-files"),
    "validate-pages": (_validate_pages, "--input --strict"),
    "validate-responses": (_validate_responses, "--input --strict"),
    "quarantine-lines": (_quarantine_lines, "--input"),
    "load-orders": (_load_orders, "--input --run"),
    "repair-orders": (_repair_orders, "--input --batch"),
    "monthly-orders": (_monthly_orders, f"--input --redo {_CLEANING_SWITCHES}"),
    "merge-bookings": (_merge_bookings, "--input --batch"),
    "merge-users": (_merge_users, "--input --batch"),
    "store-sightings": (_store_sightings, "--input"),
    "erase-lapsed": (_erase_lapsed, "--cutoff"),
    "update-counts": (_update_counts, "--input --load-date"),
    "train-models": (_train_models, "--input --train-before"),
    "query": (_query, "query --input"),
    "fetch": (_fetch, "--user-api --calls --bank-lists --schemes"),
    "stream": (_stream, "stream --input --catch-up"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tidemill", description="Clean and publish raw data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*options.split(), "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in sorted(QUERIES.items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if invalid input is found in strict mode."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except UnusableInputError as error:
        log.error("%s", error)
        return 1
    return 0
