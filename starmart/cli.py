"""Load, check and query a retail sales mart."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import (
    JobOptionError,
    discover_jobs,
    get_job_options,
    get_job_summary,
    parse_job_options,
)
from starmart.model import MART_TABLES, RAW_CUSTOMERS, RAW_PRODUCTS, RAW_SALES
from starmart.operators.constraints import ConstraintError
from starmart.plans.extract.scans import extract_exports
from starmart.plans.load.database import (
    append_to_database,
    database_batch_load,
    database_enforce_constraints,
)
from starmart.plans.load.incremental import AlreadyLoadedError, load_sales_files
from starmart.plans.load.mart import load_exports
from starmart.plans.load.upkeep import (
    compact,
    partition_facts_by_year,
    list_unreferenced_folders,
    upgrade_layout,
)
from starmart.plans.quality.validation import log_check_results
from starmart.plans.transform.dimensions import REGISTERS
from starmart.session import build_session
from starmart.sources.database import Database, TableExistsError
from starmart.sources.exports import (
    EXPORT_KINDS,
    ExportKind,
    MissingExportError,
    open_delivery,
)
from starmart.sources.quoted_lines import UnclosedQuoteError
from starmart.sources.snapshots import (
    ConcurrentWriteError,
    MissingTableError,
    open_snapshot,
    shallow_clone,
)
from starmart.streaming.ingestion import arriving_records
from starmart.streaming.loads import start_customer_inserts, start_fact_load
from starmart.streaming.monitor import start_delivery_monitor
from starmart.streaming.totals import start_monthly_financials, start_return_alerts

log = logging.getLogger("starmart")

# Failures that the user can put right, and that therefore need no stack trace.
USER_ERRORS = (
    AlreadyLoadedError,
    ConcurrentWriteError,
    ConstraintError,
    JobOptionError,
    MissingExportError,
    MissingTableError,
    TableExistsError,
    UnclosedQuoteError,
)

# Each stream with the records that it follows, and other tables that it needs from their folder.
STREAMS = {
    "facts": (start_fact_load, RAW_SALES, [RAW_PRODUCTS]),
    "customers": (start_customer_inserts, RAW_CUSTOMERS, []),
    "monthly-financials": (start_monthly_financials, RAW_SALES, []),
    "return-alerts": (start_return_alerts, RAW_SALES, []),
    "delivery-monitor": (start_delivery_monitor, RAW_SALES, []),
}

# The environment variables that hold the database login.
CREDENTIAL_ENV_VARS = {"user": "STARMART_DB_USER", "password": "STARMART_DB_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(build_session(options.master), options) or 0
    except USER_ERRORS as error:
        log.error("%s", error)
        return 1


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the mart from a folder of CSV exports, or append them to it."""
    mart = load_exports(
        spark,
        options.exports,
        options.mart,
        append=options.append,
        delivery_id=options.delivery_id,
        by_file=options.by_file,
        strict=options.strict,
        kinds=_get_export_kinds(options),
    )
    log.info("The mart is at version %d", mart.version)


def reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load sales exports so that each replaces its facts from a reload or a load --by-file."""
    kinds = [
        kind
        for kind in _get_export_kinds(options)
        if kind.table in (RAW_SALES, RAW_PRODUCTS)
    ]
    delivery = open_delivery(spark, options.exports, kinds)
    delivery.require(options.strict).keep(RAW_PRODUCTS)
    mart = open_snapshot(spark, options.mart)
    log_check_results(
        load_sales_files(mart, delivery.read(RAW_SALES), delivery.read(RAW_PRODUCTS))
    )


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the records of CSV exports as text, for the jobs that examine a delivery."""
    extract_exports(spark, options.exports, options.records, _get_export_kinds(options))


def validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check a mart's row counts, values and keys without loading anything."""
    passed = log_check_results(open_snapshot(spark, options.mart))
    return 1 if options.strict and not passed else 0


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any report, check or model by name."""
    job = discover_jobs()[options.job]
    _write_or_show(
        job(spark, options.location, **parse_job_options(job, options.set)), options
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query over the mart's tables."""
    open_snapshot(spark, options.mart, options.version).create_views()
    _write_or_show(spark.sql(options.query), options)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the record files that land in a folder, and keep the mart's tables current."""
    start, records, needed = STREAMS[options.name]
    mart = shallow_clone(open_snapshot(spark, options.landing), needed, options.mart)
    arriving = arriving_records(
        spark, options.landing, records, options.files_per_batch
    )
    start(arriving, mart, options.interval).awaitTermination()


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the mart to a database; the login is in STARMART_DB_USER and STARMART_DB_PASSWORD."""
    arguments = (spark, options.mart, options.url, _get_credentials())
    if options.quarantine:
        database_enforce_constraints(
            *arguments, options.quarantine, replace=options.replace
        ).show()
    else:
        database_batch_load(*arguments, replace=options.replace).show()


def deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a folder of CSV exports to a mart that was published to a database."""
    delivery = open_delivery(
        spark, options.exports, _get_export_kinds(options)
    ).require(options.strict)
    append_to_database(
        Database(spark, options.url, _get_credentials()),
        delivery.keep(*REGISTERS.values()),
    )


def maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upgrade tables in an older layout, and list the folders that are no longer read."""
    mart = open_snapshot(spark, options.mart)
    for table in MART_TABLES:
        mart = upgrade_layout(mart, table)
    mart = partition_facts_by_year(mart)
    if options.compact:
        for name in list(mart.folders):
            mart = compact(mart, name)
    for folder in list_unreferenced_folders(mart):
        print(folder)


def _get_credentials() -> dict[str, str]:
    return {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }


def _get_export_kinds(options: argparse.Namespace) -> list[ExportKind]:
    dialect = {"day_first": options.day_first, "multiline": options.multiline}
    return [
        replace(kind, prefix=getattr(options, kind.name), **dialect)
        for kind in EXPORT_KINDS
    ]


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.format(options.format).options(header=True, escape='"').save(
            options.output
        )
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *positionals: str, **settings
    ) -> argparse.ArgumentParser:
        about = command.__doc__
        own = commands.add_parser(
            command.__name__, help=about, description=about, **settings
        )
        own.set_defaults(command=command)
        for name in positionals:
            own.add_argument(name)
        return own

    reading = [_build_input_parser()]
    output = [_build_output_parser()]
    loading = [*reading, _build_strict_parser()]
    own = add(load, "exports", "mart", parents=loading)
    own.add_argument(
        "--append", action="store_true", help="keep what the mart already holds"
    )
    own.add_argument(
        "--delivery-id", help="skip the append if this id was loaded before"
    )
    own.add_argument(
        "--by-file", action="store_true", help="let reload replace these sales files"
    )
    add(reload, "exports", "mart", parents=loading)
    add(extract, "exports", "records", parents=reading)
    own = add(validate, "mart")
    own.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )

    jobs = discover_jobs()
    listing = "\n".join(
        f"{name} [{', '.join(get_job_options(job))}]\n    {get_job_summary(job)}"
        for name, job in jobs.items()
    )
    own = add(
        run,
        parents=output,
        epilog=listing,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    own.add_argument("job", choices=jobs, metavar="job")
    own.add_argument(
        "location", help="a mart, extracted records or CSV exports, as the job needs"
    )
    own.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    own = add(sql, "mart", "query", parents=output)
    own.add_argument("--version", type=int, help="query an earlier version of the mart")

    own = add(stream)
    own.add_argument("name", choices=STREAMS)
    own.add_argument(
        "landing", help="the folder that holds the folders of arriving records"
    )
    own.add_argument("mart")
    own.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    own.add_argument("--files-per-batch", type=int)
    own = add(publish, "mart", "url")
    own.add_argument(
        "--replace", action="store_true", help="replace tables of the same name"
    )
    own.add_argument(
        "--quarantine", help="enforce constraints, and put the refused rows here"
    )
    add(deliver, "exports", "url", parents=loading)
    own = add(maintain, "mart")
    own.add_argument(
        "--compact", action="store_true", help="also merge each table's small files"
    )
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--day-first", action="store_true", help="read 2/1/2022 as 2 January"
    )
    reading.add_argument(
        "--multiline", action="store_true", help="let quoted cells span lines"
    )
    for kind in EXPORT_KINDS:
        about = f"what the names of the {kind.name} files start with"
        reading.add_argument(
            f"--{kind.name}", default=kind.prefix, metavar="PREFIX", help=about
        )
    return reading


def _build_strict_parser() -> argparse.ArgumentParser:
    strict = argparse.ArgumentParser(add_help=False)
    about = "refuse the delivery if a file lacks a required column (the default)"
    strict.add_argument(
        "--strict", action=argparse.BooleanOptionalAction, default=True, help=about
    )
    return strict


def _build_output_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="write the whole result to this new folder")
    output.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    output.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    return output
