"""Read the records of each export kind as raw strings, in file order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.cells import trim_whitespace
from starmart.sources.exports import (
    CUSTOMER_EXPORT,
    EXPORT_KINDS,
    PRODUCT_EXPORT,
    SALES_EXPORT,
    STORE_EXPORT,
    ExportKind,
    open_delivery,
)
from starmart.sources.snapshots import Draft, Snapshot, open_snapshot
from starmart.workspace import run_concurrently


def extract_exports(
    spark: SparkSession,
    folder: str,
    target: str,
    kinds: Sequence[ExportKind] = EXPORT_KINDS,
) -> Snapshot:
    """Write the records of each export kind to ``target``, replacing any previous delivery."""
    delivery = open_delivery(spark, folder, kinds).require_every_kind()
    draft = Draft(open_snapshot(spark, target))
    run_concurrently(
        spark, lambda t: draft.replace(t, delivery.read(t)), (k.table for k in kinds)
    )
    return draft.publish()


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customer exports, including blank and duplicate records."""
    return _read_required_records(spark, folder, CUSTOMER_EXPORT)


def csv_scan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product exports, leaving prices and costs unparsed."""
    return _read_required_records(spark, folder, PRODUCT_EXPORT)


def csv_scan_header_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the store exports, whose header follows a preamble and repeats on each page.

    Records without an id and repeated header rows are dropped.
    """
    records = open_delivery(spark, folder, [STORE_EXPORT]).read(STORE_EXPORT.table)
    return records.filter(trim_whitespace("id_loja") != STORE_EXPORT.headers["id_loja"])


def union_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union any number of sales exports into one DataFrame, regardless of their column order."""
    return open_delivery(spark, folder, [SALES_EXPORT]).read(SALES_EXPORT.table)


def _read_required_records(
    spark: SparkSession, folder: str, kind: ExportKind
) -> DataFrame:
    """Read one export kind, raising ``MissingExportError`` if the delivery has no file for it."""
    return open_delivery(spark, folder, [kind]).require_every_kind().read(kind.table)
