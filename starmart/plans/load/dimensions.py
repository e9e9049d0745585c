"""Idempotent loads of individual dimensions. Existing surrogate keys never change.

Each job reads a delivery and a dimension from ``location`` and loads into a shallow clone at
``target``. If ``target`` is a mart that already has the dimension, the job loads into that table.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    RAW_SALES,
    STORES,
    Table,
    TableSource,
)
from starmart.operators.merge import get_new_members, unseen, upsert_members
from starmart.plans.transform.dimensions import (
    clean_delivered_members,
    build_sales_calendar,
)
from starmart.sources.snapshots import Draft, Snapshot, open_snapshot, shallow_clone


def insert_members(mart: Snapshot, delivery: TableSource, table: Table) -> Snapshot:
    """Insert the members of ``delivery`` that have a new id, leaving existing rows unchanged."""
    new_members = get_new_members(
        clean_delivered_members(delivery, table), mart.read_or_empty(table), table
    )
    draft = Draft(mart)
    draft.append(table, new_members)
    return draft.publish()


def insert_dates(mart: Snapshot, calendar: DataFrame) -> Snapshot:
    """Insert the calendar rows that have a new key, leaving existing rows unchanged."""
    draft = Draft(mart)
    draft.append(CALENDAR, unseen(calendar, mart.read_or_empty(CALENDAR), CALENDAR.key))
    return draft.publish()


def update_members(mart: Snapshot, delivery: TableSource, table: Table) -> DataFrame:
    """Upsert the members of ``delivery`` into the dimension.

    Returns the dimension as written, with the ``action`` applied to each member. That column is
    not exposed by regular reads of the dimension.
    """
    merged_df = upsert_members(
        clean_delivered_members(delivery, table), mart.read_or_empty(table), table
    )
    draft = Draft(mart)
    written_df = draft.replace(table.extended(action="string"), merged_df)
    draft.publish()
    return written_df


def load_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Insert new customers from the extracted master data and return the full dimension."""
    return _load_register(spark, location, target, CUSTOMERS)


def load_products(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Insert new products from the extracted master data and return the full dimension."""
    return _load_register(spark, location, target, PRODUCTS)


def load_stores(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Insert new stores from the extracted master data and return the full dimension."""
    return _load_register(spark, location, target, STORES)


def load_calendar(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Insert new dates from the extracted sales and return the full calendar."""
    source = open_snapshot(spark, location)
    mart = shallow_clone(source, [CALENDAR], target)
    return insert_dates(mart, build_sales_calendar(source.read(RAW_SALES))).read(
        CALENDAR
    )


def upsert_products(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert products, applying the name, price and cost changes an insert-only load ignores."""
    source = open_snapshot(spark, location)
    return update_members(shallow_clone(source, [PRODUCTS], target), source, PRODUCTS)


def _load_register(
    spark: SparkSession, location: str, target: str | None, table: Table
) -> DataFrame:
    source = open_snapshot(spark, location)
    return insert_members(shallow_clone(source, [table], target), source, table).read(
        table
    )
