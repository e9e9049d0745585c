"""Streaming loads. Each micro-batch is resolved against the latest snapshot of the dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.model import (
    CALENDAR,
    CUSTOMERS,
    FACTS,
    MEMBER_TABLES,
    PRICED_SALES,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
)
from starmart.operators.merge import last_key, get_new_members
from starmart.plans.load.facts import add_facts, prepare_sales
from starmart.plans.transform.dimensions import clean_customers
from starmart.plans.transform.facts import (
    build_key_maps,
    parse_sales,
    read_member_dimensions,
)
from starmart.sources.snapshots import Draft, Snapshot, open_snapshot, shallow_clone
from starmart.streaming.ingestion import arriving_records, caught_up, start_stream
from starmart.workspace import materialize

STREAMED_FACTS = FACTS.extended(ordem="bigint")


def start_fact_load(
    sales: DataFrame, mart: Snapshot, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends sales facts to ``mart``, which must contain ``RAW_PRODUCTS``.

    Surrogate keys continue without gaps and are assigned in position order within each batch.
    """

    def append_facts(draft: Draft, batch_df: DataFrame) -> None:
        snapshot = draft.base
        parsed_df = parse_sales(batch_df)
        key_maps = build_key_maps(
            read_member_dimensions(snapshot),
            snapshot.read(RAW_PRODUCTS),
            only_for=parsed_df,
        )
        pending = prepare_sales(parsed_df, key_maps, snapshot.read_or_empty(CALENDAR))
        if not pending[CALENDAR].isEmpty():
            draft.append(CALENDAR, pending[CALENDAR])
        add_facts(draft, pending, STREAMED_FACTS)

    return start_stream(sales, mart, "fact-load", append_facts, interval=interval)


def start_customer_inserts(
    registrations: DataFrame, mart: Snapshot, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts new customers. Registrations must arrive in position order.

    Customers are deduplicated against the dimension itself, so the stream is stateless and detects
    duplicates no matter how late they arrive.
    """

    def insert_new_customers(draft: Draft, batch_df: DataFrame) -> None:
        existing_df = draft.base.read_or_empty(CUSTOMERS)
        incoming_df = materialize(clean_customers(batch_df), "registrations")
        draft.append(
            CUSTOMERS, get_new_members(incoming_df, existing_df, CUSTOMERS, few=True)
        )

    return start_stream(
        registrations, mart, "customer-inserts", insert_new_customers, interval=interval
    )


def stream_fact_load(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Stream the extracted sales into the fact table at ``target``, and return that table."""
    mart = shallow_clone(
        open_snapshot(spark, location), [*MEMBER_TABLES, RAW_PRODUCTS], target
    )
    query = start_fact_load(arriving_records(spark, location, RAW_SALES), mart)
    return (
        caught_up(query, mart)
        .read_or_empty(STREAMED_FACTS)
        .select(PRICED_SALES.columns)
    )


def stream_customer_inserts(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Stream the raw customers into a clone of the dimension, and return the inserted rows."""
    source = open_snapshot(spark, location)
    mart = shallow_clone(source, [CUSTOMERS], target)
    query = start_customer_inserts(
        arriving_records(spark, location, RAW_CUSTOMERS), mart
    )
    is_new = F.col(CUSTOMERS.key) > last_key(source.read(CUSTOMERS), CUSTOMERS.key)
    return caught_up(query, mart).read(CUSTOMERS).filter(is_new)
