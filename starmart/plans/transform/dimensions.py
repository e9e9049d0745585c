"""Build the dimension tables from extracted records.

Master data may contain the same id many times and in different formats. Deduplication keeps the
first record per id, nulls included, and surrogate keys follow the source order of those records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import to_amount, to_day, to_id
from starmart.functions.labels import (
    NOT_FOUND,
    NOT_INFORMED,
    calendar_columns,
    gender_label,
    place_label,
    store_label,
)
from starmart.functions.money import cast_or_fail
from starmart.model import (
    CALENDAR,
    CUSTOMERS,
    MONEY,
    POSITION,
    PRODUCTS,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_STORES,
    STORES,
    Table,
    TableSource,
)
from starmart.operators.ordering import first_per_key, number_rows
from starmart.operators.shaping import prevent_filter_pushdown
from starmart.sources.snapshots import open_snapshot

REGISTERS = {CUSTOMERS: RAW_CUSTOMERS, PRODUCTS: RAW_PRODUCTS, STORES: RAW_STORES}


def filter_valid_ids(records: DataFrame, id_column: str) -> DataFrame:
    """Parse the id column and drop rows with invalid ids, such as blanks and repeated headers."""
    return records.withColumn(id_column, to_id(id_column)).filter(
        F.isnotnull(id_column)
    )


def clean_customers(records: DataFrame) -> DataFrame:
    """Deduplicate customers, standardize gender and parse the date of birth."""
    return _deduplicate_by_id(records, "id_cliente").select(
        POSITION,
        "id_cliente",
        F.coalesce("nome_completo", F.lit(NOT_INFORMED)).alias("nome_cliente"),
        gender_label("genero").alias("genero"),
        to_day("data_de_nacimento").alias("data_nascimento"),
    )


def clean_products(records: DataFrame) -> DataFrame:
    """Deduplicate products and round list price and cost to cents. Invalid amounts become null.

    The job fails if a valid amount overflows the money type only after rounding.
    """
    amount_exprs = {
        "preco_unitario": to_amount("preco_unit"),
        "custo_unitario": to_amount("custo_unit"),
    }
    products_df = _deduplicate_by_id(records, "id_produto").withColumns(amount_exprs)
    return products_df.select(
        POSITION,
        "id_produto",
        F.coalesce("nome_produto", F.lit(NOT_INFORMED)).alias("nome_produto"),
        "categoria",
        "marca",
        *(cast_or_fail(column, MONEY) for column in amount_exprs),
    )


def clean_stores(records: DataFrame) -> DataFrame:
    """Deduplicate stores, fill missing location fields with placeholders and add a display name."""
    stores_df = _deduplicate_by_id(records, "id_loja").select(
        POSITION,
        "id_loja",
        place_label("cidade", NOT_INFORMED).alias("cidade"),
        place_label("estado", NOT_INFORMED).alias("estado"),
        place_label("pais", NOT_FOUND, blank_is_missing=True).alias("pais"),
    )
    return stores_df.withColumn("nome_loja", store_label("id_loja", "cidade"))


def clean_delivered_members(source: TableSource, table: Table) -> DataFrame:
    """Return a dimension's cleaned source rows, with source positions but no surrogate keys."""
    clean_fn = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        STORES: clean_stores,
    }[table]
    return clean_fn(source.read(REGISTERS[table]))


def build_dimension(source: TableSource, table: Table) -> DataFrame:
    """Build a full dimension from one extract, with surrogate keys starting at 1."""
    members_df = clean_delivered_members(source, table)
    return number_rows(members_df, POSITION, table.key).select(table.columns)


def build_calendar(dates_df: DataFrame) -> DataFrame:
    """Build a calendar row for each distinct date in the single column of ``dates_df``."""
    distinct_dates_df = dates_df.toDF("data").dropna().distinct()
    return distinct_dates_df.withColumns(calendar_columns("data")).select(
        CALENDAR.columns
    )


def build_sales_calendar(raw_sales_df: DataFrame) -> DataFrame:
    """Build the calendar from all valid sale dates, parsing each distinct date string only once."""
    raw_dates_df = raw_sales_df.select("data_venda").distinct()
    return build_calendar(
        prevent_filter_pushdown(raw_dates_df.select(to_day("data_venda").alias("data")))
    )


def build_locations(stores_df: DataFrame) -> DataFrame:
    """Build one row per city and state, taking the key order and country from its first store."""
    location_key = ["cidade", "estado"]
    locations_df = stores_df.fillna(NOT_INFORMED, location_key).select(
        "sk_loja", *location_key, "pais"
    )
    deduplicated_df = first_per_key(locations_df, location_key, "sk_loja")
    return number_rows(deduplicated_df, "sk_loja", "sk_localizacao").selectExpr(
        "sk_localizacao", *location_key, "CAST(NULL AS string) AS sigla_estado", "pais"
    )


def build_dim_customer(spark: SparkSession, location: str) -> DataFrame:
    """Build the customer dimension from the records extracted to ``location``."""
    return build_dimension(open_snapshot(spark, location), CUSTOMERS)


def build_dim_product(spark: SparkSession, location: str) -> DataFrame:
    """Build the product dimension from the records extracted to ``location``."""
    return build_dimension(open_snapshot(spark, location), PRODUCTS)


def build_dim_store(spark: SparkSession, location: str) -> DataFrame:
    """Build the store dimension from the records extracted to ``location``."""
    return build_dimension(open_snapshot(spark, location), STORES)


def build_dim_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Build the calendar from the extracted sale dates, including dates with only rejected sales."""
    return build_sales_calendar(open_snapshot(spark, location).read(RAW_SALES))


def build_dim_location(spark: SparkSession, location: str) -> DataFrame:
    """Build the location dimension from the store dimension. No source has state abbreviations."""
    return build_locations(open_snapshot(spark, location).read(STORES))


def _deduplicate_by_id(records: DataFrame, id_column: str) -> DataFrame:
    return first_per_key(filter_valid_ids(records, id_column), [id_column], POSITION)
