"""Build facts from raw sales records: parse columns, resolve surrogate keys, compute measures."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import to_amount, to_day, to_id, to_quantity
from starmart.functions.labels import date_key
from starmart.functions.money import cast_or_fail, profit_measures, revenue_measures
from starmart.model import (
    FILE,
    MEMBER_TABLES,
    MONEY,
    POSITION,
    PRICED_SALES,
    PRODUCTS,
    RAW_PRODUCTS,
    RAW_SALES,
    Table,
    TableSource,
)
from starmart.operators.lookup import lookup, lookup_each, lookup_in_blocks
from starmart.operators.ordering import block_id
from starmart.operators.shaping import (
    prevent_filter_pushdown,
    conform_to_schema,
    union_by_name,
)
from starmart.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    repartition_small_input,
    estimate_sort_partitions,
)
from starmart.plans.transform.dimensions import build_dimension, filter_valid_ids
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import materialize, run_concurrently

COLUMN_PARSERS = {
    "data_venda": to_day,
    "id_cliente": to_id,
    "id_produto": to_id,
    "id_loja": to_id,
    "qtd_vendida": to_quantity,
    "qtd_devolvida": to_quantity,
    "preco_unitario": to_amount,
}
ID_COLUMNS = ("id_cliente", "id_produto", "id_loja")
NUMERIC_COLUMNS = ("qtd_vendida", "qtd_devolvida", "preco_unitario")

# A sale is loaded only if its date is valid and all three surrogate keys were resolved.
LOADABLE_PREDICATE = " AND ".join(
    f"{column} IS NOT NULL"
    for column in ("data_venda", "sk_cliente", "sk_produto", "sk_loja")
)

# Fraction of records sampled and parsed before a shuffle join to detect hot keys.
PROBE_FRACTION = 0.02


@dataclass(frozen=True)
class ParsedSales:
    """Parsed sales records, materialized so that downstream steps do not parse them again."""

    rows: DataFrame
    count: int


def cast_sales_columns(raw_sales_df: DataFrame, *columns: str) -> DataFrame:
    """Select the source position and parse the given columns. Invalid values become null."""
    parsed_columns = (
        COLUMN_PARSERS[c](c).alias(c) if c in COLUMN_PARSERS else c for c in columns
    )
    return prevent_filter_pushdown(
        repartition_small_input(raw_sales_df, POSITION).select(
            POSITION, *parsed_columns
        )
    )


def parse_sales(raw_sales_df: DataFrame) -> ParsedSales:
    """Parse, materialize and count the sales records in a single pass."""
    parsed_df = cast_sales_columns(
        raw_sales_df, *ID_COLUMNS, FILE, "data_venda", *NUMERIC_COLUMNS
    )
    observation = Observation()
    observed_df = parsed_df.observe(observation, F.count("*").alias("records"))
    materialized_df = materialize(observed_df, "typed-sales", compact=True)
    return ParsedSales(materialized_df, observation.get["records"])


def build_key_maps(
    dimensions: Mapping[Table, DataFrame],
    raw_products_df: DataFrame | None = None,
    *,
    only_for: DataFrame | ParsedSales | None = None,
) -> dict[str, DataFrame]:
    """Build a natural-to-surrogate key lookup table for each id column, with one row per id.

    With ``raw_products_df``, the product map also has ``custo_unitario`` from each product's first
    record. Facts use that cost because the dimension's is rounded to cents and may be stale.

    If ``only_for`` is a small batch of sales, other ids are filtered out on read, so shuffle size
    scales with the batch rather than the dimensions. A parsed batch that is larger than the
    dimensions is not scanned for its ids and gets the full maps.
    """
    key_maps = {}
    batch_ids = None if only_for is None else _distinct_batch_ids(only_for, dimensions)
    for table, dimension_df in dimensions.items():
        keys_df = dimension_df.select(table.natural_key, table.key)
        agg_exprs = [F.min(table.key).alias(table.key)]
        if table is PRODUCTS and raw_products_df is not None:
            costs_df = filter_valid_ids(raw_products_df, "id_produto").select(
                "id_produto", POSITION, to_amount("custo_unit").alias("custo_unitario")
            )
            keys_df = union_by_name([keys_df, costs_df])
            agg_exprs.append(
                F.min_by("custo_unitario", POSITION).alias("custo_unitario")
            )
        id_column = table.natural_key
        if batch_ids is None:
            key_maps[id_column] = keys_df.groupBy(id_column).agg(*agg_exprs)
        else:
            matched_df = lookup(
                keys_df,
                batch_ids[id_column],
                id_column,
                spread_by=tuple(keys_df.columns),
                how="semi",
            )
            key_maps[id_column] = materialize(
                matched_df.groupBy(id_column).agg(*agg_exprs), id_column
            )
    return key_maps


def read_member_dimensions(mart: TableSource) -> dict[Table, DataFrame]:
    return {table: mart.read(table) for table in MEMBER_TABLES}


def resolve_sales(
    raw_sales_df: DataFrame, key_maps: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    """Parse the sales and replace their ids with values from ``key_maps``, or null if unmatched."""
    return lookup_each(
        cast_sales_columns(raw_sales_df, *key_maps, *columns),
        key_maps,
        spread_by=POSITION,
        probe=lambda: cast_sales_columns(
            raw_sales_df.sample(PROBE_FRACTION, seed=0), *key_maps
        ),
    ).drop(*key_maps)


def resolve_sales_in_blocks(
    sales: ParsedSales, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Like ``resolve_sales``, but keep each ``block`` of adjacent positions in one partition."""
    num_partitions = estimate_sort_partitions(sales.rows.sparkSession, sales.count)
    # A few large blocks per partition keep the file count low and min/max key and date stats tight.
    with_block_df = sales.rows.withColumn(
        "block", block_id(POSITION, sales.count // (4 * num_partitions))
    )
    return lookup_in_blocks(with_block_df, key_maps, num_partitions).drop(*key_maps)


def loadable_sales_with_measures(resolved_df: DataFrame) -> DataFrame:
    """Filter to loadable sales and apply ``compute_measures``."""
    return compute_measures(resolved_df.filter(LOADABLE_PREDICATE))


def compute_measures(resolved_df: DataFrame) -> DataFrame:
    """Add the date key and unrounded measures, treating missing or invalid numbers as 0."""
    input_columns = (*NUMERIC_COLUMNS, "custo_unitario")
    sales_df = _fill_nulls_with_zero(resolved_df, *input_columns)
    qty_sold, qty_returned, price, cost = map(F.col, input_columns)
    return sales_df.withColumns(
        {
            "sk_tempo": date_key("data_venda"),
            **revenue_measures(qty_sold, qty_returned, price),
            **profit_measures(qty_sold, qty_returned, price, cost),
        }
    )


def with_revenue(
    sales_df: DataFrame, *measures: str, sql_type: str = MONEY
) -> DataFrame:
    """Add the given revenue measures to parsed sales, rounded to cents. No cost data is needed."""
    unrounded_df = _fill_nulls_with_zero(sales_df, *NUMERIC_COLUMNS).withColumns(
        revenue_measures(*map(F.col, NUMERIC_COLUMNS))
    )
    return unrounded_df.withColumns(
        {measure: cast_or_fail(measure, sql_type) for measure in measures}
    )


def build_fact_rows(
    raw_sales_df: DataFrame, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Build fact rows from raw sales, rounding each money column once, after all arithmetic."""
    resolved_df = resolve_sales(raw_sales_df, key_maps, "data_venda", *NUMERIC_COLUMNS)
    return conform_to_schema(loadable_sales_with_measures(resolved_df), PRICED_SALES)


def repair_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return each sale's unrounded price and parse status: clean, repaired, invalid or missing."""
    raw_sales_df = open_snapshot(spark, location).read(RAW_SALES)
    return raw_sales_df.withColumn("preco", to_amount("preco_unitario")).selectExpr(
        POSITION,
        "preco",
        """CASE WHEN preco_unitario IS NULL THEN 'missing'
                WHEN preco IS NULL THEN 'invalid'
                WHEN contains(preco_unitario, '.,') THEN 'repaired'
                ELSE 'clean' END AS status""",
    )


def coerce_sales_fields(spark: SparkSession, location: str) -> DataFrame:
    """Parse each sale's date, ids and quantities. Invalid values become null (0 for quantities)."""
    qty_columns = ("qtd_vendida", "qtd_devolvida")
    raw_sales_df = open_snapshot(spark, location).read(RAW_SALES)
    sales_df = _fill_nulls_with_zero(
        cast_sales_columns(raw_sales_df, "data_venda", *ID_COLUMNS, *qty_columns),
        *qty_columns,
    )
    date_key_expr = date_key("data_venda").alias("sk_tempo")
    return sales_df.select(
        POSITION, "data_venda", date_key_expr, *ID_COLUMNS, *qty_columns
    )


def lookup_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Look up each extracted sale's surrogate keys (null if unmatched) and current product cost."""
    source = open_snapshot(spark, location)
    key_maps = build_key_maps(read_member_dimensions(source), source.read(RAW_PRODUCTS))
    resolved_df = _fill_nulls_with_zero(
        resolve_sales(source.read(RAW_SALES), key_maps), "custo_unitario"
    )
    return resolved_df.select(
        POSITION, "sk_cliente", "sk_produto", "sk_loja", "custo_unitario"
    )


def build_fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Build the sales fact table, using dimensions built from the same extract."""
    source = open_snapshot(spark, location)

    def build_dimension_keys(table: Table) -> DataFrame:
        keys_df = build_dimension(source, table).select(table.natural_key, table.key)
        return materialize(keys_df, table.name)

    key_maps = build_key_maps(
        run_concurrently(spark, build_dimension_keys, MEMBER_TABLES),
        source.read(RAW_PRODUCTS),
    )
    return build_fact_rows(source.read(RAW_SALES), key_maps)


def _distinct_batch_ids(
    batch: DataFrame | ParsedSales, dimensions: Mapping[Table, DataFrame]
) -> dict[str, DataFrame] | None:
    """Return the batch's distinct ids per column, or None if the scan costs more than it saves."""
    if isinstance(batch, ParsedSales):
        parsed_df = batch.rows.select(*ID_COLUMNS)
        key_dfs = (
            df.select(table.natural_key, table.key) for table, df in dimensions.items()
        )
        if not fits_broadcast(parsed_df) and estimated_bytes(parsed_df) > sum(
            map(estimated_bytes, key_dfs)
        ):
            return None
    else:
        parsed_df = cast_sales_columns(batch, *ID_COLUMNS)
    ids_df = materialize(
        parsed_df.unpivot([], list(ID_COLUMNS), "name", "id").distinct(), "used-ids"
    )
    return {
        name: ids_df.filter(F.col("name") == name).selectExpr(f"id AS {name}")
        for name in ID_COLUMNS
    }


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {column: F.expr(f"coalesce({column}, 0)") for column in columns}
    )
