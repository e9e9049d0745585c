"""Pre-load checks on raw extracts that report what a load would drop, default to zero or reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import overflows_money_type, to_id, trim_whitespace
from starmart.functions.money import sum_totals
from starmart.model import (
    CUSTOMERS,
    FILE,
    POSITION,
    PRODUCTS,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_STORES,
    RAW_TABLES,
    STORES,
    TOTAL,
    Table,
    TableSource,
)
from starmart.operators.constraints import (
    count_violations,
    length_rules,
    nulls,
    repeats,
)
from starmart.operators.frequent import find_frequent_values
from starmart.operators.merge import unseen
from starmart.operators.profiling import profile_tables
from starmart.operators.shaping import union_by_name
from starmart.plans.transform.dimensions import REGISTERS, filter_valid_ids
from starmart.plans.transform.facts import (
    NUMERIC_COLUMNS,
    ID_COLUMNS,
    LOADABLE_PREDICATE,
    build_key_maps,
    resolve_sales,
    cast_sales_columns,
    with_revenue,
)
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import new_output_path

# Maps each rejection reason to the resolved column that is null when it applies.
REJECTION_REASONS = {
    "bad_date": "data_venda",
    "unknown_customer": "sk_cliente",
    "unknown_product": "sk_produto",
    "unknown_store": "sk_loja",
}

# Numeric columns that a load defaults to zero when they cannot be parsed, keyed by metric name.
ZEROED_VALUE_COLUMNS = {
    "zeroed_sold": "qtd_vendida",
    "zeroed_returned": "qtd_devolvida",
    "zeroed_price": "preco_unitario",
    "zeroed_cost": "custo_unitario",
}


def rejected_sales(
    spark: SparkSession, location: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return the sales that a full load rejects, with a flag for each rejection reason.

    The rows are written to the new directory ``quarantine_path`` with their original values, in
    the raw sales layout, so that they can be corrected there and loaded as another batch.
    """
    snapshot = open_snapshot(spark, location)
    raw_sales = snapshot.read(RAW_SALES).withColumn("original", F.struct("*"))
    resolved = resolve_sales(
        raw_sales, build_key_maps(_registered_ids(snapshot)), "data_venda", "original"
    )
    rejected = resolved.filter(f"NOT ({LOADABLE_PREDICATE})").selectExpr(
        "original.*",
        *(f"{column} IS NULL AS {flag}" for flag, column in REJECTION_REASONS.items()),
    )
    quarantine_path = quarantine_path or new_output_path(spark, "rejected-sales")
    rejected.write.parquet(quarantine_path)
    quarantined = spark.read.schema(rejected.schema).parquet(quarantine_path)
    return quarantined.select(POSITION, FILE, *REJECTION_REASONS)


def load_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count each sales file's accepted and rejected rows, and accepted rows with zeroed values."""
    snapshot = open_snapshot(spark, location)
    key_maps = build_key_maps(_registered_ids(snapshot), snapshot.read(RAW_PRODUCTS))
    sales = resolve_sales(
        snapshot.read(RAW_SALES), key_maps, FILE, "data_venda", *NUMERIC_COLUMNS
    )
    return (
        sales.withColumn("kept", F.expr(LOADABLE_PREDICATE))
        .groupBy(FILE)
        .agg(
            F.expr("count(*) AS raw_rows"),
            F.expr("count_if(kept) AS kept_rows"),
            F.expr("count_if(NOT kept) AS rejected_rows"),
            *(
                F.expr(f"count_if(kept AND {c} IS NULL) AS {n}")
                for n, c in ZEROED_VALUE_COLUMNS.items()
            ),
        )
    )


def unregistered_ids(spark: SparkSession, location: str) -> DataFrame:
    """Find IDs used in sales but missing from the master data, with the affected sales and revenue.

    This is a worklist for master data owners: adding one record can recover many sales.
    """
    snapshot = open_snapshot(spark, location)
    sales = cast_sales_columns(
        snapshot.read(RAW_SALES), "data_venda", *ID_COLUMNS, *NUMERIC_COLUMNS
    )
    references = with_revenue(sales, "receita_liquida", sql_type=TOTAL).unpivot(
        ["data_venda", "receita_liquida"], list(ID_COLUMNS), "column_name", "natural_id"
    )
    join_keys = ("column_name", "natural_id")
    referenced_ids = references.groupBy(*join_keys).agg(
        F.count("*").alias("records"),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
        sum_totals("receita_liquida").alias("receita_liquida"),
    )
    known_ids = union_by_name(
        ids.select(F.lit(column), column).toDF(*join_keys)
        for column, ids in build_key_maps(_registered_ids(snapshot)).items()
    )
    return unseen(
        referenced_ids.filter("natural_id IS NOT NULL"), known_ids, *join_keys
    )


def duplicate_id_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate IDs in the master data and count the distinct versions of each.

    A load keeps only the first record, so more than one version means that values are discarded.
    """
    snapshot = open_snapshot(spark, location)
    conflicts = []
    for table, raw_table in REGISTERS.items():
        records = filter_valid_ids(snapshot.read(raw_table), table.natural_key)
        versions = records.groupBy(*raw_table.columns[1:]).agg(
            F.count("*").alias("records"),
            F.min(POSITION).alias("earliest"),
            F.max(POSITION).alias("latest"),
        )
        id_stats = versions.groupBy(F.col(table.natural_key).alias("natural_id")).agg(
            F.sum("records").alias("records"),
            F.min("earliest").alias("kept_ordem"),
            F.max("latest").alias("last_ordem"),
            F.count("*").alias("versions"),
        )
        conflicts.append(
            id_stats.select(F.lit(raw_table.name).alias("table_name"), "*")
        )
    return union_by_name(conflicts).filter("records > 1")


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count the raw master data records that would violate a mart constraint if loaded as is."""
    snapshot = open_snapshot(spark, location)
    address_cols = ("cidade", "estado", "pais")
    price_cols = ("preco_unit", "custo_unit")
    records = {raw_table: snapshot.read(raw_table) for raw_table in REGISTERS.values()}
    records[RAW_STORES] = records[RAW_STORES].withColumns(
        {c: trim_whitespace(c) for c in address_cols}
    )
    records[RAW_PRODUCTS] = records[RAW_PRODUCTS].withColumns(
        {c: overflows_money_type(c) for c in price_cols}
    )
    rules = {
        RAW_CUSTOMERS: {
            ("nome_completo", "not_null"): nulls("nome_completo"),
            **length_rules({"nome_completo": CUSTOMERS.max_lengths["nome_cliente"]}),
        },
        RAW_PRODUCTS: {
            ("nome_produto", "not_null"): nulls("nome_produto"),
            **length_rules(PRODUCTS.max_lengths),
            **{(column, "range"): f"count_if({column})" for column in price_cols},
        },
        RAW_STORES: length_rules(
            {column: STORES.max_lengths[column] for column in address_cols}
        ),
    }
    checks = []
    for table, raw_table in REGISTERS.items():
        key = table.natural_key
        key_rules = {(key, "not_null"): nulls(key), (key, "unique"): repeats(key)}
        typed = records[raw_table].withColumn(key, to_id(key))
        checks.append(
            count_violations(typed, raw_table.name, {**key_rules, **rules[raw_table]})
        )
    return union_by_name(checks)


def approx_heavy_ids(
    spark: SparkSession, location: str, min_share: float = 0.01
) -> DataFrame:
    """Find customer, product and store IDs that appear in at least ``min_share`` of the raw sales.

    Counts are approximate, so the threshold is lowered by 25% to avoid false negatives.
    """
    sales = cast_sales_columns(
        open_snapshot(spark, location).read(RAW_SALES), *ID_COLUMNS
    )
    return find_frequent_values(sales, ID_COLUMNS, 0.75 * min_share).withColumnRenamed(
        "value", "natural_id"
    )


def profile_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows, populated values and distinct values of every column in the raw tables."""
    snapshot = open_snapshot(spark, location)
    return profile_tables({table.name: snapshot.read(table) for table in RAW_TABLES})


def _registered_ids(snapshot: TableSource) -> dict[Table, DataFrame]:
    """Return each dimension's valid raw IDs, with a dummy surrogate key for existence checks."""
    return {
        table: filter_valid_ids(snapshot.read(raw_table), table.natural_key).withColumn(
            table.key, F.lit(0)
        )
        for table, raw_table in REGISTERS.items()
    }
