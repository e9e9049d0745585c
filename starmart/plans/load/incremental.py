"""Incremental sales loads against existing dimensions: append, replace by file, or summarise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import sum_totals
from starmart.model import (
    CALENDAR,
    FACTS,
    FILE,
    MART_TABLES,
    MEMBER_TABLES,
    RAW_PRODUCTS,
    RAW_SALES,
    STORES,
    TOTAL,
    Table,
)
from starmart.operators.shaping import fingerprint, union_by_name
from starmart.plans.load.facts import (
    FACTS_BY_FILE,
    LOADED_FILES,
    add_facts,
    prepare_sales,
    delete_facts_for_files,
)
from starmart.plans.star import join_facts_to_dimensions
from starmart.plans.transform.facts import (
    NUMERIC_COLUMNS,
    LOADABLE_PREDICATE,
    build_key_maps,
    parse_sales,
    resolve_sales,
    read_member_dimensions,
    with_revenue,
)
from starmart.sources.snapshots import Draft, Snapshot, open_snapshot, shallow_clone
from starmart.workspace import scratch_scope

STORE_MONTHLY_SUMMARY = Table(
    "resumo_mensal_loja",
    {
        "ano": "int",
        "mes": "int",
        "sk_loja": "bigint",
        "total_pedidos": "bigint",
        "receita_liquida": TOTAL,
        "added_rows": "bigint",
    },
)


class AlreadyLoadedError(RuntimeError):
    """Raised when a sales file is already loaded and its facts cannot be replaced."""


def append_sales(
    mart: Snapshot, sales_records: DataFrame, product_records: DataFrame
) -> Snapshot:
    """Append facts for additional sales, such as corrected rejects, without deduplicating."""
    return _load_sales(mart, sales_records, product_records, by_file=False)


def load_sales_files(
    mart: Snapshot, sales_records: DataFrame, product_records: DataFrame
) -> Snapshot:
    """Overwrite the fact partitions of each source file in ``sales_records``.

    Facts are partitioned by source file, so other files are unaffected. Raises
    ``AlreadyLoadedError`` if a file was previously loaded without that partitioning, because its
    facts cannot be identified.
    """
    return _load_sales(mart, sales_records, product_records, by_file=True)


def load_fact_append(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Append extracted sales to a clone of the mart, adding no members; return the new facts."""
    source = open_snapshot(spark, location)
    before = shallow_clone(source, MART_TABLES, target)
    after = append_sales(before, source.read(RAW_SALES), source.read(RAW_PRODUCTS))
    return after.added_since(before, FACTS)


def reload_fact_batch(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load every sales file, reload the last one and return control totals per file.

    The reload is idempotent: it replaces the file's facts, so the totals match a single load.
    """
    source = open_snapshot(spark, location)
    sales = source.read(RAW_SALES)
    products = source.read(RAW_PRODUCTS)
    mart = load_sales_files(
        shallow_clone(source, MEMBER_TABLES, target), sales, products
    )
    last_file = sales.select(FILE).distinct().agg(F.max(FILE)).first()[0]
    mart = load_sales_files(
        mart, sales.filter(F.col(FILE) == F.lit(last_file)), products
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("qtd_liquida", "receita_liquida", "lucro_bruto")
    )
    return (
        mart.read(FACTS_BY_FILE)
        .groupBy(FILE)
        .agg(F.count("*").alias("fact_rows"), *sums)
    )


def summarize_stored_facts(mart: Snapshot) -> Snapshot:
    """Build the monthly store summary from the fact table, unless the summary already exists."""
    if STORE_MONTHLY_SUMMARY.name in mart.folders:
        return mart
    facts = join_facts_to_dimensions(mart, {CALENDAR: ["ano", "mes"], STORES: []})
    facts_with_counts = facts.selectExpr("*", "1 AS total_pedidos", "0 AS added_rows")
    draft = Draft(mart)
    draft.replace(STORE_MONTHLY_SUMMARY, _aggregate_store_months(facts_with_counts))
    return draft.publish()


def merge_into_summary(
    mart: Snapshot, sales_records: DataFrame, delivery_id: str | None = None
) -> Snapshot:
    """Merge a delivery's sales into the monthly summary without reading the fact table.

    Each delivery is merged only once. It is identified by ``delivery_id``, or by a fingerprint of
    its content if no id is given.
    """
    idempotency_key = (
        f"{STORE_MONTHLY_SUMMARY.name}:{delivery_id or fingerprint(sales_records)}"
    )
    if idempotency_key in mart.marks:
        return mart
    resolved = resolve_sales(
        sales_records,
        build_key_maps(read_member_dimensions(mart)),
        "data_venda",
        *NUMERIC_COLUMNS,
    )
    new_sales = with_revenue(
        resolved.filter(LOADABLE_PREDICATE), "receita_liquida"
    ).selectExpr(
        "year(data_venda) AS ano",
        "month(data_venda) AS mes",
        "sk_loja",
        "1L AS total_pedidos",
        "receita_liquida",
        "1L AS added_rows",
    )
    draft = Draft(mart)
    draft.replace(
        STORE_MONTHLY_SUMMARY,
        _aggregate_store_months(
            union_by_name([mart.read(STORE_MONTHLY_SUMMARY), new_sales])
        ),
    )
    draft.marks[idempotency_key] = mart.version + 1
    return draft.publish()


def monthly_summary_merge(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Return monthly order counts and net revenue per store: stored facts plus extracted sales."""
    source = open_snapshot(spark, location)
    mart = summarize_stored_facts(shallow_clone(source, MART_TABLES, target))
    return merge_into_summary(mart, source.read(RAW_SALES)).read(STORE_MONTHLY_SUMMARY)


@scratch_scope()
def _load_sales(
    mart: Snapshot,
    sales_records: DataFrame,
    product_records: DataFrame,
    *,
    by_file: bool,
) -> Snapshot:
    key_maps = build_key_maps(read_member_dimensions(mart), product_records)
    pending = prepare_sales(
        parse_sales(sales_records), key_maps, mart.read_or_empty(CALENDAR)
    )
    draft = Draft(mart)
    if by_file:
        _require_replaceable(mart, pending[LOADED_FILES])
        delete_facts_for_files(draft, pending[LOADED_FILES])
    draft.append(CALENDAR, pending[CALENDAR])
    add_facts(draft, pending, FACTS_BY_FILE if by_file else FACTS)
    return draft.publish()


def _require_replaceable(mart: Snapshot, files: DataFrame) -> None:
    conflicts = (
        mart.read_or_empty(LOADED_FILES).filter("NOT by_file").join(files, FILE, "semi")
    )
    count, first_file = conflicts.agg(F.count_distinct(FILE), F.min(FILE)).first()
    if count:
        raise AlreadyLoadedError(
            f"Nothing was written: {count} of these files, such as {first_file}, were loaded before but "
            "not by file, so their sales would be doubled. Rebuild the mart by file first"
        )


def _aggregate_store_months(df: DataFrame) -> DataFrame:
    return df.groupBy("ano", "mes", "sk_loja").agg(
        F.sum("total_pedidos").alias("total_pedidos"),
        sum_totals("receita_liquida").alias("receita_liquida"),
        F.sum("added_rows").alias("added_rows"),
    )
