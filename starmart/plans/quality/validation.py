"""Validation checks for a stored mart. Failed checks are reported and never raise an exception."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import DIMENSIONS, FACTS, MART_TABLES, TableSource
from starmart.operators.constraints import (
    count_violations,
    integrity_rules,
    length_rules,
)
from starmart.operators.profiling import profile_tables
from starmart.operators.shaping import counts_as_rows, union_by_name
from starmart.plans.star import facts_with_orphan_flags, missing_flag
from starmart.sources.snapshots import open_snapshot

log = logging.getLogger(__name__)

# Minimum fact row count expected for a complete sales history.
MIN_FACT_ROWS = 1_145_000

BAD_VALUES_PREDICATE = "receita_bruta < 0 OR receita_liquida < 0 OR lucro_bruto IS NULL"


def run_mart_checks(mart: TableSource) -> DataFrame:
    """Count rows, bad values and orphans, returning ``check_name``, ``observed`` and ``passed``.

    Fact foreign keys and dimension keys are unioned and aggregated together. This needs one fact
    table scan and no join, and partial aggregation reduces a hot key to one row before the shuffle.
    """
    indexed_dims = list(enumerate(DIMENSIONS))
    keys = ", ".join(table.key for table in DIMENSIONS)
    fact_keys = mart.read(FACTS).selectExpr(
        f"posexplode(array({keys})) AS (dimension, key)",
        "1 AS facts",
        f"int({BAD_VALUES_PREDICATE}) AS bad",
    )
    dimension_keys = (
        mart.read(table).selectExpr(
            f"{index} AS dimension", f"{table.key} AS key", "1 AS members"
        )
        for index, table in indexed_dims
    )
    per_key = union_by_name([fact_keys, *dimension_keys]).groupBy("dimension", "key")
    per_key = per_key.agg(
        *(F.sum(name).alias(name) for name in ("facts", "bad", "members"))
    )

    def build_sum_sql(
        column: str, dimension_index: int, condition: str = "true"
    ) -> str:
        return f"sum({column}) FILTER (WHERE dimension = {dimension_index} AND ({condition}))"

    row_counts = {
        **{
            f"rows_{table.name}": build_sum_sql("members", index)
            for index, table in indexed_dims
        },
        f"rows_{FACTS.name}": build_sum_sql("facts", 0),
        "total_sales": build_sum_sql("facts", 0),
    }
    violation_counts = {"bad_values": build_sum_sql("bad", 0)}
    for index, table in indexed_dims:
        orphan_count = build_sum_sql("facts", index, "members IS NULL OR key IS NULL")
        violation_counts[table.name.replace("dim_", "orphans_")] = orphan_count
    counts = {(name,): count for name, count in (row_counts | violation_counts).items()}
    results = counts_as_rows(per_key, ["check_name"], "observed", counts)
    return results.withColumn(
        "passed", F.col("check_name").isin(*row_counts) | F.expr("observed = 0")
    )


def log_check_results(mart: TableSource) -> bool:
    """Log each check result, with failures as warnings, and return whether all checks passed."""
    results = run_mart_checks(mart).collect()
    for name, observed, passed in results:
        log.log(logging.INFO if passed else logging.WARNING, "%s: %d", name, observed)
    return all(result.passed for result in results)


def validate_mart(spark: SparkSession, location: str) -> DataFrame:
    """Count rows, bad values and orphans in the mart at ``location`` without modifying it."""
    return run_mart_checks(open_snapshot(spark, location))


def mart_acceptance_tests(
    spark: SparkSession, location: str, min_fact_rows: int = MIN_FACT_ROWS
) -> DataFrame:
    """Run post-load checks on fact volume, null keys, negative prices or quantities and orphans."""
    conditions = {
        "fact_volume": "true",
        "null_keys": " OR ".join(f"{table.key} IS NULL" for table in DIMENSIONS),
        "negative_price_or_quantity": "preco_unitario < 0 OR qtd_vendida < 0",
        "any_orphan": " OR ".join(map(missing_flag, DIMENSIONS)),
    }
    counts = {
        (name,): f"count_if({condition})" for name, condition in conditions.items()
    }
    facts = facts_with_orphan_flags(open_snapshot(spark, location))
    passed = F.expr(
        f"IF(check_name = 'fact_volume', observed >= {min_fact_rows}, observed = 0)"
    )
    return counts_as_rows(facts, ["check_name"], "observed", counts).withColumn(
        "passed", passed
    )


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per fact and unmatched dimension, with the missing key."""
    key_structs = ", ".join(
        f"struct('{t.name}' AS dimension_name, {t.key} AS missing_key, {missing_flag(t)} AS orphan)"
        for t in DIMENSIONS
    )
    return (
        facts_with_orphan_flags(open_snapshot(spark, location))
        .filter(" OR ".join(map(missing_flag, DIMENSIONS)))
        .selectExpr(FACTS.key, f"inline(array({key_structs}))", "receita_liquida")
        .filter("orphan")
        .drop("orphan")
    )


def check_mart_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored rows that violate the mart's integrity and length constraints."""
    mart = open_snapshot(spark, location)
    tables = {table: mart.read(table) for table in MART_TABLES}
    return union_by_name(
        count_violations(
            df, t.name, {**integrity_rules(df, t), **length_rules(t.max_lengths)}
        )
        for t, df in tables.items()
    )


def profile_mart(spark: SparkSession, location: str) -> DataFrame:
    """Return each mart column's type and its counts of rows, populated and distinct values."""
    mart = open_snapshot(spark, location)
    return profile_tables({table.name: mart.read(table) for table in MART_TABLES})
