"""Test load idempotency and failure handling."""

import pytest
from pyspark.sql import functions as F

from starmart.model import (
    FACTS,
    MART_TABLES,
    MEMBER_TABLES,
    RAW_PRODUCTS,
    RAW_SALES,
)
from starmart.plans.load.dimensions import (
    load_calendar,
    load_customers,
    upsert_products,
)
from starmart.plans.load.facts import FACTS_BY_FILE
from starmart.plans.load.incremental import (
    STORE_MONTHLY_SUMMARY,
    load_sales_files,
    merge_into_summary,
    summarize_stored_facts,
)
from starmart.plans.load.restatement import restate_costs
from starmart.plans.quality.deliveries import rejected_sales
from starmart.plans.quality.validation import check_mart_constraints
from starmart.plans.transform.facts import build_fact_sales
from starmart.sources.snapshots import Draft, open_snapshot, shallow_clone
from tests.support import query_duckdb, assert_matches_definition, collect_sorted_rows


@pytest.fixture
def source(spark, odd_data):
    return open_snapshot(spark, odd_data)


@pytest.mark.parametrize("load", [load_customers, load_calendar])
def test_dimension_load_is_idempotent(spark, odd_data, tmp_path, load):
    first_run = collect_sorted_rows(load(spark, odd_data, str(tmp_path)))
    assert collect_sorted_rows(load(spark, odd_data, str(tmp_path))) == first_run


def test_product_upsert_is_idempotent(spark, odd_data, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(upsert_products(spark, odd_data, str(tmp_path)))
        for _ in range(2)
    )
    assert {row[-1] for row in first_run} >= {"inserted", "updated", "absent"}
    assert {row[-1] for row in second_run} == {"unchanged", "absent"}
    assert [row[:-1] for row in second_run] == [row[:-1] for row in first_run]


def test_reloaded_file_replaces_only_its_own_facts(source, tmp_path):
    sales_df = source.read(RAW_SALES)
    products_df = source.read(RAW_PRODUCTS)
    first_snapshot = load_sales_files(
        shallow_clone(source, MEMBER_TABLES, str(tmp_path)), sales_df, products_df
    )
    corrected_df = sales_df.filter("arquivo = 'vendas_a.csv'").withColumn(
        "qtd_vendida", F.lit("77")
    )
    cancelled_df = sales_df.filter("arquivo = ''").withColumn(
        "data_venda", F.lit("cancelada")
    )
    second_snapshot = load_sales_files(
        first_snapshot, corrected_df.union(cancelled_df), products_df
    )
    before, after = (
        set(mart.read(FACTS_BY_FILE).collect())
        for mart in (first_snapshot, second_snapshot)
    )
    assert before & after == {
        row for row in before if row.arquivo not in ("vendas_a.csv", "")
    }
    assert {(row.arquivo, row.qtd_vendida) for row in after - before} == {
        ("vendas_a.csv", 77)
    }
    replaced_count = sum(row.arquivo == "vendas_a.csv" for row in before)
    new_keys = sorted(row.sk_venda for row in after - before)
    assert new_keys == list(range(len(before) + 1, len(before) + replaced_count + 1))


def test_cost_restatement_is_idempotent_and_keeps_facts_replaceable(source, tmp_path):
    sales_df = source.read(RAW_SALES)
    products_df = source.read(RAW_PRODUCTS)
    mart = shallow_clone(source, MART_TABLES, str(tmp_path))
    without_costs = load_sales_files(mart, sales_df, products_df.filter("false"))
    restated = restate_costs(without_costs, products_df)
    restated_columns = ("custo_unitario", "custo_total", "lucro_bruto")
    before_df, after_df = (
        snapshot.read(FACTS_BY_FILE) for snapshot in (without_costs, restated)
    )
    assert collect_sorted_rows(after_df) != collect_sorted_rows(before_df)
    assert collect_sorted_rows(after_df.drop(*restated_columns)) == collect_sorted_rows(
        before_df.drop(*restated_columns)
    )
    assert restate_costs(restated, products_df) is restated
    assert (
        load_sales_files(restated, sales_df, products_df).read(FACTS).count()
        == before_df.count()
    )


def test_summary_merges_each_batch_once_without_reading_fact_table(
    source, odd_data, tmp_path
):
    draft = Draft(
        summarize_stored_facts(shallow_clone(source, MART_TABLES, str(tmp_path)))
    )
    del draft.folders[FACTS.name]
    sales_df = source.read(RAW_SALES)
    merged = merge_into_summary(draft.publish(), sales_df)
    assert_matches_definition(
        merged.read(STORE_MONTHLY_SUMMARY), odd_data, "monthly_summary_merge"
    )
    assert merge_into_summary(merged, sales_df.repartition(3)) is merged
    assert (
        merge_into_summary(merged, sales_df.filter("ordem > 0")).version
        == merged.version + 1
    )


def test_every_sale_is_either_accepted_or_quarantined(
    spark, source, odd_data, tmp_path
):
    rejected_sales(spark, odd_data, str(tmp_path / "quarantine"))
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), *RAW_SALES.columns
    )
    accepted_positions = {
        position
        for (position,) in collect_sorted_rows(
            build_fact_sales(spark, odd_data), "ordem"
        )
    }
    assert accepted_positions and quarantined
    assert quarantined == [
        row
        for row in collect_sorted_rows(source.read(RAW_SALES))
        if row[0] not in accepted_positions
    ]


def test_constraint_checks_report_violation_counts(spark, odd_data):
    failed_checks_df = check_mart_constraints(spark, odd_data).filter("NOT passed")
    violation_counts = {
        row[:3]: row[3] for row in collect_sorted_rows(failed_checks_df)
    }
    for table, column, rule, condition in [
        ("fato_vendas", "sk_loja", "not_null", "sk_loja IS NULL"),
        ("fato_vendas", "lucro_bruto", "not_null", "lucro_bruto IS NULL"),
        ("dim_cliente", "nome_cliente", "length", "length(nome_cliente) > 150"),
    ]:
        expected = query_duckdb(
            odd_data, f"SELECT count(*) FROM {table} WHERE {condition}"
        )
        assert [(violation_counts[table, column, rule],)] == expected
    assert "unique" not in {rule for *_, rule in violation_counts}
