"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from starmart.plans.extract.scans import union_sales_files
from starmart.plans.quality.audits import audit_sample
from starmart.plans.quality.validation import validate_mart
from starmart.plans.reports.products import (
    discount_from_list_price,
    top_products,
    top_products_per_state,
)
from starmart.plans.reports.stores import state_performance
from starmart.plans.transform.facts import build_fact_sales
from tests.support import final_plan


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "1000")


def test_report_prunes_unused_columns(spark, small_data):
    plan = final_plan(state_performance(spark, small_data))
    assert "ReadSchema: struct<sk_loja:bigint,receita_liquida:decimal(15,2)>" in plan


def test_filters_are_pushed_down_to_scan(spark, small_data):
    assert "GreaterThan(qtd_vendida,0)" in final_plan(
        discount_from_list_price(spark, small_data)
    )
    assert "StringStartsWith(arquivo,vendas)" in final_plan(
        union_sales_files(spark, small_data)
    )


def test_top_products_aggregates_before_join_and_avoids_global_sort(spark, small_data):
    plan = final_plan(top_products(spark, small_data))
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("HashAggregate")
    )


@pytest.mark.parametrize("job", [audit_sample, top_products_per_state])
def test_window_group_limit_applies_before_shuffle(spark, small_data, job):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(job(spark, small_data)))


def test_validation_scans_fact_table_once_without_joins(spark, small_data):
    plan = final_plan(validate_mart(spark, small_data))
    assert plan.count("fato_vendas.parquet") == 1 and "Join" not in plan


def test_sales_are_parsed_once_without_python_udfs(spark, small_data):
    plan = final_plan(build_fact_sales(spark, small_data))
    assert (
        plan.count("raw_vendas.parquet") == plan.count("regexp_extract(data_venda") == 1
    )
    assert "Python" not in plan
