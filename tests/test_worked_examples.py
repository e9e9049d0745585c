"""Test reports and quality checks against hand-computed results.

All names and data quality issues are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart.model import (
    CALENDAR,
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_STORES,
    STORES,
)
from starmart.operators.shaping import conform_to_schema
from starmart.plans.load.publishing import wide_sales_export
from starmart.plans.load.restatement import restate_missing_costs
from starmart.plans.load.upkeep import fact_layout
from starmart.plans.quality import audits, deliveries, validation
from starmart.plans.reports import customers, listings, periods, products, stores
from starmart.plans.transform.dimensions import build_dim_product
from starmart.plans.transform.facts import (
    coerce_sales_fields,
    lookup_surrogate_keys,
    repair_prices,
)
from tests.support import collect_as_strings, calendar_row, make_fact, write_tables

# A Monday, a Tuesday, and then three more Mondays.
DAYS = [
    date(2020, 1, 6),
    date(2020, 1, 7),
    date(2020, 2, 3),
    date(2021, 1, 4),
    date(2021, 3, 1),
]

# Fields: key, customer, product, store, date, quantity sold, quantity returned, price, cost.
# Inline comments show net revenue.
SALES = [
    (1, 1, 1, 1, DAYS[0], 2, 0, 10, 6),  # 20
    (2, 1, 2, 1, DAYS[0], 5, 0, 100, 60),  # 500
    (3, 2, 1, 2, DAYS[1], 3, 1, 10, 6),  # 20
    (4, 1, 1, 2, DAYS[2], 1, 1, 10, 6),  # 0
    (5, 2, 1, 1, DAYS[3], 5, 0, 12, 6),  # 60
    (6, 3, 3, 1, DAYS[4], 9, 0, 100, 110),  # 900
    (
        7,
        None,
        99,
        1,
        DAYS[4],
        1,
        0,
        -5,
        0,
    ),  # -5; null customer key and orphan product key
    (
        8,
        1,
        1,
        1,
        date(1999, 1, 1),
        1,
        0,
        10,
        6,
    ),  # 10; date missing from the calendar dimension
]


def lines(frame, *columns):
    return sorted(collect_as_strings(frame, *columns))


@pytest.fixture(scope="module")
def mart(tmp_path_factory):
    tables = {
        CALENDAR: map(calendar_row, DAYS),
        CUSTOMERS: [
            (1, 11, "Ana", "Feminino", date(1990, 2, 3)),
            (2, 12, "Bia", "Feminino", date(1995, 6, 1)),
            (3, 13, "Davi"),
        ],
        PRODUCTS: [
            (1, 21, "Cabo", "Cabos", "Acme", Decimal(12)),
            (2, 22, "Fax", "Antigos", "Acme", Decimal(100)),
            (3, 23, "Drone"),
        ],
        STORES: [
            (1, 31, "A", "Recife", "PE", "Brasil"),
            (2, 32, "B", "Natal", None, "Brasil"),
        ],
        FACTS: [make_fact(*sale) for sale in SALES],
        RAW_CUSTOMERS: [(1, "7", "x" * 150), (2, "7.0", "x" * 151), (3, "sete", None)],
        RAW_PRODUCTS: [(1, "5", "Cabo", None, None, "9999999999999.994", "1e13")],
        RAW_STORES: [(1, "1", f" {'x' * 100} ")],
        RAW_SALES: [
            (1, "a", "2022-01-02", "7", "5", "1", "1", None, "10"),
            (2, "a", "2022-01-03", "8", "5", "1", "3", "1", "10"),
            (3, "b", "1/1/2022", "8.0", "6", "x", "1", "0", "0.005"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_monthly_financials(spark, mart):
    assert collect_as_strings(periods.monthly_financials(spark, mart)) == [
        "2020 1 3 10 550.00 10.00 540.00 216.00 40.00",
        "2020 2 1 1 10.00 10.00 0.00 0.00 None",
        "2021 1 1 5 60.00 0.00 60.00 30.00 50.00",
        "2021 3 2 10 895.00 0.00 895.00 -95.00 -10.61",
    ]


def test_yearly_reconciliation(spark, mart):
    assert collect_as_strings(periods.yearly_reconciliation(spark, mart)) == [
        "2020 4 11 2 560.00 540.00 216.00",
        "2021 3 15 0 955.00 955.00 -65.00",
    ]


def test_monthly_sales_recent(spark, mart):
    assert collect_as_strings(periods.monthly_sales_recent(spark, mart)) == [
        "2021 3 2 895.00 -95.00",
        "2021 1 1 60.00 30.00",
        "2020 2 1 0.00 0.00",
        "2020 1 3 540.00 216.00",
    ]


def test_monthly_visits(spark, mart):
    assert collect_as_strings(periods.monthly_visits(spark, mart)) == [
        "2020 1 2 3 540.00 1.50 270.00",
        "2020 2 1 1 0.00 1.00 0.00",
        "2021 1 1 1 60.00 1.00 60.00",
        "2021 3 1 1 900.00 1.00 900.00",
    ]


def test_period_totals(spark, mart):
    assert lines(periods.period_totals(spark, mart, since=DAYS[2])) == [
        "category Cabos 2 60.00 30.00",
        "category None 1 900.00 -90.00",
        "month 2020-02 1 0.00 0.00",
        "month 2021-01 1 60.00 30.00",
        "month 2021-03 2 895.00 -95.00",
        "state None 1 0.00 0.00",
        "state PE 3 955.00 -65.00",
    ]


def test_year_over_year_growth(spark, mart):
    growth_df = periods.year_over_year_growth(spark, mart)
    assert lines(growth_df.filter("ano = 2021")) == [
        "Cabos 2021 1 60.00 40.00 50.00",
        "None 2021 3 900.00 None None",
    ]


def test_calendar_rollup_counts_distinct_customers_per_period(spark, mart):
    assert lines(
        periods.calendar_rollup(spark, mart).filter("grain IN ('year', 'total')")
    ) == [
        "total None None None None 7 3 1495.00 151.00",
        "year 2020 None None None 4 2 540.00 216.00",
        "year 2021 None None None 3 2 955.00 -65.00",
    ]


def test_weekday_seasonality(spark, mart):
    jan_df = periods.weekday_seasonality(spark, mart).filter("mes = 1")
    assert lines(
        jan_df.selectExpr("* EXCEPT (season_index)", "round(season_index * 299, 6)")
    ) == [
        "1 Segunda-feira 2 580.00 290.00 290.0",
        "1 Terça-feira 1 20.00 20.00 20.0",
    ]


def test_revenue_bridge_includes_new_and_discontinued_categories(spark, mart):
    bridge_df = products.revenue_bridge(spark, mart)
    assert lines(bridge_df) == [
        "Antigos 2021 500.00 0.00 0.00 -500.00 0.00",
        "Cabos 2021 40.00 10.00 10.00 0.00 60.00",
        "None 2021 0.00 0.00 0.00 900.00 900.00",
    ]
    (net_effect,) = bridge_df.selectExpr(
        "sum(volume_effect + price_effect + range_effect)"
    ).first()
    assert net_effect == (60 + 900) - (20 + 500 + 20 + 0)


def test_abc_classification_handles_boundaries_and_ties(spark, tmp_path):
    revenues = {1: 80, 2: 15, 4: "2.5", 3: "2.5", 5: -7}
    tables = {
        PRODUCTS: [(key, key, "Cabo") for key in revenues],
        FACTS: [
            make_fact(key, product=key, price=revenue)
            for key, revenue in revenues.items()
        ],
    }
    assert lines(products.product_abc_curve(spark, write_tables(tmp_path, tables))) == [
        "1 80.00 1 80.00 A",
        "2 15.00 2 95.00 B",
        "3 2.50 3 97.50 C",
        "4 2.50 4 100.00 C",
        "5 -7.00 5 None C",
    ]


def test_top_products_per_state_ranks_null_state_separately(spark, mart):
    assert lines(products.top_products_per_state(spark, mart)) == [
        "None 2020 1 21 Cabo 2 20.00",
        "PE 2020 1 22 Fax 5 500.00",
        "PE 2020 2 21 Cabo 2 20.00",
        "PE 2021 1 23 Drone 9 900.00",
        "PE 2021 2 21 Cabo 5 60.00",
    ]


def test_four_week_rolling_window_excludes_sales_exactly_28_days_old(spark, mart):
    assert lines(products.product_rolling_sales(spark, mart)) == [
        "1 2020-01-06 2 20.00 20.00 20.00",
        "1 2020-01-07 2 20.00 40.00 40.00",
        "1 2020-02-03 0 0.00 0.00 20.00",
        "1 2021-01-04 5 60.00 60.00 60.00",
        "2 2020-01-06 5 500.00 500.00 500.00",
        "3 2021-03-01 9 900.00 900.00 900.00",
    ]


def test_returns_report_distinguishes_null_category_or_brand_from_totals(spark, mart):
    assert lines(products.returns_by_category_and_brand(spark, mart)) == [
        "brand None Acme 17 2 630.00 20.00 3.17",
        "brand None None 9 0 900.00 0.00 0.00",
        "category Antigos None 5 0 500.00 0.00 0.00",
        "category Cabos None 12 2 130.00 20.00 15.38",
        "category None None 9 0 900.00 0.00 0.00",
        "category_brand Antigos Acme 5 0 500.00 0.00 0.00",
        "category_brand Cabos Acme 12 2 130.00 20.00 15.38",
        "category_brand None None 9 0 900.00 0.00 0.00",
        "total None None 26 2 1530.00 20.00 1.31",
    ]


def test_discount_report_excludes_products_without_list_price(spark, mart):
    assert lines(products.discount_from_list_price(spark, mart)) == [
        "21 5 144.00 14.00 9.72 0",
        "22 1 500.00 0.00 0.00 0",
    ]


def test_geography_rollup_distinguishes_null_state_from_totals(spark, mart):
    assert lines(stores.geography_rollup(spark, mart).filter("grain != 'city'")) == [
        "country Brasil None None 2 8 1505.00 100.00",
        "state Brasil None None 1 2 20.00 1.33",
        "state Brasil PE None 1 6 1485.00 98.67",
        "total None None None 2 8 1505.00 None",
    ]


def test_rfm_assigns_equal_scores_to_ties(spark, mart):
    assert lines(customers.customer_rfm(spark, mart)) == [
        "1 392 2 520.00 1 2 2",
        "2 56 2 80.00 2 2 1",
        "3 0 1 900.00 4 1 4",
    ]


def test_cohort_retention(spark, mart):
    assert lines(customers.cohort_retention(spark, mart)) == [
        "2020-01-01 0 2 2 540.00 100.00",
        "2020-01-01 1 2 1 0.00 50.00",
        "2020-01-01 12 2 1 60.00 50.00",
        "2021-03-01 0 1 1 900.00 100.00",
    ]


def test_customer_age_band_changes_on_thirtieth_birthday(spark, mart):
    assert lines(customers.customer_demographics(spark, mart)) == [
        "Feminino 20 2 4 600.00 150.00",
        "Feminino 30 1 1 0.00 0.00",
        "None None 1 1 900.00 900.00",
    ]


def test_repurchase_intervals(spark, mart):
    assert lines(customers.repurchase_intervals(spark, mart)) == [
        "Cabos 2 2 195.5 28 363"
    ]


def test_dormant_members_threshold_is_exclusive(spark, mart):
    dormant_df = listings.dormant_members(spark, mart, idle_days=392)
    assert lines(dormant_df) == ["dim_produto 2 22 2020-01-06 420"]


def test_listings(spark, mart):
    keys_df = listings.stored_key_scan(spark, mart).filter("surrogate_key = 2")
    assert lines(keys_df) == ["dim_cliente 2 12", "dim_loja 2 32", "dim_produto 2 22"]
    assert collect_as_strings(listings.browse_table(spark, mart), "nome_cliente") == [
        "Ana",
        "Bia",
        "Davi",
    ]
    first_page = collect_as_strings(listings.browse_fact(spark, mart, size=1))
    assert first_page == ["1 1 1 1 20200106 2 0 2 20.00 12.00 8.00"]


def test_exports_retain_orphan_facts(spark, mart):
    assert lines(wide_sales_export(spark, mart).filter("missing_dimensions > 0")) == [
        "7 None None None None None None 31 Recife PE 2021-03-01 1 -5.00 -5.00 2",
        "8 11 Feminino 21 Cabo Cabos Acme 31 Recife PE None 1 10.00 4.00 1",
    ]
    assert lines(fact_layout(spark, mart), "ano", "fact_rows") == [
        "1999 1",
        "2020 4",
        "2021 3",
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_acceptance_tests_and_orphans(spark, mart, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    assert lines(validation.mart_acceptance_tests(spark, mart, min_fact_rows=8)) == [
        "any_orphan 2 False",
        "fact_volume 8 True",
        "negative_price_or_quantity 1 False",
        "null_keys 1 False",
    ]
    assert lines(validation.orphan_rows(spark, mart)) == [
        "7 dim_cliente None -5.00",
        "7 dim_produto 99 -5.00",
        "8 dim_tempo 19990101 10.00",
    ]


def test_profiles(spark, mart):
    mart_profile_df = validation.profile_mart(spark, mart).filter(
        "column_name = 'sk_cliente'"
    )
    assert lines(mart_profile_df) == [
        "dim_cliente sk_cliente bigint 3 3 3",
        "fato_vendas sk_cliente bigint 8 7 3",
    ]
    raw_profile_df = deliveries.profile_extracts(spark, mart).filter(
        "column_name = 'qtd_devolvida'"
    )
    assert lines(raw_profile_df) == ["raw_vendas qtd_devolvida string 3 2 2"]


def test_constraints_at_boundary_values(spark, mart):
    assert lines(deliveries.check_constraints(spark, mart).filter("NOT passed")) == [
        "raw_clientes id_cliente not_null 1 False",
        "raw_clientes id_cliente unique 1 False",
        "raw_clientes nome_completo length 1 False",
        "raw_clientes nome_completo not_null 1 False",
        "raw_produtos custo_unit range 1 False",
    ]


def test_reports_unregistered_ids_dropped_sales_and_duplicate_ids(spark, mart):
    assert lines(deliveries.unregistered_ids(spark, mart)) == [
        "id_cliente 8 2 2022-01-01 2022-01-03 20.01",
        "id_produto 6 1 2022-01-01 2022-01-01 0.01",
    ]
    reconciliation_df = deliveries.load_reconciliation(spark, mart)
    assert lines(reconciliation_df, "arquivo", "raw_rows", "kept_rows") == [
        "a 2 1",
        "b 1 0",
    ]
    assert lines(
        deliveries.duplicate_id_conflicts(spark, mart), "records", "versions"
    ) == ["2 2"]


def test_measure_formula_check_tolerates_only_rounding_error(spark, tmp_path):
    profits = [Decimal("4.01"), Decimal("4.02"), None]
    facts = [(*make_fact(key)[:-1], profit) for key, profit in enumerate(profits)]
    assert lines(
        audits.check_measure_formulas(spark, write_tables(tmp_path, {FACTS: facts}))
    ) == [
        "1 lucro_bruto 4.02 4.00",
        "2 lucro_bruto None 4.00",
    ]


def test_detects_duplicate_facts_with_null_keys(spark, tmp_path):
    facts = [*(make_fact(key, customer=None) for key in (1, 5, 9)), make_fact(2)]
    duplicates_df = audits.duplicate_fact_rows(
        spark, write_tables(tmp_path, {FACTS: facts})
    )
    assert lines(duplicates_df) == ["1 9 3 20210104 20.00"]


def test_store_sales_gaps_include_only_days_between_sales(spark, mart):
    assert lines(audits.store_sales_gaps(spark, mart)) == ["1 2020-01-07 2020-02-03 2"]


def test_store_return_anomalies_use_category_return_rates_as_baseline(spark, mart):
    # Two of the five cable sales had returns, both at store 2, which made no other sales.
    store_1, store_2 = sorted(audits.store_return_anomalies(spark, mart).collect())
    assert tuple(store_1) == pytest.approx((1, 5, 0, 1.2, -(2**0.5)))
    assert tuple(store_2) == pytest.approx((2, 2, 2, 0.8, 3**0.5))


def test_type_coercion_and_key_lookup_retain_malformed_sales(spark, tmp_path):
    tables = {
        CUSTOMERS: [(1, 7, "Ana")],
        PRODUCTS: [(2, 5, "Cabo")],
        STORES: [(3, 10)],
        RAW_PRODUCTS: [(1, "5", "Cabo", None, None, "9", "4.,5")],
        RAW_SALES: [
            (1, "a", "2/29/2024", " 007", "5.0", "1e1", "2.9", "-1.9", "41.,9"),
            (2, "a", "2023-02-29", "7.5", "6", "10", "x", None, "1,5"),
            (3, "a", "2022-01-03 23:59:59", "8", "5", None, "+7", "0", ".5"),
            (4, "a"),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert lines(repair_prices(spark, data_dir)) == [
        "1 41.900000 repaired",
        "2 None invalid",
        "3 0.500000 clean",
        "4 None missing",
    ]
    assert lines(coerce_sales_fields(spark, data_dir)) == [
        "1 2024-02-29 20240229 7 5 10 2 -1",
        "2 None None None 6 10 0 0",
        "3 2022-01-03 20220103 8 5 None 7 0",
        "4 None None None None None 0 0",
    ]
    assert lines(lookup_surrogate_keys(spark, data_dir)) == [
        "1 1 2 3 4.500000",
        "2 None None 3 0.000000",
        "3 None 2 None 4.500000",
        "4 None None None 0.000000",
    ]


def test_price_exactly_three_times_median_is_not_an_outlier(spark, tmp_path):
    prices = [0, "2.99", 3, 9, 10, 27, "27.01"]
    facts = [make_fact(key, price=price) for key, price in enumerate(prices)]
    assert lines(
        audits.price_outliers(spark, write_tables(tmp_path, {FACTS: facts}))
    ) == [
        "0 1 0.00 9.00 low",
        "1 1 2.99 9.00 low",
        "6 1 27.01 9.00 high",
    ]


def test_restatement_uses_first_record_cost_if_at_least_half_a_cent(spark, tmp_path):
    costs = [
        ("1", "0.115"),
        ("1", "9"),
        ("2", "0.004"),
        ("3", "caro"),
        ("3", "9"),
        ("4", "0.005"),
    ]
    tables = {
        PRODUCTS: [(key, key, "Cabo") for key in range(1, 5)],
        RAW_PRODUCTS: [
            (idx, id_, *[None] * 4, cost) for idx, (id_, cost) in enumerate(costs)
        ],
        FACTS: [
            *(make_fact(key, product=key, sold=3, cost=0) for key in range(1, 6)),
            make_fact(6),
        ],
    }
    assert lines(restate_missing_costs(spark, write_tables(tmp_path, tables))) == [
        "1 1 20210104 0.12 0.35 29.66 30.00",
        "4 4 20210104 0.01 0.02 29.99 30.00",
    ]


def test_price_rounding_overflow_raises_only_for_first_record_per_product(
    spark, tmp_path
):
    def build_dimension(*prices):
        records = [
            (idx, "1", "Cabo", None, None, price) for idx, price in enumerate(prices)
        ]
        return build_dim_product(
            spark, write_tables(tmp_path / prices[0], {RAW_PRODUCTS: records})
        )

    assert lines(build_dimension("1e13", "9999999999999.995"), "preco_unitario") == [
        "None"
    ]
    with pytest.raises(PySparkException, match="preco_unitario does not fit"):
        build_dimension("9999999999999.995").collect()


def test_missing_returned_quantity_column_defaults_to_zero(spark):
    conformed_df = conform_to_schema(spark.sql("SELECT 1 AS sk_venda"), FACTS)
    assert lines(conformed_df, "qtd_vendida", "qtd_devolvida") == ["None 0"]
