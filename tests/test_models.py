"""Evaluate the models on held-out data against simple baselines."""

import shutil
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from starmart.model import CALENDAR, CUSTOMERS, FACTS, PRODUCTS, STORES
from starmart.plans.models.categories import suggest_missing_category
from starmart.plans.models.customers import customer_churn_model, customer_segments
from starmart.plans.models.demand import (
    demand_forecast,
    price_elasticity,
    store_season_baseline,
)
from starmart.plans.models.recommendations import (
    PEER_WEIGHT,
    product_recommendations,
    recommend,
)
from starmart.plans.models.returns import return_risk_model
from tests.support import (
    ALL_TABLES,
    DEFINITIONS,
    query_duckdb,
    assert_same_rows,
    calendar_row,
    days_from,
    connect_duckdb,
    make_fact,
    in_order,
    collect_sorted_rows,
    write_tables,
)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_with_replaced_table(source_dir, target_dir, table, sql):
    """Copy all tables to ``target_dir``, replacing ``table`` with the result of ``sql``."""
    for other in ALL_TABLES:
        if other is not table:
            shutil.copyfile(
                f"{source_dir}/{other.name}.parquet",
                f"{target_dir}/{other.name}.parquet",
            )
    connect_duckdb(source_dir).execute(
        f"COPY ({sql}) TO '{target_dir}/{table.name}.parquet'"
    )
    return str(target_dir)


def error_against_weekday_mean(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        WITH demand AS (
            SELECT c.categoria, data, coalesce(sum(qtd_vendida), 0) AS units,
                   data > (SELECT max(data) - 28 FROM dim_tempo) AS test
            FROM (SELECT DISTINCT categoria FROM dim_produto) c CROSS JOIN dim_tempo t
            LEFT JOIN (FROM fato_vendas JOIN dim_produto USING (sk_produto)) f
                ON f.sk_tempo = t.sk_tempo AND f.categoria IS NOT DISTINCT FROM c.categoria
            GROUP BY c.categoria, data)
        SELECT categoria, data, units,
               avg(units) FILTER (NOT test) OVER (PARTITION BY categoria, isodow(data))
        FROM demand QUALIFY test""",
    )
    rows = collect_sorted_rows(demand_forecast(spark, data_dir))
    expected = in_order(expected)
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert min(forecast for *_, forecast in rows) >= 0
    errors = [
        sum((units - forecast) ** 2 for *_, units, forecast in table)
        for table in (rows, expected)
    ]
    return errors[0] / errors[1]


def test_demand_forecast_outperforms_weekday_mean(spark, sample_data):
    assert error_against_weekday_mean(spark, sample_data) < 0.8


@pytest.mark.parametrize("month", range(1, 13))
def test_demand_forecast_is_no_worse_than_baseline_at_each_month_end(
    spark, large_data, tmp_path, month
):
    sql = f"FROM dim_tempo WHERE sk_tempo <= 2021{month:02}31"
    data_dir = copy_with_replaced_table(large_data, tmp_path, CALENDAR, sql)
    assert error_against_weekday_mean(spark, data_dir) <= 1


def test_demand_forecast_adapts_to_level_shift(spark, tmp_path):
    days = days_from(date(2019, 1, 1), 1096)
    facts = [
        make_fact(key, day=day, sold=200 if key >= 703 else 100)
        for key, day in enumerate(days)
    ]
    tables = {
        CALENDAR: map(calendar_row, days),
        PRODUCTS: [(1, 1, "Cabo")],
        FACTS: facts,
    }
    forecasts = collect_sorted_rows(
        demand_forecast(spark, write_tables(tmp_path, tables)), "forecast_units"
    )
    assert [units for (units,) in forecasts] == pytest.approx([200] * 28, rel=0.1)


def test_demand_forecast_learns_seasonality_without_holdout_leakage(spark, tmp_path):
    days = days_from(date(2019, 1, 1), 1096)

    def seasonal_demand(day):
        return (300 if day.weekday() == 5 else 100) * (2 if day.month == 12 else 1)

    facts = [
        make_fact(key, day=day, sold=seasonal_demand(day))
        for key, day in enumerate(days[:-28])
    ]
    facts.append(make_fact(-1, day=days[-1], sold=1_000_000))
    products = [(1, 1, "Cabo", None), (2, 2, "Tela", "Nunca vendida")]
    tables = {CALENDAR: map(calendar_row, days), PRODUCTS: products, FACTS: facts}
    rows = demand_forecast(spark, write_tables(tmp_path, tables)).collect()
    assert len(rows) == 2 * 28
    for row in rows:
        assert row.forecast_units == pytest.approx(
            0 if row.categoria else seasonal_demand(row.data), rel=0.1
        )


def test_return_risk_is_calibrated_and_no_worse_than_category_rate(spark, sample_data):
    expected = query_duckdb(
        sample_data,
        """
        SELECT sk_venda, returned,
               avg(returned::INT) FILTER (ano < 2021) OVER () AS overall,
               coalesce(avg(returned::INT) FILTER (ano < 2021) OVER (PARTITION BY categoria),
                        overall)
        FROM (SELECT *, qtd_devolvida > 0 AS returned FROM fato_vendas)
        JOIN dim_tempo USING (sk_tempo) LEFT JOIN dim_produto USING (sk_produto)
        QUALIFY ano = 2021 ORDER BY sk_venda""",
    )
    keys, returned, probability = zip(
        *collect_sorted_rows(return_risk_model(spark, sample_data))
    )
    expected_keys, expected_returned, overall_rate, baseline = zip(*expected)
    assert (keys, returned) == (expected_keys, expected_returned)
    assert np.mean(probability) == pytest.approx(overall_rate[0], abs=0.01)
    assert area_under_curve(probability, returned) >= area_under_curve(
        baseline, returned
    )


def test_return_risk_does_not_leak_holdout_labels(spark, odd_data, tmp_path):
    sql = (
        "SELECT * REPLACE (if(sk_tempo > 20210000, 9, qtd_devolvida) AS qtd_devolvida)"
    )
    modified_dir = copy_with_replaced_table(
        odd_data, tmp_path, FACTS, f"{sql} FROM fato_vendas"
    )
    before, after = (
        collect_sorted_rows(
            return_risk_model(spark, data_dir), "sk_venda", "probability"
        )
        for data_dir in (odd_data, modified_dir)
    )
    assert before and all(0 < probability < 1 for _, probability in before)
    assert_same_rows(after, before)


def test_churn_model_ranks_at_least_as_well_as_recency(spark, sample_data):
    expected = query_duckdb(
        sample_data,
        f"""
        SELECT sk_cliente, cutoff - max(data) FILTER (data <= cutoff) AS days, max(data) <= cutoff
        FROM (SELECT *, max(data) OVER () - 180 AS cutoff
              FROM ({DEFINITIONS.statement("customer_sales")}))
        GROUP BY sk_cliente, cutoff HAVING days IS NOT NULL ORDER BY 1""",
    )
    rows = collect_sorted_rows(customer_churn_model(spark, sample_data))
    assert [row[:3] for row in rows] == expected
    _, recency, churned, probability = zip(*rows)
    assert 0 <= min(probability) <= max(probability) <= 1
    assert area_under_curve(probability, churned) >= area_under_curve(recency, churned)


def test_churn_model_does_not_leak_data_after_cutoff(spark, sample_data, tmp_path):
    sql = "FROM fato_vendas WHERE sk_tempo NOT BETWEEN 20210705 AND 20211230"
    modified_dir = copy_with_replaced_table(sample_data, tmp_path, FACTS, sql)
    before, after = (
        collect_sorted_rows(
            customer_churn_model(spark, data_dir), "sk_cliente", "probability"
        )
        for data_dir in (sample_data, modified_dir)
    )
    assert_same_rows(after, before)


def test_churn_model_is_robust_to_misdated_sales(spark, sample_data, tmp_path):
    sql = "SELECT * REPLACE (if(sk_venda % 3 = 0, 20210302, sk_tempo) AS sk_tempo) FROM fato_vendas"
    rows = collect_sorted_rows(
        customer_churn_model(
            spark, copy_with_replaced_table(sample_data, tmp_path, FACTS, sql)
        )
    )
    _, recency, churned, probability = zip(*rows)
    assert area_under_curve(probability, churned) >= area_under_curve(recency, churned)


def test_churn_probability_correlates_with_recency_on_small_sample(spark, odd_data):
    rows = collect_sorted_rows(
        customer_churn_model(spark, odd_data), "recency_days", "probability"
    )
    recency, probability = zip(*rows)
    assert 0 < probability[0] < probability[-1] < 1
    assert np.corrcoef(np.sqrt(recency), probability)[0, 1] > 0.95


def test_segments_are_compact_and_ordered_by_revenue(spark, sample_data):
    rows = collect_sorted_rows(customer_segments(spark, sample_data))
    expected_rfm = query_duckdb(sample_data, DEFINITIONS.statement("customer_rfm"))
    assert [row[:4] for row in rows] == sorted(row[:4] for row in expected_rfm)
    _, recency, frequency, revenue, segment = np.array(rows, dtype=float).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(revenue.clip(0))])
    features = (features - features.mean(0)) / features.std(0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == segment_id].mean(0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segment).mean() >= 0.95
    assert (
        distances[range(len(rows)), segment.astype(int)].sum()
        <= (features**2).sum() / 2
    )
    assert (
        centroids[0, 2] == centroids[:, 2].min()
        and centroids[4, 2] == centroids[:, 2].max()
    )


def test_identical_customers_share_one_segment(spark, tmp_path):
    tables = {
        CALENDAR: [calendar_row(date(2021, 1, 4))],
        CUSTOMERS: [(key, key, "Ana") for key in range(3)],
        FACTS: [make_fact(key, customer=key, price=-1) for key in range(3)],
    }
    segments_df = customer_segments(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(segments_df, "sk_cliente", "segment") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_recommendations_are_complete_with_hit_rate_comparable_to_best_sellers(
    spark, sample_data
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    buyer_counts = Counter()
    recs_by_customer = defaultdict(list)
    for customer, product, held_out in query_duckdb(
        sample_data,
        f"""SELECT DISTINCT sk_cliente, sk_produto, year(data) = 2021
            FROM ({DEFINITIONS.statement("customer_sales")}) JOIN dim_produto USING (sk_produto)
            WHERE qtd_vendida > 0""",
    ):
        (test_items if held_out else train_items)[customer].add(product)
        buyer_counts.update([] if held_out else [product])
    for customer, _, product, score in collect_sorted_rows(
        product_recommendations(spark, sample_data)
    ):
        recs_by_customer[customer].append((product, score))
    assert recs_by_customer.keys() == train_items.keys()
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        baseline = [
            product for product in best_sellers if product not in train_items[customer]
        ][:10]
        recommended = {product for product, _ in recs}
        assert (
            len(recommended) == len(recs) == len(baseline)
            and not recommended & train_items[customer]
        )
        assert all(first[1] >= second[1] for first, second in pairwise(recs))
        hits += bool(recommended & test_items[customer])
        baseline_hits += bool(test_items[customer].intersection(baseline))
    assert hits >= 0.9 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, no_broadcast):
    rng = np.random.default_rng(3)
    purchased = {customer: set(rng.zipf(1.3, 4) % 40) for customer in range(1, 50)}
    purchased[0] = set(range(38))
    rows = [
        (c, int(p), int(p) % 3 + 1)
        for c, products in purchased.items()
        for p in products
    ]
    category_counts = {
        c: Counter(product % 3 for product in products)
        for c, products in purchased.items()
    }
    top_category = {
        c: max(zip(counts.values(), counts))[1] for c, counts in category_counts.items()
    }

    def purchase_rate(customers, product):
        return sum(product in purchased[customer] for customer in customers) / len(
            customers
        )

    expected = []
    for customer in purchased:
        peers = [
            other
            for other in purchased
            if top_category[other] == top_category[customer]
        ]
        scores = [
            PEER_WEIGHT * purchase_rate(peers, product)
            + (1 - PEER_WEIGHT) * purchase_rate(purchased, product)
            for product in set().union(*purchased.values()) - purchased[customer]
        ]
        top_scores = sorted(scores, reverse=True)[:5]
        expected += [
            (customer, rank, score) for rank, score in enumerate(top_scores, start=1)
        ]
    purchases_df = spark.createDataFrame(
        rows, "sk_cliente long, sk_produto long, category long"
    )
    actual = collect_sorted_rows(
        recommend(purchases_df, 5), "sk_cliente", "list_rank", "score"
    )
    assert_same_rows(actual, in_order(expected))


def count_correct_categories(spark, data_dir):
    """Count correct holdout predictions for the model and the per-brand majority-class baseline."""
    products = query_duckdb(
        data_dir,
        r"""SELECT id_produto, marca,
                   nullif(lower(regexp_replace(categoria, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
            FROM dim_produto ORDER BY 1""",
    )
    label_counts = defaultdict(Counter)
    to_predict = []
    for product, brand, label in products:
        if label is None or product % 5 == 0:
            to_predict.append((product, brand, label))
        else:
            for group in {brand, None}:
                label_counts[group][label] += 1
    rows = collect_sorted_rows(suggest_missing_category(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (product, label) for product, _, label in to_predict
    ]
    assert {row[2] for row in rows} <= label_counts[None].keys()
    majority_labels = {
        group: min(counts, key=lambda x: (-counts[x], x))
        for group, counts in label_counts.items()
    }
    baseline_correct = sum(
        label == majority_labels.get(brand, majority_labels[None])
        for _, brand, label in to_predict
    )
    return sum(actual == predicted for _, actual, predicted in rows), baseline_correct


def test_category_suggestions_outperform_brand_majority_baseline(spark, sample_data):
    model_correct, baseline_correct = count_correct_categories(spark, sample_data)
    assert model_correct > baseline_correct


def test_category_suggestions_are_robust_to_uninformative_names_and_prices(
    spark, sample_data, tmp_path
):
    sql = """SELECT * REPLACE (md5(sk_produto::VARCHAR) AS nome_produto,
                               (sk_produto * 7919 % 997)::DECIMAL(15, 2) AS preco_unitario)
             FROM dim_produto"""
    model_correct, baseline_correct = count_correct_categories(
        spark, copy_with_replaced_table(sample_data, tmp_path, PRODUCTS, sql)
    )
    assert model_correct >= baseline_correct


def test_category_suggestions_without_features_or_training_data(spark, tmp_path):
    to_predict = [(1, 1, "", " "), (2, 10, "Cabo", "Cabos")]
    data_dir = write_tables(tmp_path / "untrained", {PRODUCTS: to_predict})
    suggestions = collect_sorted_rows(suggest_missing_category(spark, data_dir))
    assert suggestions == [(1, None, None), (10, "cabos", None)]
    with_training_row = [*to_predict, (3, 3, "Monitor", " TELAS\t", None, Decimal(0))]
    data_dir = write_tables(tmp_path / "trained", {PRODUCTS: with_training_row})
    suggestions = collect_sorted_rows(suggest_missing_category(spark, data_dir))
    assert suggestions == [(1, None, "telas"), (10, "cabos", "telas")]


def assert_balanced(rows):
    """Assert that expected sales match the observed marginals and factor by store and period."""
    cells = pd.DataFrame(
        rows, columns=["store", "year", "month", "seen", "expected", "rating"]
    )
    cells["period"] = cells.year * 12 + cells.month
    for dimension in ("store", "period"):
        marginals = cells.groupby(dimension).sum()
        assert np.allclose(marginals.expected, marginals.seen, rtol=1e-9, atol=0)
    design_matrix = pd.get_dummies(cells[["store", "period"]].astype(str), dtype=float)
    log_expected = np.log(cells.expected)
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_expected)[0], log_expected
    )
    assert np.allclose(cells.rating, cells.seen / cells.expected)


def test_store_season_baseline_on_edge_case_data(spark, odd_data):
    rows = collect_sorted_rows(store_season_baseline(spark, odd_data))
    assert [row[:4] for row in rows] == query_duckdb(
        odd_data,
        """SELECT sk_loja, ano, mes, count(*)
           FROM fato_vendas JOIN dim_loja USING (sk_loja) JOIN dim_tempo USING (sk_tempo)
           GROUP BY ALL ORDER BY ALL""",
    )
    assert_balanced(rows)


def test_store_season_baseline_with_minimal_store_overlap(spark, tmp_path):
    days = [date(2021, month, 1) for month in range(1, 13)]
    counts = {(store, days[store]): 1 + store % 3 for store in range(10)}
    counts |= {(store, days[store + 1]): 6 for store in range(10)} | {(10, days[11]): 4}
    sales = [cell for cell, count in counts.items() for _ in range(count)]
    tables = {
        CALENDAR: map(calendar_row, days),
        STORES: [(store, store) for store in range(11)],
        FACTS: [
            make_fact(key, store=store, day=day)
            for key, (store, day) in enumerate(sales)
        ],
    }
    rows = collect_sorted_rows(
        store_season_baseline(spark, write_tables(tmp_path, tables))
    )
    assert_balanced(rows)
    assert [row[-1] for row in rows] == pytest.approx([1] * len(counts), rel=1e-8)


def test_price_elasticity_uses_within_product_variation(spark, tmp_path):
    sales = [(1, 4, 10), (1, 1, 20), (2, 40, 500), (2, 10, 1000), (3, 7, 5), (3, 9, 5)]
    tables = {
        PRODUCTS: [(key, key, "Cabo") for key in (1, 2, 3)],
        FACTS: [
            make_fact(key, product=p, sold=n, price=price)
            for key, (p, n, price) in enumerate(sales)
        ],
    }
    rows = collect_sorted_rows(price_elasticity(spark, write_tables(tmp_path, tables)))
    assert_same_rows(rows, [(None, 4, 2, -2.0)])


@pytest.mark.parametrize(
    "model",
    [
        customer_churn_model,
        customer_segments,
        demand_forecast,
        product_recommendations,
        return_risk_model,
        store_season_baseline,
        suggest_missing_category,
    ],
)
def test_models_handle_empty_mart(spark, empty_data, model):
    assert model(spark, empty_data).collect() == []
