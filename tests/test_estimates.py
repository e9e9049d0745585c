"""Test that the approximation and sampling jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import product
from statistics import mean

import pytest

from starmart.model import CALENDAR, FACTS, STORES
from starmart.plans.quality.audits import audit_sample
from starmart.plans.quality.deliveries import approx_heavy_ids
from starmart.plans.reports.periods import (
    CUSTOMER_SKETCHES,
    approx_unique_customers,
    unique_customers_from,
)
from starmart.plans.reports.products import TICKET_PERCENTILES, approx_ticket_quantiles
from starmart.sources.snapshots import open_snapshot
from tests.support import (
    DEFINITIONS,
    query_duckdb,
    calendar_row,
    make_fact,
    in_order,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["sample_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_are_within_five_percent(spark, folder, tmp_path):
    exact_rows = query_duckdb(
        folder,
        f"""SELECT grain, ano, mes, total_pedidos, clientes_unicos
            FROM ({DEFINITIONS.statement("calendar_rollup")})
            WHERE grain IN ('month', 'year', 'total')""",
    )
    rows = collect_sorted_rows(approx_unique_customers(spark, folder, str(tmp_path)))
    for estimated, exact in zip(rows, in_order(exact_rows), strict=True):
        assert estimated[:4] == exact[:4]
        assert estimated[4] == pytest.approx(exact[4], rel=0.05, abs=2)
    sketches_df = open_snapshot(spark, tmp_path).read(CUSTOMER_SKETCHES)
    assert collect_sorted_rows(
        unique_customers_from(sketches_df), "grain", "ano", "mes"
    ) == [r[:3] for r in rows]


def test_unique_customer_count_is_zero_when_all_keys_are_null(spark, tmp_path):
    tables = {
        CALENDAR: [calendar_row(date(2021, 1, 4))],
        FACTS: [make_fact(1, customer=None)],
    }
    estimates_df = approx_unique_customers(spark, write_tables(tmp_path, tables))
    assert (
        collect_sorted_rows(estimates_df, "total_pedidos", "clientes_unicos")
        == [(1, 0)] * 3
    )


def test_ticket_quantiles_are_within_rank_error_bound(spark, folder):
    tickets = dict(
        query_duckdb(
            folder,
            """SELECT categoria, list(receita_liquida ORDER BY receita_liquida)
               FROM fato_vendas JOIN dim_produto USING (sk_produto) GROUP BY ALL""",
        )
    )
    rows = collect_sorted_rows(approx_ticket_quantiles(spark, folder))
    assert [row[:2] for row in rows] == in_order(product(tickets, TICKET_PERCENTILES))
    for category, percentile, count, ticket in rows:
        values = tickets[category]
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(values, ticket) + 1
        max_rank = bisect_right(values, ticket)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_detects_heavy_hitters_and_excludes_infrequent_ids(spark, folder):
    ((total,),) = query_duckdb(folder, "SELECT count(*) FROM raw_vendas")
    counts = query_duckdb(
        folder,
        f"""SELECT name, id, count(*) FROM ({DEFINITIONS.statement("typed_sales")})
            UNPIVOT (id FOR name IN (id_cliente, id_produto, id_loja)) GROUP BY ALL""",
    )
    exact = {(name, natural_id): count for name, natural_id, count in counts}
    rows = collect_sorted_rows(approx_heavy_ids(spark, folder))
    assert {row[:2] for row in rows} >= {
        key for key, n in exact.items() if n >= 0.01 * total
    }
    for name, natural_id, estimate, record_count in rows:
        assert record_count == total and exact[name, natural_id] >= 0.005 * total
        assert estimate == pytest.approx(exact[name, natural_id], abs=0.001 * total)


def test_audit_sample_is_uniform_and_stratified_by_store(spark, sample_data):
    keys_by_store = dict(
        query_duckdb(
            sample_data,
            """SELECT sk_loja, list(sk_venda ORDER BY sk_venda)
               FROM fato_vendas JOIN dim_loja USING (sk_loja) GROUP BY ALL""",
        )
    )
    sample_ranks = defaultdict(dict)
    relative_positions = []
    for store, rank, count, key, _ in collect_sorted_rows(
        audit_sample(spark, sample_data)
    ):
        assert count == len(keys_by_store[store])
        sample_ranks[store][key] = rank
        relative_positions.append((keys_by_store[store].index(key) + 0.5) / count)
    for store, fact_keys in keys_by_store.items():
        assert list(sample_ranks[store].values()) == list(
            range(1, min(20, len(fact_keys)) + 1)
        )
    assert mean(relative_positions) == pytest.approx(0.5, abs=0.03)


def test_audit_sample_depends_on_seed_not_row_order(spark, tmp_path):
    facts = [make_fact(key) for key in range(100)]
    ordered_path = write_tables(tmp_path / "forward", {STORES: [(1, 1)], FACTS: facts})
    reversed_path = write_tables(
        tmp_path / "backward", {STORES: [(1, 1)], FACTS: facts[::-1]}
    )
    sample = collect_sorted_rows(audit_sample(spark, ordered_path))
    assert sample == collect_sorted_rows(audit_sample(spark, reversed_path))
    assert sample != collect_sorted_rows(audit_sample(spark, ordered_path, seed=1))
