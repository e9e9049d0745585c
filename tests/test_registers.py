"""Test dimensions against hand-computed rows. All names and malformed values are synthetic."""

from decimal import Decimal

import pytest

from starmart.model import PRODUCTS, RAW_CUSTOMERS, RAW_PRODUCTS, RAW_STORES, STORES
from starmart.plans.extract.scans import csv_scan_products
from starmart.plans.load.dimensions import load_products, load_stores
from starmart.plans.transform.dimensions import (
    build_dim_customer,
    build_dim_location,
    build_dim_store,
)
from tests.hand_worked import write_exports
from tests.support import collect_as_strings, write_tables


@pytest.fixture(scope="module")
def mart(tmp_path_factory):
    tables = {
        STORES: [
            (5, 1, "A", "Bonito", "PE", "Brasil"),
            (2, 2, "B", "Bonito", "MS", "Brasil"),
            (9, 3, "C", "Bonito", "PE", "Brazil"),
            (7, 4, "D"),
            (8, 5, "E", "Não Informado", None, "Brasil"),
        ],
        PRODUCTS: [(4, 21, "Cabo", "Cabos", "Acme", Decimal(12))],
        RAW_CUSTOMERS: [
            (7, "9.0", "Ana", "M"),
            (2, "9", None, " f ", "2/1/1990"),
            (5, "3", "Davi", "x", "1990-02-30"),
            (8, "7.5", "Bia"),
        ],
        RAW_PRODUCTS: [
            (1, "30", None, None, None, "41.,9", "0.005"),
            (2, "21", "Cabo novo"),
            (3, "25", "Fax"),
        ],
        RAW_STORES: [
            (1, "Id Loja", "Cidade", "Estado", "Pais"),
            (4, " 7.0", " Natal ", None, " "),
            (6, "1", "Olinda", "PE", "Brasil"),
            (9, "7", "Recife", "PE", "Brasil"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("registers"), tables)


def test_customer_deduplication_keeps_first_record_even_with_nulls(spark, mart):
    assert sorted(collect_as_strings(build_dim_customer(spark, mart))) == [
        "1 9 Não Informado Feminino 1990-02-01",
        "2 3 Davi None None",
    ]


def test_dim_store_assigns_surrogate_keys_in_source_order_and_fills_defaults(
    spark, mart
):
    assert sorted(collect_as_strings(build_dim_store(spark, mart))) == [
        "1 7 Loja 7 - Natal Natal Não Informado Não Encontrado",
        "2 1 Loja 1 - Olinda Olinda PE Brasil",
    ]


def test_dim_location_deduplicates_by_city_and_state_keeping_first_store_country(
    spark, mart
):
    assert sorted(collect_as_strings(build_dim_location(spark, mart))) == [
        "1 Bonito MS None Brasil",
        "2 Bonito PE None Brasil",
        "3 Não Informado Não Informado None None",
    ]


def test_load_stores_assigns_next_surrogate_key_and_preserves_existing_rows(
    spark, mart
):
    stores_df = load_stores(spark, mart).orderBy("id_loja")
    assert collect_as_strings(stores_df, "sk_loja", "id_loja", "cidade") == [
        "5 1 Bonito",
        "2 2 Bonito",
        "9 3 Bonito",
        "7 4 None",
        "8 5 Não Informado",
        "10 7 Natal",
    ]


def test_load_products_cleans_new_prices_and_preserves_existing_rows(spark, mart):
    assert sorted(
        collect_as_strings(load_products(spark, mart).drop("categoria", "marca"))
    ) == [
        "4 21 Cabo 12.00 None",
        "5 30 Não Informado 41.90 0.01",
        "6 25 Fax None None",
    ]


def test_product_csv_scan_preserves_raw_values(spark, tmp_path):
    products_df = csv_scan_products(spark, write_exports(tmp_path)).orderBy("ordem")
    assert collect_as_strings(
        products_df, "id_produto", "preco_unit", "custo_unit"
    ) == [
        "10 100.,5 50.0",
        "20 2278.,8 1500",
        "30 10 invalido",
    ]
