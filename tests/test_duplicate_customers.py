"""Test duplicate customer clustering against a brute-force pairwise comparison."""

import random
from datetime import date
from itertools import combinations

from starmart.model import CUSTOMERS
from starmart.operators.components import connected_components
from starmart.plans.quality.audits import duplicate_customer_clusters
from tests.support import query_duckdb, collect_sorted_rows, write_tables


def within_one_edit(left, right):
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) <= 1
    return any(left == right[:i] + right[i + 1 :] for i in range(len(right)))


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(folder):
    customers = query_duckdb(
        folder, "SELECT sk_cliente, nome_cliente, data_nascimento FROM dim_cliente"
    )
    candidates = [
        (key, "".join(name.lower().split()), dob) for key, name, dob in customers if dob
    ]
    candidates = [row for row in candidates if row[1] not in ("", "nãoinformado")]
    edges = [
        (key, other_key)
        for (key, name, dob), (other_key, other_name, other_dob) in combinations(
            candidates, 2
        )
        if dob == other_dob and within_one_edit(name, other_name)
    ]
    components = find_components((key for key, *_ in customers), edges)
    return sorted(
        (key, min(members), len(members)) for key, members in components.items()
    )


def test_sample_data_clusters_match_brute_force(spark, sample_data):
    expected = brute_force_clusters(sample_data)
    assert max(size for *_, size in expected) > 2
    assert (
        collect_sorted_rows(duplicate_customer_clusters(spark, sample_data)) == expected
    )


def test_edge_case_name_clusters_match_brute_force(spark, tmp_path):
    # The names and their typos are synthetic test data.
    rng = random.Random(5)
    names = ["".join(rng.choices("abC😀é ", k=rng.randrange(8))) for _ in range(260)]
    names += [
        "Não Informado",
        "NÃO\tINFORMADO",
        "Não Informada",
        " ",
        "z" * 2000,
        "z" * 2001,
    ] * 4
    birth_dates = [None, date(1900, 1, 1), date(1900, 1, 1), date(1990, 5, 5)]
    keys = rng.sample(range(-500, 500), len(names))
    customers = [
        (key, key, name, None, rng.choice(birth_dates))
        for key, name in zip(keys, names)
    ]
    folder = write_tables(tmp_path, {CUSTOMERS: customers})
    assert collect_sorted_rows(
        duplicate_customer_clusters(spark, folder)
    ) == brute_force_clusters(folder)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(1000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7001, 7000),
    ]
    components = find_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(members)) for node, members in components.items()
    )
