"""Test the generic operators against reference results, including hot keys and extreme values."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.model import PRODUCTS
from starmart.operators.balancing import find_fixed_point
from starmart.operators.frequent import find_frequent_values
from starmart.operators.lookup import lookup, lookup_in_blocks
from starmart.operators.ordering import (
    block_id,
    exact_quantiles,
    first_per_key,
    number_in_blocks,
    number_rows,
    add_running_totals,
)
from starmart.operators.shaping import conform_to_schema, fingerprint
from tests.support import final_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return skewed facts (1/3 key 1, 1/3 null keys, some unmatched) and their dimension."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 5000 END AS key"
    dim_df = spark.range(4000).selectExpr("int(id) AS key", "id * 2 AS value")
    return spark.range(24_000).selectExpr("id", key_expr), dim_df


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, no_broadcast, how):
    fact_df, dim_df = skewed
    result_df = lookup(fact_df, dim_df, "key", spread_by="id", how=how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(
    skewed, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    result_df = lookup(*skewed, "key", spread_by="id")
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in final_plan(result_df)
    assert max(partition_sizes) < 1.6 * 24_000 / 8


def test_lookup_broadcasts_small_table(skewed):
    plan = final_plan(lookup(*skewed, "key", spread_by="id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_streaming_lookup_distributes_hot_key(
    spark, skewed, no_broadcast, setting, tmp_path
):
    setting("spark.sql.adaptive.enabled", "false")
    fact_df, dim_df = skewed
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    fact_df.write.parquet(landing_dir)
    stream_df = spark.readStream.schema(fact_df.schema).parquet(landing_dir)
    joined_df = lookup(stream_df, dim_df, "key", spread_by="id", how="inner")
    writer = joined_df.withColumn("task", F.spark_partition_id()).writeStream
    query = writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{output_dir}-state"
    )
    query.awaitTermination()
    result_df = spark.read.parquet(output_dir)
    assert collect_sorted_rows(result_df.drop("task")) == collect_sorted_rows(
        fact_df.join(dim_df, "key")
    )
    assert (
        max(
            size
            for _, size in result_df.filter("key = 1").groupBy("task").count().collect()
        )
        < 4000
    )


def test_lookup_in_blocks_matches_plain_joins_and_shuffles_once(
    spark, skewed, no_broadcast
):
    fact_df, dim_df = skewed
    fact_df = fact_df.selectExpr(
        "*", "id % 7 AS kind", "nullif(id DIV 1000, 3) AS block"
    )
    kinds_df = spark.createDataFrame(
        [(1, "a"), (2, None), (None, "c")], "kind long, label string"
    )
    result_df = lookup_in_blocks(fact_df, {"key": dim_df, "kind": kinds_df}, tasks=5)
    expected_df = fact_df.join(dim_df, "key", "left").join(kinds_df, "kind", "left")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_df, *result_df.columns
    )
    plan_above_union = final_plan(result_df).split("Union")[0]
    assert plan_above_union.count("Exchange") == 1
    assert result_df.select("block", F.spark_partition_id()).distinct().count() == 24


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 50 = 0, -1, id) AS id", "bigint(NULL) AS blank"
    )
    ((column, value, estimate, total),) = collect_sorted_rows(
        find_frequent_values(df, ["id", "blank"], 0.01)
    )
    assert (column, value, total) == ("id", -1, 300_000)
    assert estimate == pytest.approx(6000, abs=0.0003 * total)


def test_first_per_key_preserves_nulls_in_first_row(spark):
    df = spark.createDataFrame(
        [(5, 1, "b"), (2, 1, None), (9, 2, "c")], ["at", "key", "value"]
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], "at")) == [
        (1, 2, None),
        (2, 9, "c"),
    ]


@pytest.mark.parametrize("block_size", [0, 10**9])
def test_row_numbers_are_consecutive_across_full_bigint_range(spark, block_size):
    rng = random.Random(0)
    positions = {-(2**63), 2**63 - 1, *range(-20_000, 20_000, 7)}
    positions |= {rng.randrange(-(2**63), 2**63) for _ in range(500)}
    df = spark.createDataFrame(
        [(position,) for position in positions], "at long"
    ).repartition(5)
    expected = [
        (position, number)
        for number, position in enumerate(sorted(positions), start=11)
    ]
    assert collect_sorted_rows(number_rows(df, "at", "number", after=10)) == expected
    blocked_df = df.withColumn("block", block_id("at", block_size))
    sizes_df = blocked_df.groupBy("block").count().toDF("block", "size")
    numbered_df = number_in_blocks(blocked_df, "at", sizes_df, "number")
    assert collect_sorted_rows(numbered_df.selectExpr("at", "number + 10")) == expected


def test_running_totals_across_range_partitions_and_ties(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(key, 7 if key % 3 == 0 else key % 50) for key in range(900)]
    df = spark.createDataFrame(rows, "key int, value int")
    result_df = add_running_totals(
        df, [F.desc("value"), "key"], {"total": F.col("value")}
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(value for _, value in rows))
    assert collect_sorted_rows(result_df) == sorted(
        (*row, total, totals[-1]) for row, total in zip(rows, totals)
    )


@pytest.mark.parametrize("block_bits", [(), (3,), (2, 4)])
def test_exact_quantiles(spark, block_bits):
    rng = random.Random(1)
    groups = {
        n: sorted(rng.randrange(-300, 300) for _ in range(n)) for n in (1, 10, 999)
    }
    df = spark.createDataFrame(
        [(g, v) for g in groups for v in groups[g]], "g int, value int"
    )
    quantiles = {"median": Fraction(1, 2), "upper": Fraction(9, 10)}
    histogram_df = df.groupBy("g", "value").count()
    result_df = exact_quantiles(
        histogram_df, ["g"], "value", "count", quantiles, block_bits=block_bits
    )
    assert collect_sorted_rows(result_df) == [
        (
            size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("seed", range(20))
def test_balancing_converges_on_sparse_matrices(seed):
    rng = np.random.default_rng(seed)
    observed = (
        np.eye(35, 36) + np.eye(35, 36, 1) + (rng.random((35, 36)) < 0.002 * seed) > 0
    )
    counts = observed * np.ceil(rng.lognormal(3, 2, observed.shape))
    row_totals = counts.sum(1)
    col_totals = counts.sum(0)

    def update_factors(log_factors):
        factor_sums = observed @ np.exp(log_factors)
        loss = (
            row_totals @ np.log(factor_sums) - col_totals @ log_factors
        ) / row_totals.sum()
        return np.log(col_totals / ((row_totals / factor_sums) @ observed)), loss

    factors = np.exp(find_fixed_point(update_factors, np.zeros(36)))
    assert (row_totals / (observed @ factors)) @ observed * factors == pytest.approx(
        col_totals, rel=1e-9
    )


def test_conform_to_schema_adds_casts_and_drops_columns(spark):
    df = spark.sql("SELECT 1 AS sk_produto, 0.335 AS preco_unitario, 'x' AS extra")
    conformed_df = conform_to_schema(df, PRODUCTS)
    assert conformed_df.dtypes == list(PRODUCTS.types.items())
    assert [str(value) for value in conformed_df.first() if value] == ["1", "0.34"]


def test_fingerprint_ignores_order_but_not_content(spark):
    def fingerprint_rows(*rows):
        return fingerprint(spark.createDataFrame(rows, "a string, b string"))

    assert fingerprint_rows(("x", None), ("y", "z")) == fingerprint_rows(
        ("y", "z"), ("x", None)
    )
    assert fingerprint_rows(("x", None), ("y", "z")) != fingerprint_rows(
        (None, "x"), ("y", "z")
    )
