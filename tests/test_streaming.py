"""Test that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import pytest

from starmart.model import (
    RAW_SALES,
    Table,
)
from starmart.operators.merge import unseen
from starmart.plans.transform.facts import (
    build_key_maps,
    parse_sales,
    read_member_dimensions,
)
from starmart.sources.snapshots import open_snapshot
from starmart.streaming.loads import stream_fact_load
from starmart.workspace import materialize
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    count_plan_nodes,
    final_plan,
    capture_query_plans,
    collect_sorted_rows,
    write_table,
)

TABLES = generate_edge_case_tables(seed=2)


def make_landing_area(data_dir, streaming_table):
    """Write the static tables and return a function that adds a file to ``streaming_table``."""
    for table, rows in TABLES.items():
        if table is not streaming_table:
            write_table(data_dir / f"{table.name}.parquet", table, rows)
    landing_dir = data_dir / f"{streaming_table.name}.parquet"

    def write_next_file(rows):
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            streaming_table,
            rows,
        )

    return write_next_file


def test_batch_shuffles_only_referenced_existing_rows(spark, odd_data):
    mart = open_snapshot(spark, odd_data)
    batch_df = spark.createDataFrame(
        [(1, "", "", "3.0", "19", "x", "", "", "")], RAW_SALES.ddl
    )
    key_maps = build_key_maps(read_member_dimensions(mart), only_for=batch_df)
    assert [collect_sorted_rows(map_df) for map_df in key_maps.values()] == [
        [(3, 2)],
        [(19, 1)],
        [],
    ]

    new_df = unseen(
        materialize(spark.range(-1, 2), "batch"), spark.range(10**7), "id", few=True
    )
    assert collect_sorted_rows(new_df) == [
        (-1,)
    ] and "LeftSemi, BuildRight" in final_plan(new_df)


def test_backlog_is_scanned_once_without_id_prefiltering(
    spark, odd_data, tmp_path, no_broadcast
):
    def run_load():
        return stream_fact_load(spark, odd_data, str(tmp_path))

    plans = capture_query_plans(spark, run_load)
    assert count_plan_nodes(plans, "Scan ExistingRDD") == 1
    assert count_plan_nodes(plans, "FileScan .*dim_cliente") == 1
    assert count_plan_nodes(plans, "FileScan .*used-ids") == 0
    assert_matches_definition(run_load(), odd_data, "stream_fact_load")


def test_small_parsed_batch_prefilters_key_maps(spark, odd_data):
    # Synthetic records with a duplicate ID, an unparseable ID, and nulls.
    raw_ids = [("3.0", "19", "x"), ("3", None, None), (None, None, None)]
    records = [
        (position, "", "", *ids, "", "", "") for position, ids in enumerate(raw_ids)
    ]
    batch = parse_sales(spark.createDataFrame(records, RAW_SALES.ddl))
    key_maps = build_key_maps(
        read_member_dimensions(open_snapshot(spark, odd_data)), only_for=batch
    )
    assert batch.count == 3
    assert [collect_sorted_rows(map_df) for map_df in key_maps.values()] == [
        [(3, 2)],
        [(19, 1)],
        [],
    ]
