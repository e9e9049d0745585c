"""Test versioned tables, table maintenance and the shared scratch space."""

import shutil
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from starmart.model import CALENDAR, FACTS, Table
from starmart.plans.load.upkeep import (
    compact,
    schema_upgrade,
    list_unreferenced_folders,
    upgrade_layout,
    write_by_year,
)
from starmart.sources.filesystem import FileSystem
from starmart.sources.snapshots import (
    ConcurrentWriteError,
    Draft,
    MissingTableError,
    open_snapshot,
    shallow_clone,
)
from starmart.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    shared_root,
    run_concurrently,
)
from tests.support import query_duckdb, make_fact, final_plan, collect_sorted_rows

LEFT = Table("left", {"id": "bigint"})
RIGHT = Table("right", {"id": "bigint"})


def append_and_publish(snapshot, table, *range_args):
    draft = Draft(snapshot)
    draft.append(table, snapshot.spark.range(*range_args))
    return draft.publish()


def test_publish_is_atomic_and_readers_have_snapshot_isolation(spark, tmp_path):
    first_snapshot = append_and_publish(open_snapshot(spark, tmp_path), LEFT, 2)
    draft = Draft(first_snapshot)
    draft.replace(LEFT, first_snapshot.read(LEFT).selectExpr("id + 10 AS id"))
    draft.append(RIGHT, spark.range(1))
    assert open_snapshot(spark, tmp_path) == first_snapshot
    with pytest.raises(MissingTableError):
        first_snapshot.read(RIGHT)
    second_snapshot = draft.publish()
    assert open_snapshot(spark, tmp_path) == second_snapshot
    assert [
        collect_sorted_rows(snapshot.read(LEFT))
        for snapshot in (first_snapshot, second_snapshot)
    ] == [
        [(0,), (1,)],
        [(10,), (11,)],
    ]


def test_concurrent_write_is_rejected(spark, tmp_path):
    base = open_snapshot(spark, tmp_path)
    committed = append_and_publish(base, LEFT, 1)
    with pytest.raises(ConcurrentWriteError):
        append_and_publish(base, LEFT, 5)
    assert open_snapshot(spark, tmp_path) == committed
    assert len(list_unreferenced_folders(committed)) == 1


def test_shallow_clone_is_resumable_and_does_not_modify_source(spark, tmp_path):
    source = append_and_publish(open_snapshot(spark, tmp_path / "source"), LEFT, 2)
    append_and_publish(shallow_clone(source, [LEFT], tmp_path / "copy"), LEFT, 2, 3)
    assert shallow_clone(source, [LEFT], tmp_path / "copy").read(LEFT).count() == 3
    assert open_snapshot(spark, source.root) == source


def test_mart_is_relocatable(spark, tmp_path):
    append_and_publish(open_snapshot(spark, tmp_path / "here"), LEFT, 2)
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    files = open_snapshot(spark, tmp_path / "there").read(LEFT).inputFiles()
    assert files and all("/there/" in file for file in files)


def test_compaction_preserves_rows_and_partitions(spark, tmp_path):
    draft = Draft(
        append_and_publish(
            append_and_publish(open_snapshot(spark, tmp_path), LEFT, 2), LEFT, 2, 4
        )
    )
    draft.append(replace(LEFT, parts={"part": "'a'"}), spark.range(9, 10))
    compacted = compact(draft.publish(), "left")
    assert collect_sorted_rows(compacted.read(LEFT)) == [(0,), (1,), (2,), (3,), (9,)]
    assert (
        len(compacted.folders["left"]) == len(list_unreferenced_folders(compacted)) == 2
    )
    draft = Draft(compacted)
    draft.drop_parts(LEFT, "part", ["a"])
    assert draft.publish().read(LEFT).count() == 4


def test_schema_upgrade_is_idempotent(spark, odd_data, tmp_path):
    first_run = collect_sorted_rows(schema_upgrade(spark, odd_data, str(tmp_path)))
    upgraded = open_snapshot(spark, tmp_path)
    assert upgrade_layout(upgraded, CALENDAR) is upgraded
    assert (
        collect_sorted_rows(schema_upgrade(spark, odd_data, str(tmp_path))) == first_run
    )


def test_schema_upgrade_widens_types(spark, tmp_path):
    spark.sql("SELECT 7 AS id").write.parquet(str(tmp_path / "left.parquet"))
    stored_df = upgrade_layout(open_snapshot(spark, tmp_path), LEFT).read_as_stored(
        "left"
    )
    assert (stored_df.dtypes, collect_sorted_rows(stored_df)) == (
        [("id", "bigint")],
        [(7,)],
    )


def test_write_by_year_sorts_within_files_and_enables_partition_pruning(
    spark, empty_data, tmp_path
):
    facts = [
        make_fact(key, day=date(2019 + key % 3, 12 - key % 11, 1)) for key in range(200)
    ]
    partitioned_df = write_by_year(
        spark.createDataFrame(facts, FACTS.ddl), str(tmp_path / "facts")
    )
    days_per_file = query_duckdb(
        empty_data,
        f"""SELECT list(sk_tempo ORDER BY file_row_number)
            FROM '{tmp_path}/facts/ano=*/*.parquet' GROUP BY filename""",
    )
    assert len(days_per_file) >= 3 and all(
        days == sorted(days) for (days,) in days_per_file
    )
    assert "PartitionFilters: [isnotnull(ano" in final_plan(
        partitioned_df.filter("ano = 2020")
    )


def test_scratch_scope_cleans_up_only_data_materialized_within_it(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope():
        materialized = run_concurrently(
            spark, lambda label: materialize(outer_df, label), ["inner"]
        )
        inner_file = materialized["inner"].inputFiles()[0]
        assert materialized["inner"].count() == 1
    assert not FileSystem(spark, inner_file).exists(inner_file)
    assert outer_df.count() == 1


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///scratch/"}, sparkContext=context
    )
    assert shared_root(configured_session) == "hdfs:///scratch"
