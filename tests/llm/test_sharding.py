"""Tests for sharding: lookup table balance and stability, and write/read round trips."""

import zlib
from collections import Counter

import pytest

from starmart.llm.jobs import shard_documents
from starmart.llm.sharding import assign_shards, build_lookup_table
from tests.llm.samples import (
    make_conflicting_dataframe,
    row_multiset,
    edge_case_rows,
    write_corpus,
)


def test_lookup_table_is_balanced_and_stable_on_shard_removal():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {7})
    assert set(Counter(before).values()) == {65_537 // 50, 65_537 // 50 + 1}
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(range(shards), slots)


def test_rows_with_same_id_get_same_slot_and_shard(spark):
    rows = assign_shards(
        make_conflicting_dataframe(spark, edge_case_rows()), [3, 5, 8], slots=101
    ).collect()
    assert [row.shard for row in rows] == [
        build_lookup_table([8, 5, 3], 101)[row.slot] for row in rows
    ]
    id_slot_pairs = {(row.doc_id, row.slot) for row in rows if row.doc_id is not None}
    assert len(id_slot_pairs) == len(dict(id_slot_pairs)) and len(rows) == len(
        edge_case_rows()
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_sharding_round_trips_every_text(spark, tmp_path, rows):
    manifest_df = shard_documents(
        spark, write_corpus(tmp_path, rows), 4, str(tmp_path / "shards")
    )
    expected = (
        (doc_id, None if text is None else zlib.crc32(text.encode()))
        for doc_id, text, *_ in rows
    )
    assert row_multiset(manifest_df, "doc_id", "text_crc32") == Counter(expected)
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {
        f"shard={shard}" for (shard,) in row_multiset(manifest_df, "shard")
    }
