"""Tests for source mixing against a sequential weighted fair queuing reference."""

import heapq
import random
from collections import Counter

import pytest

from starmart.llm.jobs import source_mix, plan_standard_mix
from starmart.llm.mixing import (
    apply_mix,
    explode_copies,
    plan_mix,
    add_size_and_shuffle_key,
)
from tests.llm.samples import (
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    edge_case_rows,
    words_of,
    write_corpus,
)
from tests.support import final_plan

WEIGHTS = {"": 3, "B": 1, "a": 2, "é": 3, "￿": 1, "😀": 2, None: 3}


def skewed_source_rows():
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [1, 20, 8, 3, 4, 2, 9], k=600)
    return [
        (doc_id, "w " * rng.randrange(40), None, source)
        for doc_id, source in enumerate(sources)
    ]


def expected_source_targets(sizes):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        share = (1.5 * sizes.total() - sum(capped.values())) / sum(
            WEIGHTS[s] for s in uncapped
        )
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in uncapped if share * WEIGHTS[s] > 2 * sizes[s]
            }
        ):
            return capped | {source: share * WEIGHTS[source] for source in uncapped}
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_one_document(spark, tmp_path):
    docs = skewed_source_rows()
    sizes = Counter()
    sampled_sizes = Counter()
    mixed_df = source_mix(spark, write_corpus(tmp_path, docs))
    for row in (rows := mixed_df.collect()):
        assert (
            row.size == len(words_of(docs[row.doc_id][1]))
            and 0 <= row.taken <= 2 * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_source_targets(sizes)
    assert len(rows) == len(docs) and sampled_sizes.total() <= 1.5 * sizes.total()
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=39)
    assert "Python" not in final_plan(mixed_df)


def test_mix_matches_weighted_fair_queuing(spark, no_broadcast):
    sized_df = add_size_and_shuffle_key(
        make_dataframe(spark, skewed_source_rows()).filter("text != ''")
    )
    rows = (
        apply_mix(sized_df, plan_standard_mix(sized_df.repartition(5, "text")))
        .orderBy("ticket")
        .collect()
    )

    def iter_source_queue(source):
        cumulative_size = 0
        for row in [row for row in rows if row.source == source] * 2:
            if cumulative_size < row.target:
                cumulative_size += row.size
                yield cumulative_size / WEIGHTS[source], (
                    "" if source is None else f"+{source}"
                ), row

    remaining_budget = 1.5 * sum(row.size for row in rows)
    expected_copies = Counter()
    for *_, row in heapq.merge(*map(iter_source_queue, WEIGHTS)):
        remaining_budget -= row.size
        expected_copies[row.doc_id] += remaining_budget >= 0
    assert Counter({row.doc_id: row.copies for row in rows}) == expected_copies


def test_handles_edge_case_rows_and_drops_unweighted_source(spark):
    sized_df = add_size_and_shuffle_key(
        make_conflicting_dataframe(spark, edge_case_rows())
    )
    weights_df = spark.sql("VALUES ('web', 1), (NULL, 1), ('absent', 9)").toDF(
        "source", "weight"
    )
    mixed_df = explode_copies(
        apply_mix(
            sized_df, plan_mix(sized_df, weights_df, budget_share=5, most_passes=3)
        )
    )
    weighted_rows = [row[:2] for row in edge_case_rows() if row[3] != "news"]
    assert row_multiset(mixed_df, "doc_id", "text") == Counter(3 * weighted_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_zero_targets(spark, tmp_path, rows):
    mixed_df = source_mix(spark, write_corpus(tmp_path, rows))
    assert row_multiset(mixed_df, "doc_id", "target", "taken") == {
        (row[0], 0, 0): 1 for row in rows
    }
