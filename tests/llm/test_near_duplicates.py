"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import frames, near_duplicates, sketch_join
from starmart.llm.jobs import jaccard_groups
from starmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmart.llm.parity_sketches import ShingleSets, Similarity, fold_sketches
from tests.llm.samples import (
    ascii_lower,
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import DEFINITIONS

STRICT_SIMILARITY = Similarity(3, Fraction(9, 10))


def shingles(text, width):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(row[1], similarity.words) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= similarity.threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees.update((i, j))
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    component_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def near_duplicate_rows():
    """Generate chain and star clusters near the thresholds, with varied text lengths and some boilerplate."""
    rng, texts = random.Random(0), []
    for length in (1, 3, 6, 11, 12, 20, 29, 45, 70, 100, 160, 400):
        variants = [
            generate_text(length, length).split()
            + generate_text(0, 40).split() * (length % 2)
        ]
        for _ in range(14):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randint(1, 1 + length // 40)):
                position = rng.choice([len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(2)] = [f"w{rng.randrange(5)}"]
            variants.append(words)
        texts += [*map(" ".join, variants), "\n".join(variants[0]).upper()]
    return make_document_rows(rng.sample(texts, len(texts)))


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [row[1] for row in near_duplicate_rows()[:60]]
    sketches = (
        ShingleSets.of(pa.array(texts), STRICT_SIMILARITY).bit_sketches().to_pylist()
    )
    for (left_text, left_sketch), (right_text, right_sketch) in combinations(
        zip(texts, sketches), 2
    ):
        distance = np.bitwise_count(
            np.bitwise_xor(*fold_sketches([left_sketch, right_sketch]))
        ).sum()
        assert distance <= len(shingles(left_text, 3) ^ shingles(right_text, 3))


def test_groups_match_brute_force(spark, tmp_path):
    pair_at_threshold = ["a b c d e f g h i j k", "a b c d e f g h i j k l"]
    rows = (
        near_duplicate_rows()
        + edge_case_rows()
        + list(enumerate(pair_at_threshold, start=900))
    )
    actual = row_multiset(jaccard_groups(spark, write_corpus(tmp_path, rows)))
    assert actual == Counter(
        row[:3] for row in brute_force_clusters(rows, STRICT_SIMILARITY)
    )
    assert (901, 10, 900) in actual


def test_sample_corpus_groups_match_sql_definition(spark, sample_data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'"
    )
    expected = connection.sql(DEFINITIONS.statement("jaccard_groups")).fetchall()
    assert row_multiset(jaccard_groups(spark, sample_data)) == Counter(expected)


@pytest.mark.parametrize("count_links", [False, True])
def test_small_blocks_and_shuffle_joins_do_not_change_results(
    spark, monkeypatch, no_broadcast, count_links
):
    monkeypatch.setattr(sketch_join, "BLOCK", 3)
    monkeypatch.setattr(frames, "MOST_BROADCAST_KEYS", 0)
    rows = near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        make_conflicting_dataframe(spark, rows), count_links=count_links
    )
    expected = (
        row[: len(groups_df.columns)]
        for row in brute_force_clusters(rows, Similarity())
    )
    assert row_multiset(groups_df) == Counter(expected)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def verify_and_count(pairs, *args, verify=sketch_join.verified):
        verified_df = verify(pairs, *args)
        pair_counts.append(verified_df.count())
        return verified_df

    for module in (sketch_join, near_duplicates):
        monkeypatch.setattr(module, "verified", verify_and_count)
    words = generate_text(0, 200).split()
    variants = (
        " ".join([*words[: i % 200], f"w{i}", *words[i % 200 :]]) for i in range(3000)
    )
    groups_df = find_near_duplicate_groups(
        make_dataframe(spark, make_document_rows(variants)), STRICT_SIMILARITY
    )
    assert row_multiset(groups_df, "component_id") == {(0,): 3000}
    assert 2999 <= sum(pair_counts) < 2 * 3000


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        (50, generate_text(7, 70) + " more"),
        (-1, generate_text(0, 80) + " more"),
    ]
    deduplicated_df = drop_near_duplicates(make_conflicting_dataframe(spark, rows))
    dropped = Counter(row[:2] for row in rows) - row_multiset(
        deduplicated_df, "doc_id", "text"
    )
    assert dropped == {
        (None, generate_text(7, 70)): 1,
        (11, generate_text(0, 80)): 1,
        (16, generate_text(5, 80)): 2,
    }
    assert deduplicated_df.columns == make_conflicting_dataframe(spark, rows).columns


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert jaccard_groups(spark, write_corpus(tmp_path, [])).collect() == []
