"""Tests for sequence packing: lossless token ID round trips and packing efficiency."""

import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.grouping_ga import Island
from starmart.llm.jobs import packed_sequences
from starmart.llm.packing import SearchConfig, assemble_sequences, pack_pieces
from starmart.llm.pieces import tokenize_and_chunk
from tests.llm.samples import (
    make_conflicting_dataframe,
    row_multiset,
    edge_case_rows,
    read_rows,
    tokenizer_file,
    write_corpus,
)


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text, *_ in rows:
        token_ids = array(
            "I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece, start, token_ids[start : start + capacity]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_edge_case_rows(spark, name):
    pieces_df = tokenize_and_chunk(
        make_conflicting_dataframe(spark, edge_case_rows()),
        tokenizer_file(name),
        1,
        capacity=150,
    )
    actual = Counter()
    for row in assemble_sequences(
        pack_pieces(pieces_df, 150, SearchConfig(pool_size=500))
    ).collect():
        token_ids = array("I", row.ids)
        assert row.offsets[0] == 0 and len(token_ids) <= 150
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            actual[doc_id, *token_ids[start:end]] += 1
    expected = expected_pieces(edge_case_rows(), name, 150)
    assert actual == Counter((doc_id, *token_ids) for doc_id, *_, token_ids in expected)


def test_sequence_count_is_near_lower_bound(spark, small_data, tmp_path):
    rows = [*read_rows(small_data), (-1, "a " * 4095), (-2, "a " * 4096)]
    packed = packed_sequences(spark, write_corpus(tmp_path, rows)).collect()
    expected = expected_pieces(rows, "word_bpe_49k.json", 4096)
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece_key, len(token_ids), zlib.crc32(token_ids))
        for *piece_key, token_ids in expected
    )
    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 4096
        and len(sequence_lengths) < sequence_lengths.total() / 4096 + 2
    )


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_deterministic(spark):
    pieces_df = spark.range(300).selectExpr(
        "id doc_id", "0 piece", "250 + pmod(hash(id), 200) length"
    )
    lengths = np.array([row.length for row in pieces_df.collect()])
    (greedy,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    first_run, second_run = (
        row_multiset(pack_pieces(pieces_df.repartition(n_partitions), 1000))
        for n_partitions in (2, 3)
    )
    assert first_run == second_run and len({row[-2] for row in first_run}) < len(
        greedy.loads
    )


def test_crossover_assigns_every_item_within_capacity():
    rng = np.random.default_rng(0)
    island = Island(rng.integers(20, 71, 200), 100, rng)
    recipient, donor, *_ = island.founders(2)
    for _ in range(100):
        recipient, donor = donor, island.crossover(recipient, donor)
        assert donor.loads.sum() == island.lengths.sum()
        assert 0 < donor.loads.min() and donor.loads.max() <= 100


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert packed_sequences(spark, write_corpus(tmp_path, [])).collect() == []
