"""Tests for the vectorized array helpers against pure Python reference implementations."""

from itertools import product

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.levenshtein import TermTries, find_fuzzy_matches
from starmart.llm.ragged import bounds_from_lengths
from starmart.llm.viterbi import viterbi_decode
from starmart.llm.words import (
    NON_WHITESPACE,
    character_offsets,
    code_points,
    split_words,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@deterministic_settings
@given(
    st.lists(st.text(" \n\x1c aé中😀.,")), st.sampled_from([NON_WHITESPACE, r"\p{L}"])
)
def test_words_and_offsets_match_regex(texts, char_class):
    batch = pa.array(["sliced off", *texts])[1:]
    words = split_words(batch, char_class)
    text_indices = words.text_of(np.arange(len(words.codes)))
    offsets = character_offsets(batch, text_indices, words.starts)
    assert list(
        zip(text_indices, offsets, words.distinct.take(words.codes).to_pylist())
    ) == [
        (text_index, match.start(), match[0])
        for text_index, content in enumerate(texts)
        for match in regex.finditer(f"{char_class}+", content)
    ]


@deterministic_settings
@given(
    st.lists(st.text("abé", min_size=1, max_size=7), unique=True),
    st.lists(st.tuples(st.text("abé", max_size=8), st.integers(0, 2))),
)
def test_fuzzy_matching_finds_exactly_the_terms_within_max_edits(terms, queries):
    codepoints, bounds = code_points(
        pa.array([word for word, _ in queries], pa.string())
    )
    edit_limits = np.array([max_edits for _, max_edits in queries])
    matches = find_fuzzy_matches(TermTries.of(terms), codepoints, bounds, edit_limits)
    assert sorted(matches.T.tolist()) == [
        [query_index, term_index, edit_distance(word, term)]
        for query_index, (word, max_edits) in enumerate(queries)
        for term_index, term in enumerate(terms)
        if edit_distance(word, term) <= max_edits
    ]


def test_fuzzy_matching_allows_two_edits_at_any_position():
    def generate_single_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            prefix + inserted + suffix[n_deleted:]
            for prefix, suffix in splits
            for inserted, n_deleted in edit_ops
        }

    edit_ops = [("x", 0), ("x", 1), ("", 1)]
    words = sorted(
        {
            edited_twice
            for edited_once in generate_single_edits("numbskull")
            for edited_twice in generate_single_edits(edited_once)
        }
    )
    tries = TermTries.of(["dolt", "numbskull"])
    edit_limits = np.full(len(words), 2)
    matches = find_fuzzy_matches(
        tries, *code_points(pa.array(words)), edit_limits
    ).T.tolist()
    assert matches == [
        [i, 1, edit_distance(word, "numbskull")] for i, word in enumerate(words)
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 6), max_size=4), st.integers(0, 5), st.integers(0, 999))
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    bounds = bounds_from_lengths(np.array(lengths, int))
    scores = (
        np.random.default_rng(seed).integers(-6, 1, (3, bounds[-1])).astype(np.float32)
    )
    scores[1, ::3] = -np.inf
    labels = viterbi_decode(scores, bounds, penalty)
    for start, end in zip(bounds, bounds[1:]):
        paths = [labels[start:end], *product(range(3), repeat=end - start)]
        path_scores = [
            scores[list(path), range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        assert path_scores[0] == max(path_scores)
