"""Tests for quality rule statistics against brute force and the random forest on held-out labels."""

from collections import Counter

import numpy as np

from starmart.llm.jobs import quality_verdicts
from starmart.llm.quality import (
    calibrate_threshold,
    fit_quality_model,
    classify_quality,
    add_rule_statistics,
)
from tests.llm.samples import (
    LABELS,
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    read_rows,
    words_of,
    write_corpus,
)

RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 50 or 2 * len(repeated_positions) > len(words))


def test_rule_statistics_for_edge_cases_and_boundary_values(spark):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    boundary_texts = [
        make_unique_words(49),
        make_unique_words(50),
        "a " * 30 + make_unique_words(30),
        "a " * 31 + make_unique_words(30),
        "#a|b <>",
    ]
    rows = edge_case_rows() + make_document_rows(boundary_texts)
    docs = make_conflicting_dataframe(spark, rows)
    conflicting_labels_df = make_dataframe(
        spark, [(1, 1), (1, 0), (2, None), (None, 1)], LABELS
    )
    classified_df = classify_quality(
        docs, fit_quality_model(add_rule_statistics(docs), conflicting_labels_df)
    )
    expected = ((row[0], *expected_quality_metrics(row[1])) for row in rows)
    assert row_multiset(classified_df, "doc_id", *RULE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_random_forest_classifies_held_out_documents(spark, sample_data, tmp_path):
    docs = read_rows(sample_data)
    labels = read_rows(sample_data, "labels")
    classified_df = quality_verdicts(spark, write_corpus(tmp_path, docs, labels[::2]))
    rows_by_id = {row.doc_id: row for row in classified_df.collect()}
    assert [rows_by_id[doc[0]][1:7] for doc in docs] == [
        expected_quality_metrics(doc[1]) for doc in docs
    ]
    confusion_matrix = Counter(
        (quality, rows_by_id[doc_id].kept)
        for doc_id, quality, _ in labels[1::2]
        if not rows_by_id[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.15 * confusion_matrix[0, False]


def test_calibrated_threshold_is_midway_between_classes():
    good_histogram, bad_histogram = np.eye(11, dtype=int)[[3, 8]]
    assert calibrate_threshold(bad_histogram, good_histogram) == 0.6
    assert calibrate_threshold(0 * bad_histogram, good_histogram + bad_histogram) == 0.9


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert quality_verdicts(spark, write_corpus(tmp_path, [])).collect() == []
