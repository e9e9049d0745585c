"""Quality filtering with standard heuristic text statistics and an isolation forest over them."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import get_unanimous_labels
from starmart.llm.frames import stored
from starmart.llm.isolation_forest import IsolationForest, fit_isolation_forest
from starmart.llm.ragged import as_structs, segment_ids_from_bounds, segment_reduce
from starmart.llm.words import (
    NON_WHITESPACE,
    Words,
    class_table,
    code_points,
    split_words,
)
from starmart.llm.workers import annotate, prepare_workers
from starmart.workspace import scratch_scope

# Character classes counted within words.
CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"[\p{L}\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{N}",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *CHAR_COUNT_PATTERNS,
    "n_short_words",
    "n_letterless_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Model features as (numerator, denominator): ratios in [0, 1] that are independent of text length.
FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
RESOLUTION = 0.01
SCORE_STEPS = 1_000
UNCALIBRATED_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Documents with an anomaly score of ``threshold`` or more are rejected."""

    forest: IsolationForest
    threshold: float


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed on each full ``text``, and ``base_failed``.

    Text is split into words on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated word
    trigram. ``base_failed`` flags texts with fewer than 50 words or more than half repeated.

    A null or empty text gets all zeros and fails. Rows are processed independently, including
    duplicates. Existing columns with the same names are overwritten.
    """
    return annotate(docs, _compute_statistics, _STATISTICS_SCHEMA).withColumn(
        "base_failed", F.expr(BASE_FAILED_SQL)
    )


@scratch_scope()
def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 20_000,
    trees: int = 100,
    seed: int = 0,
) -> QualityModel:
    """Fit a forest on up to ``most_examples`` good documents and calibrate it on all labelled rows.

    The forest is trained only on rows with ``quality`` 1, because low-quality documents form
    clusters large enough to look like inliers. The threshold minimizes classification errors. Rows
    that fail the base rules or have null or conflicting labels are excluded. With fewer than two
    good rows there is no baseline for anomalies, so the model rejects nothing.
    """
    prepare_workers(statistics.sparkSession)
    passing = statistics.where("NOT base_failed").select("doc_id", *STATISTICS)
    labelled = stored(
        passing.join(get_unanimous_labels(labels, "quality"), "doc_id"), "labelled"
    )
    good_docs = labelled.where("label = 1").orderBy(
        F.xxhash64("doc_id", F.lit(seed)), *STATISTICS
    )
    features = _build_features(
        good_docs.limit(most_examples).toArrow().to_struct_array().combine_chunks()
    )
    forest = fit_isolation_forest(features, trees, RESOLUTION, seed)
    if len(features) < 2:
        return QualityModel(forest, np.inf)
    score_bin = F.floor(_anomaly_score(forest) * SCORE_STEPS)
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for label, bin_idx, count in (
        labelled.select("label", score_bin).groupBy(1, 2).count().collect()
    ):
        histogram[label, bin_idx] = count
    return QualityModel(forest, calibrate_threshold(*histogram))


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``add_rule_statistics`` columns, an ``anomaly`` score in [0, 1], and ``kept``.

    A text is kept if it passes the base rules and is not anomalous.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        counts = _compute_statistics(texts)
        scores = model.forest.scores(_build_features(counts))
        return as_structs(**dict(zip(STATISTICS, counts.flatten())), anomaly=scores)

    return _with_quality_flags(
        annotate(docs, score_texts, f"{_STATISTICS_SCHEMA}, anomaly double"), model
    )


def classify_from_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Classify documents from stored ``add_rule_statistics`` output, without rereading the text."""
    prepare_workers(statistics.sparkSession)
    return _with_quality_flags(
        statistics.withColumn("anomaly", _anomaly_score(model.forest)), model
    )


def calibrate_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the median error-minimizing threshold, given score histograms of bad and good rows.

    With no bad rows, return the lowest threshold at or above ``UNCALIBRATED_THRESHOLD`` that keeps
    all good rows.
    """
    false_accepts = np.concatenate(([0], np.cumsum(bad_counts)))
    false_rejects = good_counts.sum() - np.concatenate(([0], np.cumsum(good_counts)))
    errors = false_accepts + false_rejects
    thresholds = np.flatnonzero(errors == errors.min()) / (len(good_counts) - 1)
    return float(
        thresholds[len(thresholds) // 2]
        if bad_counts.any()
        else max(thresholds[0], UNCALIBRATED_THRESHOLD)
    )


def _with_quality_flags(scored: DataFrame, model: QualityModel) -> DataFrame:
    base_failed = F.expr(BASE_FAILED_SQL)
    is_inlier = F.col("anomaly") < model.threshold
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & is_inlier}
    )


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            counts[numerator] / counts[denominator].clip(min=1)
            for numerator, denominator in FEATURES
        ]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly_udf(statistics: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_build_features(statistics)))

    return anomaly_udf(F.struct(*STATISTICS))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, NON_WHITESPACE)
    char_codes, bounds = code_points(words.distinct)
    per_word = {"word_chars": np.diff(bounds)}
    for name, pattern in CHAR_COUNT_PATTERNS.items():
        per_word[name] = segment_reduce(
            np.add, class_table(pattern)[char_codes], bounds
        )
    per_word["n_short_words"] = (per_word["n_letters"] > 0) & (
        per_word["word_chars"] <= 3
    )
    per_word["n_letterless_words"] = per_word["n_letters"] == 0
    n_lines, n_distinct_lines = _count_lines(texts)
    return as_structs(
        n_words=words.counts,
        **{
            name: segment_reduce(np.add, n[words.codes], words.bounds)
            for name, n in per_word.items()
        },
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), NON_WHITESPACE)
    line_codes = pc.dictionary_encode(
        lines.flatten().filter(has_word)
    ).indices.to_numpy()
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    deduped_text_idx = np.unique(text_idx << 32 | line_codes) >> 32
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        deduped_text_idx, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    N-grams are extended one word at a time, pruning those that do not repeat within their text.
    """
    text_idx = segment_ids_from_bounds(words.bounds)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_idx[starts]
    for offset in range(3):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(text_idx), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return segment_reduce(np.add, covered, words.bounds)
