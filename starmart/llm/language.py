"""Span-level language identification for mixed-language text.

A word's scripts determine its candidate languages, a character n-gram model scores each
candidate, and Viterbi decoding with a switch penalty assigns a language to every word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.ragged import (
    as_lists,
    as_structs,
    bounds_from_segment_ids,
    segment_ids_from_bounds,
    segment_reduce,
)
from starmart.llm.scripts import NO_LETTER, NUM_SCRIPTS, script_table
from starmart.llm.viterbi import viterbi_decode
from starmart.llm.words import Words, character_offsets, code_points, split_words
from starmart.llm.workers import BATCH_BYTES, annotate, prepare_workers, sanitized_text

UNDETERMINED = "und"
WORD_CHAR_CLASS = r"[\p{L}\p{M}]"
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# The model uses about 0.5 MB per language, and every task holds a copy.
MAX_LANGUAGES = 250
# A language is considered to use a script if the script exceeds this share of its letters.
MIN_SCRIPT_SHARE = 0.02
# Cap the per-word penalty for a candidate language so a name or code cannot start a new span.
MAX_MARGIN = 6.0

OUTPUT_SCHEMA = """lang_pred string, score double,
    spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of n-gram buckets and a mask of scripts used (``writes``)."""

    languages: list[str]
    log_probabilities: np.ndarray
    writes: np.ndarray

    @property
    def is_trained(self) -> bool:
        return bool(self.writes.any())


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 2_000
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using about ``examples_per_language`` full texts per language.

    Examples are sampled by text hash. Rows with a null ``lang`` or ``text`` contribute no features.
    If there are no other rows, the model predicts ``und`` for every text.
    """
    labelled_docs = docs.select("lang", "text").filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(doc_counts) or [UNDETERMINED]
    counts = np.zeros((len(languages), BUCKETS + NUM_SCRIPTS))
    if doc_counts:
        sample_rates = [
            examples_per_language / doc_counts[language] for language in languages
        ]
        feature_counts = _aggregate_feature_counts(
            labelled_docs, languages, sample_rates
        ).toArrow()
        counts.flat[feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
    ngram_counts = counts[:, :BUCKETS]
    script_counts = counts[:, BUCKETS:]
    ngram_counts[:, 0] = script_counts[:, NO_LETTER] = 0
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True).clip(min=1)
    return LanguageModel(
        languages,
        np.log(0.98 * frequencies + 0.02 / BUCKETS).astype(np.float32),
        script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each row, based only on its full ``text``.

    ``spans`` are contiguous code point ranges that cover the text, each labelled with a language.
    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name.
    ``score`` is the fraction of all letters that are both in those spans and in a script the
    language uses, multiplied by the model's confidence in those spans.

    Null texts and texts without letters get ``und``, a score of 0 and no spans. Rows are processed
    independently, including duplicates. Existing columns with the output names are overwritten.
    """
    batch_bytes = BATCH_BYTES * 4 // max(4, len(model.languages))
    return annotate(
        docs,
        partial(_identify_batch, model, switch_penalty),
        OUTPUT_SCHEMA,
        batch_bytes,
    )


def _aggregate_feature_counts(
    labelled_docs: DataFrame, languages: list[str], sample_rates: list[float]
) -> DataFrame:
    prepare_workers(labelled_docs.sparkSession)
    lang_id = F.array_position(F.lit(languages), F.col("lang")) - 1
    normalized_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    examples = labelled_docs.withColumn("language", lang_id).filter(
        normalized_hash < F.lit(sample_rates)[lang_id]
    )
    word = F.explode(
        F.regexp_extract_all(sanitized_text(), F.lit(f"{WORD_CHAR_CLASS}+"), 0)
    )
    vocabulary = (
        examples.select("language", word.alias("word"))
        .groupBy("language", "word")
        .count()
    )
    features = vocabulary.mapInArrow(_count_features, "feature long, count long")
    return features.groupBy("feature").agg(F.sum("count").alias("count"))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features, weighting words by sqrt(frequency) so repeated noise does not dominate."""
    for batch in batches:
        chars, bounds = _to_padded_code_points(batch["word"])
        word_ids = segment_ids_from_bounds(bounds)
        weights = np.sqrt(batch["count"].to_numpy()).round()[word_ids]
        lang_offsets = batch["language"].to_numpy()[word_ids] * (BUCKETS + NUM_SCRIPTS)
        features = [
            *_hash_ngrams(chars, bounds),
            BUCKETS + script_table()[chars].astype(int),
        ]
        counts = np.bincount(
            (lang_offsets + features).ravel(), np.tile(weights, len(features))
        )
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": feature_ids, "count": counts[feature_ids].astype(np.int64)}
        )


def _to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of lowercased words, padded with a space on each side."""
    lowercased = pc.utf8_lower(words.cast(pa.string()))
    return code_points(pc.binary_join_element_wise("", lowercased, "", " "))


def _hash_ngrams(chars: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the n-gram bucket at every position, or 0 if it overruns the word."""
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(chars))
    char_values = chars.astype(np.uint64)
    hashes = np.zeros(len(chars), np.uint64)
    for order in range(MAX_NGRAM_ORDER):
        hashes = (hashes + np.roll(char_values, -order)) * np.uint64(0x9E3779B97F4A7C15)
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64) * (
            remaining_chars > order
        )


def _score_words(model: LanguageModel, words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return scores and in-script letter counts per (language, word), and letter totals per word."""
    chars, bounds = _to_padded_code_points(words)
    ngram_buckets = list(_hash_ngrams(chars, bounds))
    scripts = script_table()[chars].astype(int)
    in_script_counts = np.array(
        [
            segment_reduce(np.add, script_mask[scripts], bounds)
            for script_mask in model.writes
        ]
    )
    is_candidate = in_script_counts == in_script_counts.max(axis=0)
    scores = np.full(in_script_counts.shape, -np.inf, np.float32)
    for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
        position_scores = sum(
            model.log_probabilities[lang_id][buckets] for buckets in ngram_buckets
        )
        np.copyto(
            scores[lang_id],
            segment_reduce(np.add, position_scores, bounds),
            where=is_candidate[lang_id],
        )
    scores = (scores - scores.max(axis=0)) / MAX_NGRAM_ORDER
    np.maximum(scores, -MAX_MARGIN, out=scores, where=is_candidate)
    return (
        scores,
        in_script_counts,
        segment_reduce(np.add, scripts != NO_LETTER, bounds),
    )


def _identify_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    words = split_words(texts, WORD_CHAR_CLASS)
    num_languages = len(model.languages)
    scores, in_script_counts, letter_counts = _score_words(model, words.distinct)
    scores, text_ids = scores.take(words.codes, axis=1), segment_ids_from_bounds(
        words.bounds
    )
    labels = viterbi_decode(scores, words.bounds, penalty)

    letters_by_lang = np.bincount(
        text_ids * num_languages + labels,
        letter_counts[words.codes],
        len(texts) * num_languages,
    )
    letters_by_lang = letters_by_lang.reshape(len(texts), num_languages)
    predicted_lang = letters_by_lang.argmax(axis=1)
    total_letters = letters_by_lang.sum(axis=1)
    is_predicted_lang = labels == predicted_lang[text_ids]
    matching_letters = segment_reduce(
        np.add, in_script_counts[labels, words.codes] * is_predicted_lang, words.bounds
    )
    logits = np.array(
        [
            segment_reduce(np.add, np.where(is_predicted_lang, row, 0), words.bounds)
            for row in scores
        ]
    )
    odds = np.exp(logits.astype(float) - logits.max(axis=0))
    confidence = odds[predicted_lang, np.arange(len(texts))] / odds.sum(axis=0)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    return as_structs(
        lang_pred=lang_names.take(
            np.where(total_letters > 0, predicted_lang, num_languages)
        ),
        score=confidence * matching_letters / total_letters.clip(min=1),
        spans=_build_spans(texts, words, labels, lang_names, total_letters > 0),
    )


def _build_spans(
    texts: pa.Array,
    words: Words,
    labels: np.ndarray,
    lang_names: pa.Array,
    has_letters: np.ndarray,
) -> pa.ListArray:
    switches = np.flatnonzero(np.diff(labels)) + 1
    first_words = np.union1d(switches, words.bounds[:-1][has_letters])
    first_words = first_words[has_letters[words.text_of(first_words)]]
    text_ids = words.text_of(first_words)
    starts = character_offsets(texts, text_ids, words.starts[first_words]) * (
        first_words != words.bounds[text_ids]
    )
    next_starts = np.roll(starts, -1)
    ends = np.where(
        next_starts > 0, next_starts, pc.utf8_length(texts).to_numpy()[text_ids]
    )
    spans = as_structs(
        start=starts, end=ends, lang=lang_names.take(labels[first_words])
    )
    return as_lists(spans, bounds_from_segment_ids(text_ids, len(texts)))
