"""Toxicity scoring from lexicon hits, including misspellings, weighted by their context."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import get_unanimous_labels
from starmart.llm.frames import stored
from starmart.llm.lexicon import WORD_CHAR_CLASS, Lexicon, learn_lexicon
from starmart.llm.ragged import (
    as_lists,
    as_structs,
    bounds_from_segment_ids,
    segment_reduce,
)
from starmart.llm.words import Words, split_words, utf8_bytes
from starmart.llm.workers import annotate
from starmart.workspace import scratch_scope

OUTPUT_SCHEMA = """n_words long, evidence double, hits array<struct<
    position: long, word: string, term: string, quoted: boolean, weight: double>>"""

# Feature SQL expressions and their prior coefficients, which are used as is without labels.
PRIOR_COEFFICIENTS = {"1D": -3.0, "log1p(evidence)": 4.5, "log1p(n_words / 100)": -0.5}
PRIOR_PRECISION = 1.0


@dataclass(frozen=True)
class ContextWeighting:
    """Weight multipliers for a hit, based on the ``window`` words on either side of it."""

    window: int = 6
    quoted: float = 0.2
    aimed: float = 1.5
    clustered: float = 1.25
    # Words that introduce reported speech, in English, German, French and Spanish.
    reporting: Sequence[str] = (
        *(
            "said",
            "says",
            "wrote",
            "called",
            "quoted",
            "shouted",
            "word",
            "term",
            "slur",
        ),
        *(
            "sagte",
            "schrieb",
            "nannte",
            "dit",
            "écrit",
            "traité",
            "dijo",
            "escribió",
            "llamó",
        ),
    )
    # Words that address the reader, in the same languages.
    addressing: Sequence[str] = (
        *("you", "your", "yourself", "bist", "dich", "dein"),
        *("toi", "vous", "tú", "eres", "usted"),
    )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    context: ContextWeighting = ContextWeighting()
    coefficients: Sequence[float] = tuple(PRIOR_COEFFICIENTS.values())


@scratch_scope()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = (),
    context: ContextWeighting = ContextWeighting(),
    most_examples: int = 30_000,
    most_terms: int = 1_000,
    most_ordinary: int = 100_000,
) -> ToxicityModel:
    """Fit a lexicon and a logistic regression on up to ``most_examples`` labelled documents.

    Examples are sampled by a hash of ``doc_id`` and deduplicated to one text per id. Null and
    conflicting values of ``labels.toxic`` are ignored. The model holds at most ``most_terms`` learned
    terms and ``most_ordinary`` benign near matches. Without labels it uses only ``seed_terms``.
    """
    sampled_labels = (
        get_unanimous_labels(labels, "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = stored(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "examples"
    )
    lexicon = learn_lexicon(examples, seed_terms, most_terms, most_ordinary)
    annotated_df = find_terms(examples, lexicon, context)
    training_data = (
        annotated_df.selectExpr("doc_id", "label", *PRIOR_COEFFICIENTS)
        .toArrow()
        .sort_by("doc_id")
    )
    _, targets, *features = (column.to_numpy() for column in training_data.columns)
    return ToxicityModel(
        lexicon, context, _fit_logistic_regression(np.column_stack(features), targets)
    )


def find_terms(
    docs: DataFrame, lexicon: Lexicon, context: ContextWeighting = ContextWeighting()
) -> DataFrame:
    """Add ``n_words``, the lexicon ``hits`` in ``text``, and their total weight as ``evidence``."""
    return annotate(docs, partial(_find_hits, lexicon, context), OUTPUT_SCHEMA)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted`` (1 if score >= 0.5).

    The ``find_terms`` columns are included to explain the score. Null or empty texts get no hits
    and a low score. Rows are processed independently, including duplicates. Existing columns with
    the same names as the output columns are overwritten.
    """
    log_odds = sum(
        F.expr(feature) * coef
        for feature, coef in zip(PRIOR_COEFFICIENTS, model.coefficients)
    )
    annotated_df = find_terms(docs, model.lexicon, model.context)
    scored_df = annotated_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> list[float]:
    """Fit the coefficients with damped Newton steps and L2 regularization toward their priors."""
    prior = np.array(list(PRIOR_COEFFICIENTS.values()))
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (targets - probabilities) - PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + PRIOR_PRECISION * np.eye(len(prior)), gradient)
        coefficients += step / max(1.0, np.linalg.norm(step))
    return coefficients.tolist()


def _find_hits(
    lexicon: Lexicon, context: ContextWeighting, texts: pa.Array
) -> pa.StructArray:
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    words = split_words(texts, WORD_CHAR_CLASS)
    terms, strengths = lexicon.match(words.distinct)
    hit_idx = np.flatnonzero(strengths[words.codes])
    hit_codes = words.codes[hit_idx]
    text_idx = words.text_of(hit_idx)
    window_start = np.maximum(hit_idx - context.window, words.bounds[text_idx])
    window_end = np.minimum(hit_idx + context.window + 1, words.bounds[text_idx + 1])

    is_reported = (
        _count_between(
            _find_word_positions(words, context.reporting), window_start, hit_idx
        )
        > 0
    )
    is_quoted = is_reported | _in_quotes(texts, text_idx, words.starts[hit_idx])
    is_targeted = (
        _count_between(
            _find_word_positions(words, context.addressing), window_start, window_end
        )
        > 0
    )
    is_clustered = _count_between(hit_idx, window_start, window_end) > 1
    multiplier = context.aimed**is_targeted * context.clustered**is_clustered
    weight = strengths[hit_codes] * np.where(is_quoted, context.quoted, multiplier)

    bounds = bounds_from_segment_ids(text_idx, len(texts))
    hits = as_structs(
        position=hit_idx - words.bounds[text_idx],
        word=words.distinct.take(hit_codes).cast(pa.string()),
        term=pa.array(lexicon.terms, pa.string()).take(terms[hit_codes]),
        quoted=is_quoted,
        weight=weight,
    )
    evidence = segment_reduce(np.add, weight, bounds)
    return as_structs(
        n_words=words.counts, evidence=evidence, hits=as_lists(hits, bounds)
    )


def _find_word_positions(words: Words, keywords: Sequence[str]) -> np.ndarray:
    is_keyword = pc.is_in(words.distinct, pa.array(keywords, words.distinct.type))
    return np.flatnonzero(is_keyword.to_numpy(zero_copy_only=False)[words.codes])


def _count_between(
    positions: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, end) - np.searchsorted(positions, start)


def _in_quotes(
    texts: pa.Array, text_idx: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Return whether each byte offset is between an opening and a closing quote in its text."""
    data, bounds = utf8_bytes(texts)
    quote_offsets = np.flatnonzero(data == ord('"'))
    is_open = _count_between(quote_offsets, bounds[text_idx], byte_offsets) % 2 == 1
    return is_open & (
        _count_between(quote_offsets, byte_offsets, bounds[text_idx + 1]) > 0
    )
