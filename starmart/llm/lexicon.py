"""A lexicon of abusive terms learned from labelled texts, with fuzzy matching for misspellings."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import stored
from starmart.llm.hashing import splitmix64_mix, hash_strings
from starmart.llm.levenshtein import TermTries, find_fuzzy_matches
from starmart.llm.ragged import (
    as_lists,
    as_structs,
    bounds_from_segment_ids,
    segment_ids_from_bounds,
)
from starmart.llm.words import code_points, split_words
from starmart.llm.workers import annotate

WORD_CHAR_CLASS = r"[\p{L}\p{M}\p{N}]"
# Minimum word lengths for allowing one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)
DECAY_PER_EDIT = 0.85
# Priors: 1 in 1,000 words is an abusive term, and 90% of texts containing one are toxic.
PRIOR_ODDS, TERM_PRECISION = 1e-3, 0.9
MIN_CONFIDENCE = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Terms, each with a ``strength`` from 0 to 1 and a fuzzy match confidence (``trust``).

    ``ordinary`` is an allowlist of words from clean texts that resemble a term, such as "crown"
    for "clown".
    """

    terms: list[str]
    tries: TermTries
    strength: np.ndarray
    trust: np.ndarray
    ordinary: pa.Array

    @classmethod
    def of(
        cls, term_strengths: Mapping[str, float], allowlist: Sequence[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from lowercase terms, each with a fuzzy match confidence of 1."""
        terms = list(term_strengths)
        strengths = np.array(list(term_strengths.values()), float)
        allowlist_array = pa.array(allowlist, pa.large_string())
        return cls(
            terms, TermTries.of(terms), strengths, np.ones(len(terms)), allowlist_array
        )

    def near(self, words: pa.Array) -> np.ndarray:
        chars, bounds = code_points(words)
        max_edits = np.searchsorted(
            EDIT_LENGTH_THRESHOLDS, np.diff(bounds), side="right"
        )
        return find_fuzzy_matches(self.tries, chars, bounds, max_edits)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best term index and match strength. Strength is 0 if none matches."""
        word_ids, term_ids, distances = self.near(words)
        is_allowlisted = pc.is_in(words.take(word_ids), self.ordinary).to_numpy(
            zero_copy_only=False
        )
        confidence = np.where(
            distances > 0,
            self.trust[term_ids] * DECAY_PER_EDIT**distances * ~is_allowlisted,
            1,
        )
        strengths = self.strength[term_ids] * confidence
        strongest_first = np.argsort(-strengths, kind="stable")
        best = strongest_first[
            np.unique(word_ids[strongest_first], return_index=True)[1]
        ]
        best_terms = np.zeros(len(words), int)
        best_strengths = np.zeros(len(words))
        best_terms[word_ids[best]], best_strengths[word_ids[best]] = (
            term_ids[best],
            strengths[best],
        )
        return best_terms, best_strengths


def learn_lexicon(
    examples: DataFrame,
    seed_terms: Sequence[str],
    max_terms: int,
    max_allowlist_size: int,
) -> Lexicon:
    """Build a lexicon from ``seed_terms`` and the words that are predictive of ``label`` 1.

    A word's support is the number of distinct contexts around its first occurrence in each text,
    so duplicate texts and shared boilerplate count only once.
    """
    occurrences = annotate(
        examples,
        _extract_first_occurrences,
        "seen array<struct<word: string, context: int>>",
    )
    contexts = occurrences.select("label", F.inline("seen")).distinct()
    counts = F.expr("count_if(label = 1) AS toxic"), F.expr(
        "count_if(label = 0) AS clean"
    )
    vocabulary = stored(contexts.groupBy("word").agg(*counts), "vocabulary")
    seed_strengths = {term.lower(): 1.0 for term in seed_terms}
    lexicon = Lexicon.of(_select_toxic_terms(vocabulary, max_terms) | seed_strengths)
    return _calibrate_fuzzy_matches(lexicon, vocabulary, max_allowlist_size)


def _extract_first_occurrences(texts: pa.Array) -> pa.StructArray:
    words = split_words(pc.utf8_lower(texts), WORD_CHAR_CLASS)
    text_ids = segment_ids_from_bounds(words.bounds)
    hashes = hash_strings(words.distinct)[words.codes]
    first_positions = np.unique(
        text_ids * len(words.distinct) + words.codes, return_index=True
    )[1]
    prev_positions = np.maximum(
        first_positions - 1, words.bounds[text_ids[first_positions]]
    )
    next_positions = np.minimum(
        first_positions + 1, words.bounds[text_ids[first_positions] + 1] - 1
    )
    context_hashes = (
        splitmix64_mix(hashes[prev_positions]) + hashes[next_positions]
    ).astype(np.int32)
    word_strings = words.distinct.cast(pa.string()).take(words.codes[first_positions])
    occurrences = as_structs(word=word_strings, context=context_hashes)
    return as_structs(
        seen=as_lists(
            occurrences, bounds_from_segment_ids(text_ids[first_positions], len(texts))
        )
    )


def _select_toxic_terms(vocabulary: DataFrame, max_terms: int) -> dict[str, float]:
    """Map the top words to strengths: the posterior of being a term times the toxic usage rate."""
    toxic_count, clean_count = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    base_rate = ((toxic_count or 0) + 1) / ((toxic_count or 0) + (clean_count or 0) + 2)
    rate_given_term = base_rate + TERM_PRECISION * (1 - base_rate)
    log_odds = (
        math.log(PRIOR_ODDS)
        + F.col("toxic") * math.log(rate_given_term / base_rate)
        + F.col("clean") * math.log(1 - TERM_PRECISION)
    )
    posterior = 1 / (1 + F.exp(-log_odds))
    candidates = vocabulary.filter((F.col("toxic") > 1) & (posterior >= MIN_CONFIDENCE))
    ranked_terms = candidates.orderBy(log_odds.desc(), "word")
    strength = posterior * F.expr("toxic / (toxic + clean)")
    return dict(ranked_terms.limit(max_terms).select("word", strength).collect())


def _calibrate_fuzzy_matches(
    lexicon: Lexicon, vocabulary: DataFrame, max_allowlist_size: int
) -> Lexicon:
    """Estimate each term's fuzzy match confidence and allowlist variants found in clean texts.

    Confidence in unseen spellings is based on the share of observed ones absent from clean texts.
    """
    variants = vocabulary.select("word", "clean").mapInArrow(
        partial(_find_spelling_variants, lexicon), "word string, clean long, term long"
    )
    variants = stored(variants, "neighbours")
    confidence = lexicon.trust.copy()
    toxic_only_rate = F.expr("(1 + count_if(clean = 0)) / (1 + count(*))")
    for term_id, rate in (
        variants.filter("clean <= 2").groupBy("term").agg(toxic_only_rate).collect()
    ):
        confidence[term_id] = rate
    clean_variants = variants.filter("clean > 0").select("word", "clean").distinct()
    allowlist = (
        clean_variants.orderBy(F.desc("clean"), "word")
        .limit(max_allowlist_size)
        .toArrow()["word"]
    )
    return replace(
        lexicon,
        trust=confidence,
        ordinary=allowlist.combine_chunks().cast(pa.large_string()),
    )


def _find_spelling_variants(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_ids, term_ids, distances = lexicon.near(batch["word"])
        is_variant = ~np.isin(word_ids, word_ids[distances == 0])
        yield batch.take(word_ids[is_variant]).append_column(
            "term", pa.array(term_ids[is_variant])
        )
