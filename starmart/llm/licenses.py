"""License detection using an exact containment join between text blocks and notice templates.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Tokens are word bigrams, so scattered words do not match a notice. Token ids are assigned
in ascending order of corpus frequency, which makes prefixes selective and prunes almost every
block in the task that reads it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import materialize_with_row_keys
from starmart.llm.license_templates import PHRASES, TEMPLATES, Template
from starmart.llm.ragged import (
    as_lists,
    as_structs,
    bounds_from_segment_ids,
    segment_reduce,
    ranges,
)
from starmart.llm.words import Words, split_words
from starmart.llm.workers import (
    annotate,
    prepare_workers,
    iter_batch_slices,
    sanitized_text,
)

WORD_CHAR_CLASS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
THRESHOLD = Fraction(4, 5)
# Limit the total size because the templates are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

type Token = tuple[str, str]

_SCAN_SCHEMA = """n_words long, n_base long, first_word long, last_word long, named array<string>,
    blocks array<struct<start: long, stride: long, tokens: array<long>>>"""


class _EncodedTemplate(NamedTuple):
    """A template's sorted token ids (``wanted``) and minimum overlap for a match (``needed``)."""

    template: int
    label: str
    family: str
    stride: int
    needed: int
    wanted: list[int]

    @property
    def prefix(self) -> list[int]:
        return self.wanted[: len(self.wanted) - self.needed + 1]


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: Fraction = THRESHOLD,
) -> DataFrame:
    """Return all blocks of ``text`` with at least ``threshold`` of a template's distinct tokens.

    A template's ``stride`` is the smallest power of two greater than its token count. Blocks start
    at each multiple of the stride and are two strides long, so a notice always fits in one block
    regardless of line wrapping. ``start`` is a zero-based word offset, and ``template`` is an index
    into ``templates``.
    """
    scanned_docs, notices = _scan_documents(docs, templates, threshold, {})
    matches = _prefix_filter_join(scanned_docs, notices)
    return matches.select(
        "doc_id", "start", "stride", "template", "label", "containment"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: Fraction = THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per input row with the licenses named or quoted anywhere in its ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    ``n_base`` counts occurrences of ``phrases``, ``first_word`` and ``last_word`` are the positions
    of the first and last occurrence, and ``base_labels`` lists their labels. ``labels`` adds those
    from ``find_matching_blocks``, unless a template of the same family has a better match nearby;
    ties keep both. ``score`` is the highest containment of any match, or 0 if there is none.

    Null or empty texts yield zero words, null positions and empty label lists. Duplicate rows and
    null ids are processed normally. Only ``doc_id`` and ``text`` are read.
    """
    scanned_docs, notices = _scan_documents(docs, templates, threshold, phrases)
    radius = 2 * max((notice.stride for notice in notices), default=0)
    family_window = (
        Window.partitionBy("row_key", "family")
        .orderBy("start")
        .rangeBetween(-radius, radius)
    )
    match_score = F.struct("containment", "overlap")
    best_matches = (
        _prefix_filter_join(scanned_docs, notices)
        .withColumn("best", match_score == F.max(match_score).over(family_window))
        .where("best")
    )
    notice_labels = best_matches.groupBy("row_key").agg(
        F.collect_set("label").alias("quoted"), F.max("containment").alias("score")
    )
    return scanned_docs.join(notice_labels, "row_key", "left").selectExpr(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(named, ',') AS base_labels",
        "array_join(sort_array(array_union(named, coalesce(quoted, array()))), ',') AS labels",
        "coalesce(score, 0D) AS score",
    )


def _scan_documents(
    docs: DataFrame,
    templates: Sequence[Template],
    threshold: Fraction,
    phrases: Mapping[str, str],
) -> tuple[DataFrame, list[_EncodedTemplate]]:
    template_tokens = [
        list(pairwise(_to_word_list(template.text))) for template in templates
    ]
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if not all(template_tokens) or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need two words each, and {MAX_TEMPLATE_WORDS} at most in all"
        )
    vocabulary = _sort_by_frequency(docs, sorted(set().union(*template_tokens)))
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    notices = []
    for template_id, ((label, family, _), tokens) in enumerate(
        zip(templates, template_tokens)
    ):
        token_ids = sorted({token_to_id[token] for token in tokens})
        stride = 1 << len(tokens).bit_length()
        min_overlap = math.ceil(threshold * len(token_ids))
        notices.append(
            _EncodedTemplate(template_id, label, family, stride, min_overlap, token_ids)
        )
    kernel = partial(_scan_texts, vocabulary, notices, phrases)
    scanned_docs = annotate(docs.select("doc_id", "text"), kernel, _SCAN_SCHEMA).drop(
        "text"
    )
    return materialize_with_row_keys(scanned_docs, "scanned"), notices


def _sort_by_frequency(docs: DataFrame, vocabulary: list[Token]) -> list[Token]:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for (texts,) in batches:
            for batch_slice in iter_batch_slices(texts):
                token_ids = _lookup_token_ids(
                    _split_lowercase_words(texts[batch_slice]), vocabulary
                )
                counts += np.bincount(token_ids[token_ids >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition_tokens, "token long, uses long"
    )
    frequencies = {
        vocabulary[token_id]: n
        for token_id, n in partial_counts.groupBy("token").sum("uses").collect()
    }
    return sorted(vocabulary, key=lambda token: frequencies.get(token, 0))


def _prefix_filter_join(
    scanned_docs: DataFrame, notices: list[_EncodedTemplate]
) -> DataFrame:
    """Join on prefix tokens, filter by length and position, and verify each pair once."""
    templates = scanned_docs.sparkSession.createDataFrame(
        pa.table(
            [list(field) for field in zip(*notices)] or [[]] * 6,
            list(_EncodedTemplate._fields),
        ),
        "template long, label string, family string, stride long, needed long, wanted array<long>",
    )
    prefix_token = F.expr(
        "explode(slice(wanted, 1, int(size(wanted) - needed + 1))) AS token"
    )
    prefix_index = templates.select("template", "stride", "needed", prefix_token)
    blocks = scanned_docs.select("row_key", "doc_id", F.inline("blocks"))
    candidates = (
        blocks.select("*", F.posexplode("tokens").alias("position", "token"))
        .join(F.broadcast(prefix_index), ["stride", "token"])
        .where("size(tokens) >= needed")
        .where("size(tokens) - position >= needed")
    )
    return (
        candidates.join(F.broadcast(templates.drop("stride", "needed")), "template")
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
        .where("size(shared) >= needed AND token = array_min(shared)")
        .selectExpr(
            "*", "size(shared) AS overlap", "size(shared) / size(wanted) AS containment"
        )
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), WORD_CHAR_CLASS)


def _to_word_list(text: str) -> list[str]:
    words = _split_lowercase_words(pa.array([text]))
    return words.distinct.take(words.codes).to_pylist()


def _lookup_word_indices(words: Words, target_words: list[str]) -> np.ndarray:
    """Return each word's first index in ``target_words``, or -1 if absent."""
    indices = pc.index_in(words.distinct, pa.array(target_words, words.distinct.type))
    return indices.fill_null(-1).to_numpy().astype(int)[words.codes]


def _lookup_token_ids(words: Words, vocabulary: list[Token]) -> np.ndarray:
    """Return the ``vocabulary`` index of the bigram starting at each word, or -1 if absent."""
    word_to_id = {word: i for i, word in enumerate(set().union(*vocabulary))}
    bigram_index = pd.Index(
        [word_to_id[first] << 32 | word_to_id[second] for first, second in vocabulary],
        int,
    )
    word_ids = _lookup_word_indices(words, list(word_to_id))
    token_ids = np.full(len(words.codes), -1)
    positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
    positions = positions[~np.isin(positions + 1, words.bounds)]
    token_ids[positions] = bigram_index.get_indexer(
        word_ids[positions] << 32 | word_ids[positions + 1]
    )
    return token_ids


def _scan_texts(
    vocabulary: list[Token],
    notices: list[_EncodedTemplate],
    phrases: Mapping[str, str],
    texts: pa.Array,
) -> pa.StructArray:
    words = _split_lowercase_words(texts)
    labels = sorted(set(phrases.values()))
    has_label, positions = np.zeros((len(texts), len(labels)), bool), np.empty(0, int)
    for phrase, label in phrases.items():
        phrase_positions = _find_phrase_positions(words, _to_word_list(phrase))
        has_label[words.text_of(phrase_positions), labels.index(label)] = True
        positions = np.sort(np.concatenate((positions, phrase_positions)))
    bounds, (text_ids, label) = np.searchsorted(positions, words.bounds), np.nonzero(
        has_label
    )
    matched_labels = pa.array(labels, pa.string()).take(label)

    def reduce_positions(reducer: np.ufunc) -> pa.Array:
        word_offsets = segment_reduce(reducer, positions, bounds) - words.bounds[:-1]
        return pa.array(word_offsets, mask=np.diff(bounds) == 0)

    return as_structs(
        n_words=words.counts,
        n_base=np.diff(bounds),
        first_word=reduce_positions(np.minimum),
        last_word=reduce_positions(np.maximum),
        named=as_lists(matched_labels, bounds_from_segment_ids(text_ids, len(texts))),
        blocks=_blocks_with_prefix(
            words, _lookup_token_ids(words, vocabulary), notices
        ),
    )


def _find_phrase_positions(words: Words, phrase: list[str]) -> np.ndarray:
    phrase_indices = _lookup_word_indices(words, phrase)
    positions = np.flatnonzero(phrase_indices == 0)
    positions = positions[
        positions + len(phrase) <= words.bounds[words.text_of(positions) + 1]
    ]
    for offset, word in enumerate(phrase):
        positions = positions[phrase_indices[positions + offset] == phrase.index(word)]
    return positions


def _blocks_with_prefix(
    words: Words, token_ids: np.ndarray, notices: list[_EncodedTemplate]
) -> pa.ListArray:
    """Return each text's blocks that contain a template prefix token, as sorted token id sets."""
    token_positions = np.flatnonzero(token_ids >= 0)
    blocks = [np.empty((0, 3), int)]
    for stride in {notice.stride for notice in notices}:
        prefixes = np.concatenate(
            [notice.prefix for notice in notices if notice.stride == stride]
        )
        prefix_positions = token_positions[
            np.isin(token_ids[token_positions], prefixes)
        ]
        text_ids = words.text_of(prefix_positions)
        aligned_start = (prefix_positions - words.bounds[text_ids]) // stride * stride
        for start in (aligned_start, np.maximum(aligned_start - stride, 0)):
            blocks.append(
                np.column_stack((text_ids, start, np.full(len(text_ids), stride)))
            )
    text_ids, start, stride = np.unique(np.concatenate(blocks), axis=0).T
    lengths = np.minimum(2 * stride, words.counts[text_ids] - start)
    block_tokens = token_ids[ranges(words.bounds[text_ids] + start, lengths)]
    packed_pairs = np.unique(
        (np.repeat(np.arange(len(text_ids)), lengths) << 32 | block_tokens)[
            block_tokens >= 0
        ]
    )
    token_sets = as_lists(
        packed_pairs & 0xFFFFFFFF,
        bounds_from_segment_ids(packed_pairs >> 32, len(text_ids)),
    )
    candidate_blocks = as_structs(start=start, stride=stride, tokens=token_sets)
    return as_lists(
        candidate_blocks, bounds_from_segment_ids(text_ids, len(words.counts))
    )
