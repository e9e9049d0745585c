"""Token counting with a unigram language model, sharing computation across common prefixes.

A text's tokens are its most likely segmentation into vocabulary pieces. Viterbi segmentation is a
dynamic programme over prefixes, so each batch builds a trie of its distinct pre-tokens and computes
the forward score and token count once per node. A pre-token's result is at its terminal node.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm.ragged import as_structs, bounds_from_lengths, segment_reduce, ranges
from starmart.llm.trie import ROOT, Trie
from starmart.llm.words import Words, as_strings, code_points, utf8_bytes, utf8_widths
from starmart.llm.workers import annotate

SPACE_MARK = "▁"
# Longer runs without a space are split into several pre-tokens to limit the trie's depth.
MAX_PRETOKEN_LENGTH = 4_096
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """A trie of vocabulary pieces, with the log probability of the piece ending at each node."""

    trie: Trie
    log_probabilities: np.ndarray
    unknown: float

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> "UnigramVocabulary":
        trie = Trie.of([piece.replace(SPACE_MARK, " ") for piece in pieces])
        node_log_probs = np.full(len(trie), -np.inf)
        node_log_probs[trie.terminals] = list(pieces.values())
        return cls(
            trie, node_log_probs, min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        )


def read_pieces(path: str) -> dict[str, float]:
    """Read the pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities. BPE models only store ranks, which are converted using
    Zipf's law, so the resulting token counts only approximate those of the BPE tokenizer.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and the total token ``log_probability`` for each text.

    As in SentencePiece, a space is prepended to the text, a pre-token is a run of spaces plus the
    characters up to the next space, and unknown characters fall back to one token per byte.
    Ties between equally likely segmentations go to the one with the fewest tokens.

    Null or empty texts get zeros. Rows are processed independently, including duplicates. Existing
    columns with the same names as the output columns are overwritten.
    """
    output_schema = "n_pretokens long, n_tokens long, log_probability double"
    return annotate(docs, partial(_count_batch_tokens, vocabulary), output_schema)


def _count_batch_tokens(
    vocabulary: UnigramVocabulary, texts: pa.Array
) -> pa.StructArray:
    pretokens = _pretokenize(texts)
    points, bounds = code_points(pretokens.distinct)
    chunk_counts = -(-np.diff(bounds) // MAX_PRETOKEN_LENGTH)
    starts = np.repeat(bounds[:-1], chunk_counts) + MAX_PRETOKEN_LENGTH * ranges(
        0, chunk_counts
    )
    lengths = np.minimum(
        np.repeat(bounds[1:], chunk_counts) - starts, MAX_PRETOKEN_LENGTH
    )
    trie = Trie(points, starts, lengths)
    scores, token_counts = _viterbi_forward(trie, vocabulary)

    def sum_per_text(node_values: np.ndarray) -> np.ndarray:
        pretoken_totals = segment_reduce(
            np.add, node_values[trie.terminals], bounds_from_lengths(chunk_counts)
        )
        return segment_reduce(
            np.add, pretoken_totals[pretokens.codes], pretokens.bounds
        )

    return as_structs(
        n_pretokens=segment_reduce(
            np.add, chunk_counts[pretokens.codes], pretokens.bounds
        ),
        n_tokens=sum_per_text(token_counts),
        log_probability=sum_per_text(scores),
    )


def _pretokenize(texts: pa.Array) -> Words:
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    prefixed = pc.if_else(
        pc.equal(normalized, ""),
        normalized,
        pc.binary_join_element_wise("", normalized, " "),
    )
    data, bounds = utf8_bytes(prefixed)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return Words.of(as_strings(data, offsets), offsets[:-1], bounds)


def _viterbi_forward(
    trie: Trie, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of the best segmentation of each node's prefix.

    Each partial piece match starts after node ``origin``, has reached ``node``, and is at ``state``
    in the vocabulary trie. Matches are propagated from parents to children one level at a time.
    """
    scores = np.zeros(len(trie))
    token_counts = np.zeros(len(trie), np.int64)
    node = origin = state = np.empty(0, int)
    for prev_start, start, end in zip(trie.levels, trie.levels[1:], trie.levels[2:]):
        new_origins = np.arange(prev_start, start)
        origin = np.concatenate((origin, new_origins))
        state = np.concatenate((state, np.full(len(new_origins), ROOT)))
        parent_idx, node = trie.children(np.concatenate((node, new_origins)))
        match_idx, state = vocabulary.trie.step(state[parent_idx], trie.symbols[node])
        node = node[match_idx]
        origin = origin[parent_idx[match_idx]]

        parent = trie.parents[start:end]
        scores[start:end] = fallback_scores = scores[parent] + vocabulary.unknown
        candidate_scores = scores[origin] + vocabulary.log_probabilities[state]
        np.maximum.at(scores, node, candidate_scores)
        fallback_counts = token_counts[parent] + utf8_widths(trie.symbols[start:end])
        token_counts[start:end] = np.where(
            scores[start:end] == fallback_scores, fallback_counts, np.iinfo(int).max
        )
        is_best = candidate_scores == scores[node]
        np.minimum.at(token_counts, node[is_best], token_counts[origin[is_best]] + 1)
    return scores, token_counts
