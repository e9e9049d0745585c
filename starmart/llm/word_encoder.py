"""Batch encoding of texts to token ids, with per-word caching where the tokenizer allows it."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.ragged import as_lists
from starmart.llm.words import NON_WHITESPACE, split_words

# Size limit for a task's cache of words and ids. Frequent words tend to appear before it fills.
CACHE_BYTES = 8 << 20

# Latin and Cyrillic letters that remain a single letter after normalization or lowercasing.
_LETTERS = "".join(
    letter
    for letter in map(chr, (*range(0x0180), *range(0x0400, 0x0460)))
    if letter.lower().isalpha()
)
_PROBE_TEXT = f" {_LETTERS}{string.punctuation} One\tword,\n\n {' Word'.join(string.punctuation)} it's"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

type Encoder = Callable[[pa.Array], pa.ListArray]


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes texts to token ids, without adding special tokens.

    Many tokenizers drop whitespace, ignore case and split letters from punctuation, so a word's ids
    are context-independent and can be cached. If the probe text shows otherwise, encode whole texts.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    text_encoder = partial(_encode_each, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return text_encoder
    word_encoder = partial(
        _encode_by_word,
        _CachingEncoder(_letter_run_encoder(tokenizer)),
        _CachingEncoder(text_encoder),
    )
    return (
        word_encoder
        if word_encoder(probe).equals(text_encoder(probe))
        else text_encoder
    )


class _CachingEncoder:
    """An encoder that caches token ids and calls the wrapped encoder only for cache misses."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._strings = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        n_cached = len(self._strings)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._strings, strings]))
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        if ids.nbytes + dict_array.dictionary.nbytes <= CACHE_BYTES:
            self._strings, self._ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[n_cached:])


def _encode_by_word(
    letter_runs: Encoder, others: Encoder, texts: pa.Array
) -> pa.ListArray:
    """Encode words of letters plus trailing punctuation in two parts, and all other words whole."""
    words = split_words(texts, NON_WHITESPACE)
    prefixes = pc.utf8_lower(pc.ascii_rtrim(words.distinct, string.punctuation))
    suffixes = pc.utf8_ltrim(words.distinct, _LETTERS)
    can_split = pc.equal(pc.ascii_rtrim(suffixes, string.punctuation), "")
    part_ids = pa.concat_arrays(
        [
            letter_runs(pc.if_else(can_split, prefixes, "")),
            others(pc.if_else(can_split, suffixes, words.distinct)),
        ]
    )
    interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
    ids_per_word = as_lists(
        interleaved.values, interleaved.offsets.to_numpy()[::2]
    ).take(words.codes)
    return as_lists(ids_per_word.values, ids_per_word.offsets.to_numpy()[words.bounds])


def _letter_run_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that calls the tokenizer's model directly, as a letter run is one pre-token."""

    def normalize_letter(letter: str) -> str:
        normalized = tokenizer.normalizer.normalize_str(letter)
        return "".join(
            text for text, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = {ord(c): normalize_letter(c) for c in _LETTERS}
    tokenize = tokenizer.model.tokenize

    def encode(runs: pa.Array) -> pa.ListArray:
        normalized_runs = (
            run.translate(translation_table)
            for run in runs.to_numpy(zero_copy_only=False)
        )
        ids = ([token.id for token in tokenize(run)] for run in normalized_runs)
        return pa.array(ids, _TOKEN_IDS_TYPE, size=len(runs))

    return encode


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = map(list, batched(texts.to_pylist(), 64))
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return pa.array(
        (encoding.ids for batch in encoded for encoding in batch),
        _TOKEN_IDS_TYPE,
        size=len(texts),
    )
