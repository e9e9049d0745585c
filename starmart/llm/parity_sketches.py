"""Parity sketches of shingle sets, whose Hamming distance lower-bounds the symmetric difference.

Each shingle is XORed into one position of a sketch. Shingles shared by two sets cancel out, so the
number of differing positions is at most the size of the symmetric difference. A position is a
single bit in the sketches used to filter pairs, and a 64-bit segment in those used as join keys:
sets that differ by at most ``d`` shingles match on at least one of any ``d + 1`` segments.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.hashing import splitmix64_mix, hash_strings
from starmart.llm.ragged import (
    as_binaries,
    as_lists,
    as_structs,
    bounds_from_lengths,
    segment_ids_from_bounds,
    segment_reduce,
    ranges,
)
from starmart.llm.words import NON_WHITESPACE, split_words

BITS_PER_DIFFERENCE = 16


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking texts: shingle size in ``words`` and minimum Jaccard ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )

    def widest_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes are linked."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (denominator - numerator) * (size + other_size) // (denominator + numerator)
        )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def band_tops(self, max_size: int) -> np.ndarray:
        """Return the inclusive upper bounds of the size bands needed to cover ``max_size``.

        Linked sets always fall in the same or adjacent bands.
        """
        upper_bounds = [1]
        while upper_bounds[-1] < max_size:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(Fraction(3, 2), 1 / self.threshold))
            )
        return np.array(upper_bounds)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit hashes of each text's shingles."""

    hashes: np.ndarray
    bounds: np.ndarray
    similarity: Similarity

    @classmethod
    def of(cls, texts: pa.Array, similarity: Similarity) -> "ShingleSets":
        words = split_words(pc.ascii_lower(texts), NON_WHITESPACE)
        shingle_size = similarity.words
        word_hashes = hash_strings(words.distinct)[words.codes]
        n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        starts = ranges(words.bounds[:-1], n_shingles)
        word_counts = np.repeat(words.counts, n_shingles)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_size):
            hashes *= np.uint64(0xD1342543DE82EF95)
            hashes += word_hashes.take(starts + offset, mode="clip") * (
                offset < word_counts
            )
        hashes = splitmix64_mix(hashes)
        bounds = bounds_from_lengths(n_shingles)
        for text_shingles in np.split(hashes, bounds[1:-1]):
            text_shingles.sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[bounds[:-1][n_shingles > 0]] = True
        return cls(
            hashes[is_first],
            bounds_from_lengths(segment_reduce(np.add, is_first, bounds)),
            similarity,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Identical sets have the same digest."""
        sums = [
            segment_reduce(np.add, h, self.bounds)
            for h in (self.hashes, splitmix64_mix(self.hashes))
        ]
        return as_binaries(np.column_stack(sums), 16 * np.arange(len(self.bounds)))

    def bit_sketches(self) -> pa.Array:
        """Return a bit sketch per set, with a power-of-two width so it can be XOR-folded."""
        max_diff = self.similarity.widest_difference(self.sizes, self.sizes)
        widths = 1 << np.frexp(BITS_PER_DIFFERENCE * max_diff + 63)[1].astype(int)
        bounds = bounds_from_lengths(widths)
        text_idx = segment_ids_from_bounds(self.bounds)
        bit_idx = bounds[text_idx] + (
            self.hashes.view(np.int64) & (widths[text_idx] - 1)
        )
        parity = np.bincount(bit_idx, minlength=bounds[-1]).astype(np.uint8) & 1
        return as_binaries(np.packbits(parity), bounds // 8)

    def segment_sketches(self, slack: float) -> pa.ListArray:
        """Return each set's sketches, one per size band the larger set of a linked pair can be in.

        A linked set in that band differs in at most ``allowed`` segments. A sketch has ``slack``
        times as many segments as its band requires. Each key hashes a segment's band, position and
        value.
        """
        similarity = self.similarity
        max_match_sizes = self.similarity.largest_partner(self.sizes)
        upper_bounds = similarity.band_tops(max_match_sizes.max(initial=0))
        first_band = np.searchsorted(upper_bounds, self.sizes)
        last_band = np.searchsorted(upper_bounds, max_match_sizes)
        n_bands = (last_band - first_band + 1) * (self.sizes > 0)
        text_idx = segment_ids_from_bounds(bounds_from_lengths(n_bands))
        band_max = upper_bounds[ranges(first_band, n_bands)]
        sizes = self.sizes[text_idx]
        n_segments = np.ceil(
            slack * (similarity.widest_difference(band_max, band_max) + 2)
        ).astype(int)

        bounds = bounds_from_lengths(n_segments)
        sketch_idx = segment_ids_from_bounds(bounds_from_lengths(sizes))
        hashes = self.hashes[ranges(self.bounds[text_idx], sizes)]
        segment_idx = bounds[sketch_idx] + (
            (hashes >> np.uint64(33)).view(np.int64) * n_segments[sketch_idx] >> 31
        )
        shingle_counts = np.bincount(segment_idx, minlength=bounds[-1])
        values = segment_reduce(
            np.bitwise_xor, hashes, bounds_from_lengths(shingle_counts)
        )
        keys = (values ^ splitmix64_mix(ranges(band_max << 32, n_segments))).view(
            np.int64
        )
        max_diff = similarity.widest_difference(
            sizes, np.minimum(band_max, max_match_sizes[text_idx])
        )
        sketches = as_structs(allowed=max_diff, keys=as_lists(keys, bounds))
        return as_lists(sketches, bounds_from_lengths(n_bands))


def fold_sketches(bit_sketches: list[bytes]) -> np.ndarray:
    """XOR-fold the sketches to the narrowest one's width and return rows of 64-bit words."""
    width = min(map(len, bit_sketches)) // 8
    reshaped = (
        np.frombuffer(bits, np.uint64).reshape(-1, width) for bits in bit_sketches
    )
    return np.array([np.bitwise_xor.reduce(parts) for parts in reshaped])
