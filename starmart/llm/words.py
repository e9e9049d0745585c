"""Dictionary-encoded words for a batch of texts, so later steps run once per distinct word."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starmart.llm.ragged import bounds_from_lengths

NON_WHITESPACE = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``distinct[codes[i]]`` and begins at byte offset ``starts[i]`` in the batch.

    The words of text ``j`` are ``bounds[j]:bounds[j + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, starts: np.ndarray, text_bounds: np.ndarray
    ) -> "Words":
        encoded = pc.dictionary_encode(words)
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, codes, starts, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, characters: str) -> Words:
    """Split each text into maximal runs of the regex character class ``characters``."""
    data, bounds = utf8_bytes(texts)
    is_word_byte = _bytes_in_class(data, characters)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words.of(
        as_strings(data[is_word_byte], bounds_from_lengths(ends - starts)),
        starts,
        bounds,
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the bounds of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def as_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(bounds)
    content = pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, offsets, content)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the bounds of each text."""
    return _decode_utf8(utf8_bytes(texts)[0]), bounds_from_lengths(
        pc.utf8_length(texts).to_numpy()
    )


def character_offsets(
    texts: pa.Array, text_idx: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the batch to code point offsets within the texts at ``text_idx``."""
    data, bounds = utf8_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    n_continuations = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, bounds[text_idx]
    )
    return byte_offsets - bounds[text_idx] - n_continuations


def utf8_widths(points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], points)


@cache
def class_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    table = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(
        f"{characters}+", all_code_points.decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = True
    return table


def _bytes_in_class(data: np.ndarray, characters: str) -> np.ndarray:
    table = class_table(characters)
    mask = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), bool)
    non_ascii_idx = np.flatnonzero(data > 0x7F)
    points = _decode_utf8(data[non_ascii_idx])
    mask[non_ascii_idx] = np.repeat(table[points], utf8_widths(points))
    return mask


def _decode_utf8(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
