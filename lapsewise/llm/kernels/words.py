"""Vectorized word tokenization and n-gram hashing for a text column."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm.kernels.arrays import (
    as_bytes,
    counts_to_offsets,
    run_start_mask,
    from_blobs,
    concat_ranges,
    splitmix64_mix,
    to_blobs,
)

_ASCII_SPACE = 0x20
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def is_whitespace(content: np.ndarray) -> np.ndarray:
    return (content == _ASCII_SPACE) | ((content >= 0x09) & (content <= 0x0D))


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase the ASCII letters in each text."""
    content, bounds = from_blobs(texts, np.uint8)
    is_upper = (content >= ord("A")) & (content <= ord("Z"))
    return to_blobs(content | (is_upper.view(np.uint8) << 5), bounds)


@dataclass(frozen=True)
class Words:
    """Tokenized texts in one contiguous buffer, with a single space after each word.

    Word ``i`` is ``content[offsets[i]:offsets[i + 1]]``, and text ``t`` has the words from
    ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    content: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        terminated = pc.binary_join_element_wise(as_bytes(texts), b"", b" ")
        content, text_bounds = from_blobs(terminated, np.uint8)
        drop_mask = is_whitespace(content)
        ends = np.flatnonzero(drop_mask[1:] & ~drop_mask[:-1]) + 1
        drop_mask[ends] = False
        content = content.copy()
        content[ends] = _ASCII_SPACE
        content = content[~drop_mask]
        offsets = np.concatenate([[0], np.flatnonzero(content == _ASCII_SPACE) + 1])
        return cls(content, offsets, np.searchsorted(ends, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.append(self.content, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = splitmix64_mix(
            u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_idx = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_idx] - 1) // 8
        word = np.repeat(long_idx, n_chunks)
        offset = 8 * concat_ranges(np.ones_like(n_chunks), n_chunks)
        chunks = (
            u64_view[starts[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        )
        np.add.at(
            hashes,
            word,
            splitmix64_mix(chunks + offset.astype(np.uint64) * _GOLDEN_RATIO_64),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash every ``width``-word n-gram, including those that cross text boundaries."""
        count = max(len(self.hashes) - width + 1, 0)
        acc = np.zeros(count, np.uint64)
        for step in range(width):
            acc *= _GOLDEN_RATIO_64
            acc += self.hashes[step : step + count]
        return splitmix64_mix(acc)

    def runs(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the bytes of each word range given by ``starts`` and ``counts``."""
        selected = to_blobs(self.content, self.offsets).take(
            concat_ranges(starts, counts)
        )
        content, offsets = from_blobs(selected, np.uint8)
        return to_blobs(content, offsets[counts_to_offsets(counts)])

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the offsets delimiting the texts.

        A non-empty text with fewer than ``width`` words has one shingle. One with no words has none.
        """
        lengths = self.counts
        counts = np.maximum(lengths - width + 1, lengths > 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        short = np.flatnonzero(lengths[text_idx] < width)
        shingles = np.append(self.run_hashes(width), np.zeros(width, np.uint64))[starts]

        acc = np.zeros(len(short), np.uint64)
        for step in range(width - 1):
            active = lengths[text_idx[short]] > step
            acc[active] = (
                acc[active] * _GOLDEN_RATIO_64
                + self.hashes[starts[short][active] + step]
            )
        shingles[short] = splitmix64_mix(acc)

        for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(text_idx, shingles)
        return shingles[is_first], counts_to_offsets(
            np.bincount(text_idx[is_first], minlength=len(counts))
        )
