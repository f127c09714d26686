"""Document-level feature extraction for the language and quality models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lapsewise.llm.kernels.arrays import iter_text_bytes, run_bounds, split_batch
from lapsewise.llm.kernels.sparse import Sparse
from lapsewise.llm.kernels.words import Words

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**20

# Byte classes whose relative frequencies are used as features: uppercase letters, digits,
# newlines, prose punctuation, and markup and code symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_NUM_KNOTS = 9

STRUCTURE_FEATURES = _NUM_STATISTICS * _NUM_KNOTS
METADATA_FEATURES = 2**12


def ngram_counts(text: bytes, max_n: int, hash_bits: int) -> Sparse:
    """Count the hashed character n-grams of length 1 to ``max_n`` in the lower-cased text."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    ngram_hashes = []
    state = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_n):
        state = (state[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(state >> (32 - hash_bits))
        state ^= state >> 15
    return _count_hashes(np.concatenate(ngram_hashes))


def tf_idf(counts: Sparse, idf: np.ndarray) -> Sparse:
    """Compute L2-normalised TF-IDF weights with logarithmic term frequency."""
    weights = (1 + np.log(counts.value)) * idf.take(counts.index)
    return Sparse(counts.index, weights / max(np.sqrt(np.square(weights).sum()), 1e-12))


def extract_quality_features(
    texts: pa.Array, metadata: pa.Array, hash_bits: int
) -> Iterator[Sparse]:
    """Yield a vector of structure statistics, hashed metadata and hashed words for each text.

    Each statistic is interpolated between its two nearest knots, so the model can learn a nonlinear
    response to it. A word's value is the square root of its relative frequency in the text.
    """
    word_feature_offset = STRUCTURE_FEATURES + METADATA_FEATURES
    for batch in split_batch(
        pa.record_batch({"text": texts, "metadata": metadata}), _SLICE_BYTES
    ):
        words = Words.of(batch["text"])
        hashes_by_text = np.split(
            (words.hashes >> (64 - hash_bits)).astype(np.uint32), words.bounds[1:-1]
        )
        for text, word_hashes, metadata_ids in zip(
            iter_text_bytes(batch["text"]),
            hashes_by_text,
            batch["metadata"].to_pylist(),
        ):
            counts = _count_hashes(word_hashes)
            position = np.sqrt(_compute_structure_stats(text, word_hashes, counts)) * (
                _NUM_KNOTS - 1
            )
            lower_knot = np.minimum(position.astype(int), _NUM_KNOTS - 2)
            knot_ids = lower_knot + _NUM_KNOTS * np.arange(_NUM_STATISTICS)
            metadata_ids = sorted(
                {STRUCTURE_FEATURES + x % METADATA_FEATURES for x in metadata_ids}
            )
            indices = [
                knot_ids,
                knot_ids + 1,
                np.array(metadata_ids, int),
                word_feature_offset + counts.index,
            ]
            word_weights = np.sqrt(counts.value / max(len(word_hashes), 1))
            values = [
                lower_knot + 1 - position,
                position - lower_knot,
                np.ones(len(metadata_ids)),
                word_weights,
            ]
            yield Sparse(
                np.concatenate(indices), np.concatenate(values, dtype=np.float32)
            )


def _compute_structure_stats(
    text: bytes, word_hashes: np.ndarray, counts: Sparse
) -> np.ndarray:
    """Compute statistics in [0, 1] separating prose from lists, all caps, symbols and repetition."""
    num_bytes = max(len(text), 1)
    num_words = max(len(word_hashes), 1)
    class_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes
    )
    lines = text.splitlines()
    word_and_line_stats = [
        np.log2(num_words) / 20,
        len(word_hashes) / num_bytes,
        (len(word_hashes) - len(counts.index)) / num_words,
        (counts.value.max(initial=1) - 1) / num_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return np.minimum(np.concatenate([class_ratios, word_and_line_stats]), 1)


def _count_hashes(hashes: np.ndarray) -> Sparse:
    hashes = np.sort(hashes)
    offsets = run_bounds(hashes)
    return Sparse(
        hashes[offsets[:-1]].astype(np.intp), np.diff(offsets).astype(np.float32)
    )
