"""Sparse feature vectors, with Arrow serialisation and mini-batch iteration."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsewise.llm.kernels.arrays import from_blobs

_ENTRY = np.dtype([("index", "<i4"), ("value", "<f4")])


class Sparse(NamedTuple):
    """A sparse vector, stored as the unique indices and the values of its non-zero entries."""

    index: np.ndarray
    value: np.ndarray

    def to_bytes(self) -> bytes:
        return np.rec.fromarrays(self, _ENTRY).tobytes()


def read_vectors(column: pa.ChunkedArray) -> list[Sparse]:
    """Deserialise vectors written by ``to_bytes`` as zero-copy views of the column."""
    chunks = (from_blobs(chunk, _ENTRY) for chunk in column.chunks)
    rows = (
        row
        for entries, offsets in chunks
        for row in np.split(entries, offsets[1:])[:-1]
    )
    return [Sparse(row["index"], row["value"]) for row in rows]


def iter_mini_batches(
    vectors: Sequence[Sparse], batch_size: int, epochs: int, min_steps: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield shuffled mini-batches as row indices, active features and a dense matrix over both.

    Small datasets are iterated more than ``epochs`` times, to yield at least ``min_steps`` batches.
    """
    rng = np.random.default_rng(seed)
    steps_per_epoch = -(-len(vectors) // batch_size)
    for _ in range(
        max(epochs, -(-min_steps // steps_per_epoch)) if steps_per_epoch else 0
    ):
        for batch_indices in np.array_split(
            rng.permutation(len(vectors)), steps_per_epoch
        ):
            indices, values = zip(*[vectors[i] for i in batch_indices])
            active_features, col_indices = np.unique(
                np.concatenate(indices), return_inverse=True
            )
            row_indices = np.repeat(
                np.arange(len(batch_indices)), [len(index) for index in indices]
            )
            matrix = np.zeros((len(batch_indices), len(active_features)), np.float32)
            matrix[row_indices, col_indices] = np.concatenate(values)
            yield batch_indices, active_features, matrix


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def predict_fm_probability(
    values: np.ndarray, weights: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return a factorisation machine's probability for a feature vector or each row of a matrix."""
    pairwise = np.square(values @ factors) - np.square(values) @ np.square(factors)
    logit = values @ weights + pairwise.sum(axis=-1) / 2
    return (1 + np.tanh(logit / 2)) / 2
