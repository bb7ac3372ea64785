"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), with Nyström landmarks.

Two words are similar if they share three-character subsequences. Each skipped character scales a
subsequence's weight by ``DECAY``, so the kernel tolerates single insertions and deletions.
Gaps are limited to ``MAX_GAP`` characters, which keeps the cost linear in word length.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from stancelens.llm.arrays import (
    find,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from stancelens.llm.words import chunk_bounds, padded_code_points

DECAY = 0.7
MAX_GAP = 2
DEGREE = 2

_BYTES_PER_BATCH = 1 << 13


def extract_subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of word index, distinct subsequence and L2-normalized weight."""
    characters, offsets = padded_code_points(words)
    parts = []
    for first_gap, second_gap in product(range(MAX_GAP + 1), repeat=2):
        second = first_gap + 1
        third = first_gap + second_gap + 2
        counts = (np.diff(offsets) - third).clip(min=0)
        starts = concat_ranges(offsets[:-1], counts)
        subsequences = (
            characters[starts] << 42
            | characters[starts + second] << 21
            | characters[starts + third]
        )
        weight = DECAY ** (first_gap + second_gap)
        parts.append(
            (
                offsets_to_segment_ids(lengths_to_offsets(counts)),
                subsequences,
                np.full(len(starts), weight),
            )
        )
    word_idx, subsequences, weights = map(np.concatenate, zip(*parts))
    keys = word_idx.astype(np.uint64) << 48 | mix64(subsequences) >> 16
    order = np.argsort(keys)
    run_starts = find_run_offsets(keys[order])[:-1]
    word_idx = word_idx[order[run_starts]]
    weights = np.add.reduceat(weights[order], run_starts)
    norms = np.sqrt(np.bincount(word_idx, weights**2))
    return word_idx, subsequences[order[run_starts]], weights / norms[word_idx]


class Landmarks:
    """Landmark words for the kernel approximation, with an inverted index of their subsequences."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        word_idx, subsequences, weights = extract_subsequences(
            pa.array(words, pa.string())
        )
        order = np.argsort(subsequences)
        self._offsets = find_run_offsets(subsequences[order])
        self._spelled = subsequences[order[self._offsets[:-1]]]
        self._owners = word_idx[order]
        self._weights = weights[order]

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        for start, stop in chunk_bounds(words, _BYTES_PER_BATCH):
            word_idx, subsequences, weights = extract_subsequences(words[start:stop])
            is_match, positions = find(subsequences, self._spelled)
            counts = np.diff(self._offsets)[positions[is_match]]
            postings = concat_ranges(self._offsets[positions[is_match]], counts)
            flat_idx = (
                np.repeat(word_idx[is_match] * len(self.words), counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[is_match], counts) * self._weights[postings]
            cosines = np.bincount(flat_idx, products, (stop - start) * len(self.words))
            yield cosines.astype(np.float32).reshape(
                stop - start, len(self.words)
            ) ** DEGREE

    def whitening(self) -> np.ndarray:
        """Return a projection of ``kernel`` rows whose inner products approximate the kernel."""
        gram_matrix = np.concatenate(
            list(self.kernel(pa.array(self.words, pa.string())))
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)
