"""Forward-backward for linear-chain conditional random fields (Lafferty et al., 2001).

Each time step is vectorised over a batch of chains. Items are packed by position and then by
descending chain length, so the chains active at a step are contiguous and need no padding.
"""

from itertools import pairwise

import numpy as np

from stancelens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids


class ChainPosterior:
    """Posterior distribution over labels for the chains in ``codes``, delimited by ``offsets``.

    Each item is scored by ``emissions[code, label]``, and each consecutive pair by
    ``transitions[prev_label, next_label]``. Every step is normalised to prevent underflow.
    """

    def __init__(
        self,
        emissions: np.ndarray,
        transitions: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        chain_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(len(codes)) - offsets[chain_ids]
        rank_by_length = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
        step_offsets = lengths_to_offsets(np.bincount(positions))
        self._places = step_offsets[positions] + rank_by_length[chain_ids]
        self._followers = np.flatnonzero(positions)
        self._moves = np.exp(transitions - transitions.max())
        packed_codes = np.empty_like(codes)
        packed_codes[self._places] = codes
        self._weights = np.exp(emissions - emissions.max(axis=1, keepdims=True)).take(
            packed_codes, 0
        )
        self._forward, self._backward = self._weights.copy(), np.ones_like(
            self._weights
        )
        self._sweep(step_offsets.tolist())

    def _sweep(self, step_offsets: list[int]) -> None:
        forward = self._forward
        backward = self._backward
        weights = self._weights
        transitions = self._moves
        ones = np.ones_like(self._moves)
        step_bounds = list(zip(step_offsets, pairwise(step_offsets[1:])))
        for prev_start, (start, stop) in step_bounds:
            alpha = (
                forward[prev_start : prev_start + stop - start].dot(transitions)
                * weights[start:stop]
            )
            forward[start:stop] = alpha / alpha.dot(ones)
        for prev_start, (start, stop) in reversed(step_bounds):
            beta = (backward[start:stop] * weights[start:stop]).dot(transitions.T)
            backward[prev_start : prev_start + stop - start] = beta / beta.dot(ones)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item."""
        joint = self._forward * self._backward
        return (joint / joint.dot(np.ones_like(self._moves))).take(self._places, 0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition, summed over all chains."""
        next_indices = self._places[self._followers]
        alpha = self._forward[self._places[self._followers - 1]]
        weighted_beta = self._backward[next_indices] * self._weights[next_indices]
        normalizers = (alpha.dot(self._moves) * weighted_beta).sum(
            axis=1, keepdims=True
        )
        return alpha.T.dot(weighted_beta / normalizers) * self._moves
