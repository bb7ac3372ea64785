"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over unit vectors.

Searches and insertions run in batches of hundreds, so that the work is vectorized in NumPy. Nodes
are numbered so that each layer's nodes are a prefix of those in the layer below.
"""

from collections.abc import Iterator

import numpy as np

NO_NODE = -1

_INSERT_BATCH_SIZE = 512
_BUILD_BEAM_WIDTH = 48
# A beam slot packs distance, node id and an expanded flag into one integer that sorts by distance.
_EXPANDED = 1
_EMPTY_SLOT = np.iinfo(np.int64).max


class SmallWorld:
    """An HNSW index. ``layers[level][node]`` lists a node's neighbours, padded with ``NO_NODE``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16) -> "SmallWorld":
        """Index ``vectors``, which must be in random order. Layers shrink by a factor of ``degree``."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(-(-sizes[-1] // degree))
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, 2 * degree), NO_NODE, np.int32))
            for start in range(0, size, _INSERT_BATCH_SIZE):
                graph._insert(
                    np.arange(start, min(start + _INSERT_BATCH_SIZE, size)), degree
                )
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each batch's offset, the top ``beam_width`` nodes per query, and their cosines."""
        for start in range(0, len(queries), _INSERT_BATCH_SIZE):
            batch = queries[start : start + _INSERT_BATCH_SIZE]
            yield start, *self._search_layer(
                self.layers[0], batch, self._descend(batch), beam_width
            )

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Find each query's bottom-layer entry point by greedy search through the upper layers."""
        entry_points = np.zeros(len(queries), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, expanding each query's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        beams[:, :1] = self._slots(queries, entry_points[:, None])
        while len(active):
            best = np.argmin(beams[active] & _EXPANDED, axis=1)
            beams[active, best] |= _EXPANDED
            neighbours = layer[_unpack_node_ids(beams[active, best])]
            slots = self._slots(queries[active], neighbours)
            slots[visited[active[:, None], neighbours]] = _EMPTY_SLOT
            visited[active[:, None], neighbours] = True
            beams[active] = merged = np.sort(np.hstack([beams[active], slots]))[
                :, :beam_width
            ]
            active = active[~(merged & _EXPANDED).all(axis=1)]
        cosines = 1 - (beams >> 32).astype(np.int32).view(np.float32)
        is_empty = beams == _EMPTY_SLOT
        return np.where(is_empty, NO_NODE, _unpack_node_ids(beams)), np.where(
            is_empty, -np.inf, cosines
        )

    def _slots(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = np.abs(1 - self._cosines(queries, nodes))
        return (
            distances.view(np.int32).astype(np.int64) << 32
            | nodes.astype(np.uint32) << 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, nodes: np.ndarray, degree: int) -> None:
        """Insert a batch of nodes into the bottom layer, linked to existing nodes and each other."""
        layer = self.layers[0]
        vectors = self.vectors[nodes]
        first_node = nodes[0]
        candidates = (
            first_node + np.argsort(-vectors @ vectors.T, axis=1)[:, : 2 * degree]
        )
        if first_node:
            entry_points = self._descend(vectors).clip(max=first_node - 1)
            existing_candidates, _ = self._search_layer(
                layer, vectors, entry_points, _BUILD_BEAM_WIDTH
            )
            candidates = np.hstack([candidates, existing_candidates])
        neighbours = self._diverse(nodes, candidates, degree)
        layer[nodes, : neighbours.shape[1]] = neighbours
        sources, ranks = np.nonzero(neighbours != NO_NODE)
        self._link_back(neighbours[sources, ranks], nodes[sources])

    def _link_back(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Add reverse edges and prune neighbours, batching targets by their number of new edges."""
        layer = self.layers[0]
        order = np.argsort(targets, kind="stable")
        nodes, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        for count in np.unique(counts):
            group = np.flatnonzero(counts == count)
            for batch in np.array_split(group, -(-len(group) // _INSERT_BATCH_SIZE)):
                new_neighbours = sources[order[starts[batch, None] + np.arange(count)]]
                candidates = np.hstack([layer[nodes[batch]], new_neighbours])
                layer[nodes[batch]] = self._diverse(
                    nodes[batch], candidates, layer.shape[1]
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node using the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any neighbour already selected. This
        preserves edges into and out of dense clusters.
        """
        candidates = np.sort(
            np.where(candidates == nodes[:, None], NO_NODE, candidates)
        )
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == NO_NODE] = -np.inf
        nearest = np.argsort(-cosines, axis=1)[:, : max(count, _BUILD_BEAM_WIDTH)]
        candidates, cosines = (
            np.take_along_axis(a, nearest, 1) for a in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_occluded = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_occluded[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_occluded[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_occluded, kind="stable")[:, :count], 1
        )


def _unpack_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1
