"""A double-array trie (Aoe, 1989) with key matching vectorized over all positions of a text."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ROOT = 0
_NONE = -1


class DoubleArrayTrie:
    """A byte trie. The transition to ``slot = base[state] + byte`` exists if ``check[slot] == state``."""

    def __init__(self, values: Mapping[bytes, int]) -> None:
        occupied = bytearray(b"\1" + bytes(512))
        search_start = 0
        bases, parents, terminal_values = {}, {}, {}
        queue = deque([(_ROOT, 0, sorted(values))] if values else [])
        while queue:
            state, depth, keys = queue.popleft()
            if len(keys[0]) == depth:
                terminal_values[state] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.find(0, max(min_byte, search_start))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            # Skip much earlier slots in later searches, since nearly all of them are occupied.
            bases[state], search_start = slot - min_byte, max(search_start, slot - 256)
            occupied.extend(bytes(max(slot + 768 - len(occupied), 0)))
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], parents[child] = 1, state
                queue.append((child, depth + 1, group))
        self.base = _to_dense_array(bases, len(occupied), 0)
        self.check = _to_dense_array(parents, len(occupied), _NONE)
        self.value = _to_dense_array(terminal_values, len(occupied), _NONE)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield start, stop and value arrays for keys that are prefixes of each ``data[start:limit]``."""
        states, depth = np.full(len(starts), _ROOT), 0
        while len(starts):
            slots = self.base[states] + data[starts + depth]
            depth += 1
            has_transition = self.check[slots] == states
            is_key = has_transition & (self.value[slots] != _NONE)
            yield starts[is_key], starts[is_key] + depth, self.value[slots[is_key]]
            is_active = has_transition & (starts + depth < limits)
            starts = starts[is_active]
            limits = limits[is_active]
            states = slots[is_active]


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
