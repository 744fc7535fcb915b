"""A double-array trie with vectorised prefix matching from many text offsets at once."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np

# Number of trailing slots to search when allocating a node's children.
_OPEN_SLOTS = 4096


class DoubleArrayTrie:
    """Maps non-empty byte strings to integers (Aoe, 1989).

    A byte transitions from ``state`` to slot ``base[state] + byte`` if ``check[slot] == state``.
    Each transition is two array lookups, which NumPy vectorises across all start offsets.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        children = defaultdict(set)
        for key in mapping:
            for depth, byte in enumerate(key):
                children[key[:depth]].add(byte)

        # Bit i of ``occupied`` is set if slot ``window_start + i`` is in use. The root is slot 0.
        slot_by_prefix = {b"": 0}
        base_by_prefix = {}
        occupied = 1
        window_start = 0
        for prefix in sorted(children):
            conflicts = 0
            for byte in children[prefix]:
                conflicts |= occupied >> byte
            first_free = (~conflicts & (conflicts + 1)).bit_length() - 1
            base_by_prefix[prefix] = window_start + first_free
            for byte in children[prefix]:
                occupied |= 1 << (first_free + byte)
                slot_by_prefix[prefix + bytes([byte])] = base_by_prefix[prefix] + byte
            shift = max(occupied.bit_length() - _OPEN_SLOTS, 0)
            occupied = occupied >> shift
            window_start = window_start + shift

        slots = list(slot_by_prefix.values())
        self.base, self.check, self.number = np.full(
            (3, max(slots) + 256), -1, np.int32
        )
        self.base[slots] = [base_by_prefix.get(prefix, 0) for prefix in slot_by_prefix]
        self.check[slots] = [
            slot_by_prefix[prefix[:-1]] if prefix else -1 for prefix in slot_by_prefix
        ]
        self.number[slots] = [mapping.get(prefix, -1) for prefix in slot_by_prefix]

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find every key that begins at one of ``starts`` and ends within the corresponding limit.

        Returns a ``(3, n)`` array of start offsets, end offsets and values.
        """
        results = [np.empty((3, 0), np.int64)]
        state = np.zeros(len(starts), np.int32)
        pos = starts
        while len(pos):
            slot = self.base[state] + data[pos]
            has_transition = self.check[slot] == state
            value = self.number[slot]
            pos = pos + 1
            is_match = has_transition & (value >= 0)
            results.append(np.stack([starts[is_match], pos[is_match], value[is_match]]))
            active = np.flatnonzero(has_transition & (pos < limits))
            state = slot[active]
            starts = starts[active]
            pos = pos[active]
            limits = limits[active]
        return np.concatenate(results, axis=1)
