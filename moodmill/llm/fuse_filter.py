"""A static approximate membership filter for 64-bit keys, using about nine bits per key.

Based on Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters". A key maps to
one slot in each of three consecutive segments, and those three bytes XOR to its fingerprint. There
are no false negatives, and the false positive rate is 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

_ARITY = 3
_MAX_SEGMENT_BITS = 18

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    mixed = keys.view(np.uint64) + np.uint64((seed + 1) * _GAMMA % 2**64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> np.uint64(27)) * _MULTIPLIERS[1]
    return mixed ^ mixed >> np.uint64(31)


class FuseFilter(NamedTuple):
    """A binary fuse filter, stored as its hash seed, segment length and one byte per slot."""

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit integer `keys`, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and slots per key follow the formulas in the paper.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count():
            n_slots = (
                max(math.ceil(capacity / segment_length), _ARITY) + seed // 4
            ) * segment_length
            slot_idx, fingerprints = _locate(keys, seed, segment_length, n_slots)
            rounds = _peel(slot_idx, n_slots)
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        slots = np.zeros(n_slots, np.uint8)
        for peeled, assigned_slots in reversed(rounds):
            slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                slots[slot_idx[:, peeled]]
            )
        return cls(seed, segment_length, slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the set."""
        slot_idx, fingerprints = _locate(
            keys, self.seed, self.segment_length, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[slot_idx])
            == fingerprints
        )


def _locate(
    keys: np.ndarray, seed: int, segment_length: int, n_slots: int
) -> tuple[np.ndarray, ...]:
    """Return the slot indices (one column per key) and fingerprints of `keys`."""
    hashes = _hash_keys(keys, seed)
    first_segment = (hashes >> np.uint64(8)).view(np.int64) % (
        n_slots // segment_length - _ARITY + 1
    )
    segment_offsets = np.arange(_ARITY)[:, None]
    slot_offsets = (
        _hash_keys(hashes, seed).view(np.int64) >> segment_offsets * _MAX_SEGMENT_BITS
        & segment_length - 1
    )
    return (
        first_segment + segment_offsets
    ) * segment_length + slot_offsets, hashes.astype(np.uint8)


def _peel(slot_idx: np.ndarray, n_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys in singleton slots. Return each round's key and slot indices."""
    key_counts = np.bincount(slot_idx.ravel(), minlength=n_slots)
    # Sum of the key indices in each slot, which identifies the key once only one remains.
    index_sums = np.zeros(n_slots, np.int64)
    np.add.at(
        index_sums, slot_idx.ravel(), np.tile(np.arange(slot_idx.shape[1]), _ARITY)
    )
    rounds = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_idx = np.unique(index_sums[singleton_slots], return_index=True)
        rounds.append((peeled, singleton_slots[first_idx]))
        affected_slots = slot_idx[:, peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, np.tile(peeled, _ARITY))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return rounds
