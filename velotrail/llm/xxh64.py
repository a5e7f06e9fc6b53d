"""XXH64 of many slices of one buffer at a time, in numpy."""

from __future__ import annotations

import numpy as np

# The five primes of the published XXH64 algorithm.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state, lane):
    return _rotated(state + lane * PRIME_2, 31) * PRIME_1


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """The unsigned XXH64 of ``data[start:start + length]`` for each slice."""
    octets = np.frombuffer(data + bytes(8), np.uint8)
    lanes = np.ndarray(len(octets) - 7, "<u8", octets, strides=(1,))
    halves = np.ndarray(len(octets) - 3, "<u4", octets, strides=(1,))
    at, left = starts.astype(np.int64), lengths.astype(np.int64)
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        state = np.full(len(at), seed + PRIME_5)
        long = np.flatnonzero(left >= 32)
        if long.size:
            state[long] = _striped(lanes, at, left, long, seed)
        state += lengths.astype(np.uint64)
        while (i := np.flatnonzero(left >= 8)).size:
            state[i] = _rotated(state[i] ^ _round(np.uint64(0), lanes[at[i]]), 27) * PRIME_1 + PRIME_4
            at[i] += 8
            left[i] -= 8
        i = np.flatnonzero(left >= 4)
        state[i] = _rotated(state[i] ^ halves[at[i]].astype(np.uint64) * PRIME_1, 23) * PRIME_2 + PRIME_3
        at[i] += 4
        left[i] -= 4
        while (i := np.flatnonzero(left >= 1)).size:
            state[i] = _rotated(state[i] ^ octets[at[i]].astype(np.uint64) * PRIME_5, 11) * PRIME_1
            at[i] += 1
            left[i] -= 1
        state = (state ^ (state >> np.uint64(33))) * PRIME_2
        state = (state ^ (state >> np.uint64(29))) * PRIME_3
        return state ^ (state >> np.uint64(32))


def _striped(lanes, at, left, long, seed):
    """State after the 32-byte stripes of the long slices; moves at and left past them."""
    four = [np.full(long.size, s) for s in (seed + PRIME_1 + PRIME_2, seed + PRIME_2, seed, seed - PRIME_1)]
    live = np.arange(long.size)
    while live.size:
        i = long[live]
        for k, part in enumerate(four):
            part[live] = _round(part[live], lanes[at[i] + 8 * k])
        at[i] += 32
        left[i] -= 32
        live = live[left[i] >= 32]
    state = sum(_rotated(part, bits) for part, bits in zip(four, (1, 7, 12, 18)))
    for part in four:
        state = (state ^ _round(np.uint64(0), part)) * PRIME_1 + PRIME_4
    return state
