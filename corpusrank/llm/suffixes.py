"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np

PAIRS_AT_ONCE = 1 << 14


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before the one that starts a byte later."""
    if not len(data):
        return np.zeros(0, dtype=bool)
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    rises = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(np.append(-1, ends)))


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes, sorted by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are compared with each other. Each of the others is its first byte
    before a smaller suffix, so a scan of the buckets of first bytes in ascending order meets the smaller ones in
    order and appends what precedes them to the bucket of its byte.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    compared = np.flatnonzero(smaller_than_next(data)).tolist()
    compared.sort(key=lambda start: text[start : start + depth])
    direct = np.array(compared, dtype=np.int64)
    limits = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(data):
        induced[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)).tolist():
        layer = np.concatenate(induced[byte] or [direct[:0]])
        bucket = [layer]
        while layer.size:  # a run of one byte precedes itself
            layer = layer[layer > 0] - 1
            layer = layer[data[layer] == byte]
            bucket.append(layer)
        bucket = np.concatenate([*bucket, direct[limits[byte] : limits[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        larger = before[data[before] > byte]
        larger = larger[np.argsort(data[larger], kind="stable")]
        values, firsts = np.unique(data[larger], return_index=True)
        for value, part in zip(values.tolist(), np.split(larger, firsts[1:])):
            induced[value].append(part)
    return np.concatenate(order) if order else direct


def common_with_next(text: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """For each start in ``order``, how many bytes it has in common with the next: ``depth``, or less in steps of 8.

    Every start has ``depth`` bytes of text behind it.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    steps = np.append(np.arange(0, depth - 7, 8), depth - 8)
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=text, strides=(1,))
    common = np.zeros(max(0, len(order) - 1), dtype=np.int64)
    for first in range(0, len(common), PAIRS_AT_ONCE):
        here, there = order[first : first + PAIRS_AT_ONCE], order[first + 1 : first + 1 + PAIRS_AT_ONCE]
        here = here[: len(there)]
        differ = words[here[:, None] + steps] != words[there[:, None] + steps]
        common[first : first + len(here)] = np.where(differ.any(1), steps[differ.argmax(1)], depth)
    return common


def repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also follow another of them."""
    wanted = np.zeros(len(text), dtype=bool)
    wanted[starts] = True
    order = suffix_array(text, length)
    order = order[wanted[order]]
    same = common_with_next(text, order, length) >= length
    repeated = np.append(same, False) | np.append(False, same)
    return np.sort(order[repeated[: len(order)]])
