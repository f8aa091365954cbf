"""Counts of phrases in a burst trie: hash containers below a shallow trie of word numbers."""

from __future__ import annotations

from itertools import groupby

import numpy as np

#: Bits of a word number in a packed key; up to three words after the first make one key.
BITS = 21
LONGEST = 4
BURST_AT = 1 << 13
MOST_ENTRIES = 1 << 20


class Burst(dict):
    """Takes the place of a container that grew too large: one container for each next word."""


def add_to(container: dict, level: int, keys: list[int], counts: list[int]) -> tuple[dict, int]:
    """Add to the counts of sorted keys below the word at ``level``: the container from now on, and how many keys are new."""
    new = 0
    if isinstance(container, Burst):
        shift = BITS * (LONGEST - 2 - level)
        at = 0
        for word, run in groupby(keys, key=lambda key: key >> shift):
            end = at + sum(1 for _ in run)
            container[word], more = add_to(container.get(word, {}), level + 1, keys[at:end], counts[at:end])
            at, new = end, new + more
        return container, new
    before = len(container)
    if before:
        known = container.get
        for key, count in zip(keys, counts):
            container[key] = known(key, 0) + count
    else:
        container.update(zip(keys, counts))
    new = len(container) - before
    if len(container) > BURST_AT and level < LONGEST - 2:
        keys = sorted(container)
        return add_to(Burst(), level, keys, [container[key] for key in keys])[0], new
    return container, new


def collect(container: dict, keys: list[int], counts: list[int]) -> None:
    """Append all keys and counts of a container, in order of the keys."""
    ordered = sorted(container)
    if isinstance(container, Burst):
        for word in ordered:
            collect(container[word], keys, counts)
    else:
        keys += ordered
        counts += map(container.__getitem__, ordered)


def distinct(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different phrases in order: first word, packed rest, and count."""
    width, free = phrases.shape[1], BITS * (LONGEST - phrases.shape[1])
    rest = np.zeros(len(phrases), dtype=np.int64)
    for column in range(1, width):
        rest = (rest << BITS) | phrases[:, column]
    if width < LONGEST:  # the whole phrase fits in one number
        packed = np.sort((phrases[:, 0] << (BITS * (width - 1))) | rest)
        starts = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
        counts, packed = np.diff(np.append(starts, len(packed))), packed[starts]
        return packed >> (BITS * (width - 1)), (packed & ((1 << (BITS * (width - 1))) - 1)) << free, counts
    order = np.lexsort((rest, phrases[:, 0]))
    first, rest = phrases[order, 0], rest[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
    return first[starts], rest[starts], np.diff(np.append(starts, len(first)))


class PhraseTrie:
    """Counts phrases of up to four words, given as word numbers from 1, in bounded memory."""

    def __init__(self):
        #: How often each word is a phrase of its own.
        self.singles = np.zeros(1, dtype=np.int64)
        self.subtrees: dict[int, dict] = {}
        self.sizes: dict[int, int] = {}
        self.entries = 0

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases of one length, one a row."""
        if not len(phrases):
            return
        if phrases.shape[1] == 1:
            more = np.bincount(phrases[:, 0], minlength=len(self.singles))
            more[: len(self.singles)] += self.singles
            self.singles = more
            return
        words, keys, counts = distinct(phrases)
        cuts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        firsts, cuts, keys, counts = words[cuts].tolist(), cuts.tolist(), keys.tolist(), counts.tolist()
        for word, at, end in zip(firsts, cuts, [*cuts[1:], len(keys)]):
            self.subtrees[word], new = add_to(self.subtrees.get(word, {}), 0, keys[at:end], counts[at:end])
            self.sizes[word] = self.sizes.get(word, 0) + new
            self.entries += new

    def spilled(self, down_to: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole subtrees, the largest first, until ``down_to`` entries are left.

        Returns phrases, filled up with zeros, and their counts; those with the same first word are together and in
        order. Down to nothing, the counts of single words leave as well.
        """
        firsts, sizes, rests, counts = [], [], [], []
        for word in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.entries <= down_to:
                break
            firsts.append(word)
            sizes.append(self.sizes.pop(word))
            self.entries -= sizes[-1]
            collect(self.subtrees.pop(word), rests, counts)
        first, rest = np.repeat(np.array(firsts, dtype=np.int64), sizes), np.array(rests, dtype=np.int64)
        counts = np.array(counts, dtype=np.int64)
        if not down_to:
            single = np.flatnonzero(self.singles)
            first, rest = np.append(first, single), np.append(rest, np.zeros_like(single))
            counts, self.singles = np.append(counts, self.singles[single]), self.singles[:1] * 0
        columns = [(rest >> (BITS * place)) & ((1 << BITS) - 1) for place in range(LONGEST - 2, -1, -1)]
        return np.column_stack([first, *columns]), counts
