"""A bidirectional FM-index over a vocabulary, and searches for words one edit away.

The words are joined by delimiters. A pattern is an interval of ranks among the sorted suffixes of this text and one
among those of its reverse. Both are kept in step, so a pattern can grow at either end. All searches of a batch take
their steps together, as array operations.
"""

from __future__ import annotations

import numpy as np

QUERIES_AT_ONCE = 1 << 14
DELIMITER = 0


class SymbolRanks:
    """Counts of symbols up to any place of a sequence, from one row of running counts for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in range(bits - 1, -1, -1):
            zero = (symbols >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int64)))
            symbols = np.concatenate([symbols[zero], symbols[~zero]])
        self.starts = np.zeros(1 << bits, dtype=np.int64)
        found, firsts = np.unique(symbols, return_index=True)
        self.starts[found] = firsts

    def count(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often ``symbol`` occurs before ``low`` and before ``high``, and how many between are smaller."""
        smaller = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = (symbol >> bit) & 1 == 1
            smaller += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return low - self.starts[symbol], high - self.starts[symbol], smaller

    def present(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each different symbol between ``low`` and ``high``: number of the range, symbol, and the counts of ``count``."""
        owner, symbol, smaller = np.arange(len(low)), np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            between = high_zeros - low_zeros
            left, right = between > 0, high - low > between
            owner = np.concatenate([owner[left], owner[right]])
            symbol = np.concatenate([symbol[left], symbol[right] | (1 << bit)])
            smaller = np.concatenate([smaller[left], (smaller + between)[right]])
            low = np.concatenate([low_zeros[left], (zeros[-1] + low - low_zeros)[right]])
            high = np.concatenate([high_zeros[left], (zeros[-1] + high - high_zeros)[right]])
        return owner, symbol, low - self.starts[symbol], high - self.starts[symbol], smaller


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by ranks of prefixes that double in length."""
    ranks, size = symbols + 1, 1
    while True:
        following = np.zeros(len(ranks), dtype=np.int64)
        following[: max(0, len(ranks) - size)] = ranks[size:]
        different, ranks = np.unique(ranks * (int(ranks.max()) + 1) + following, return_inverse=True)
        if len(different) == len(ranks):
            order = np.empty(len(ranks), dtype=np.int64)
            order[ranks] = np.arange(len(ranks))
            return order
        ranks, size = ranks + 1, size * 2


class VocabularyIndex:
    """Different ``words``, in code-point order, indexed for searches from either end."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), dtype=np.uint32)
        self.alphabet, symbols = np.unique(text, return_inverse=True)
        self.symbols = symbols.astype(np.int64)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        bits = max(1, int(len(self.alphabet) - 1).bit_length())
        #: By direction: growth to the left goes by the text, growth to the right by its reverse.
        self.ranks = [SymbolRanks(t[sorted_suffixes(t) - 1], bits) for t in (self.symbols, self.symbols[::-1])]
        self.firsts = np.searchsorted(np.sort(self.symbols), np.arange(len(self.alphabet)))

    def grown(self, state: np.ndarray, symbol: np.ndarray, right: int) -> np.ndarray:
        """Patterns with one more symbol at one end. A state is: rank in the text, rank in its reverse, occurrences."""
        here = state[right]
        low, high, smaller = self.ranks[right].count(symbol, here, here + state[2])
        return self._moved(state, symbol, low, high, smaller, right)

    def growths(self, state: np.ndarray, right: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All one-symbol growths that occur: number of the pattern, symbol and new state."""
        here = state[right]
        owner, symbol, low, high, smaller = self.ranks[right].present(here, here + state[2])
        return owner, symbol, self._moved(state[:, owner], symbol, low, high, smaller, right)

    def _moved(self, state, symbol, low, high, smaller, right: int) -> np.ndarray:
        moved = np.empty_like(state)
        moved[right], moved[1 - right], moved[2] = self.firsts[symbol] + low, state[1 - right] + smaller, high - low
        return moved

    def one_edit_away(self, asked: np.ndarray, right: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of numbers: an asked word, and one that differs from it by one edit in one half only.

        With ``right`` 1 the left half, of half the length rounded down, is matched exactly and the search then grows
        to the right, allowing one edit; with 0 the right half is matched and the left one searched. Words that both
        searches would find are left to the first.
        """
        pairs = [self._search(asked[at : at + QUERIES_AT_ONCE], right) for at in range(0, len(asked), QUERIES_AT_ONCE)]
        word, near = (np.concatenate(parts) for parts in zip(*pairs)) if pairs else (asked, asked)
        if not right:
            half = self.lengths[word] // 2
            other = ~self._same_start(word, near, half)
            word, near = word[other], near[other]
        return word, near

    def _same_start(self, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
        same = self.lengths[right] >= size
        for place in range(int(size.max(initial=0))):
            ask = np.flatnonzero(same & (size > place))
            if not len(ask):
                break
            same[ask] = self.symbols[self.starts[left[ask]] + place] == self.symbols[self.starts[right[ask]] + place]
        return same

    def _search(self, asked: np.ndarray, right: int) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[asked]
        exact = lengths // 2 if right else lengths - lengths // 2

        def symbol(query: np.ndarray, place: np.ndarray) -> np.ndarray:
            """The symbol at a place of a query in the order of the search; the delimiter behind its end."""
            inside = place if right else lengths[query] - 1 - place
            return self.symbols[self.starts[asked[query]] + inside]

        query = np.arange(len(asked))
        whole = np.zeros((3, len(asked)), dtype=np.int64)
        whole[2] = len(self.symbols)
        clean = self.grown(whole, np.full(len(asked), DELIMITER), right)
        edited, edited_query, edited_place = whole[:, :0], query[:0], query[:0]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        place = 0
        while len(query) or len(edited_query):
            # Edited patterns follow their query to its end; what stands at the delimiter then is a word.
            at_end = edited_place == lengths[edited_query]
            edited = self.grown(edited, symbol(edited_query, edited_place), right)
            alive = edited[2] > 0
            done = alive & at_end
            found.append((asked[edited_query[done]], edited[0][done] - 1))
            alive &= ~at_end
            edited, edited_query, edited_place = edited[:, alive], edited_query[alive], edited_place[alive] + 1

            here = np.full(len(query), place)
            following = symbol(query, here)
            split = place >= exact[query]
            owner, other, states = self.growths(clean[:, split], right)
            owner = np.flatnonzero(split)[owner]
            changed = (other != DELIMITER) & (other != following[owner])
            owner, states = owner[changed], states[:, changed]
            inside = place < lengths[query]
            replaced = inside[owner]
            # Of a run of equal symbols, only the last is left out.
            last_of_run = np.zeros(len(query), dtype=bool)
            last_of_run[inside] = symbol(query[inside], here[inside] + 1) != following[inside]
            missing = split & last_of_run
            edited = np.concatenate([edited, states, states[:, replaced], clean[:, missing]], axis=1)
            edited_query = np.concatenate([edited_query, query[owner], query[owner[replaced]], query[missing]])
            edited_place = np.concatenate([
                edited_place, here[owner], here[owner[replaced]] + 1, here[missing] + 1
            ])
            clean = self.grown(clean[:, inside], following[inside], right)
            query, place = query[inside], place + 1
        word, near = (np.concatenate(parts) for parts in zip(*found))
        return word, near
