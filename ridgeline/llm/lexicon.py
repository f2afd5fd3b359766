"""A word list with a number for each word, as a minimal automaton that can be memory-mapped.

Words that begin alike share their first states and words that end alike their last ones.
Every arc also says how many listed words sort before those that take it; added up along
a word's path these give the word's place in the sorted list, and so its value.
"""

from __future__ import annotations

import tempfile

import numpy as np


def _minimal_states(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States as (is a word's end, ((byte, next state), ...)), each state after those it leads to.

    ``words`` are sorted and distinct.  A state is settled once no further word can change
    it; an equal settled state is used instead where there is one.
    """
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]

    def settle(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = (ends[0], tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((word[len(path) - 1], known[state]))

    before = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        settle(shared, before)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        before = word
    settle(0, before)
    states.append((path[0][0][0], tuple(path[0][1])))
    return states


def compile_lexicon(entries: dict[bytes, int]) -> bytes:
    """The file contents of a lexicon that gives each word its value (0 or more)."""
    words = sorted(entries)
    states = _minimal_states(words)
    n_words: list[int] = []
    keys, targets, skips = [], [], []
    for number, (ends, arcs) in enumerate(states):
        count = int(ends)
        for byte, target in arcs:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(count)
            count += n_words[target]
        n_words.append(count)
    ends = [int(ends) for ends, _ in states]
    parts = [keys, targets, skips, ends, [entries[w] for w in words]]
    return b"".join(np.asarray(p, np.int64).tobytes() for p in ([len(p) for p in parts], *parts))


class Lexicon:
    """Looks many words up at once in a memory-mapped file."""

    def __init__(self, contents: bytes):
        with tempfile.TemporaryFile() as file:  # the mapping keeps the unnamed file alive
            file.write(contents)
            file.flush()
            mapped = np.memmap(file, np.int64, mode="r")
        cuts = 5 + np.cumsum(mapped[:5])
        self._keys, self._targets, self._skips, self._ends, self._values = np.split(mapped[5:], cuts[:-1] - 5)

    def values(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Value of the word at each start in ``data``, or -1 for a word that is not listed."""
        found = np.full(len(starts), -1)
        if not len(self._keys):
            return found
        rows = np.flatnonzero(sizes > 0)
        state = np.full(len(rows), len(self._ends) - 1)
        place = np.zeros(len(rows), np.int64)
        depth = 0
        while len(rows):
            key = state << 8 | data[starts[rows] + depth]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            there = self._keys[arc] == key
            rows, arc, place = rows[there], arc[there], place[there]
            state, place, depth = self._targets[arc], place + self._skips[arc], depth + 1
            last = sizes[rows] == depth
            done = last & (self._ends[state] == 1)
            found[rows[done]] = self._values[place[done]]
            rows, state, place = rows[~last], state[~last], place[~last]
        return found
