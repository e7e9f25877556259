"""A read-only lexicon file: byte strings mapped to token ids by a minimal acyclic automaton.

Words share prefixes and suffixes, so the file stays small. Each arc carries
how many words come before those behind it; summed along a word's path this is
the word's number, which finds its ids. All worker processes of a machine map
the same file into memory.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping

import numpy as np

NO_KEY = np.iinfo(np.int32).max


def minimal_automaton(words: list[bytes]) -> list[tuple[bool, list[tuple[int, int]]]]:
    """States ``(ends a word, arcs (byte, state))`` for sorted distinct words; the last state is the start."""
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    known: dict[tuple, int] = {}

    def settle(ends: bool, arcs: list[tuple[int, int]]) -> int:
        key = (ends, *arcs)
        if key not in known:
            known[key] = len(states)
            states.append((ends, arcs))
        return known[key]

    # One open state per byte of the latest word; a state settles once no later word can pass it.
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    latest = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            done = settle(*path.pop())
            path[-1][1].append((latest[len(path) - 1], done))

    for word in words:
        shared = 0
        while shared < min(len(word), len(latest)) and word[shared] == latest[shared]:
            shared += 1
        close(shared)
        latest = word
        path.extend((depth == len(word), []) for depth in range(shared + 1, len(word) + 1))
    close(0)
    states.append(path[0])
    return states


def write_lexicon(path: str, entries: Mapping[bytes, list[int]]) -> None:
    """Compile non-empty byte strings with their token ids into the file ``path``."""
    words = sorted(entries)
    states = minimal_automaton(words)
    below, keys, target, skip = [], [], [], []
    for number, (ends, arcs) in enumerate(states):  # a state comes after those it leads to
        count = int(ends)
        for label, state in arcs:
            keys.append(number << 8 | label)
            target.append(state)
            skip.append(count)
            count += below[state]
        below.append(count)
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    # A last key above all others keeps every search inside the table.
    arrays = [[*keys, NO_KEY], target, skip, [ends for ends, _ in states], starts, [i for w in words for i in entries[w]]]
    with open(path, "wb") as file:
        for array in [[len(a) for a in arrays], *arrays]:
            np.array(array, np.int32).tofile(file)


class Lexicon:
    """Looks up the ids of byte strings in a lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            numbers = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int32)
        self.keys, self.target, self.skip, self.ends, self.starts, self.ids = np.split(
            numbers[6:], np.cumsum(numbers[:5]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as packed integers, or nothing when the lexicon does not hold it.

        All words go through the automaton together, one byte at a time, and
        drop out where no arc leads on.
        """
        sizes = np.array([len(word) for word in words], np.int64)
        begins, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        states, numbers = np.full(len(words), len(self.ends) - 1, np.int32), np.zeros(len(words), np.int64)
        found: list[bytes | None] = [None] * len(words)
        going, depth = np.arange(len(words)), 0
        while len(going):
            ended = sizes[going] == depth
            for word in going[ended & (self.ends[states[going]] == 1)].tolist():
                found[word] = self.ids[self.starts[numbers[word]]:self.starts[numbers[word] + 1]].tobytes()
            going = going[~ended]
            keys = states[going] << 8 | data[begins[going] + depth]
            arcs = np.searchsorted(self.keys, keys)
            leads_on = self.keys[arcs] == keys
            going, arcs = going[leads_on], arcs[leads_on]
            numbers[going] += self.skip[arcs]
            states[going] = self.target[arcs]
            depth += 1
        return found
