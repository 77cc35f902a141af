"""A word list as a minimal acyclic transducer in one memory-mapped file.

Words that share endings share states, so the automaton stays far smaller
than the list.  Each arc carries the number of words that sort before those
behind it; summed along a path, these outputs give the word's place in the
list, and through it the token ids stored for the word.

The file holds, in this order: a header of four numbers, the arcs' labels
(one byte each), the states' final flags (one byte each), and arrays of
32-bit integers: each state's first arc, each arc's target and output, each
word's first id, and the ids.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np

_HEADER = 16


def _aligned(n: int) -> int:
    return (n + 3) // 4 * 4


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """The file's content for ``(word, packed ids)`` pairs; words are distinct and not empty."""
    entries = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def freeze(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The state with these arcs; equal ones are shared."""
        state = (final, tuple(arcs))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    # The path of the last word, from the root: [is final, arcs so far, label that leads here].
    path: list[list] = [[False, [], 0]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs, label = path.pop()
            path[-1][1].append((label, freeze(final, arcs)))

    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend([False, [], label] for label in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(path[0][0], path[0][1])

    words = [0] * len(states)  # words that each state accepts; targets come before sources
    labels, finals = bytearray(), bytearray()
    first, target, output = array("I"), array("I"), array("I")
    for no, (final, arcs) in enumerate(states):
        first.append(len(labels))
        finals.append(final)
        words[no] = int(final)
        for label, to in arcs:
            labels.append(label)
            target.append(to)
            output.append(words[no])
            words[no] += words[to]
    first.append(len(labels))
    starts, ids = array("I", [0]), bytearray()
    for _, packed in entries:
        ids += packed
        starts.append(len(ids) // 4)
    text = bytes(labels).ljust(_aligned(len(labels)), b"\0") + bytes(finals).ljust(_aligned(len(finals)), b"\0")
    header = array("I", [len(labels), len(states), len(entries), root])
    return header.tobytes() + text + b"".join(x.tobytes() for x in (first, target, output, starts)) + bytes(ids)


class Lexicon:
    """Looks words up in a compiled file; processes of one machine share its pages."""

    def __init__(self, path: str | Path) -> None:
        with open(path, "rb") as file:
            content = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        arcs, states, words, self._root = np.frombuffer(content, np.uint32, 4).tolist()
        labels = np.frombuffer(content, np.uint8, arcs, _HEADER)
        self._finals = np.frombuffer(content, np.uint8, states, _HEADER + _aligned(arcs))
        rest = np.frombuffer(content, np.uint32, offset=_HEADER + _aligned(arcs) + _aligned(states))
        first, self._target, self._output, self._starts, self._ids = np.split(
            rest, np.cumsum([states + 1, arcs, arcs, words + 1])
        )
        # State and label of each arc as one number, in ascending order; the last is above all.
        self._arcs = np.append(np.repeat(np.arange(states), np.diff(first)) << 8 | labels, 1 << 62)

    def find_all(self, words: list[bytes]) -> list[bytes | None]:
        """The ids stored for each word, packed; None if it isn't listed.

        All words take a step through the automaton at once, and those without an arc drop out.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        found: list[bytes | None] = [None] * len(words)
        word, state, place = np.arange(len(words)), np.full(len(words), self._root), np.zeros(len(words), np.int64)
        for depth in range(int(lengths.max(initial=0)) + 1):
            ended = lengths[word] == depth
            listed = ended & (self._finals[state] > 0)
            for i, at in zip(word[listed].tolist(), place[listed].tolist()):
                found[i] = self._ids[self._starts[at] : self._starts[at + 1]].tobytes()
            word, state, place = word[~ended], state[~ended], place[~ended]
            step = state << 8 | letters[starts[word] + depth]
            arc = np.searchsorted(self._arcs, step)
            known = self._arcs[arc] == step
            word, arc, place = word[known], arc[known], place[known]
            if not len(word):
                break
            state, place = self._target[arc].astype(np.int64), place + self._output[arc]
        return found

    def find(self, word: bytes) -> bytes | None:
        """``find_all`` for one word."""
        return self.find_all([word])[0]
