"""A minimal acyclic automaton that maps words to token ids.

States that accept the same endings are one state, so that frequent words share their prefixes
and suffixes. Each transition carries how many words come before those it leads to; their sum
along a word is its number, under which its ids stand. The automaton is one flat array of
64-bit numbers, which many processes can map from one file.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_PARTS = ("keys", "targets", "skipped", "final", "offsets", "ids")


def compile_lexicon(words: Sequence[bytes], ids: Sequence[bytes]) -> np.ndarray:
    """The automaton of distinct words in ascending order, with the packed ids of each."""
    keys: list[int] = []
    targets: list[int] = []
    skipped: list[int] = []
    final: list[int] = []
    sizes: list[int] = []
    known: dict[tuple, int] = {}

    def settled(node: list) -> int:
        """The state for a node that no later word can change."""
        shape = (node[0], tuple(node[1]))
        state = known.get(shape)
        if state is None:
            state = known[shape] = len(final)
            before = node[0]
            for byte, target in node[1]:
                keys.append(state << 8 | byte)
                targets.append(target)
                skipped.append(before)
                before += sizes[target]
            final.append(node[0])
            sizes.append(before)
        return state

    path: list[list] = [[0, []]]
    last = b""
    for word in [*words, b""]:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > common + 1:
            state = settled(path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path.extend([0, []] for _ in word[common:])
        path[-1][0] = int(len(word) > 0)
        last = word
    settled(path[0])
    parts = (keys, targets, skipped, final, np.cumsum([0, *map(len, ids)]), np.frombuffer(b"".join(ids), "<u4"))
    return np.concatenate([np.array([len(part) for part in parts], np.int64), *(np.array(part, np.int64) for part in parts)])


class Lexicon:
    """Looks up many words at once in an array made by :func:`compile_lexicon`."""

    def __init__(self, data: np.ndarray):
        bounds = np.cumsum([len(_PARTS), *data[: len(_PARTS)]])
        for name, low, high in zip(_PARTS, bounds, bounds[1:]):
            setattr(self, name, data[low:high])
        self.packed = self.ids.astype("<u4").tobytes()

    def find(self, words: Sequence[bytes]) -> list[bytes | None]:
        """The packed ids of each word; None for a word that the automaton doesn't hold."""
        if not len(self.keys) or not words:
            return [None] * len(words)
        lengths = np.array([len(word) for word in words])
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        states = np.full(len(words), len(self.final) - 1)
        numbers = np.zeros(len(words), np.int64)
        live = np.flatnonzero(lengths > 0)
        place = 0
        while len(live):
            keys = states[live] << 8 | text[starts[live] + place]
            edges = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[edges] == keys
            states[live[~hit]] = -1
            live, edges = live[hit], edges[hit]
            states[live] = self.targets[edges]
            numbers[live] += self.skipped[edges]
            place += 1
            live = live[lengths[live] > place]
        held = (states >= 0) & (lengths > 0)
        held[held] = self.final[states[held]] == 1
        starts = self.offsets[numbers].tolist()
        ends = self.offsets[np.minimum(numbers + 1, len(self.offsets) - 1)].tolist()
        return [self.packed[low:high] if there else None for low, high, there in zip(starts, ends, held.tolist())]
