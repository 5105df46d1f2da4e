"""A minimal acyclic automaton that maps words to token ids.

Words that end alike share their states, and each transition carries the number of words
that sort before those behind it, so the numbers along a word's path add up to the word's
rank, which points to its ids.  Everything lies in a few flat arrays: the automaton is
shipped as bytes, memory-mapped by each worker and searched for many words at once.
"""

from __future__ import annotations

import tempfile

import numpy as np


def build(words: dict[bytes, list[int]]) -> bytes:
    """The automaton of ``words`` as bytes for ``Lexicon``."""
    ordered = sorted(w for w in words if w)
    shared: dict[tuple, int] = {}
    states: list[tuple] = []

    def settle(node: list) -> int:
        """Number of the state equal to ``node``, made if there is none yet."""
        key = (node[0], tuple(node[1]))
        if key not in shared:
            shared[key] = len(states)
            states.append(key)
        return shared[key]

    # A node is [is_word, [(byte, state), ...]]; only the last word's path is unsettled.
    path: list[list] = [[False, []]]
    last = b""
    for word in [*ordered, b""]:
        same = 0
        while same < min(len(word), len(last)) and word[same] == last[same]:
            same += 1
        for depth in range(len(last), same, -1):
            done = settle(path.pop())
            path[-1][1].append((last[depth - 1], done))
        path.extend([False, []] for _ in word[same:])
        if word:
            path[-1][0] = True
        last = word
    root = settle(path[0])

    counts = np.zeros(len(states), np.int64)
    keys, targets, skips = [], [], []
    for number, (is_word, moves) in enumerate(states):  # targets have lower numbers
        seen = int(is_word)
        for byte, target in moves:
            keys.append(number * 256 + byte)
            targets.append(target)
            skips.append(seen)
            seen += int(counts[target])
        counts[number] = seen
    ids = [words[w] for w in ordered]
    arrays = [np.array(keys, np.int64), np.array(targets, np.int64), np.array(skips, np.int64),
              np.array([s[0] for s in states], np.int64),
              np.cumsum([0, *map(len, ids)]).astype(np.int64),
              np.array([i for x in ids for i in x], np.int64)]
    head = np.array([root, *map(len, arrays)], np.int64)
    return b"".join(a.tobytes() for a in [head, *arrays])


class Lexicon:
    """A memory-mapped automaton made by ``build``."""

    def __init__(self, data: bytes):
        # The file has no name, so nothing stays behind when the worker ends.
        self.file = tempfile.TemporaryFile()
        self.file.write(data)
        self.file.flush()
        flat = np.memmap(self.file, np.int64, "r")
        self.root, sizes = int(flat[0]), flat[1:7]
        bounds = 7 + np.cumsum([0, *sizes])
        self.keys, self.targets, self.skips, self.final, self.starts, ids = (
            flat[a:b] for a, b in zip(bounds, bounds[1:]))
        self.packed_ids = ids.astype(np.int32).tobytes()

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, packed as 32-bit integers, None for words that are not
        in the lexicon."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        state = np.full(len(words), self.root)
        rank = np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0)
        state[lengths == 0] = -1
        depth = 0
        while len(alive):
            key = state[alive] * 256 + text[begins[alive] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            state[alive[~hit]] = -1
            alive, at = alive[hit], at[hit]
            state[alive] = self.targets[at]
            rank[alive] += self.skips[at]
            depth += 1
            alive = alive[lengths[alive] > depth]
        known = (state >= 0) & (self.final[state] == 1)
        begin, end = (4 * self.starts[np.where(known, rank + more, 0)] for more in (0, 1))
        return [self.packed_ids[a:b] if ok else None
                for a, b, ok in zip(begin.tolist(), end.tolist(), known.tolist())]
