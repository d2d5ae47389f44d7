"""A read-only word table as a minimal acyclic automaton whose words share prefixes and suffixes.

Each transition stores how many words lie before it among its state's words,
so the sum along a word's path is the word's number in sorted order. That
number leads to the word's token ids. All parts are flat arrays: the table is
one block of bytes, which processes map into memory instead of building
objects from it.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Sequence

import numpy as np

_PARTS = ("keys", "targets", "skips", "final", "id_bounds", "ids")


class Lexicon:
    """Token ids of known words. ``arrays`` are the parts named in ``_PARTS``."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def build(cls, entries: dict[bytes, Sequence[int]]) -> Lexicon:
        """Compile words and their ids, word by word in sorted order."""
        words = sorted(w for w in entries if w)
        # A state is [is a word's end, {byte: state}, number]; equal finished states become one.
        root: list = [False, {}, None]
        register: dict[tuple, list] = {}
        path: list[list] = [root]
        before = b""

        def finish(depth: int) -> None:
            while len(path) - 1 > depth:
                state = path.pop()
                form = (state[0], tuple((b, id(s)) for b, s in state[1].items()))
                path[-1][1][before[len(path) - 1]] = register.setdefault(form, state)

        for word in words:
            same = 0
            while same < min(len(before), len(word)) and before[same] == word[same]:
                same += 1
            finish(same)
            for byte in word[same:]:
                state = [False, {}, None]
                path[-1][1][byte] = state
                path.append(state)
            path[-1][0] = True
            before = word
        finish(0)

        order, sizes = [root, *register.values()], {}
        for number, state in enumerate(order):
            state[2] = number
        # Finished states come after the ones they lead to, the root last of all.
        for state in [*register.values(), root]:
            sizes[state[2]] = state[0] + sum(sizes[s[2]] for s in state[1].values())
        keys, targets, skips = [], [], []
        for state in order:
            skip = int(state[0])
            for byte, target in sorted(state[1].items()):
                keys.append(state[2] * 256 + byte)
                targets.append(target[2])
                skips.append(skip)
                skip += sizes[target[2]]
        lengths = [len(entries[w]) for w in words]
        return cls(
            {
                "keys": np.array(keys, np.int64),
                "targets": np.array(targets, np.int64),
                "skips": np.array(skips, np.int64),
                "final": np.array([s[0] for s in order], np.int64),
                "id_bounds": np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
                "ids": np.array([i for w in words for i in entries[w]], np.int64),
            }
        )

    def to_bytes(self) -> bytes:
        """The length of each part, then the parts."""
        lengths = np.array([len(self.arrays[name]) for name in _PARTS], np.int64)
        return b"".join([lengths.tobytes(), *(self.arrays[name].tobytes() for name in _PARTS)])

    @classmethod
    def mapped(cls, data: bytes) -> Lexicon:
        """The table in an unnamed file that is mapped into memory and goes with this process."""
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            block = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        values = np.frombuffer(block, np.int64)
        ends = len(_PARTS) + np.cumsum(values[: len(_PARTS)])
        return cls(dict(zip(_PARTS, np.split(values[: ends[-1]], [len(_PARTS), *ends[:-1]])[1:])))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number in sorted order, -1 for unknown words; all words advance byte by byte together."""
        a, out = self.arrays, np.full(len(words), -1, np.int64)
        if not len(a["keys"]) or not words:
            return out
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        at = np.flatnonzero(lengths)
        state, number, depth = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), 0
        while len(at):
            key = state * 256 + data[starts[at] + depth]
            edge = np.minimum(np.searchsorted(a["keys"], key), len(a["keys"]) - 1)
            known = a["keys"][edge] == key
            at, edge, number = at[known], edge[known], number[known]
            state, number, depth = a["targets"][edge], number + a["skips"][edge], depth + 1
            done = lengths[at] == depth
            ends = done & (a["final"][state] == 1)
            out[at[ends]] = number[ends]
            at, state, number = at[~done], state[~done], number[~done]
        return out
