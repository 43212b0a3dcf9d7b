"""A minimal acyclic transducer from words to numbers.

Words that end alike share their last states. Each arc carries a number, and
the numbers along a word's path add up to the word's rank in the sorted list,
which indexes its output. The automaton is four flat arrays, so it can be
memory-mapped, and many words walk through it at once, a byte per step.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The automaton of distinct, sorted words."""
    register: dict[tuple, int] = {}
    path: list[tuple[list, list]] = [([False], [])]  # per open state: whether a word ends here, arcs (byte, target)

    def close(depth: int, word: bytes) -> None:
        while len(path) - 1 > depth:
            final, arcs = path.pop()
            state = register.setdefault((final[0], tuple(arcs)), len(register))
            path[-1][1].append((word[len(path) - 1], state))

    before = b""
    for word in words:
        shared = next((i for i, (x, y) in enumerate(zip(before, word)) if x != y), min(len(before), len(word)))
        close(shared, before)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        before = word
    close(0, before)
    register[(path[0][0][0], tuple(path[0][1]), "start")] = len(register)

    below, keys, targets, outputs = [], [], [], []
    for state, (final, arcs, *_) in enumerate(register):  # targets come before the states that lead to them
        passed = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(passed)
            passed += below[target]
        below.append(passed)
    order = np.argsort(np.array(keys, np.int64))
    finals = np.array([key[0] for key in register], np.int64)
    return {"keys": np.array(keys, np.int64)[order], "targets": np.array(targets, np.int64)[order],
            "outputs": np.array(outputs, np.int64)[order], "finals": finals}


def ranks(automaton: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Each word's rank among the compiled words, or -1."""
    keys, finals = automaton["keys"], automaton["finals"]
    lengths = np.array([len(w) for w in words], np.int64)
    text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
    state, rank = np.full(len(words), len(finals) - 1), np.zeros(len(words), np.int64)
    walking, step = np.arange(len(words)), 0
    while len(keys) and len(walking := walking[lengths[walking] > step]):
        key = state[walking] << 8 | text[starts[walking] + step]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = keys[at] == key
        rank[walking[~found]], state[walking[~found]] = -1, -1
        walking, at = walking[found], at[found]
        state[walking] = automaton["targets"][at]
        rank[walking] += automaton["outputs"][at]
        step += 1
    stuck = (state < 0) | (finals[state] == 0) | ((lengths > 0) & (len(keys) == 0))
    return np.where(stuck, -1, rank)
