"""An Aho-Corasick automaton that finds all patterns ending at each position in a single pass."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

import numpy as np

ROOT = 0
NO_PATTERN = -1


class AhoCorasickAutomaton:
    """A trie of non-empty byte patterns, with failure links compiled into the transition table.

    Attributes:
        moves: the transition table, indexed by state and input byte.
        longest: for each state, the id of the longest pattern that is a suffix of the input so far.
        output: for each pattern id, the id of the longest pattern that is a proper suffix of it.
    """

    def __init__(self, patterns: Mapping[bytes, int]):
        children: list[dict[int, int]] = [{}]
        terminal_states = {}
        for pattern, pattern_id in patterns.items():
            state = ROOT
            for byte in pattern:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            terminal_states[state] = pattern_id

        self.moves = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        self.longest = np.full(len(children), NO_PATTERN)
        self.output = np.full(max(patterns.values()) + 1, NO_PATTERN)
        queue = deque([(ROOT, ROOT)])
        while queue:
            state, failure_state = queue.popleft()
            self.moves[state] = self.moves[failure_state]
            self.longest[state] = terminal_states.get(
                state, self.longest[failure_state]
            )
            if state in terminal_states:
                self.output[terminal_states[state]] = self.longest[failure_state]
            for byte, child in children[state].items():
                queue.append((child, self.moves.item(state, byte)))
                self.moves[state, byte] = child
