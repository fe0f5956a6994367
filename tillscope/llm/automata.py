"""Compile regular expressions into a single minimal byte-level DFA.

Patterns are parsed with Python's regex parser. ASCII literals, character classes and ranges, groups,
alternation, greedy quantifiers and the `(?i)` flag are supported; anchors, lookarounds and negation are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from re import _parser as regex_syntax

import numpy as np

START_STATE = 0
# No pattern matches this byte, so it resets a search-mode automaton to START_STATE.
RESET_BYTE = 0xFF

_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA. `transitions[state, byte]` is the next state; bit `i` of `accepts[state]` marks a match of pattern `i`."""

    transitions: np.ndarray
    accepts: np.ndarray
    dead_state: int | None

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively starting from START_STATE.
        A lane with the wrong initial state is rerun until it converges with its original path, usually within
        a few bytes. Otherwise, one sequential pass propagates the correction, keeping runtime linear for any input.
        """
        lanes = np.append(data, np.full(-len(data) % _LANE_BYTES, RESET_BYTE, np.uint8))
        lanes = np.ascontiguousarray(lanes.reshape(-1, _LANE_BYTES).T)
        states = np.empty(lanes.shape, np.int32)
        table = self.transitions.reshape(-1)
        current = initial_states = np.full(lanes.shape[1], START_STATE, np.int32)
        for offset, column in enumerate(lanes):
            current = states[offset] = table[current << 8 | column]

        stale_lanes = np.flatnonzero(states[-1, :-1] != START_STATE) + 1
        current = initial_states[stale_lanes] = states[-1, stale_lanes - 1]
        for offset, column in enumerate(lanes):
            current = table[current << 8 | column[stale_lanes]]
            changed = current != states[offset, stale_lanes]
            stale_lanes = stale_lanes[changed]
            current = current[changed]
            states[offset, stale_lanes] = current

        flat_states = states.T.reshape(-1)[: len(data)]
        for lane in np.flatnonzero(initial_states[1:] != states[-1, :-1]) + 1:
            self._correct(memoryview(flat_states), memoryview(data), lane * _LANE_BYTES)
        return flat_states

    def _correct(self, states: memoryview, data: memoryview, start: int) -> None:
        """Recompute states in place from `start` until one matches its stored value."""
        table = memoryview(self.transitions)
        state = states[start - 1]
        for position in range(start, len(data)):
            state = table[state, data[position]]
            if state == states[position]:
                return
            states[position] = state

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield each `end` offset for which `data[start:end]` is accepted, in ascending order."""
        table = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = START_STATE
        for position in range(start, len(data) + 1):
            if accepts[state]:
                yield position
            if state == self.dead_state or position == len(data):
                return
            state = table[state, data[position]]


def compile_patterns(
    patterns: Sequence[str], search: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 63 patterns into a single DFA.

    With `search`, matches may start at any offset. With `backwards`, the DFA consumes input in reverse,
    so it accepts at the start of a match.
    """
    if len(patterns) > 63:
        raise ValueError("One automaton holds at most 63 patterns")
    nfa = _NFA(backwards)
    if search:
        nfa.moves[START_STATE].append((bytes(range(256)), START_STATE))
    accept_masks = {}
    for index, pattern in enumerate(patterns):
        parsed = regex_syntax.parse(pattern)
        accept_masks[
            nfa.extend(nfa.follower(START_STATE), parsed, parsed.state.flags)
        ] = (1 << index)
    return _minimize_dfa(*nfa.determinized(accept_masks))


class _NFA:
    """A Thompson NFA with byte transitions (`moves`) and epsilon transitions (`free`) for each state."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.moves: list[list[tuple[bytes, int]]] = [[]]
        self.free: list[list[int]] = [[]]

    def follower(self, *states: int) -> int:
        """Add and return a state reached by an epsilon transition from each of `states`."""
        self.moves.append([])
        self.free.append([])
        for state in states:
            self.free[state].append(len(self.free) - 1)
        return len(self.free) - 1

    def extend(self, state: int, items: Iterable[tuple], flags: int) -> int:
        """Append an NFA fragment for the parsed items at `state` and return its end state."""
        for opcode, argument in reversed(list(items)) if self.backwards else items:
            match opcode.name:
                case "SUBPATTERN":
                    _, add_flags, del_flags, body = argument
                    state = self.extend(state, body, (flags | add_flags) & ~del_flags)
                case "BRANCH":
                    state = self.follower(
                        *(
                            self.extend(self.follower(state), body, flags)
                            for body in argument[1]
                        )
                    )
                case "MAX_REPEAT":
                    state = self._repeat(state, *argument, flags)
                case _:
                    target = self.follower()
                    self.moves[state].append(
                        (_byte_set(opcode.name, argument, flags), target)
                    )
                    state = target
        return state

    def _repeat(
        self,
        state: int,
        min_count: int,
        max_count: int,
        body: Iterable[tuple],
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.extend(state, body, flags)
        if max_count == regex_syntax.MAXREPEAT:
            loop = self.follower(state)
            self.free[self.extend(self.follower(loop), body, flags)].append(loop)
            return self.follower(loop)
        exits = [state]
        for _ in range(max_count - min_count):
            exits.append(self.extend(self.follower(exits[-1]), body, flags))
        return self.follower(*exits)

    def determinized(
        self, accept_masks: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert to a DFA by subset construction, returning its transition table and accept bitmasks."""
        byte_sets = {byte_set for moves in self.moves for byte_set, _ in moves}
        signatures = [
            tuple(byte in byte_set for byte_set in byte_sets) for byte in range(256)
        ]
        # Compute transitions once per byte equivalence class, using its first byte as the representative.
        representatives = [signatures.index(signature) for signature in signatures]
        closure = cache(self._closure)

        subsets = [closure((START_STATE,))]
        state_ids, table = {subsets[0]: START_STATE}, []
        for subset in subsets:
            moves, row = [
                move for state in sorted(subset) for move in self.moves[state]
            ], {}
            for byte in dict.fromkeys(representatives):
                next_subset = closure(
                    tuple(target for byte_set, target in moves if byte in byte_set)
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                row[byte] = state_ids[next_subset]
            table.append([row[byte] for byte in representatives])
        return np.array(table), np.array(
            [sum(accept_masks.get(state, 0) for state in subset) for subset in subsets]
        )

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, pending = set(), list(states)
        while pending:
            state = pending.pop()
            if state not in visited:
                visited.add(state)
                pending += self.free[state]
        return frozenset(visited)


def _byte_set(opcode: str, argument: object, flags: int) -> bytes:
    match opcode, argument:
        case "LITERAL", int(code) if code < 0x80:
            members = bytes([code])
        case "RANGE", (low, high) if high < 0x80:
            members = bytes(range(low, high + 1))
        case "IN", list(items):
            members = b"".join(
                _byte_set(item_opcode.name, value, 0) for item_opcode, value in items
            )
        case _:
            raise ValueError(
                f"An automaton over ASCII bytes can't express {opcode} {argument}"
            )
    return bytes(
        set(members + members.swapcase() if flags & re.IGNORECASE else members)
    )


def _minimize_dfa(transitions: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimize a DFA with Moore's algorithm: split state classes until all members transition to the same classes.

    Classes are numbered in order of first occurrence, which preserves the index of START_STATE.
    """
    classes, num_classes = accepts, 0
    while True:
        class_ids: dict[bytes, int] = {}
        signatures = np.column_stack([classes, classes[transitions]])
        classes = np.array(
            [
                class_ids.setdefault(signature.tobytes(), len(class_ids))
                for signature in signatures
            ],
            np.int32,
        )
        if len(class_ids) == num_classes:
            break
        num_classes = len(class_ids)
    representatives = np.unique(classes, return_index=True)[1]
    transitions = classes[transitions[representatives]]
    accepts = accepts[representatives]
    dead_states = np.flatnonzero(
        (transitions == np.arange(num_classes)[:, None]).all(axis=1) & (accepts == 0)
    )
    return Automaton(
        transitions, accepts, int(dead_states[0]) if len(dead_states) else None
    )
