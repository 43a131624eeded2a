"""Many regular expressions compiled into one deterministic automaton over bytes.

The expressions become one non-deterministic automaton, subset construction makes
it deterministic, and states that behave alike are merged. What is left is one
transition array, so a text is scanned for all expressions in a single pass.
"""

from __future__ import annotations

import re
from re import _constants as sre  # the names of what re's own parser returns
from re import _parser as parser

import numpy as np

ALL = frozenset(range(256))


class _Graph:
    """A non-deterministic automaton: by state, moves on sets of bytes and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, at: int, fold: bool) -> int:
        """Append parsed ``items`` behind state ``at``; returns the state behind them."""
        for op, arg in items:
            if op is sre.MAX_REPEAT:
                least, most, body = arg
                for _ in range(least):
                    at = self.add(body, at, fold)
                if most is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(body, loop, fold)].append(loop)
                    at = loop
                else:
                    ends = [at]
                    for _ in range(most - least):
                        at = self.add(body, at, fold)
                        ends.append(at)
                    at = self._join(ends)
            elif op is sre.BRANCH:
                at = self._join([self.add(x, at, fold) for x in arg[1]])
            elif op is sre.SUBPATTERN:
                at = self.add(arg[3], at, fold or bool(arg[1] & re.I))
            else:
                after = self.state()
                self.moves[at].append((_bytes(op, arg, fold), after))
                at = after
        return at

    def _join(self, ends: list[int]) -> int:
        after = self.state()
        for x in ends:
            self.free[x].append(after)
        return after

    def closure(self, states: frozenset[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


def _bytes(op, arg, fold: bool) -> frozenset[int]:
    if op is sre.LITERAL:
        found = {arg}
    elif op is sre.IN:
        negated = arg[0][0] is sre.NEGATE
        found = {b for kind, x in arg[negated:] for b in (range(x[0], x[1] + 1) if kind is sre.RANGE else _bytes(kind, x, False))}
        found = ALL - found if negated else found
    else:
        raise ValueError(f"{op} is not supported in a scanned rule")
    if fold:
        found = {y for b in found for y in (bytes([b]).lower()[0], bytes([b]).upper()[0])}
    return frozenset(found)


class Automaton:
    """Tells which of ``patterns`` (regular expressions over bytes) occur in a text."""

    def __init__(self, patterns: list[bytes]):
        graph = _Graph()
        start = graph.state()
        ends = []
        for pattern in patterns:
            first = graph.state()
            graph.free[start].append(first)
            ends.append(graph.add(parser.parse(pattern), first, False))
        letters = {}
        kinds = [letters.setdefault(tuple(b in s for moves in graph.moves for s, _ in moves), len(letters)) for b in range(256)]
        table, accepts = _subsets(graph, start, ends, [kinds.index(k) for k in range(len(letters))])
        table, accepts = _merged(table, accepts)
        self.start, self.width = 0, len(letters)
        #: Byte to letter; state and letter to the next state. States are given as the place where their row begins.
        self.letters = bytes(kinds)
        self.table = (table * self.width).ravel().tolist()
        self.found = {s * self.width: int(a) for s, a in enumerate(accepts) if a}

    def search(self, text: bytes) -> int:
        """A bit for each pattern that occurs somewhere in ``text``."""
        table, found, state, hits = self.table, self.found, self.start, 0
        for letter in text.translate(self.letters):
            state = table[state + letter]
            if state in found:
                hits |= found[state]
        return hits


def _subsets(graph: _Graph, start: int, ends: list[int], examples: list[int]) -> tuple[np.ndarray, np.ndarray]:
    always = graph.closure(frozenset([start]))  # a match can begin anywhere
    known, todo, table = {always: 0}, [always], []
    while todo:
        now = todo.pop(0)
        row = []
        for b in examples:
            after = graph.closure(frozenset(x for s in now for on, x in graph.moves[s] if b in on)) | always
            if after not in known:
                known[after] = len(known)
                todo.append(after)
            row.append(known[after])
        table.append(row)
    return np.array(table), np.array([sum(1 << k for k, e in enumerate(ends) if e in s) for s in known])


def _merged(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split states by what they accept and where they lead until nothing changes."""
    group, n = np.unique(accepts, return_inverse=True)[1], 0
    while group.max() + 1 > n:
        n = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(np.unique(group, return_index=True)[1])  # the start state stays first
    group = np.argsort(order)[group]
    first = np.unique(group, return_index=True)[1]
    return group[table[first]], accepts[first]
