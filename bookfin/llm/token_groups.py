"""Exact similarity join of one batch of token sets by a token-group matrix.

Similar sets form groups whose members are linked with each other. The matrix tells
for each token which groups hold it. A set is compared with the members of a group
only if the group's union of tokens leaves room for the overlap that a link needs.
Everything is held in arrays, at about 50 bytes for each token of a set.
"""

from __future__ import annotations

import numpy as np


class _Matrix:
    """The groups that hold each token, as chains through two arrays."""

    def __init__(self, n_tokens: int, n_entries: int):
        self.last = np.full(n_tokens, -1, np.int32)  # latest entry of each token
        self.before, self.group = np.empty(n_entries, np.int32), np.empty(n_entries, np.int32)
        self.n = 0

    def add(self, tokens: np.ndarray, group: int) -> None:
        new = np.arange(self.n, self.n + len(tokens), dtype=np.int32)
        self.before[new], self.group[new] = self.last[tokens], group
        self.last[tokens] = new
        self.n += len(tokens)

    def groups(self, tokens: np.ndarray) -> list[int]:
        found, at = [], self.last[tokens]
        while len(at := at[at >= 0]):
            found.append(self.group[at])
            at = self.before[at]
        return np.unique(np.concatenate(found)).tolist() if found else []


def _by_rarity(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The tokens of each set that others hold too, numbered and sorted from rare to common."""
    _, codes, known = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    numbers = np.empty(len(known), np.int32)
    numbers[np.argsort(known, kind="stable")] = np.arange(len(known), dtype=np.int32) - np.count_nonzero(known == 1)
    parts = np.split(numbers[codes], np.cumsum([len(s) for s in sets])[:-1])
    return [np.sort(x[x >= 0]) for x in parts]


def spanning_links(sets: dict[int, np.ndarray], percent: int, visitors: frozenset[int] = frozenset()) -> list[tuple[int, int]]:
    """Links between keys of ``sets`` that connect all whose similarity is at least ``percent``.

    Each set is an array of distinct tokens. Two sets that are alike end up connected,
    though not every such pair is listed. Pairs of ``visitors`` needn't be found.
    """
    if len(sets) < 2:
        return []
    shared = dict(zip(sets, _by_rarity(list(sets.values()))))
    parent = {k: k for k in sets}

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    n_tokens = max((int(x[-1]) + 1 for x in shared.values() if len(x)), default=0)
    matrix = _Matrix(n_tokens, sum(map(len, shared.values())))
    in_own, in_home = np.zeros(n_tokens, bool), np.zeros(n_tokens, bool)
    links, unions, members = [], [], []

    def alike(a: int, b: int) -> bool:
        """``a`` is the set that ``in_own`` marks."""
        n, m = len(sets[a]), len(sets[b])
        if 100 * min(n, m) < percent * max(n, m):
            return False
        both = int(np.count_nonzero(in_own[shared[b]]))
        return 100 * both >= percent * (n + m - both)

    for key in sorted(sets, key=lambda k: (k in visitors, k)):
        own = shared[key]
        needed = -(-percent * len(sets[key]) // 100)  # an overlap below that rules a link out
        in_own[own] = True
        home = None
        # Of the rarest tokens, one at least is in every set that is alike.
        for g in matrix.groups(own[: max(0, len(own) - needed + 1)]):
            if root(members[g][0]) != root(key) and np.count_nonzero(in_own[unions[g]]) >= needed:
                other = next((m for m in members[g] if alike(key, m)), None)
                if other is not None:
                    links.append((key, other))
                    parent[root(key)] = root(other)
                    home = g if home is None else home
        in_own[own] = False
        if key in visitors:
            continue
        if home is None:
            home = len(unions)
            unions.append(own[:0])
            members.append([])
        in_home[unions[home]] = True
        new = own[~in_home[own]]
        in_home[unions[home]] = False
        matrix.add(new, home)
        unions[home] = np.concatenate([unions[home], new])
        members[home].append(key)
    return links
