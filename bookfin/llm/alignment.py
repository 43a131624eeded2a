"""The cheapest edits that turn a row of speakers into one that alternates.

A conversation may open with a system turn and then has pairs of a user's and an
assistant's turn. Its turns are aligned with such strings of each length by the
Wagner-Fischer recurrence. The cheapest alignment so far bounds the lengths that are worth
a try and, for each of them, the band of cells around the diagonal (Ukkonen). Of equally
cheap alignments, the one whose edits come first in the alphabet is taken.

Long conversations are aligned in blocks, from the last to the first. What the rest of the
conversation costs is known by then for each state in which a block can end, so the edits
are the same as those of one large alignment.
"""

from __future__ import annotations

from functools import lru_cache

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETION, INSERTION, NEW_ROLE, TRUNCATION = 4, 3, 3, 3
#: Turns as the aligner sees them: the speaker's initial, in capitals if the text is cut off; OTHER for further speakers, GONE for turns that have to go.
OTHER, GONE = "o", "-"
BLOCK = 12
#: Where a conversation stands: at its start, after the system's, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEVER = float("inf")
#: Costs by state at the end of a conversation.
_CLOSED = (0, NEVER, NEVER, 0)


def _targets(state: int, length: int) -> list[str]:
    """Strings of ``length`` that may follow ``state``."""
    pairs = ("au" if state == USER else "ua") * (length // 2 + 1)
    return [pairs[:length], *(["s" + pairs[: length - 1]] if state == START and length else [])]


def _taken(turn: str, speaker: str) -> float:
    """Cost of using ``turn`` as one of ``speaker``."""
    cut_off = TRUNCATION if turn.isupper() else 0
    if turn == GONE or speaker == "s" != turn.lower():
        return NEVER
    return cut_off + (0 if turn.lower() == speaker else NEW_ROLE)


_COSTS = {(turn, speaker): _taken(turn, speaker) for turn in f"suaSUA{OTHER}{OTHER.upper()}{GONE}" for speaker in "sua"}


def _aligned(turns: str, target: str, limit: float, closes: bool) -> tuple[float, str] | None:
    """Cost and edits of the best alignment, if it costs no more than ``limit``. Only the last block may end with new turns."""
    n, m = len(turns), len(target)
    longer, pair = m - n, DELETION + INSERTION
    most = max(0, longer, int(limit + DELETION * longer) // pair)
    least = min(0, longer, -int((limit - INSERTION * longer) // pair))
    rest = [[NEVER] * (m + 2) for _ in range(n + 2)]  # cost from each cell to the end
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1]
        for j in range(min(m, i + most), max(0, i + least) - 1, -1):
            best = 0 if i == n and j == m else NEVER
            if i < n:
                best = below[j] + DELETION
                if j < m:
                    best = min(best, below[j + 1] + _COSTS[turns[i], target[j]])
            if j < m and target[j] != "s" and (i < n or closes):
                best = min(best, row[j + 1] + INSERTION)
            row[j] = best
    if rest[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        cost = rest[i][j]
        if i < n and cost == rest[i + 1][j] + DELETION:
            edits.append(DELETE)
            i += 1
        elif j < m and target[j] != "s" and (i < n or closes) and cost == rest[i][j + 1] + INSERTION:
            edits.append(INSERT)
            j += 1
        else:
            edits.append(KEEP if turns[i].lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return rest[0][0], "".join(edits)


@lru_cache(200_000)
def _block(turns: str, state: int, after: tuple[float, ...], closes: bool) -> tuple[float, str, int]:
    """Cost with all that follows, edits, and the state at the end."""

    def end(target: str) -> int:
        return AFTER[target[-1]] if target else state

    n = len(turns)
    best = (min(DELETION * n + INSERTION * len(t) + after[end(t)] for k in range(3) for t in _targets(state, k)[:1]), "~", state)
    for length in sorted(range(2 * n + 3 + int(best[0] // INSERTION)), key=lambda m: abs(m - n)):
        needed = INSERTION * (length - n) if length > n else DELETION * (n - length)
        if needed > best[0]:
            continue
        for target in _targets(state, length):
            limit = best[0] - after[end(target)]
            if needed <= limit and (found := _aligned(turns, target, limit, closes)):
                best = min(best, (found[0] + after[end(target)], found[1], end(target)))
    return best


def align(turns: str) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    blocks = [turns[k : k + BLOCK] for k in range(0, len(turns), BLOCK)]
    after, base, found = _CLOSED, 0, []
    for k in reversed(range(len(blocks))):
        found.append([_block(blocks[k], state, after, k == len(blocks) - 1) for state in ((START,) if k == 0 else range(4))])
        least = min(x[0] for x in found[-1])
        base, after = base + least, tuple(x[0] - least for x in found[-1])
    state, edits = START, []
    for block in reversed(found):
        _, own, state = block[state]
        edits.append(own)
    return int(base + after[0]) if found else 0, "".join(edits)


def new_roles(edits: str) -> list[str | None]:
    """For each edit, the role that it gives a turn, if any."""
    n_left = len(edits) - edits.count(DELETE)
    place, roles = -(n_left % 2), []  # an odd number of turns begins with the system's
    for edit in edits:
        roles.append(("user", "assistant")[place % 2] if edit in (INSERT, REROLE) else None)
        place += edit != DELETE
    return roles
