"""Capital and small letters of all scripts, as parts of a regular expression's set."""

from __future__ import annotations

from collections.abc import Callable


def _ranges(belongs: Callable[[str], bool]) -> str:
    found: list[list[int]] = []
    for k in filter(lambda k: belongs(chr(k)), range(0x3000)):
        if found and found[-1][1] == k - 1:
            found[-1][1] = k
        else:
            found.append([k, k])
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in found)


CAPITAL = _ranges(lambda c: c.isalpha() and c.isupper())
SMALL = _ranges(lambda c: c.isalpha() and c.islower())
