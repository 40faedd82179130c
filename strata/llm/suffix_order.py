"""Linear-time suffix sorting by grouping.

Suffixes are first grouped by their longest prefix that is a Lyndon word, and
the groups are then ordered inside. Nothing is renamed or solved recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (whole numbers) in ascending order; a suffix sorts before its extensions."""
    size = len(text)
    group, lower, members, previous = _group(text)
    # Places of the groups, from the lowest up.
    order, g = [], 0
    while g >= 0:
        order.append(g)
        g = lower[g]
    place = [0] * len(members)
    at = 0
    for g in reversed(order):
        place[g] = at
        at += len(members[g])
    # The next smaller suffix of each suffix placed now is the one in hand, so they come in the right order.
    sorted_starts, placed = [0] * size, bytearray(size)
    for rank in range(-1, size):
        start = (sorted_starts[rank] if rank >= 0 else size) - 1
        while start >= 0 and not placed[start]:
            placed[start] = 1
            g = group[start]
            sorted_starts[place[g]] = start
            place[g] += 1
            start = previous[start]
    return np.array(sorted_starts, np.int64)


def _group(text: np.ndarray) -> tuple[list[int], list[int], list[list[int]], list[int]]:
    """Groups of suffixes with the same Lyndon prefix, handled from the highest down.

    Group 0 is the highest; ``lower`` leads from each group to the next one
    below, -1 after the last. ``previous`` holds for each suffix the start of
    the nearest smaller one before it, or -1.
    """
    symbols, first_groups = np.unique(text, return_inverse=True)
    group = (len(symbols) - 1 - first_groups).tolist()
    by_symbol = np.argsort(group, kind="stable")
    members = [m.tolist() for m in np.split(by_symbol, np.cumsum(np.bincount(group))[:-1])] if len(text) else [[]]
    lower = [*range(1, len(members)), -1]
    upper = [*range(-1, len(members) - 1)]
    previous = list(range(-1, len(text) - 1))
    done = bytearray(len(members))
    g = 0
    while g >= 0:
        own = [s for s in members[g] if group[s] == g]
        members[g] = own
        done[g] = 1
        # How often the group's word follows the word of each smaller suffix before it.
        follows: dict[int, int] = {}
        for start in own:
            before = previous[start]
            while before >= 0 and done[group[before]]:
                before = previous[before]
            previous[start] = before
            if before >= 0:
                follows[before] = follows.get(before, 0) + 1
        # Those suffixes now have a longer word: they rise above the rest of their group, the higher the more often.
        longer: dict[tuple[int, int], list[int]] = {}
        for start in sorted(follows):
            longer.setdefault((group[start], -follows[start]), []).append(start)
        for (old, _), risen in sorted(longer.items()):
            new = len(members)
            members.append(risen)
            done.append(0)
            for start in risen:
                group[start] = new
            # Directly above the old group, below what rose before.
            above = upper[old]
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
        g = lower[g]
    return group, lower, members, previous
