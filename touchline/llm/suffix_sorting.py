"""Suffix arrays in linear time by grouping.

Suffixes are first grouped by their longest Lyndon prefix: groups are handled
from the highest down, and the suffixes that a group's members point back to
(the nearest one in a lower group) rise just above their own group. The order
inside the groups then follows in one pass over the result, without sorting
renamed strings again.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order; a suffix sorts before its extensions."""
    size_of, start, order, place, back = _lyndon_groups(text)
    free = dict.fromkeys(size_of, 0)
    n = len(order)
    result, placed = [0] * n, [False] * n
    result[0], placed[n - 1] = n - 1, True
    for k in range(n):
        suffix = result[k] - 1
        while suffix >= 0 and not placed[suffix]:
            group = start[suffix]
            result[group + free[group]] = suffix
            free[group] += 1
            placed[suffix] = True
            suffix = back[suffix]
    return result[1:]


def _lyndon_groups(text: Sequence[int]):
    """Groups of suffixes by Lyndon prefix: their sizes, and each suffix's group and previous smaller suffix.

    A group is named by its first slot in ``order``. The end of the text is a
    suffix of its own that sorts first.
    """
    n = len(text) + 1
    values = [*text, -1]
    order = sorted(range(n), key=values.__getitem__)
    place, start, size_of = [0] * n, [0] * n, {}
    group = 0
    for slot, suffix in enumerate(order):
        if values[suffix] != values[order[group]]:
            group = slot
        place[suffix], start[suffix] = slot, group
        size_of[group] = slot - group + 1
    back = list(range(-1, n - 1))
    end = n
    while end:
        group = start[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[group:end]):
            target = back[suffix]
            while target >= 0 and start[target] >= group:
                target = back[target]
            back[suffix] = target
            if target >= 0:
                pointed[target] = pointed.get(target, 0) + 1
        end = group
        for times in sorted(set(pointed.values()), reverse=True):
            risen: dict[int, int] = {}
            for suffix, count in pointed.items():
                if count == times:
                    own = start[suffix]
                    done = risen.get(own, 0)
                    slot, other_slot = own + size_of[own] - 1 - done, place[suffix]
                    other = order[slot]
                    order[slot], order[other_slot] = suffix, other
                    place[suffix], place[other] = slot, other_slot
                    risen[own] = done + 1
            for own, count in risen.items():
                if count < size_of[own]:
                    size_of[own] -= count
                    first = own + size_of[own]
                    size_of[first] = count
                    for slot in range(first, first + count):
                        start[order[slot]] = first
    return size_of, start, order, place, back
