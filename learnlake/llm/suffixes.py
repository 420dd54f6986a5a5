"""Suffix arrays in linear time by grouping suffixes under their Lyndon prefixes.

Two passes, without renaming the text or calling itself on a shorter one:

1. Suffixes start out grouped by first character.  Groups are taken in descending order.  Each
   suffix points to the previous smaller one: the nearest before it in a lower group.  Those
   pointed at are followed by text of the current group, so they are greater than the rest of
   their own group and move to a new group right above it, more pointers meaning greater.  In
   the end suffixes share a group if their longest Lyndon prefixes are equal.
2. Within a group, suffixes follow the order of what comes after that prefix.  Going through
   the array upwards, the suffixes whose prefix ends where the current one starts are found by
   the same pointers, and each takes the next free place of its group.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    where, group = [0] * n, [0] * n  # place in ``order``; first place of the group
    end: dict[int, int] = {}  # last place of each group, by its first
    first, last_char = 0, -1
    for at, i in enumerate(order):
        if text[i] != last_char:
            first, last_char = at, text[i]
        where[i], group[i], end[first] = at, first, at
    previous = [-1] * n

    def promote(p: int) -> int:
        """Move ``p`` to the last place of its group; returns the group's first place."""
        g = group[p]
        e = end[g]
        at, other = where[p], order[e]
        order[at], order[e], where[other], where[p] = other, p, at, e
        end[g] = e - 1
        return g

    high = n - 1
    while high >= 0:
        low = group[order[high]]
        if low == high:
            i = order[high]
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                g = group[p]
                e = end[g]
                if g != e:
                    at, other = where[p], order[e]
                    order[at], order[e], where[other], where[p] = other, p, at, e
                    end[g], end[e], group[p] = e - 1, e, e
        else:
            pointers: dict[int, int] = {}
            for i in sorted(order[low:high + 1]):
                p = i - 1
                while p >= 0 and group[p] >= low:
                    p = previous[p]
                previous[i] = p
                if p >= 0:
                    pointers[p] = pointers.get(p, 0) + 1
            by_count: dict[int, list[int]] = {}
            for p, count in pointers.items():
                by_count.setdefault(count, []).append(p)
            for count in sorted(by_count, reverse=True):
                moved: dict[int, list[int]] = {}
                for p in by_count[count]:
                    moved.setdefault(promote(p), []).append(p)
                for g, members in moved.items():
                    new = end[g] + 1
                    end[new] = end[g] + len(members)
                    for p in members:
                        group[p] = new
        high = low - 1

    array, free = [-1] * n, list(range(n))
    placed = bytearray(n)

    def follow(i: int) -> None:
        while i >= 0 and not placed[i]:
            g = group[i]
            array[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = previous[i]

    follow(n - 1)
    for at in range(n):
        i = array[at] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            array[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = previous[i]
    return array
