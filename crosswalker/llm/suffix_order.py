"""The order of all suffixes of a text in linear time, by groups of equal Lyndon prefixes."""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """Where the suffixes of ``text`` start, smallest suffix first.

    Suffixes are grouped by their first byte. Groups are visited from the largest down. Each member
    points to the nearest suffix before it in a smaller group; that suffix's prefix takes in the
    member's, so it moves to a group right above its own, the higher the more members point to it.
    In the end a group holds the suffixes with one Lyndon prefix. A pass over the order from the
    smallest suffix up then follows the pointers and gives every suffix the next place of its group;
    nothing is sorted or renamed again.

    Groups are numbers; ``above`` and ``below`` hold their neighbours in order, -1 at the ends.
    """
    n = len(text)
    starts: dict[int, list[int]] = {-1: [n]}  # the empty suffix is the smallest
    for place, byte in enumerate(text):
        starts.setdefault(byte, []).append(place)
    members = [starts[byte] for byte in sorted(starts)]
    above, below = [*range(1, len(members)), -1], [*range(-1, len(members) - 1)]
    group = [0] * (n + 1)
    for number, places in enumerate(members):
        for place in places:
            group[place] = number

    def move(places: list[int], old: int) -> None:
        """Put ``places`` into a new group right above ``old``."""
        new, upper = len(members), above[old]
        members.append(places)
        above.append(upper)
        below.append(old)
        above[old] = new
        if upper >= 0:
            below[upper] = new
        for place in places:
            group[place] = new

    pointer, done = [-1] * (n + 1), bytearray(n + 1)
    current = len(members) - 1
    while current >= 0:
        own = members[current]
        if len(own) > 1:
            own = members[current] = [s for s in own if group[s] == current]
            own.sort()
        elif group[own[0]] != current:
            own = members[current] = []
        pointed: dict[int, int] = {}
        for s in own:
            p = s - 1
            while p >= 0 and done[p]:
                p = pointer[p]
            pointer[s], done[s] = p, 1
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        if len(pointed) == 1:
            move([p], group[p])
        elif pointed:
            moves: dict[tuple[int, int], list[int]] = {}
            for p, count in pointed.items():
                moves.setdefault((-count, group[p]), []).append(p)
            for (_, old), moved in sorted(moves.items()):
                move(moved, old)  # below those with more pointers
        current = below[current]
    bottom, place, first = 0, 0, [0] * len(members)
    while bottom >= 0:
        first[bottom] = place
        place += len(members[bottom])
        bottom = above[bottom]
    order = [n] * (n + 1)
    placed = bytearray(n + 1)
    for at in range(n + 1):
        s = order[at] - 1
        while s >= 0 and not placed[s]:
            order[first[group[s]]] = s
            first[group[s]] += 1
            placed[s] = 1
            s = pointer[s]
    return order[1:]
