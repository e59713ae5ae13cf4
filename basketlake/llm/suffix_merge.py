"""Sorted runs of byte strings: front-coded for the exchange, merged by a loser tree.

A run stores, for each string, how many leading bytes it shares with the one before it, and
only the rest. The merge keeps these common prefixes: two candidates are compared from the
first byte that is not known to be equal, and mostly their prefix lengths alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are given."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and remaining bytes of sorted strings."""
    shared = [0, *(common_prefix(a, b) for a, b in pairwise(strings))][:len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def _decoded(run: int, shared: list[int], rests: list[bytes]) -> Iterator[list]:
    last = b""
    for place, (n, rest) in enumerate(zip(shared, rests, strict=True)):
        last = last[:n] + rest
        yield [n, last, run, place]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded sorted runs.

    Yields, in sorted order, the length of the prefix shared with the string before, the number
    of the run, the place in it, and the string.
    """
    streams = [_decoded(i, *run) for i, run in enumerate(runs)]
    size = 1 << max(0, len(streams) - 1).bit_length()
    heads = [next(s, None) for s in streams] + [None] * (size - len(streams))
    losers: list[list | None] = [None] * size

    def play(a: list | None, b: list | None) -> tuple[list | None, list | None]:
        """The smaller head and the other, whose prefix length then refers to the smaller one.
        Both heads give their common prefix with the last string that won."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = common_prefix(a[1], b[1], a[0])
        if a[1][n:n + 1] <= b[1][n:n + 1]:
            b[0] = n
            return a, b
        a[0] = n
        return b, a

    level = heads
    node = size
    while len(level) > 1:
        node //= 2
        winners = []
        for i in range(0, len(level), 2):
            winner, losers[node + i // 2] = play(level[i], level[i + 1])
            winners.append(winner)
        level = winners
    winner = level[0] if level else None
    while winner is not None:
        shared, string, run, place = winner
        yield shared, run, place, string
        winner = next(streams[run], None)
        node = (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
