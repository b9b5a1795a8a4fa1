"""Fewest sequences for documents of known lengths, by branch and bound over bin completions.

The search works on how many documents have each length, so its size depends on the capacity of a
sequence and not on the number of documents.  A plan is a list of ``(lengths, times)``: ``times``
sequences that each hold documents of these lengths.

Best fit by decreasing length gives the first plan.  If it needs more sequences than the waste bound
(all lengths over the capacity, rounded up), the search takes the longest document left, enumerates
the fillings of the room beside it that no single exchange improves, uses one as often as the counts
allow, and goes on; it returns to other fillings while a branch could still beat the best plan, for
``max_nodes`` fillings at most.  Any plan holds every document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

Plan = list[tuple[tuple[int, ...], int]]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """Lower bound: the total length, or the documents of which no two fit into one sequence."""
    total = sum(length * n for length, n in counts.items())
    return max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best fit by decreasing length, for all documents of one length at a time."""
    open_sequences: dict[int, list[list]] = defaultdict(list)  # by room left: [lengths, times]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        rooms = sorted(room for room in open_sequences if room >= length)
        while left:
            if rooms and not open_sequences[rooms[0]]:
                rooms.pop(0)
                continue
            room = rooms[0] if rooms else capacity
            lengths, times = open_sequences[room].pop() if rooms else ((), left)
            each = min(room // length, left)
            filled = min(times, left // each)
            if times > filled and rooms:
                open_sequences[room].append([lengths, times - filled])
            open_sequences[room - each * length].append([lengths + (length,) * each, filled])
            left -= each * filled
    return [(tuple(lengths), times) for group in open_sequences.values() for lengths, times in group]


def fillings(counts: dict[int, int], room: int, waste: int, steps: Iterator[int]) -> Iterator[dict[int, int]]:
    """Fillings of ``room`` that leave at most ``waste``, longest documents first.

    A filling says how many documents it takes of each length.  Left out are fillings that one
    exchange improves: a document not used would still fit, or would fit in place of a shorter one.  Each
    choice that is tried takes one of ``steps``, and without any left the search ends.
    """
    lengths = sorted((length for length, n in counts.items() if n and length <= room), reverse=True)
    behind = [0] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        behind[i] = behind[i + 1] + lengths[i] * counts[lengths[i]]

    def improvable(taken: dict[int, int], left: int) -> bool:
        spare = [length for length in lengths if counts[length] > taken.get(length, 0)]
        return any(length <= left or any(0 < length - x <= left for x in taken) for length in spare)

    def search(at: int, left: int, taken: dict[int, int]) -> Iterator[dict[int, int]]:
        if next(steps, None) is None:
            return
        if left <= waste and not (left and improvable(taken, left)):
            yield taken
        for i in range(at, len(lengths)):
            if left - behind[i] > waste:
                return
            for n in range(min(left // lengths[i], counts[lengths[i]]), 0, -1):
                yield from search(i + 1, left - n * lengths[i], taken | {lengths[i]: n})

    yield from search(0, room, {})


def sequences(plan: Plan) -> int:
    return sum(times for _, times in plan)


def plan_sequences(counts: dict[int, int], capacity: int, max_nodes: int = 500, max_steps: int = 50_000) -> Plan:
    """A plan of as few sequences as the search finds for ``counts`` documents of each length.

    The search ends after ``max_nodes`` fillings or ``max_steps`` choices, found useful or not.
    """
    left = Counter({length: n for length, n in counts.items() if n > 0 and length > 0})
    if left and max(left) > capacity:
        raise ValueError(f"a document of length {max(left)} is longer than a sequence ({capacity})")
    best, least = best_fit(left, capacity), least_sequences(left, capacity)
    plan: Plan = []
    steps = iter(range(max_steps))
    branches: list[tuple[int, Iterator[dict[int, int]]]] = []

    def branch() -> None:
        longest = max(left)
        total = sum(length * n for length, n in left.items())
        waste = (sequences(best) - 1 - sequences(plan)) * capacity - total
        others = left - Counter({longest: 1})
        branches.append((longest, fillings(others, capacity - longest, waste, steps) if waste >= 0 else iter(())))

    if sequences(best) > least:
        branch()
    while branches and max_nodes > 0 and sequences(best) > least:
        longest, found = branches[-1]
        if len(plan) == len(branches):  # back from a branch: take its sequences out again
            lengths, times = plan.pop()
            left.update({length: n * times for length, n in Counter(lengths).items()})
        taken = next(found, None)
        if taken is None:
            branches.pop()
            continue
        max_nodes -= 1
        lengths = Counter(taken) + Counter({longest: 1})
        times = min(left[length] // n for length, n in lengths.items())
        plan.append((tuple(sorted(lengths.elements(), reverse=True)), times))
        left -= Counter({length: n * times for length, n in lengths.items()})
        whole = plan + best_fit(left, capacity)
        if sequences(whole) < sequences(best):
            best = whole
        if left:
            branch()
        else:
            lengths, times = plan.pop()
            left.update({length: n * times for length, n in Counter(lengths).items()})
    return best
