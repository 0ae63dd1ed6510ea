"""Plan sequence packing from a histogram of piece lengths.

Runtime depends on the sequence capacity rather than the corpus size: each packing pattern is applied in a single step
as many times as the counts allow.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping

Pattern = tuple[int, ...]


class _PieceInventory:
    """Remaining piece counts, with a hash index from a target sum to combinations of up to three lengths."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = Counter(
            {length: count for length, count in counts.items() if count}
        )
        self._longest_parts: dict[tuple[int, int], list[int]] = {}

    def copies(self, pattern: Pattern) -> int:
        """Return how many sequences of this pattern can be built from the remaining pieces."""
        return min(
            self.counts[length] // required
            for length, required in Counter(pattern).items()
        )

    def take(self, pattern: Pattern) -> int:
        """Consume pieces for as many sequences of this pattern as possible and return the sequence count."""
        n_sequences = self.copies(pattern)
        self.counts -= {
            length: required * n_sequences
            for length, required in Counter(pattern).items()
        }
        return n_sequences

    def combinations(self, total: int, n_parts: int) -> Iterator[Pattern]:
        """Yield combinations of available lengths summing to ``total``, most balanced first to conserve short pieces."""
        if n_parts == 1:
            yield from [(total,)] if total in self.counts else []
            return
        candidates = self._longest_parts.get((total, n_parts))
        if candidates is None:
            candidates = self._longest_parts[total, n_parts] = list(
                range(total - 1, (total - 1) // n_parts, -1)
            )
        for index in reversed(range(len(candidates))):
            length, is_feasible = candidates[index], False
            for rest in (
                self.combinations(total - length, n_parts - 1)
                if length in self.counts
                else ()
            ):
                is_feasible = True
                yield (length, *rest)
            if not is_feasible:
                del candidates[index]

    def pair_up(self, prefix: Pattern, capacity: int) -> Pattern | None:
        """Extend ``prefix`` to exactly ``capacity`` with one more piece, or return None if none is available."""
        pattern = (*prefix, capacity - sum(prefix))
        return pattern if self.copies(pattern) else None

    def complete(self, prefix: Pattern, capacity: int) -> Pattern | None:
        """Extend ``prefix`` to exactly ``capacity``, or return None if no exact fit is found.

        If no combination of up to three pieces fills the gap, add the longest piece that leaves room and retry.
        """
        while gap := capacity - sum(prefix):
            for n_parts in (1, 2, 3):
                for complement in self.combinations(gap, n_parts):
                    if self.copies(prefix + complement):
                        return prefix + complement
            max_length, used = gap - min(self.counts), Counter(prefix)
            candidates = [
                length
                for length, count in self.counts.items()
                if length <= max_length and count > used[length]
            ]
            if not candidates:
                return None
            prefix += (max(candidates),)
        return prefix


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, sequence count)`` pairs that use every piece exactly once.

    Search for exact fits in descending order of length, then pack the remaining pieces with best-fit decreasing.

    When long pieces are common, filling their gaps with several short pieces can leave medium pieces without a match.
    A second plan therefore uses only single-piece complements, and the plan with fewer sequences is returned.
    """
    plans = (
        _exact_then_best_fit(counts, capacity, fill_fn)
        for fill_fn in (_PieceInventory.complete, _PieceInventory.pair_up)
    )
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))


def _exact_then_best_fit(
    counts: Mapping[int, int], capacity: int, fill_fn: Callable
) -> list[tuple[Pattern, int]]:
    inventory = _PieceInventory(counts)
    plan = []
    unmatched_counts = {}
    while inventory.counts:
        max_length = max(inventory.counts)
        if pattern := fill_fn(inventory, (max_length,), capacity):
            plan.append((pattern, inventory.take(pattern)))
        else:
            unmatched_counts[max_length] = inventory.counts.pop(max_length)
    return plan + best_fit(unmatched_counts, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Pack with best-fit decreasing: assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (
                    gap
                    for gap, entries in patterns_by_gap.items()
                    if entries and gap >= length
                ),
                default=capacity,
            )
            pattern, n_sequences = (
                patterns_by_gap[gap].pop() if gap < capacity else ((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            if pattern and n_filled < n_sequences:
                patterns_by_gap[gap].append((pattern, n_sequences - n_filled))
            remaining -= n_filled * per_sequence
    return [entry for entries in patterns_by_gap.values() for entry in entries]
