"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016).

The first phase groups suffixes by their longest Lyndon prefix, and the second sorts each group.
Both phases batch consecutive, mutually independent groups into a single vectorized step.
"""

import numpy as np

from streamtally.llm.kernels.arrays import find_runs


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    groups = _SuffixGroups(text)
    groups.refine()
    return groups.emit()[1:]


class _SuffixGroups:
    """Groups of suffixes with a common prefix, each a slot range identified by its first slot.

    The empty suffix occupies slot 0. It also acts as a sentinel before the text, so every other
    suffix has a smaller suffix on both sides.
    """

    def __init__(self, text: np.ndarray):
        symbols = np.append(text + np.uint16(1), np.uint16(0))
        self._count = len(symbols)
        positions = np.arange(self._count)
        self._order = symbols.argsort(kind="stable")
        self._slot, self._group, self._size = np.zeros((3, self._count), np.int64)
        starts, sizes = find_runs(symbols[self._order])
        self._slot[self._order] = positions
        self._group[self._order] = starts.repeat(sizes)
        self._size[starts] = sizes
        # Doubly linked list of suffixes in unprocessed groups. Once a suffix's group is processed,
        # `_after` points to the next suffix in a smaller group, skipping `_repeats` equal prefixes.
        self._before = np.roll(positions, 1)
        self._after = np.roll(positions, -1)
        self._repeats = np.zeros(self._count, np.int32)

    def refine(self) -> None:
        """In descending order, append each group's prefix to its previous smaller suffixes."""
        end, batch_size = self._count, 1
        while end > 1:
            start = self._independent_from(max(end - batch_size, 1), end)
            self._process(np.sort(self._order[start:end]))
            end, batch_size = start, (batch_size + 3 * (end - start)) // 2 + 8

    def emit(self) -> np.ndarray:
        """In ascending order, sort each group by the smaller suffixes that follow its prefix."""
        order, rank = self._order, self._group
        is_tied = self._size[rank] > 1
        slots = np.flatnonzero(is_tied[order])
        members = order[slots]
        groups = rank[members]
        next_smaller = self._after[members]
        keys = (groups + self._repeats[members]) * self._count
        max_dependency = np.maximum.accumulate(
            np.where(is_tied[next_smaller], rank[next_smaller], -1)
        )
        start = 0
        while start < len(members):
            end = max_dependency.searchsorted(groups[start])
            if end < len(members):
                end = groups.searchsorted(groups[end])
            batch = slice(start, end)
            sorted_members = members[batch][
                (keys[batch] + rank[next_smaller[batch]]).argsort()
            ]
            order[slots[batch]], rank[sorted_members] = sorted_members, slots[batch]
            start = end
        return order

    def _independent_from(self, min_slot: int, end: int) -> int:
        """Return the first slot of the highest groups of which no two have adjacent suffixes."""
        lowest_group = self._group[self._order[min_slot]]
        start = lowest_group + self._size[lowest_group]
        if start == end:
            return lowest_group
        members = self._order[start:end]
        groups = self._group[members]
        prev_groups = self._group[self._before[members]]
        conflict_group = np.minimum(groups, prev_groups)[groups != prev_groups].max()
        return max(start, conflict_group + self._size[conflict_group])

    def _process(self, members: np.ndarray) -> None:
        # Adjacent suffixes in the same group form a run that shares one previous smaller suffix.
        groups = self._group[members]
        predecessors = self._before[members]
        heads = (self._group[predecessors] != groups).nonzero()[0]
        if len(heads) == len(members):
            prev_smaller = predecessors
            next_smaller = self._after[members]
            sort_keys = groups
        else:
            tails = np.append(heads[1:], len(members)) - 1
            prev_smaller = predecessors[heads]
            next_smaller = self._after[members[tails]]
            sort_keys = groups[heads] + tails - heads
            self._after[members] = next_smaller.repeat(tails - heads + 1)
            self._repeats[members] = tails.repeat(tails - heads + 1) - np.arange(
                len(members)
            )
        self._after[prev_smaller], self._before[next_smaller] = (
            next_smaller,
            prev_smaller,
        )
        self._split(prev_smaller, sort_keys)

    def _split(self, suffixes: np.ndarray, sort_keys: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current group, ordered by `sort_keys`."""
        keys = self._group[suffixes] * self._count + sort_keys
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        old_groups = self._group[suffixes]
        starts, counts = find_runs(old_groups)
        old_groups = old_groups[starts]
        self._size[old_groups] -= counts
        remainder_end = old_groups + self._size[old_groups]
        target_slots = (remainder_end - starts).repeat(counts) + np.arange(
            len(suffixes)
        )
        remainder_end = remainder_end.repeat(counts)

        starts, counts = find_runs(keys[sort_order])
        self._size[target_slots[starts]] = counts
        self._group[suffixes] = target_slots[starts].repeat(counts)

        vacated = self._slot[suffixes]
        displaced = self._order[target_slots]
        vacated = vacated[vacated < remainder_end]
        displaced = displaced[self._group[displaced] < remainder_end]
        self._order[vacated], self._slot[displaced] = displaced, vacated
        self._order[target_slots], self._slot[suffixes] = suffixes, target_slots
