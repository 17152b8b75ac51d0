"""Build suffix arrays in linear time without recursion by grouping Lyndon prefixes (Baier, 2016).

The first phase processes suffix groups in descending order. Each group's prefix is appended to those of its members'
previous smaller suffixes, which splits their groups, until every group holds the suffixes with the same longest
Lyndon prefix. The second phase sorts each group by what follows that prefix, starting from the smallest suffix.

Both phases are sequential within a text, so the work is vectorized across many short texts: each array operation
advances all of them by one step.
"""

import numpy as np

from routeloom.llm.arrays import lengths_to_offsets, concat_ranges, runs, find_runs


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive byte strings, as positions in ``data``."""
    # Each text lies between two sentinels. The trailing one sorts first, in the slot just before the text's own.
    sentinels = lengths_to_offsets(lengths + 1)
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    group, previous_smaller = _lyndon_groups(data, text_ids, sentinels)
    suffix_array = _order_within_groups(group, previous_smaller, sentinels)
    return np.delete(suffix_array, sentinels) - text_ids - 1


def _lyndon_groups(
    data: np.ndarray, text_ids: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each position, return its group's first slot in the suffix array and its previous smaller suffix."""
    num_slots = sentinels[-1] + 1
    group, previous_smaller, group_size, group_ending_at, list_start, list_size = (
        np.zeros((6, num_slots), np.int64)
    )
    # Each group has a member list sorted by position. Members that leave the group remain as stale entries.
    member_lists, write_offset = np.empty(2 * num_slots, np.int64), 0

    def create_groups(
        members: np.ndarray,
        slots: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        nonlocal write_offset
        group[members] = np.repeat(slots, sizes)
        group_size[slots] = list_size[slots] = sizes
        group_ending_at[slots + sizes - 1] = slots
        list_start[slots] = write_offset + run_starts
        member_lists[write_offset : write_offset + len(members)] = members
        write_offset += len(members)

    symbols = text_ids * 256 + data
    order = np.argsort(data, kind="stable")
    order = order[
        np.argsort(
            text_ids[order].astype(np.min_scalar_type(len(sentinels))), kind="stable"
        )
    ]
    run_starts, sizes = runs(symbols[order])
    create_groups(
        order + text_ids + 1, run_starts + text_ids[run_starts] + 1, run_starts, sizes
    )

    # Positions in unprocessed groups form a linked list. Their suffixes are smaller than those removed from it.
    left, right = np.arange(-1, num_slots - 1), np.arange(1, num_slots + 1)
    is_data = np.ones(num_slots, bool)
    is_data[sentinels] = False
    current = sentinels[1:]
    while len(current := current[is_data[current - 1]]):
        current = group_ending_at[current - 1]
        entry_counts = list_size[current]
        members = member_lists[concat_ranges(list_start[current], entry_counts)]
        members = members[group[members] == np.repeat(current, entry_counts)]

        # Members that are adjacent in the linked list share their previous smaller suffix.
        predecessors, is_run_start = left[members], np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts, child_counts = find_runs(is_run_start)
        parents, successors = (
            predecessors[run_starts],
            right[members[run_starts + child_counts - 1]],
        )
        previous_smaller[members] = np.repeat(parents, child_counts)
        right[parents], left[successors] = successors, parents

        # Move parents to the end of their group, ordered by how many copies of this prefix they gain.
        should_move = is_data[parents]
        parents, child_counts = parents[should_move], child_counts[should_move]
        old_groups = group[parents]
        sort_keys = old_groups * num_slots + child_counts
        order = np.argsort(sort_keys, kind="stable")
        old_groups = old_groups[order]
        run_starts, moved_counts = runs(old_groups)
        split_groups = old_groups[run_starts]
        group_size[split_groups] = remaining_counts = (
            group_size[split_groups] - moved_counts
        )
        group_ending_at[split_groups + np.maximum(remaining_counts, 1) - 1] = (
            split_groups
        )
        slots = concat_ranges(split_groups + remaining_counts, moved_counts)
        run_starts, sizes = runs(sort_keys[order])
        create_groups(parents[order], slots[run_starts], run_starts, sizes)
    return group, previous_smaller


def _order_within_groups(
    group: np.ndarray, previous_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Return the position in each slot. Each sorted suffix induces those whose Lyndon prefix ends just before it."""
    suffix_array = np.zeros(len(group), np.int64)
    next_free = np.arange(len(group))
    is_pending = np.ones(len(group), bool)
    is_pending[sentinels] = False
    slot, end = sentinels[:-1].copy(), sentinels[1:]
    candidate = end - 1
    while len(slot):
        should_insert = is_pending[candidate]
        suffixes = candidate[should_insert]
        groups = group[suffixes]
        free_slots = next_free[groups]
        suffix_array[free_slots], next_free[groups], is_pending[suffixes] = (
            suffixes,
            free_slots + 1,
            False,
        )
        slot += ~should_insert
        candidate = np.where(
            should_insert, previous_smaller[candidate], suffix_array[slot] - 1
        )
        if not (unfinished := slot < end).all():
            slot = slot[unfinished]
            end = end[unfinished]
            candidate = candidate[unfinished]
    return suffix_array
