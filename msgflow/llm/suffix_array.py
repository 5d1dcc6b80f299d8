"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

Suffixes are partitioned into ordered groups, each occupying an interval of the array. The members
of a group share a prefix that is a Lyndon word, initially their first byte.

Phase 1 processes the groups in descending order. Each member's prefix is appended to the prefix of
its previous smaller suffix: the nearest suffix to its left in a lower group. Suffixes with extended
prefixes move into new groups directly above their old ones. After this phase, each group contains
all suffixes with the same longest Lyndon prefix.

Phase 2 processes the groups in ascending order. Each member's prefix is followed by a smaller
suffix that is already ranked, which determines the order within the group. No lexicographic
renaming or recursion is needed.

Independent texts, called lanes, are sorted together: each step processes one group per lane.
"""

from typing import NamedTuple

import numpy as np

from msgflow.llm.arrays import concat_ranges, run_offsets


class _Step(NamedTuple):
    """The members of one group per lane and the suffix array slots they will fill.

    A member's suffix is one or more repetitions of its group's prefix, followed by the suffix at
    ``rest``. ``order`` sorts by group and then by repetition count.
    """

    members: np.ndarray
    slots: np.ndarray
    order: np.ndarray
    rest: np.ndarray


class _Groups:
    """Ordered groups of suffixes, each identified by the start index of its interval."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        # The pool is append-only: members are added on group creation and not removed when they move.
        self.pool = np.empty(2 * size, np.int32)
        self.pooled = 0
        self.of, self.end, self.ending_at, self.list_start, self.list_size = np.empty(
            (5, size + 1), np.int32
        )
        sorted_keys = np.sort((symbols << 32) | np.arange(size))
        group_offsets = run_offsets(sorted_keys >> 32)
        self._create(sorted_keys & 0xFFFFFFFF, group_offsets, group_offsets[:-1])

    def _create(
        self, suffixes: np.ndarray, group_offsets: np.ndarray, group_ids: np.ndarray
    ) -> None:
        sizes = group_offsets[1:] - group_offsets[:-1]
        ends = group_ids + sizes
        self.of[suffixes] = group_ids.repeat(sizes)
        self.end[group_ids], self.ending_at[ends] = ends, group_ids
        self.list_start[group_ids], self.list_size[group_ids] = (
            group_offsets[:-1] + self.pooled,
            sizes,
        )
        self.pool[self.pooled : self.pooled + len(suffixes)] = suffixes
        self.pooled += len(suffixes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by group and then by text position."""
        sizes = self.list_size.take(group_ids)
        candidates = self.pool.take(
            concat_ranges(self.list_start.take(group_ids), sizes)
        )
        return candidates[self.of.take(candidates) == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes to the end of their groups' intervals, into one new group per run length."""
        keys = (self.of.take(suffixes).astype(np.int64) << 32) | run_lengths
        order = keys.argsort(kind="stable")
        keys = keys.take(order)
        group_offsets = run_offsets(keys)
        source_ids = keys.take(group_offsets[:-1]) >> 32
        source_offsets = run_offsets(source_ids)
        old_ids = source_ids.take(source_offsets[:-1])
        shifts = self.end.take(old_ids) - group_offsets.take(source_offsets[1:])
        new_ids = group_offsets[:-1] + shifts.repeat(
            source_offsets[1:] - source_offsets[:-1]
        )
        updated_ends = new_ids.take(source_offsets[:-1])
        is_nonempty = updated_ends > old_ids
        self.end[old_ids], self.ending_at[updated_ends[is_nonempty]] = (
            updated_ends,
            old_ids[is_nonempty],
        )
        self._create(suffixes.take(order), group_offsets, new_ids)


def _build_lyndon_groups(symbols: np.ndarray, sentinels: np.ndarray) -> list[_Step]:
    """Run phase 1. Each lane lies between two ``sentinels``, whose symbols sort before any byte."""
    groups = _Groups(symbols)
    # Unprocessed suffixes form a doubly linked list. All of them are in the current group or a
    # lower one, so a left neighbour outside the group is the previous smaller suffix.
    left = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    right = left + 2
    lane_starts = sentinels[:-1] + 1
    group_starts = sentinels[1:]
    steps = []
    while (is_active := group_starts > lane_starts).any():
        lane_starts = lane_starts[is_active]
        group_ends = group_starts[is_active]
        group_starts = groups.ending_at.take(group_ends)
        members = groups.members(group_starts)
        # Members that are adjacent in the list form a run and share their smaller neighbours.
        left_neighbours = left.take(members)
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(left_neighbours[1:], members[:-1], out=is_boundary[1:-1])
        run_bounds = is_boundary.nonzero()[0]
        run_lengths = run_bounds[1:] - run_bounds[:-1]
        prev_smaller = left_neighbours.take(run_bounds[:-1])
        next_smaller = right.take(members.take(run_bounds[1:] - 1))
        right.put(prev_smaller, next_smaller)
        left.put(next_smaller, prev_smaller)
        groups.promote(prev_smaller, run_lengths)

        group_sizes = group_ends - group_starts
        order = (
            group_starts.repeat(group_sizes)
            + run_bounds[1:].repeat(run_lengths)
            - np.arange(len(members))
        )
        slots = concat_ranges(group_starts, group_sizes).astype(np.int32)
        steps.append(
            _Step(
                members, slots, order.astype(np.int32), next_smaller.repeat(run_lengths)
            )
        )
    return steps


def build_suffix_arrays(data: np.ndarray, lane_offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as indices into ``data``.

    Lane i spans ``lane_offsets[i]`` to ``lane_offsets[i + 1]``, and suffixes end at the lane
    boundary. The total size of the lanes must be less than 2^30 bytes.
    """
    sentinels = lane_offsets + np.arange(len(lane_offsets))
    lane_ids = np.arange(len(lane_offsets)).repeat(
        np.diff(sentinels, append=sentinels[-1] + 1)
    )
    steps = _build_lyndon_groups(
        (lane_ids << 9) | np.insert(data.astype(np.int16) + 1, lane_offsets, 0),
        sentinels,
    )
    ranks = np.zeros(len(lane_ids), np.int32)
    suffixes = np.empty(len(lane_ids), np.int32)
    while steps:
        members, slots, order, next_smaller = steps.pop()
        sorted_members = members.take(
            ((order.astype(np.int64) << 32) | ranks.take(next_smaller)).argsort()
        )
        ranks.put(sorted_members, slots)
        suffixes.put(slots, sorted_members)
    return np.delete(suffixes - lane_ids - 1, sentinels)
