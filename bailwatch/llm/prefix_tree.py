"""Linking similar sets through a prefix tree.

Elements are put in one order, the most shared first, so similar sets share
long paths of the tree. Sorted lists stand for the tree: rows with a common
prefix are neighbours. One walk serves many query sets at once: it carries
their overlap with the path so far, and a query leaves a subtree when even all
remaining elements could not reach the overlap that a link needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

TABLE_CELLS = 1 << 22
MOST_QUERIES = 2048


def linked_sets(sets: Sequence[np.ndarray], percent: int, queries: np.ndarray | None = None,
                group: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of sets (distinct sorted integers) that link when
    100 * intersection >= percent * union, as indices: a set, and those of
    ``queries`` (all sets unless given) that link with it, perhaps in several
    portions. A query meets itself too.

    With ``group``, which the caller may change meanwhile, pairs of sets in the
    same group may be left out.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    if m < 2 or not sizes.any():
        return
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    shared = int((count > 1).sum())  # an element of one set adds to no overlap
    if not shared:
        return
    rows = [np.sort(r[r < shared]) for r in np.split(rank[element], np.cumsum(sizes)[:-1])]
    order = np.array(sorted(range(m), key=lambda i: rows[i].astype(">u4").tobytes()))
    rows, sizes = [rows[i] for i in order], sizes[order]
    lengths = np.array([len(r) for r in rows], np.int64)
    common = np.zeros(m, np.int64)  # with the row before
    for i in range(1, m):
        k = min(lengths[i - 1], lengths[i])
        differ = np.flatnonzero(rows[i - 1][:k] != rows[i][:k])
        common[i] = differ[0] if len(differ) else k
    asked = np.arange(m) if queries is None else np.flatnonzero(np.isin(order, queries))

    step = int(max(1, min(MOST_QUERIES, TABLE_CELLS // (shared + 1))))
    for first in range(0, len(asked), step):
        batch = asked[first:first + step]
        # seen[r, q]: elements of query q with a rank below r
        seen = np.zeros((shared + 1, len(batch)), np.int32)
        for q, row in enumerate(batch):
            seen[rows[row] + 1, q] = 1
        np.cumsum(seen, axis=0, out=seen)
        stack = [(0, m, 0, np.arange(len(batch)), np.zeros(len(batch), np.int64))]
        while stack:
            lo, hi, depth, alive, overlap = stack.pop()
            end = int(common[lo + 1:hi].min()) if hi - lo > 1 else int(lengths[lo])
            run = rows[lo][depth:end]
            if len(run):  # consecutive ranks are counted at once
                gaps = np.flatnonzero(np.diff(run) != 1)
                starts, ends = run[np.append(0, gaps + 1)], run[np.append(gaps, len(run) - 1)] + 1
                overlap = overlap + (seen[ends][:, alive] - seen[starts][:, alive]).sum(axis=0)
            after = rows[lo][end - 1] + 1 if end else 0
            left = np.minimum(lengths[batch[alive]] - seen[after, alive], lengths[lo:hi].max() - end)
            keep = (overlap + left) * (100 + percent) >= percent * (sizes[batch[alive]] + sizes[lo:hi].min())
            if group is not None:
                inside = group[order[lo:hi]]
                if (inside == inside[0]).all():  # nothing new to learn for members of the same group
                    keep &= group[order[batch[alive]]] != inside[0]
            alive, overlap = alive[keep], overlap[keep]
            if not len(alive):
                continue
            while lo < hi and lengths[lo] == end:
                linked = overlap * (100 + percent) >= percent * (sizes[batch[alive]] + sizes[lo])
                if linked.any():
                    yield int(order[lo]), order[batch[alive[linked]]]
                lo += 1
            if lo < hi:
                cuts = [lo, *(np.flatnonzero(common[lo + 1:hi] == end) + lo + 1), hi]
                stack.extend((a, b, end, alive, overlap) for a, b in zip(cuts[:-1], cuts[1:]))


def _merge(labels: np.ndarray, one: int, others: np.ndarray) -> None:
    if (labels[others] != labels[one]).any():
        found = np.unique(np.append(labels[others], labels[one]))
        labels[np.isin(labels, found)] = found[0]


def link_sets(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Connected components of linked sets. Returns for each set the index of
    the first set in its component."""
    labels = np.arange(len(sets))
    for one, others in linked_sets(sets, percent, group=labels):
        _merge(labels, one, others)
    return labels


def _mark_bits(marks: Sequence[Sequence[int]]) -> np.ndarray:
    """A row of bits for each list, one bit for each mark that several lists have, the most frequent first."""
    owner = np.repeat(np.arange(len(marks)), [len(x) for x in marks])
    _, mark, count = np.unique(np.array([x for own in marks for x in own], np.int64),
                               return_inverse=True, return_counts=True)
    number = np.empty(len(count), np.int64)
    number[np.argsort(-count, kind="stable")] = np.arange(len(count))
    owner, mark = owner[count[mark] > 1], number[mark[count[mark] > 1]]
    bits = np.zeros((len(marks), int((count > 1).sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, mark // 64), np.uint64(1) << (mark % 64).astype(np.uint64))
    return bits


def count_links(sets: Sequence[np.ndarray], percent: int, copies: np.ndarray,
                marks: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The components of ``link_sets``, and for each set the ``copies`` of all
    other sets that link with it. Two sets with a mark in common are left out
    as a pair: they meet elsewhere."""
    m = len(sets)
    labels, links, bits = np.arange(m), np.zeros(m, np.int64), _mark_bits(marks)
    # sets with the most frequent mark need not meet each other, so only the rest ask
    asks = bits[:, 0] & np.uint64(1) == 0
    if not asks.any():
        return labels, links
    for one, others in linked_sets(sets, percent, np.flatnonzero(asks)):
        others = others[(others != one) & ~(bits[others] & bits[one]).any(axis=1)]
        if len(others):
            links[one] += copies[others].sum()
            if not asks[one]:
                links[others] += copies[one]
            _merge(labels, one, others)
    return labels, links
