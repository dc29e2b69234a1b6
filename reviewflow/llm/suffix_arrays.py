"""Suffix arrays of text shards in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np


def _eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    value = padded[: len(text)].astype(np.uint64)
    for shift in (1, 2, 4):
        # After each step value[i] holds 2 * shift bytes.
        tail = np.concatenate([value[shift:], np.zeros(shift, dtype=np.uint64)])
        value = (value << np.uint64(8 * shift)) | tail
    return value


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `text` sorted by the `depth` or more bytes from there on.

    Sorts by eight bytes first. Each refinement doubles the sorted depth by ordering the members of
    still unsorted groups by the rank of the suffix that follows, as Larsson and Sadakane do; groups
    of one member are finished and cost nothing more.
    """
    n = len(text)
    key = _eight(text)
    order = np.argsort(key)
    key = key[order]
    head = np.ones(n, dtype=bool)
    head[1:] = key[1:] != key[:-1]
    rank = np.empty(n + 1, dtype=np.uint64)
    rank[n] = 0
    place = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank[order] = place + 1
    sorted_to = 8
    while sorted_to < depth:
        alone = head & np.append(head[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        members = order[open_]
        pair = (rank[members] << np.uint64(32)) | rank[np.minimum(members + sorted_to, n)]
        by = np.argsort(pair)
        members, pair = members[by], pair[by]
        order[open_] = members
        new = np.ones(len(pair), dtype=bool)
        new[1:] = pair[1:] != pair[:-1]
        head[open_] = new
        begin = np.maximum.accumulate(np.where(new, open_, 0))
        rank[members] = begin + 1
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int) -> np.ndarray:
    """For each place in the suffix order, the common prefix with the suffix before it, up to `limit`.

    Kasai's rule: the prefix shared at position i + 1 is at most one byte shorter than the one at i.
    That needs `order` to be sorted to the full depth. The runs starts[k]..ends[k] of positions advance side by side, one position per step, so each step
    is a few vector operations. Positions outside the runs get 0.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(1, dtype=text.dtype)])
    prefix = np.zeros(n, dtype=np.int32)
    by_length = np.argsort(starts - ends, kind="stable")
    at, ends = starts[by_length].copy(), ends[by_length]
    shared = np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        shared = np.where(other < 0, 0, np.maximum(shared - 1, 0))
        grow = np.flatnonzero((other >= 0) & (shared < limit))
        while len(grow):
            a, b = at[grow] + shared[grow], other[grow] + shared[grow]
            grow = grow[(a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])]
            shared[grow] += 1
            grow = grow[shared[grow] < limit]
        prefix[at] = shared
        at = at + 1
        more = int(np.searchsorted(-(ends - at), 0, side="left"))
        at, ends, shared = at[:more], ends[:more], shared[:more]
    return prefix[order]
