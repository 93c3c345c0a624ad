"""Suffix arrays in numpy: building one, its common prefixes, and looking up
the windows of one text in the array of another."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like
    them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """All suffixes in order, by the refinement of Larsson and Sadakane.

    Suffixes are first grouped by their first eight bytes. Each round orders
    the suffixes of every group by the group of the suffix that starts where
    their common bytes end, which doubles those; suffixes alone in their group
    are in place and take no further part. The last byte must not be zero.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    head = np.ones(n + 1, bool)
    head[1:n] = words[order[1:]] != words[order[:-1]]
    group = np.empty(n, np.int64)
    group[order] = np.maximum.accumulate(np.where(head[:n], np.arange(n), 0))
    known = 8
    while True:
        place = np.flatnonzero(~(head[:-1] & head[1:]))
        if not len(place):
            return order
        suffix = order[place]
        after = suffix + known
        key = group[suffix] * (n + 1) + np.where(after < n, group[np.minimum(after, n - 1)] + 1, 0)
        turn = np.argsort(key, kind="stable")
        suffix, key = suffix[turn], key[turn]
        order[place] = suffix
        head[place[1:]] |= key[1:] != key[:-1]
        group[suffix] = np.maximum.accumulate(np.where(head[place], place, 0))
        known *= 2


def common_prefixes(text: np.ndarray, words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position, the suffix before its own in `order` (-1: none) and
    the number of bytes that both start with.

    By Kasai's rule a prefix shrinks by one from a position to the next as long
    as the bytes in front of both suffixes agree, so only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    position = np.arange(n)
    follows = (position > 0) & (before > 0)
    follows[follows] = text[position[follows] - 1] == text[before[follows] - 1]
    shared = np.zeros(n, np.int64)
    left = position[~follows & (before >= 0)]
    right, done = before[left], 0
    while len(left):
        room = n - np.maximum(left, right) - done
        differ = words[left + done] ^ words[right + done]
        same = np.zeros(len(left), np.int64)
        for bits in range(0, 64, 8):
            same += differ < np.uint64(1 << bits)
        shared[left] = done + np.minimum(same, room)
        more = (same == 8) & (room > 8)
        left, right, done = left[more], right[more], done + 8
    last = np.maximum.accumulate(np.where(follows, 0, position))
    return before, shared[last] - (position - last)


def _narrowed(words, order, offset, wanted, low, high):
    """The part of order[low:high] whose word at `offset` is the wanted one."""
    bounds = []
    for past in (np.less, np.less_equal):
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) // 2
            at = np.minimum(order[np.minimum(middle, len(order) - 1)] + offset, len(words) - 1)
            right = open_ & past(words[at], wanted)
            a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
        bounds.append(a)
    return bounds


def find_windows(words: np.ndarray, order: np.ndarray, other: np.ndarray, starts: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Look up windows of another text by binary search in a suffix array.

    `other` has the words of that text and `starts` the windows' positions.
    Returns the starts found and a position here that has the same window.
    """
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
    for offset in [*range(0, width - 8, 8), width - 8]:
        low, high = _narrowed(words, order, offset, other[starts + offset], low, high)
        found = low < high
        starts, low, high = starts[found], low[found], high[found]
    return starts, order[low]
