"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _leftmost_smaller(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix is smaller than the next one, and the positions where a run of
    such suffixes begins. The end of the text counts as the smallest suffix."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change + 1] > text[change], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], change, [n - 1]])))
    begins = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    return smaller, begins


def _rank_substrings(text: np.ndarray, smaller: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Rank of the substring from each of ``begins`` through the next one."""
    symbols = np.append(text.astype(np.uint64) * np.uint64(2) + smaller + np.uint64(1), np.zeros(8, np.uint64))
    length = np.append(np.diff(begins), len(text) - begins[-1]) + 1
    rank = np.zeros(len(begins), np.uint64)
    live, at = np.arange(len(begins)), 0
    while len(live):
        # Six symbols of ten bits fill a key, which is ranked before it joins the rank so far.
        key = np.zeros(len(live), np.uint64)
        for i in range(at, at + 6):
            place = np.minimum(begins[live] + i, len(symbols) - 1)
            key = key << np.uint64(10) | np.where(i < length[live], symbols[place], np.uint64(0))
        low = np.zeros(len(begins), np.uint64)
        low[live] = np.unique(key, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        rank = np.unique(rank << np.uint64(32) | low, return_inverse=True)[1].astype(np.uint64)
        at += 6
        live = np.flatnonzero(length > at)
    return rank


def _sort_begins(text: np.ndarray, smaller: np.ndarray, begins: np.ndarray, depth: int) -> np.ndarray:
    """``begins`` in the order of their suffixes: adjacent ranks are paired and ranked again,
    each round doubling what a rank covers, until all differ or ``depth`` bytes are covered."""
    rank, step = _rank_substrings(text, smaller, begins), 1
    while step * 2 <= 2 * depth and int(rank.max()) + 1 < len(rank):
        after = np.zeros(len(rank), np.uint64)
        after[:-step] = rank[step:] + np.uint64(1)
        rank = np.unique(rank << np.uint64(32) | after, return_inverse=True)[1].astype(np.uint64)
        step *= 2
    return begins[np.argsort(rank, kind="stable")]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: list[np.ndarray], down: bool) -> list[np.ndarray]:
    """Suffixes of one type by first byte, each put in order by the suffix after it.

    Upwards, larger suffixes are placed behind ``seeds`` from the smallest byte on; downwards,
    smaller suffixes from the largest byte on, with every list in falling order."""
    lists: list[list[np.ndarray]] = [[] for _ in range(256)]
    if not down:
        last = np.array([len(text) - 1])
        lists[text[-1]].append(last)

    def place(batch: np.ndarray) -> None:
        before = batch[batch > 0] - 1
        before = before[smaller[before] == down]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        first = text[before]
        cuts = np.concatenate([[0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)]])
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                lists[first[a]].append(before[a:b])

    for byte in range(255, -1, -1) if down else range(256):
        done = 0
        while done < len(lists[byte]):
            done += 1
            place(lists[byte][done - 1])
        if len(seeds[byte]):
            place(seeds[byte])
    return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in lists]


def suffix_array(text: np.ndarray, depth: int = 1 << 40) -> np.ndarray:
    """Positions of the byte array ``text`` in the order of their suffixes. Suffixes that
    agree in more than ``depth`` bytes may stand in any order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller, begins = _leftmost_smaller(text)
    if len(begins):
        begins = _sort_begins(text, smaller, begins, depth)
    by_byte = lambda x: np.split(x, np.searchsorted(text[x], np.arange(1, 256)))
    larger = _induce(text, smaller, by_byte(begins), down=False)
    rest = _induce(text, smaller, [x[::-1] for x in larger], down=True)
    return np.concatenate([part for a, b in zip(larger, rest) for part in (a, b[::-1])])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix each suffix shares with the one before it in ``order``, by text
    position. Only where the pair of suffixes is not the last pair moved on by one byte are
    bytes compared; elsewhere the length is one less."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    known = np.zeros(n, bool)
    known[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0)
    known[1:] &= text[:-1] == text[before[:-1]]
    start = np.flatnonzero(~known)
    length = np.zeros(n, np.int64)
    live = start[before[start] >= 0]
    while len(live):
        a, b = live + length[live], before[live] + length[live]
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        live = live[text[a] == text[b]]
        length[live] += 1
    source = np.maximum.accumulate(np.where(known, 0, np.arange(n)))
    return length[source] - (np.arange(n) - source)
