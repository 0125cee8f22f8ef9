"""Suffix sorting with a difference cover, vectorised."""

from __future__ import annotations

import numpy as np

FIELD = 21  # bits of a name in a packed triple


def _names(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Order-preserving names of triples, from 1 on."""
    if max(a.max(), b.max(), c.max()) >> FIELD:
        a, b = _names(np.zeros_like(a), a, b), c
        packed = (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)
    else:
        packed = ((a.astype(np.uint64) << np.uint64(FIELD)) | b) << np.uint64(FIELD) | c
    order = np.argsort(packed)
    sorted_ = packed[order]
    step = np.ones(len(packed), np.uint64)
    step[1:] = sorted_[1:] != sorted_[:-1]
    names = np.empty(len(packed), np.uint64)
    names[order] = np.cumsum(step)
    return names


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, sorted by at least their first ``depth`` symbols.

    Suffixes at positions 1 and 2 modulo 3 are the sample.  Their triples are
    sorted and named, and the string of names is sorted by recursion; it needs
    only a third of the depth.  A suffix at position 0 modulo 3 is one symbol
    and a sample suffix, so the rest are sorted by that pair and merged in.
    Suffixes that agree in ``depth`` symbols stand together, in any order.
    ``text`` holds numbers from 1 on.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.uint64), np.zeros(4, np.uint64)])
    # With a length of 1 modulo 3, an empty suffix ends the first half of the names.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _names(s[sample], s[sample + 1], s[sample + 2])
    if depth <= 3 or names.max() == len(names):
        order = np.argsort(names, kind="stable")
    else:
        order = suffix_order(names, -(-depth // 3))
    rank = np.zeros(n + 4, np.uint64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < n]

    rest = np.arange(0, n, 3)
    by_one = lambda i: (s[i] << np.uint64(32)) | rank[i + 1]
    key = by_one(rest)
    by_key = np.argsort(key)
    rest, key = rest[by_key], key[by_key]
    first, second = (sorted_sample[sorted_sample % 3 == m] for m in (1, 2))
    # Suffixes that agree in depth symbols may have contradictory ranks; running maxima keep the order of the rest.
    before = np.arange(len(rest)) + np.maximum.accumulate(np.searchsorted(by_one(first), key))
    # Against the second class two symbols decide before the ranks; pairs are named to fit one key.
    pairs = _names(np.zeros(len(rest) + len(second), np.uint64), *(np.concatenate([s[rest + k], s[second + k]]) for k in (0, 1)))
    ranks = np.concatenate([rank[rest + 2], rank[second + 2]])
    both = (pairs << np.uint64(32)) | ranks
    before += np.maximum.accumulate(np.searchsorted(both[len(rest) :], both[: len(rest)]))
    out = np.empty(n, np.int64)
    taken = np.zeros(n, bool)
    taken[before] = True
    out[before], out[~taken] = rest, sorted_sample
    return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether the ``length`` bytes from there also begin at another of them."""
    order = suffix_order(text.astype(np.uint64) + np.uint64(1), length)
    index = np.full(len(text), -1, np.int64)
    index[starts] = np.arange(len(starts))
    order = order[index[order] >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    repeated = np.zeros(len(starts), bool)
    for i in range(0, len(order) - 1, 1 << 16):
        here = order[i : i + (1 << 16) + 1]
        block = strings[here]
        same = np.flatnonzero((block[1:] == block[:-1]).all(axis=1))
        repeated[index[here[same]]] = repeated[index[here[same + 1]]] = True
    return repeated
