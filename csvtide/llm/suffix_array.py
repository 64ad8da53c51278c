"""Suffix order of one block of text by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np

#: Triples of names are packed into 63 bits, so a block may hold this many different names.
MOST = 1 << 21


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order.

    The triples at places that are no multiple of three are sorted and named;
    where names repeat, the order of the suffixes that they begin comes from
    the same algorithm on the string of names.  The remaining suffixes follow
    from their first letter and the suffix behind it, and are merged in.
    """
    n = len(text)
    s = np.zeros(n + 4, np.int64)
    s[:n] = np.unique(text, return_inverse=True)[1] + 1
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: s[i:n].tolist()), np.int64)
    # Where the last triple of the first class would not reach the end, an empty one closes it.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    names = np.unique((s[sample] * MOST + s[sample + 1]) * MOST + s[sample + 2], return_inverse=True)[1]
    order = np.argsort(names) if names.max() + 1 == len(names) else suffix_order(names)
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    rest = np.arange(0, n, 3)
    short = lambda at: s[at] * MOST + rank[at + 1]
    long = lambda at: (s[at] * MOST + s[at + 1]) * MOST + rank[at + 2]
    rest = rest[np.argsort(short(rest))]
    one, two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(short(one), short(rest)) + np.searchsorted(long(two), long(rest))
    merged = np.full(n, -1, np.int64)
    merged[place] = rest
    merged[merged < 0] = sample
    return merged


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also follow another of them, found among neighbours in suffix order."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text)
    order = order[wanted[order]]
    same = np.arange(len(order) - 1)
    for at in range(length):
        if not len(same):
            break
        same = same[text[order[same] + at] == text[order[same + 1] + at]]
    return np.union1d(order[same], order[same + 1])
