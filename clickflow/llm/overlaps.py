"""Components of very many similar token sets, from the overlaps of all pairs.

Near copies of one text share almost all tokens, so no order of tokens keeps
them apart in a search. Their overlaps are counted instead: frequent tokens as
products of 0/1 matrices, rare ones by going through the sets that have them.
"""

from __future__ import annotations

import numpy as np

# Sets whose overlaps with all others are held at a time, and tokens in one matrix.
ROWS, COLUMNS = 256, 1024
# A token that more than one in so many sets has is frequent.
FREQUENT = 64


def components(sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of the first set in its component.

    ``tokens`` holds the distinct tokens of all sets, one set after another.
    Two sets are linked when their Jaccard similarity is ``percent`` at least.
    """
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    _, token, having = np.unique(tokens, return_inverse=True, return_counts=True)
    often = having * FREQUENT > count
    column = np.cumsum(often) - 1
    dense = often[token] & (having[token] > 1)
    dense_owner, dense_column = owner[dense], column[token[dense]]
    order = np.argsort(dense_column, kind="stable")
    dense_owner, dense_column = dense_owner[order], dense_column[order]
    rare = ~often[token] & (having[token] > 1)
    rare_owner, rare_token = owner[rare], token[rare]
    sets_of = rare_owner[np.argsort(rare_token, kind="stable")]
    ends = np.cumsum(np.where(often | (having < 2), 0, having))

    label = np.arange(count)
    for first in range(0, count, ROWS):
        last = min(first + ROWS, count)
        overlap = np.zeros((last - first, count), np.float32)
        for begin in range(0, int(often.sum()), COLUMNS):
            here = slice(*np.searchsorted(dense_column, [begin, begin + COLUMNS]))
            matrix = np.zeros((count, COLUMNS), np.float32)
            matrix[dense_owner[here], dense_column[here] - begin] = 1
            overlap += matrix[first:last] @ matrix.T
        here = slice(*np.searchsorted(rare_owner, [first, last]))
        times = having[rare_token[here]]
        if len(times):
            place = np.arange(times.sum()) + np.repeat(ends[rare_token[here]] - np.cumsum(times), times)
            pair = np.repeat((rare_owner[here] - first) * count, times) + sets_of[place]
            overlap += np.bincount(pair, minlength=overlap.size).reshape(overlap.shape)
        enough = percent * (sizes[first:last, None] + sizes) <= (100 + percent) * overlap.astype(np.int64)
        for row, linked in enumerate(enough, first):
            near = np.append(label[linked], label[row])
            if near.min() < near.max():
                united = np.zeros(count, bool)
                united[near] = True
                label[united[label]] = near.min()
    return label
