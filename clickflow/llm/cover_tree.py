"""Cover trees over whole-number points, and their assignment to the nearest codebook entry.

A node covers points within its radius of a centre, which is one of them. The
radius halves from level to level, and the centres below a node lie further
apart than the radius. The points of a node stand together in the tree's order,
so cumulative sums give the sum of any subtree by one subtraction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickflow.llm.text_hashing import positions
from clickflow.llm.vectors import inner_products

# Nodes of so few points are not divided further.
LEAF_POINTS = 8
# Children looked for in a node; points further out form a last child together.
MOST_CHILDREN = 100


class CoverTrees(NamedTuple):
    """One tree for each group of points. A node covers ``order[begins[i]:ends[i]]``, centre first."""

    order: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    radii: np.ndarray


class Ranges(NamedTuple):
    """Points ``order[begins[i]:ends[i]]`` of the trees belong to ``entries[i]`` of their group."""

    begins: np.ndarray
    ends: np.ndarray
    entries: np.ndarray


def _children(points: np.ndarray, node: np.ndarray, radius: float) -> np.ndarray:
    """For points sorted by node, the child of its node that each joins, numbered from 0."""
    child, left = np.zeros(len(node), np.int64), np.arange(len(node))
    for number in range(MOST_CHILDREN):
        first = np.flatnonzero(np.r_[True, node[left[1:]] != node[left[:-1]]])
        centres = np.repeat(left[first], np.diff(first, append=len(left)))
        far = np.square(points[left] - points[centres]).sum(1) > radius * radius
        child[left] = number
        left = left[far]
        if not len(left):
            break
    child[left] = MOST_CHILDREN
    return child


def build_trees(points: np.ndarray, groups: int) -> CoverTrees:
    """Trees over ``groups`` equal runs of ``points``, built level by level for all of them together."""
    size = len(points) // groups
    order = np.arange(len(points))
    levels, begins, parents = [], np.arange(groups) * size, np.full(groups, -1)
    ends, done = begins + size, 0
    while len(begins):
        counts = ends - begins
        members = positions(begins, counts)
        node = np.repeat(np.arange(len(begins)), counts)
        distances = np.square(points[order[members]] - points[order[np.repeat(begins, counts)]]).sum(1)
        radii = np.sqrt(np.maximum.reduceat(distances, np.cumsum(counts) - counts))
        levels.append((begins, ends, parents, radii))
        # Levels share one radius; a node that is already smaller waits for its level.
        radius = radii.max() / 2
        large = (counts > LEAF_POINTS) & (radii > 0)
        members, node = members[large[node]], node[large[node]]
        if not len(members) or radius < 0.5:
            break
        child = _children(points[order[members]], node, radius)
        key = node * (MOST_CHILDREN + 1) + child
        sort = np.argsort(key, kind="stable")
        order[members] = order[members[sort]]
        first = np.flatnonzero(np.r_[True, np.diff(key[sort]) != 0])
        parents = node[sort][first] + done
        done += len(begins)
        begins, ends = members[first], members[first] + np.diff(first, append=len(members))
    return CoverTrees(order, *(np.concatenate(column) for column in zip(*levels)))


def _two_nearest(points: np.ndarray, groups: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point's codebook, and the distances to it and to the next one."""
    nearest = np.zeros(len(points), np.int64)
    distances = np.full((2, len(points)), np.inf)
    for group in np.unique(groups):
        mine, entries = np.flatnonzero(groups == group), codebooks[group]
        # Squared distances less the square of the point, which is the same for all entries.
        parts = np.square(entries).sum(1) - 2 * inner_products(points[mine], entries)
        nearest[mine] = parts.argmin(1)
        squares = np.square(points[mine]).sum(1)
        for row in distances[: len(entries)]:
            least = parts.argmin(1)
            row[mine] = np.sqrt(squares + parts[np.arange(len(mine)), least])
            parts[np.arange(len(mine)), least] = np.iinfo(np.int64).max // 2
    return nearest, *distances


def assign(trees: CoverTrees, points: np.ndarray, codebooks: np.ndarray) -> Ranges:
    """The nearest entry of every point, whole subtrees at once where that is certain.

    ``codebooks[g]`` holds the entries of group ``g``. If the second nearest entry
    of a centre is further than the nearest by over twice the radius, all
    points of the node have the same nearest entry. Other nodes pass the
    question to their children, and the last ones compare each point. Of
    equally near entries, a point gets the first.
    """
    size = max(1, len(points) // len(codebooks))
    has_children = np.zeros(len(trees.begins), bool)
    has_children[trees.parents[trees.parents >= 0]] = True
    found, active = [], np.flatnonzero(trees.parents < 0)
    children = np.argsort(trees.parents, kind="stable")
    first_child = np.searchsorted(trees.parents[children], np.arange(len(trees.begins) + 1))
    while len(active):
        begins = trees.begins[active]
        entries, near, next_near = _two_nearest(points[trees.order[begins]], begins // size, codebooks)
        # The slack covers the rounding of the square roots.
        certain = (next_near - near > 2 * trees.radii[active] + 1e-6 * (1 + near)) | (trees.radii[active] == 0)
        found.append((begins[certain], trees.ends[active][certain], entries[certain]))
        unsure = active[~certain]
        leaves = unsure[~has_children[unsure]]
        single = positions(trees.begins[leaves], trees.ends[leaves] - trees.begins[leaves])
        found.append((single, single + 1, _two_nearest(points[trees.order[single]], single // size, codebooks)[0]))
        inner = unsure[has_children[unsure]]
        active = children[positions(first_child[inner], first_child[inner + 1] - first_child[inner])]
    return Ranges(*(np.concatenate(column).astype(np.int64) for column in zip(*found)))
