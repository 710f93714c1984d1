"""Links between 64-bit fingerprints that differ in few bits.

Fingerprints within the distance agree on some set of positions, so they meet
in the bucket of that set's bits.  A task reads its buckets in key order and
returns links that connect what is close, not every close pair: their number
stays below the number of rows however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.storage import checkpointed

#: Rows a task compares at a time.
ROWS = 1 << 19
#: Fingerprints a bucket is searched in one task for; larger buckets are linked through shared neighbours.
BUCKET = 1 << 15
#: Buckets of at most so many rows are compared all at once, those up to the next size one by one in full.
SMALL, MIDDLE = 32, 1024


def even_blocks(n: int) -> list[int]:
    """Masks that cut 64 bits into ``n`` blocks of about equal length."""
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def agreeing_masks(blocks: Callable[[int], list[int]], distance: int, rows: int, load: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree on one of them.

    ``blocks(n)`` gives ``n`` disjoint masks.  Two fingerprints differ in at most ``distance`` of them, so of
    ``distance + m`` blocks at least ``m`` agree.  The smallest ``m`` up to 4 is taken whose buckets hold at most
    about ``load`` of ``rows`` fingerprints: the links found are the same, and the comparisons stay in proportion
    to the rows at any size.
    """
    for m in range(1, 5):
        masks = [sum(c) for c in combinations(blocks(distance + m), m)]
        if rows <= load << min(x.bit_count() for x in masks):
            break
    return masks


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` nodes that each one reaches over the links from ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


Close = Callable[[np.ndarray], np.ndarray]


def within(distance: int) -> Close:
    """Whether so few bits are set in the differing bits of pairs of fingerprints."""
    return lambda bits: np.bitwise_count(bits) <= distance


def _search(prints: np.ndarray, close: Close) -> Iterator[tuple[int, int]]:
    """A spanning tree of each group of close fingerprints, as pairs of positions."""
    rest = np.arange(len(prints))
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            i = front.pop()
            near = close(prints[rest] ^ prints[i])
            if near.any():
                found, rest = rest[near], rest[~near]
                front.extend(found)
                yield from ((i, j) for j in found)


def _linked(keys: np.ndarray, prints: np.ndarray, close: Close) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key.  A row linked to itself marks a bucket that is too large to search."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
    a, b = [], []
    for step in range(1, SMALL):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        near = left[close(prints[left] ^ prints[left + step])]
        a.append(near)
        b.append(near + step)
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        if size > BUCKET:
            a.append(np.arange(start, start + size))
            b.append(a[-1])
        elif size <= MIDDLE:
            own = prints[start:start + size]
            i, j = np.nonzero(close(own[:, None] ^ own))
            a.append(start + i[i < j])
            b.append(start + j[i < j])
        elif pairs := list(_search(prints[start:start + size], close)):
            pairs = np.array(pairs) + start
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2


def _bucket_links(batches: Iterator[pa.RecordBatch], close: Close) -> Iterator[pa.RecordBatch]:
    def links(keys, prints):
        a, b = _linked(keys, prints, close)
        crowded = np.unique(prints[a[a == b]])
        nodes, at = np.unique(prints[np.r_[a, b]], return_inverse=True)
        roots = nodes[local_roots(at[:len(a)], at[len(a):], len(nodes))]
        hung = nodes != roots
        return pa.RecordBatch.from_arrays([pa.array(np.r_[nodes[hung], crowded].view(np.int64)),
                                           pa.array(np.r_[roots[hung], crowded].view(np.int64))], ["node", "root"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    held, size = [], 0
    for batch in batches:
        held.append((batch.column("key").to_numpy(), batch.column("print").to_numpy().view(np.uint64)))
        size += batch.num_rows
        if size < ROWS:
            continue
        keys, prints = (np.concatenate(x) for x in zip(*held))
        cut = int(np.searchsorted(keys, keys[-1]))
        if not cut and size > 2 * BUCKET:  # one bucket fills the block: all its rows are marked, in parts
            cut = size - BUCKET - 1
        if cut:
            yield links(keys[:cut], prints[:cut])
        held, size = [(keys[cut:], prints[cut:])], size - cut
    if size:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def hamming_links(prints: DataFrame, distance: int, masks: list[int], close: Close | None = None) -> DataFrame:
    """Links (``node``, ``root``) that connect all fingerprints within ``distance`` bits, an even number.

    ``prints`` has one column of distinct 64-bit integers, any two of which within the distance agree on one of
    ``masks``.  ``close`` tells which differences of two that meet are within the distance; by default it counts
    their bits.  Fingerprints of crowded buckets are linked exactly too: two of them within the distance share a
    neighbour half-way, so each names its neighbours, and those who name the same one are linked to the smallest.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    own = F.col(prints.columns[0])
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(own.alias("print"), F.explode(F.array(*(own.bitwiseAND(F.lit(m)) for m in signed))).alias("key"))
    found = checkpointed(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _bucket_links(batches, close or within(distance)), "node long, root long"))
    crowded = found.where("node = root").select("node").distinct()
    return found.where("node != root").unionByName(neighbour_links(crowded, distance))


def neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """The same links for any fingerprints, from a row for each of their neighbours at half the distance."""
    flips = [0, *(sum(1 << i for i in c) for k in range(1, distance // 2 + 1) for c in combinations(range(64), k))]
    signed = ",".join(f"{m - (1 << 64) if m >> 63 else m}L" for m in flips if m != 1 << 63)
    least = "shiftleft(1L, 63)"
    own = F.col(prints.columns[0])
    near = prints.select(own.alias("node"), F.explode(F.expr(f"array({signed}, {least})")).alias("flip"))
    near = near.select("node", F.col("node").bitwiseXOR(F.col("flip")).alias("near"))
    return near.join(near.groupBy("near").agg(F.min("node").alias("root")), "near").where("node != root").select("node", "root")
