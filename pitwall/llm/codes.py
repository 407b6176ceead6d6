"""Compression of vectors into short codes: product quantisation with exact integer k-means.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in
the codebook of its position.  Codebooks are fitted by Lloyd's method: assign every part to
its nearest entry, then move each entry to the mean of its parts.

Rounds are sped up by two trees.  One holds the parts of a block of vectors, each node with
its bounding box and the sum of its parts; the other holds the entries.  Pairs of nodes are
compared by the least and greatest distance between their boxes.  Entries that cannot be
nearest to any part of a node are dropped, and once a single one is left, the whole node is
assigned through its sum.  Only parts in leaves with several entries left are compared one
by one.  All distances are integers, so the result does not depend on how vectors are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import staged
from pitwall.llm.vectors import integer_vectors, matrix, total


class Tree(NamedTuple):
    """Points in an order in which every node is a stretch of them.

    Node k of level l holds the points from k * n >> l up to (k + 1) * n >> l.  ``lows``,
    ``highs`` and ``sums`` describe all nodes, level after level.
    """

    points: np.ndarray
    order: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.lows).bit_length() - 1

    def edges(self, level: int) -> np.ndarray:
        return np.arange(2**level + 1) * len(self.points) >> level


def grown(points: np.ndarray, leaf: int) -> Tree:
    """A tree over ``points`` whose leaves hold ``leaf`` to twice as many of them; nodes are halved along their widest side."""
    n, order, nodes = len(points), np.arange(len(points)), []
    depth = max(1, n // leaf).bit_length() - 1
    for level in range(depth + 1):
        edges = np.arange(2**level + 1) * n >> level
        low, high = np.minimum.reduceat(points, edges[:-1]), np.maximum.reduceat(points, edges[:-1])
        nodes.append((low, high, np.add.reduceat(points, edges[:-1])))
        if level < depth:
            node = np.repeat(np.arange(2**level), np.diff(edges))
            along = points[np.arange(n), (high - low).argmax(axis=1)[node]]
            sorting = np.lexsort((along, node))
            points, order = points[sorting], order[sorting]
    return Tree(points, order, *map(np.concatenate, zip(*nodes)))


class Assignment(NamedTuple):
    """Whole nodes (their place in the tree's lists, their points, the entry), and single points (place, entry)."""

    nodes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    node_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


def nearest(tree: Tree, entries: np.ndarray) -> Assignment:
    """The nearest of ``entries`` for every point of ``tree``; the first of equally near ones."""
    # A full tree over the entries; copies of the last one fill it up.
    full = np.minimum(np.arange(1 << (len(entries) - 1).bit_length()), len(entries) - 1)
    book = grown(entries[full], 1)
    # Pairs of a node of points and a node of entries, both numbered within their level.
    node, entry = np.zeros(1, int), np.zeros(1, int)
    level, entry_level, settled = 0, 0, []
    while True:
        at, of = node + 2**level - 1, entry + 2**entry_level - 1
        low, high = tree.lows[at] - book.highs[of], tree.highs[at] - book.lows[of]
        least = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=1)
        greatest = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=1)
        reach = np.full(2**level, np.iinfo("int64").max)
        np.minimum.at(reach, node, greatest)
        possible = least <= reach[node]
        node, entry = node[possible], entry[possible]
        if entry_level == book.depth:
            alone = np.bincount(node, minlength=2**level)[node] == 1
            edges = tree.edges(level)
            settled.append((node[alone] + 2**level - 1, edges[node[alone]], edges[node[alone] + 1], full[book.order[entry[alone]]]))
            node, entry = node[~alone], entry[~alone]
            if level == tree.depth:
                break
        if level < tree.depth:
            node, entry, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2), level + 1
        if entry_level < book.depth:
            node, entry, entry_level = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1]), entry_level + 1

    near = np.zeros((2**level, len(entries)), bool)
    near[node, full[book.order[entry]]] = True
    leaf = np.repeat(np.arange(2**level), np.diff(tree.edges(level)))
    best, found = np.full(len(leaf), np.iinfo("int64").max), np.full(len(leaf), -1)
    for i, candidate in enumerate(entries):
        points = np.flatnonzero(near[leaf, i])
        distance = ((tree.points[points] - candidate) ** 2).sum(axis=1)
        closer = distance < best[points]
        best[points[closer]], found[points[closer]] = distance[closer], i
    points = np.flatnonzero(found >= 0)
    return Assignment(*map(np.concatenate, zip(*settled)), points, found[points])


def _blocks(rows: DataFrame, parts: int, size: int, leaf: int) -> DataFrame:
    """One row for each ``size`` vectors (row, embedding) of a task: a list of what ``row`` holds, and one tree per part position."""
    schema = f"row array<{rows.schema['row'].dataType.simpleString()}>, " + ", ".join(f"{name} array<long>" for name in Tree._fields)

    def trees_of(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        # Small enough for squared distances over all entries to fit 64 bits.
        points = matrix(batch, most=2**27)
        grown_trees = [grown(part, leaf) for part in np.split(points, parts, axis=1)]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.record_batch({"row": one(batch.column(0))} | {
            name: one(pa.array(np.concatenate([each.ravel() for each in values])))
            for name, values in zip(Tree._fields, zip(*grown_trees))})

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            while held.num_rows >= size:
                yield trees_of(held.slice(0, size))
                held = held.slice(size)
        if held and held.num_rows:
            yield trees_of(held)

    # A row holds megabytes, and readers take a whole row group at once.
    return staged(rows.select("row", "embedding").mapInArrow(gathered, schema), "part-trees",
                  {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 4})


def _trees(batch: pa.RecordBatch, row: int, parts: int, width: int) -> list[Tree]:
    """The trees of one block."""
    column = lambda name: batch.column(batch.schema.get_field_index(name))[row].values.to_numpy().reshape(parts, -1)
    flat = {name: column(name) for name in Tree._fields}
    return [Tree(*(flat[name][i] if name == "order" else flat[name][i].reshape(-1, width) for name in Tree._fields))
            for i in range(parts)]


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
               block: int = 4096, leaf: int = 16) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding, ...) with ``codes`` in place of the vector, and the codebooks.

    Entries x count as floor(scale * x).  The codebook of each part position starts with the
    parts of the ``entries`` smallest vec_ids and is refitted ``rounds`` times; an entry moves
    to the rounded-down mean of its parts, one without parts stays.  ``codes`` holds the
    nearest entry of each part, the first of equally near ones, and ``error`` the squared
    distances summed over all parts.  Codebooks are an array (part, entry, place in the part).

    Rows with a NULL or empty vector, or a NULL or non-finite entry, are dropped; repeated
    rows each count.  Of equal vec_ids the smaller vector comes first, and NULL ids come last.
    Fewer vectors than ``entries`` give shorter codebooks, none give no rows.  Vectors of
    different lengths, or not divisible into ``parts``, are an error.  Other columns are kept,
    but for some named ``codes`` or ``error``.
    """
    others = [name for name in vectors.columns if name not in ("embedding", "codes", "error")]
    rows = integer_vectors(vectors.select(F.struct(*others).alias("row"), "embedding"), scale)
    first = rows.orderBy(F.asc_nulls_last("row.vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    if not first.num_rows:
        none = rows.select("row.*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), int)
    start = matrix(first.combine_chunks().to_batches()[0])
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries can't be cut into {parts} equal parts")
    books = np.stack(np.split(start, parts, axis=1))
    width = books.shape[2]
    blocks = _blocks(rows, parts, block, leaf)

    def gathered_parts(batch: pa.RecordBatch) -> np.ndarray:
        """For every entry the sum of its parts, and behind it their number."""
        sums = np.zeros((parts, books.shape[1], width + 1), int)
        for row in range(batch.num_rows):
            for into, tree, book in zip(sums, _trees(batch, row, parts, width), books):
                found = nearest(tree, book)
                np.add.at(into[:, :-1], found.node_entries, tree.sums[found.nodes])
                np.add.at(into[:, -1], found.node_entries, found.ends - found.starts)
                np.add.at(into[:, :-1], found.point_entries, tree.points[found.points])
                np.add.at(into[:, -1], found.point_entries, 1)
        return sums

    for _ in range(rounds):
        sums = total(blocks.select(*Tree._fields), gathered_parts, "long").reshape(parts, -1, width + 1)
        counts = sums[..., -1:]
        books = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                trees = _trees(batch, row, parts, width)
                codes, error = np.zeros((len(trees[0].points), parts), "int32"), 0
                for part, (tree, book) in enumerate(zip(trees, books)):
                    found, sorted_codes = nearest(tree, book), np.zeros(len(tree.points), int)
                    for start, end, entry in zip(found.starts, found.ends, found.node_entries):
                        sorted_codes[start:end] = entry
                    sorted_codes[found.points] = found.point_entries
                    distances = np.zeros(len(codes), int)
                    distances[tree.order] = ((tree.points - book[sorted_codes]) ** 2).sum(axis=1)
                    codes[tree.order, part] = sorted_codes
                    error = error + distances
                lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype="int32") * parts, codes.ravel())
                yield pa.record_batch({"row": batch.column(0)[row].values, "codes": lists, "error": pa.array(error)})

    kind = rows.schema["row"].dataType.simpleString()
    return blocks.mapInArrow(coded, f"row {kind}, codes array<int>, error long").select("row.*", "codes", "error"), books
