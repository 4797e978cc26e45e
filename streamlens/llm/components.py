"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialise

#: Edges that a task looks at together.
EDGES_HELD = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Tasks first reduce the edges they read to stars, so a small graph may need no more. Then two steps
    alternate until only stars are left: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours likewise. The number of rounds grows with the logarithm of the graph.
    Self-loops and repeated edges are allowed; nulls are not.
    """
    first = materialise(_reduced(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "edges")
    stars = first.where("u <> v")
    while not _only_stars(stars):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _hand_over(_hand_over(both, F.col("v") > F.col("u")), F.lit(True))
        stars = materialise(_reduced(stars), "stars")
    ends = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (
        ends.union(ends.select("component", "component"))
        .union(first.where("u = v").select("u", "v"))
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or none, and no centre has a smaller neighbour itself."""
    roots = edges.select("u", "v").union(edges.select("v", "v"))
    return roots.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < high").isEmpty()


def _reduced(edges: DataFrame) -> DataFrame:
    """Each task's edges as stars around the smallest nodes; a node with no edge but to itself keeps that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([batch["u"].to_numpy(), batch["v"].to_numpy()]))
            size += batch.num_rows
            if size >= EDGES_HELD:
                yield _stars(np.concatenate(held, axis=1))
                held, size = [], 0
        if size:
            yield _stars(np.concatenate(held, axis=1))

    return edges.mapInArrow(run, "u long, v long")


def _stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, ends = np.unique(edges, return_inverse=True)
    x, y = ends.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    alone = np.bincount(root, minlength=len(nodes))[root] == 1
    kept = (root != np.arange(len(nodes))) | alone
    return pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(nodes[root[kept]])], ["u", "v"])


def extended_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``groups`` as made by ``connected_components``, with more edges: only what these join is worked on."""
    named = groups.select(F.col("node").alias("n"), F.col("component").alias("c"))
    ends = (
        edges.join(named, F.col("a") == F.col("n"), "left").withColumn("a", F.coalesce("c", "a")).drop("n", "c")
        .join(named, F.col("b") == F.col("n"), "left").withColumn("b", F.coalesce("c", "b")).drop("n", "c")
    )
    joined = materialise(connected_components(ends.select("a", "b")), "joined").select(
        F.col("node").alias("n"), F.col("component").alias("c"))
    # A group that was joined is a node of the new graph; so is a node that no group had.
    kept = groups.join(joined, F.col("component") == F.col("n"), "left").select("node", F.coalesce("c", "component").alias("component"))
    return kept.union(joined.join(groups, F.col("n") == F.col("node"), "left_anti").select("n", "c"))


def _hand_over(edges: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours ``v`` of each ``u``, and ``u`` itself, to the smallest of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.where(which).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
