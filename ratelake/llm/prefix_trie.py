"""Prefix trie of conversations: what they share from their first turn on, added up per prefix.

A node is a distinct sequence of first turns. Nodes are found by grouping: two 64-bit sums
of turn hashes, each salted with the turn's place, name a prefix, and they run along a
conversation in blocks, so that no task holds a long one.

Subtree totals come from a centroid decomposition of the forest of edges from node to
parent. A task holds a bounded number of conversation rows at a time; with its rows, every
node has its whole path to the root at hand. Each component is split at the node that
leaves no part with more than half of its rows, and what the component holds below that
node is added along the path from there to the component's top. So a forest is done in as
many steps as its size has bits, however deep it is. Each node's own values count in one task only, so that
the tasks' totals just add up, and a node shared by a third of all conversations is one
row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of a conversation that one task orders at a time.
BLOCK = 4096
NODE = ["depth", "mark", "mark2"]


def running(rows: DataFrame, block: Column, order: list[str | Column], values: dict[str, Column],
            total: Callable[[Column], Column], plus: Callable[[Column, Column], Column]) -> DataFrame:
    """Add running totals of ``values`` per conversation: within blocks first, then what the blocks before hold.

    ``total`` is the aggregate and ``plus`` adds two of its results.
    """
    inside = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("block", block)
    blocks = marked.groupBy("conv", "block").agg(*[total(c).alias(n) for n, c in values.items()])
    starts = blocks.select("conv", "block", *[F.coalesce(total(F.col(n)).over(before), F.lit(0)).alias(f"{n} before") for n in values])
    return (marked.withColumns({n: total(c).over(inside) for n, c in values.items()}).join(starts, ["conv", "block"])
            .withColumns({n: plus(F.col(n), F.col(f"{n} before")) for n in values})
            .drop("block", *[f"{n} before" for n in values]))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from 0: its node, that node's parent and last text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col("conv_id").alias("conv"), F.col("turn").alias("turn"), F.xxhash64(role, text).alias("said"),
                        F.xxhash64(text, role, F.lit("second")).alias("said2"), F.char_length(text).cast("long").alias("chars"))
    placed = running(said, F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))),
                     [F.asc_nulls_first("turn"), F.col("said"), F.col("said2")], {"depth": F.lit(1)}, F.sum, Column.__add__)
    steps = placed.select("conv", "depth", "chars", F.xxhash64("depth", "said").alias("step"), F.xxhash64("depth", "said2").alias("step2"))
    marked = running(steps, F.floor(F.col("depth") / BLOCK), [F.col("depth")], {"mark": F.col("step"), "mark2": F.col("step2")},
                     F.bit_xor, Column.bitwiseXOR)
    below = marked.select("conv", "depth", "mark", "mark2", F.col("mark").bitwiseXOR(F.col("step")).alias("parent"),
                          F.col("mark2").bitwiseXOR(F.col("step2")).alias("parent2"), "chars")
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    zero = F.lit(0).cast("long")
    tops = everyone.distinct().select(F.col("conv_id").alias("conv"), zero.alias("depth"), zero.alias("mark"), zero.alias("mark2"),
                                      F.lit(None).cast("long").alias("parent"), F.lit(None).cast("long").alias("parent2"), zero.alias("chars"))
    return below.unionByName(tops)


def centroid_totals(parent: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each node's subtree in a forest.

    ``parent`` is a node's own place at a top. ``rows`` is a positive weight of each
    subtree, known beforehand; it alone decides where components are split.
    """
    up, rows, nodes = parent.copy(), rows.copy(), np.arange(len(parent))
    totals, left, top = np.zeros_like(values), np.ones(len(parent), bool), tops(up)
    while left.any():
        path = left & (2 * rows >= rows[top])
        inner = np.zeros(len(parent), bool)
        inner[up[path & (up != nodes)]] = True
        central = path & ~inner
        centres = np.flatnonzero(central)
        centre = np.empty(len(parent), np.int64)
        centre[top[centres]] = centres
        children = np.flatnonzero((up != nodes) & central[up])
        above = up[children]
        up[children] = children
        parts = tops(up)
        held = np.zeros_like(values)
        np.add.at(held, parts[left], values[left])
        below = values.copy()
        np.add.at(below, above, held[children])
        path = np.flatnonzero(path)
        ends = centre[top[path]]
        totals[path] += below[ends]
        rows[path] -= rows[ends]
        up[centres], parts[centres], left[centres] = centres, centres, False
        top = parts
    return totals


def tops(up: np.ndarray) -> np.ndarray:
    while not np.array_equal(up, above := up[up]):
        up = above
    return up


def subtree_totals(rows: DataFrame, values: list[str]) -> DataFrame:
    """Totals of ``values`` over each node's subtree, from rows of whole paths (``conv`` and the node's columns)."""
    def roll_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = np.zeros(len(values), np.int64)
        for batch in batches:
            conv, keys = batch["conv"].to_numpy(), batch[NODE].to_numpy()
            order = np.lexsort(keys.T)
            new = np.r_[True, (keys[order[1:]] != keys[order[:-1]]).any(axis=1)]
            node = np.empty(len(keys), np.int64)
            node[order] = np.cumsum(new) - 1
            own = batch[values].to_numpy(np.int64)
            own[0] += carried
            size, sums = int(new.sum()), np.zeros((int(new.sum()), len(values)), np.int64)
            np.add.at(sums, node, own)
            same = conv[1:] == conv[:-1]
            parent = np.arange(size)
            parent[node[:-1][same]] = node[1:][same]
            start = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(conv)), 0))
            weight = np.zeros(size, np.int64)
            np.add.at(weight, node, np.arange(len(conv)) - start + 1)
            last, cut_off = node[-1], len(conv) - start[-1]
            at = last
            while parent[at] != at:
                at = parent[at]
                weight[at] += cut_off if keys[-1, 0] > 0 else 0
            totals = centroid_totals(parent, weight, sums)
            # A conversation that goes on in the next batch hands its total to its next row there.
            open_ = keys[-1, 0] > 0 and parent[last] == last
            carried = totals[last].copy() if open_ else np.zeros(len(values), np.int64)
            found = pd.DataFrame(keys[order[new]], columns=NODE)
            yield found.assign(**dict(zip(values, totals.T)))

    dealt = rows.select("conv", *NODE, *values).repartition("conv").sortWithinPartitions("conv", F.desc("depth"))
    columns = ", ".join(f"{c} long" for c in [*NODE, *values])
    return dealt.mapInPandas(roll_up, columns).groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where conversations end.

    Nodes: ``conv_id``, the smallest one that starts with the node's turns, which with
    ``depth`` names it; ``parent_conv_id``; ``n_convs`` that start so; ``n_children``;
    ``n_leaves`` below or at it; and ``saved_tokens``, the characters that its subtree need
    not hold again because conversations share them. Ends: ``conv_id``, and ``depth`` and
    ``node_conv_id`` of its last node.

    Turns are ordered by ``turn``, null first; those of one number by a hash of what they
    say, so repeated rows are turns of their own. A null role or text is empty. A
    conversation in ``conversations`` without turns ends at the root. No rows, no nodes.
    Conversation ids are numbers and never null. Other columns are ignored.
    """
    rows = prefixes(turns, conversations).checkpoint()
    nodes = rows.groupBy(*NODE).agg(F.min("conv").alias("first"), F.count("*").alias("n_convs"), F.max("parent").alias("parent"),
                                    F.max("parent2").alias("parent2"), F.max("chars").alias("chars"))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("mark"), F.col("parent2").alias("mark2"))
                .agg(F.count("*").alias("n_children")))
    nodes = (nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
             .checkpoint())
    own = nodes.select(F.col("first").alias("conv"), "depth", "n_leaves", "saved_tokens")
    valued = rows.join(own, ["conv", "depth"], "left").na.fill(0, ["n_leaves", "saved_tokens"])
    totals = subtree_totals(valued, ["n_leaves", "saved_tokens"])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent"), F.col("mark2").alias("parent2"),
                           F.col("first").alias("parent_conv_id"))
    found = (nodes.drop("n_leaves", "saved_tokens").join(totals, NODE).join(parents, ["depth", "parent", "parent2"], "left")
             .select(F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    last = rows.groupBy("conv").agg(F.max("depth").alias("depth"))
    ends = (rows.join(last, ["conv", "depth"]).join(nodes.select(*NODE, "first"), NODE)
            .select(F.col("conv").alias("conv_id"), "depth", F.col("first").alias("node_conv_id")))
    return found, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and comma-joined: (``conv_id``, ``depth``, ``ends_sha256``).

    Ids are read in order and hashed as they come, so any number may end at one node.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for batch in batches:
            keys, ids = batch[["node_conv_id", "depth"]].to_numpy(), batch["conv_id"].to_numpy()
            edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            done = []
            for start, stop in zip(edges[:-1], edges[1:]):
                told = ",".join(map(str, ids[start:stop].tolist())).encode()
                if node == tuple(keys[start]):
                    state.update(b"," + told)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = tuple(keys[start]), hashlib.sha256(told)
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    dealt = ends.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    return dealt.mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")
