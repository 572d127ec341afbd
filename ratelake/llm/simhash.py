"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints are cut into six blocks. Two that differ in at most two bits agree on at
least four of the blocks, so every choice of four blocks makes upper nodes: a mask and the
bit pattern that all fingerprints below it share. Fingerprints are dealt to tasks by such
nodes; only 22 bits are free below one, which bounds it at four million fingerprints
whatever the data. Below the node they are sorted by Gray rank, where neighbours share
long patterns, and a binary tree factors the shared bits of each run. A search of the tree
against itself adds up the differences between the shared patterns of two runs and drops
the pair as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.components import connected_components

BLOCKS = 6
#: Shingle hashes whose bits are counted at once, and pairs of runs compared at once.
HASHES, PAIRS = 1 << 16, 1 << 18


def fingerprint_of(text: bytes | None, words: int) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats included; 0 without words."""
    tokens = (text or b"").lower().split()
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words
                else [b" ".join(tokens)] if tokens else [])
    count = max(len(tokens) - words + 1, min(len(tokens), 1))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, HASHES):
        part = hashes[at:at + HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def gray_rank(value: Column) -> Column:
    """Place of a bit pattern in the reflected Gray order."""
    for bits in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, bits))
    return value


def node_masks(distance: int) -> list[int]:
    """Masks of the upper nodes: each choice of all blocks but ``distance``, as signed longs."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [reduce(int.__or__, kept) for kept in combinations(blocks, BLOCKS - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class Index:
    """Binary tree over fingerprints in (upper node, Gray rank) order; level 0 holds single ones."""

    def __init__(self, values: np.ndarray, nodes: np.ndarray):
        self.levels = [(values, values, nodes, nodes)]
        while len(self.levels[-1][0]) > 1:
            ones, any_, first, last = self.levels[-1]
            even, odd = slice(0, None, 2), np.minimum(np.arange(1, len(ones) + 1, 2), len(ones) - 1)
            self.levels.append((ones[even] & ones[odd], any_[even] | any_[odd], first[even], last[odd]))

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs below a common upper node that differ in at most ``distance`` bits."""
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, left, right = waiting.pop()
            ones, any_, first, last = self.levels[level]
            clash = (ones[left] & ~any_[right]) | (ones[right] & ~any_[left])
            near = (np.bitwise_count(clash) <= distance) & (last[left] >= first[right])
            left, right = left[near], right[near]
            if level == 0:
                apart = left < right
                yield left[apart], right[apart]
                continue
            size = len(self.levels[level - 1][0])
            for at in range(0, len(left), PAIRS):
                a, b = 2 * left[at:at + PAIRS], 2 * right[at:at + PAIRS]
                pairs = [(a + i, b + j) for i in (0, 1) for j in (0, 1)]
                a, b = (np.concatenate(side) for side in zip(*pairs))
                valid = (a <= b) & (b < size)
                waiting.append((level - 1, a[valid], b[valid]))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of linked places; ``root`` names each component's first place."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, flat := root[root]):
            root = flat


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    A task joins what it finds below one node into components and returns one link per
    member, so output grows with the fingerprints, not with their pairs.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(table: pd.DataFrame) -> pd.DataFrame:
            patterns, masks = table["pattern"].to_numpy(), table["mask"].to_numpy()
            new = np.r_[True, (patterns[1:] != patterns[:-1]) | (masks[1:] != masks[:-1])]
            node = np.cumsum(new)
            shared = np.bincount(node)[node] > 1
            values, node = table["fingerprint"].to_numpy()[shared], node[shared]
            root = np.arange(len(values))
            if len(values):
                for a, b in Index(values.view(np.uint64), node).close_pairs(distance):
                    root = join_roots(root, a, b)
            member = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": values[member], "b": values[root[member]]})

        kept = None
        for batch in batches:
            table = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = table.iloc[-1]
            open_ = ((table["pattern"] == last["pattern"]) & (table["mask"] == last["mask"])).to_numpy()
            kept = table[open_]
            yield found(table[~open_])
        if kept is not None:
            yield found(kept)

    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in node_masks(distance)]))
    dealt = (fingerprints.select("fingerprint", masks.alias("mask"))
             .withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
             .repartition("mask", "pattern")
             .sortWithinPartitions("mask", "pattern", gray_rank(F.col("fingerprint"))))
    return dealt.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``fingerprint`` as long, ``component_id``) of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach. Null, empty and blank texts have
    fingerprint 0 and are linked like others. Repeated rows come back repeated. Rows
    without an id take part; a component of only such rows has no ``component_id``. An
    empty table gives no rows. Other columns are ignored.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the index serves distances of 0 to 2 bits")
    marked = (documents.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), words).alias("fingerprint"))
              .checkpoint())
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    members = connected_components(links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(members, distinct["fingerprint"] == members["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("fingerprint").alias("value"), "component_id")
    return (marked.join(named, F.col("fingerprint") == F.col("value"))
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def keep_first(documents: DataFrame, words: int = 3, distance: int = 2,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row of each near-duplicate group: that of the smallest id.

    Of rows that share the smallest id, all but one go too. Rows without an id stay.
    """
    groups = near_duplicates(documents, words, distance, id_column, text_column)
    kept = groups.where(F.col(id_column) == F.col("component_id")).select(F.col(id_column).alias("kept_id")).distinct()
    named = documents.join(kept, F.col(id_column) == F.col("kept_id"), "left_semi").dropDuplicates([id_column])
    return named.unionByName(documents.where(F.col(id_column).isNull()))
