"""Exact top-k search by inner product: branch-and-bound over vertically stored blocks.

Vectors are dealt into blocks, and each block of queries meets each block of candidates
in one task. There a query adds up its scores a few dimensions at a time. What the
remaining dimensions can still add is bounded by the remaining lengths of the two vectors,
so candidates that can no longer reach the best k are dropped and the survivors compacted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one candidate block and of one query block.
CANDIDATES, QUERIES = 4096, 2048
#: Dimensions added up between two prunings.
STEP = 16


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null where any component is null or not finite."""
    sound = F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def best_in_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, own: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of candidates that may be among the query's best k of the block.

    ``columns`` is dimensions x candidates; ``rest[i]`` the candidates' lengths over the
    dimensions from step i on; ``own`` marks candidates that are out (the query itself).
    """
    alive = np.flatnonzero(~own)
    score = np.zeros(len(alive), columns.dtype)
    for i, at in enumerate(range(0, len(query), STEP)):
        part = columns[at:at + STEP] if len(alive) == columns.shape[1] else columns[at:at + STEP, alive]
        score = score + query[at:at + STEP] @ part
        if len(alive) > k and at + STEP < len(query):
            slack = rest[i + 1][alive] * (np.sqrt(np.square(query[at + STEP:], dtype=np.float64).sum()) * (1 + 1e-9))
            sure = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            stay = score + slack >= sure - 1e-6 * abs(sure)
            alive, score = alive[stay], score[stay]
    return alive, score


def search(vectors: DataFrame, is_query: Column, k: int, scale: int = 256,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k highest inner products of every query row with all other rows, ties to the smaller id.

    Components are taken as ``floor(scale * x)``, so scores are exact integers. Vectors
    that are null or hold a null or non-finite component take no part, nor do rows
    without an id. Only vectors of equal dimension are compared. Rows that repeat an id are separate
    candidates, never for their own id; a repeated query id is searched once, with its
    smallest vector. Queries with fewer than k candidates return all of them.
    """
    sound = (vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), scale).alias("vector"),
                            is_query.alias("is_query"))
             .where(F.col("vector").isNotNull() & F.col("id").isNotNull())
             .withColumn("dimension", F.size("vector")).checkpoint())
    queries = sound.where("is_query").groupBy("id", "dimension").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-sound.count() // CANDIDATES))
    query_blocks = max(1, -(-queries.count() // QUERIES))
    here = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sound.select("id", "vector", "dimension", here.alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select("id", "vector", "dimension", mine.alias("query_block"), every(blocks).alias("block"))

    def compare(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            rows, wanted = np.stack(candidates["vector"]), np.stack(asked["vector"])
            ids = candidates["id"].to_numpy()
            most = float(np.abs(rows).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * rows.shape[1]
            kind = np.float64 if most < 2**53 else np.int64
            columns, wanted = np.ascontiguousarray(rows.T.astype(kind)), wanted.astype(kind)
            squares = np.square(columns, dtype=np.float64)
            rest = [np.sqrt(squares[at:].sum(axis=0)) for at in range(0, max(1, len(columns)), STEP)]
            for name, query in zip(asked["id"], wanted):
                alive, score = best_in_block(query, columns, rest, ids == name, k)
                order = np.lexsort((ids[alive], -score))[:k]
                found.append(pd.DataFrame({"query_id": name, "id": ids[alive[order]],
                                           "score": score[order].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["dimension", "block", "query_block"]
    id_type = vectors.schema[id_column].dataType.simpleString()
    near = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInPandas(compare, f"query_id {id_type}, id {id_type}, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
