"""Repeatable k-means over a few measures.

Rows stay distributed: each step is one aggregation to ``k`` rows of sums. Starting centres
are chosen without chance: the first is the row nearest to the mean, each further one the row
furthest from those before, and ties go to the smaller key. The same rows give the same groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS, STILL = 200, 1e-12


def _distance(measures: list[str], centre: list[float]) -> Column:
    """Squared distance to a centre."""
    return sum(((F.col(m) - F.lit(c)) * (F.col(m) - F.lit(c)) for m, c in zip(measures, centre)), F.lit(0.0))


def _nearest(measures: list[str], centres: list[list[float]]) -> Column:
    """(squared distance, number) of the nearest centre."""
    return F.array_min(F.array(*[F.struct(_distance(measures, c).alias("far"), F.lit(i).alias("group")) for i, c in enumerate(centres)]))


def _furthest(rows: DataFrame, scaled: list[str], centres: list[list[float]], key: str) -> tuple[list[float], float]:
    """The row furthest from its nearest centre, and its squared distance."""
    top = (rows.select(*scaled, key, _nearest(scaled, centres)["far"].alias("far"))
           .orderBy(F.desc("far"), F.asc(key)).first())
    return [top[m] for m in scaled], top["far"]


def profiles(rows: DataFrame, measures: list[str], k: int, order_by: str, key: str) -> DataFrame:
    """Split rows into ``k`` groups around their means, or as many as there are distinct rows if fewer.

    ``measures`` (never null) are scaled to mean 0 and deviation 1; a constant one counts as
    0. Adds ``perfil``, from 1 by ascending mean of ``order_by``, and ``distancia_centro``.
    No rows, no groups. The rows are kept in memory or on disk while groups are sought.
    """
    scaled = [f"scaled {m}" for m in measures]
    stats = rows.agg(*[f(m).alias(f"{n} {m}") for m in measures for n, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    held = rows.withColumns({s: F.lit(0.0) if stats[f"low {m}"] == stats[f"high {m}"] else (F.col(m) - stats[f"mean {m}"]) / stats[f"dev {m}"]
                             for s, m in zip(scaled, measures)}).persist()
    first = held.orderBy(_distance(scaled, [0.0] * len(scaled)), key).first()
    centres = [[first[s] for s in scaled]] if first else []
    while 0 < len(centres) < k:
        row, far = _furthest(held, scaled, centres, key)
        if far == 0:
            break
        centres.append(row)
    means = []
    for _ in range(STEPS if centres else 0):
        sums = held.groupBy(_nearest(scaled, centres)["group"].alias("group")).agg(*[F.avg(c).alias(c) for c in [*scaled, order_by]]).collect()
        found = {r["group"]: r for r in sums}
        moved = [[found[i][s] for s in scaled] if i in found else _furthest(held, scaled, centres, key)[0] for i in range(len(centres))]
        shift = max(math.dist(a, b) for a, b in zip(centres, moved))
        centres, means = moved, [found[i][order_by] if i in found else math.inf for i in range(len(centres))]
        if shift < STILL:
            break
    ranked = [centres[i] for i in sorted(range(len(centres)), key=lambda i: (means[i], centres[i]))] or [[0.0] * len(scaled)]
    return held.withColumn("nearest", _nearest(scaled, ranked)).select(
        *rows.columns, (F.col("nearest.group") + 1).alias("perfil"), F.sqrt("nearest.far").alias("distancia_centro"))
