"""Weighted rates as ratios of sums.

A rate is ``100 * sum(w * s) / sum(w)`` over rows with a weight, where ``s`` is 1 for
success. The two sums are additive, so partial sums computed per entity can be rolled
up to any coarser grain exactly; a rate is never a mean of rates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelake.functions.flags import col_of


def success_weight(weight: str | Column, success: Column) -> Column:
    """``w * s`` for rows with a weight, null without one."""
    w = col_of(weight)
    return F.when(w.isNotNull(), F.when(success, w).otherwise(F.lit(0.0)))


def weighted_sums(weight: str | Column, success: Column,
                  prefix: str = "") -> list[Column]:
    """Aggregate expressions ``soma_peso_sucesso`` and ``soma_peso``; both null without weights."""
    w = col_of(weight)
    return [
        F.sum(success_weight(w, success)).alias(f"{prefix}soma_peso_sucesso"),
        F.sum(w).alias(f"{prefix}soma_peso"),
    ]


def rate_from_sums(weighted_success: str | Column, weight_sum: str | Column) -> Column:
    """``100 * sws / sw``; null when there is no weight or the weights sum to 0."""
    sws, sw = col_of(weighted_success), col_of(weight_sum)
    return F.when(sw != 0, F.lit(100.0) * sws / sw)


def share(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    p, w = col_of(part), col_of(whole)
    return F.when(w != 0, F.lit(100.0) * p.cast("double") / w)
