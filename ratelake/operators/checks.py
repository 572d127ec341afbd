"""Guards that stop a job before it writes.

A guard is a DataFrame of findings (rows that break a rule). All guards of a job are
evaluated together in one Spark job (a union of their findings, of which a handful of
rows are fetched), so checking costs one pass over small inputs, not one job per rule.

Many-to-one join guards look at the lookup side only (keys that repeat there); a left
side, which may be large, is read only if some key repeats, to see whether a left row
uses it: unused repeated keys are harmless.

Join strategies are left to the planner: a side is broadcast when Spark's size
statistics put it under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE converts joins
at run time from measured sizes), otherwise the join is shuffled. Nothing is broadcast
on a hint whose size is not known.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """An input or output check failed; nothing was written."""


@dataclass
class Check:
    """A named rule: ``findings`` are rows breaking it; ``refine`` narrows them down when set."""

    name: str
    findings: DataFrame
    refine: Callable[[], DataFrame] | None = None


def _keyed(findings: DataFrame, name: str) -> DataFrame:
    cols = [F.col(c).cast("string") for c in findings.columns]
    return findings.select(F.lit(name).alias("regra"), F.to_json(F.struct(*findings.columns)).alias("achado")) \
        if cols else findings.select(F.lit(name).alias("regra"), F.lit("").alias("achado"))


def run_checks(checks: list[Check], sample: int = 20) -> None:
    """Evaluate every check in one Spark job; raise :class:`CheckFailed` on the first broken rule.

    Each check gives at most ``sample`` findings, so those of one never hide another's.
    """
    if not checks:
        return
    found = [_keyed(c.findings.limit(sample), c.name) for c in checks]
    union = found[0]
    for f in found[1:]:
        union = union.unionByName(f)
    hits = union.collect()
    flagged = {r["regra"] for r in hits}
    for c in checks:
        if c.name not in flagged:
            continue
        rows = c.refine().take(5) if c.refine is not None else [r for r in hits if r["regra"] == c.name]
        if rows:
            shown = "; ".join(str(r.asDict()) for r in rows)
            raise CheckFailed(f"{c.name}: {shown}")


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur on more than one row, with the number of copies."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copias"))
            .filter(F.col("copias") > 1))


def repeated_keys_used(left: DataFrame, right: DataFrame, left_keys: list[str],
                       right_keys: list[str] | None = None) -> DataFrame:
    """Right-side keys that repeat and match at least one left row.

    These are exactly the keys that would make a many-to-one left join change the
    left row count.
    """
    right_keys = right_keys or left_keys
    dups = repeated_keys(right.select(*right_keys), right_keys)
    used = left.select(*[F.col(lk).alias(rk) for lk, rk in zip(left_keys, right_keys)]).distinct()
    return dups.join(used, right_keys, "left_semi")


def many_to_one(left: DataFrame, right: DataFrame, left_keys: list[str],
                right_keys: list[str] | None = None, name: str = "join") -> Check:
    """Rule: the left join of ``left`` to ``right`` keeps the left row count."""
    right_keys = right_keys or left_keys
    return Check(f"repeated right-side keys in {name}",
                 repeated_keys(right.select(*right_keys), right_keys),
                 lambda: repeated_keys_used(left, right, left_keys, right_keys))


def all_match(left: DataFrame, right: DataFrame, keys: list[str], name: str = "join") -> Check:
    """Rule: every left row finds a right row (a strict enrichment)."""
    return Check(f"rows without a match in {name}",
                 left.select(*keys).join(right.select(*keys), keys, "left_anti").distinct())


def counts_frame(frames: dict[str, DataFrame]) -> DataFrame:
    """One row with the row count of each DataFrame, as a column named after it.

    The counts are one union of global aggregates pivoted into a row: one Spark job.
    """
    parts = [df.agg(F.lit(name).alias("__name"), F.count(F.lit(1)).alias("__n"))
             for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy().pivot("__name", list(frames)).agg(F.first("__n")).select(*frames)


def count_all(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in one Spark job."""
    return {k: int(v) for k, v in counts_frame(frames).first().asDict().items()}
