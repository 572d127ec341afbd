"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "novo", "removido", "alterado"


def revisions(old: DataFrame, new: DataFrame, keys: list[str], shown: dict[str, str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """One row per key that was added, removed or changed: ``tipo``, values before and after, changed ``colunas``.

    ``keys`` are unique in both versions; null equals null there and in values, and NaN
    equals NaN. ``shown`` maps a column to the beginning of its names in the result
    (``_antes``, ``_depois``). Columns in ``ignore`` do not count; one that only one version has was changed where
    it is not null. Both sides are shuffled by key once, whatever their size.
    """
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c not in keys and c not in ignore]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(F.lit(True).alias("exists"), *[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns])
        return df.select(*[F.col(k).alias(f"{name} {k}") for k in keys], values.alias(name))

    match = [F.col(f"old {k}").eqNullSafe(F.col(f"new {k}")) for k in keys]
    both = side(old, "old").join(side(new, "new"), match, "full")
    changed = F.concat_ws(",", *[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns])
    kind = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).when(changed != "", CHANGED)
    return both.withColumn("tipo", kind).filter("tipo is not null").select(
        *[F.when(F.col("old").isNull(), F.col(f"new {k}")).otherwise(F.col(f"old {k}")).alias(k) for k in keys], "tipo",
        *[F.col(side)[c].alias(f"{name}_{when}") for c, name in shown.items() for side, when in (("old", "antes"), ("new", "depois"))],
        F.when(F.col("tipo") == CHANGED, changed).alias("colunas"))
