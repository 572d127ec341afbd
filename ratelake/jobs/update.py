"""The indicator series brought up to date, computing only the municipalities whose input changed.

Rows of each table are compared with those the last series was built from, as one sum of row
hashes per municipality. The event log only grows, so there the number of events tells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.jobs.gold import GOLD_TABLE
from ratelake.jobs.silver import LINEAGE, bronze_inputs
from ratelake.operators import checks, targets
from ratelake.plans.indicator import SERIES_COLUMNS, Indicator, public_events
from ratelake.session import RunClock
from ratelake.sources.lake import Lake
from ratelake.streaming.ingest import EventLog

KEY = ["ano", "id_municipio", "origem"]
STAMP = "_processing_timestamp"
#: Tables with a row or more per municipality; the dictionary concerns all of them.
BY_PLACE = ("municipio", "alunos", "meta_alfabetizacao_municipio", "diretorio_municipio")
#: Largest difference at which two numbers count as equal.
TOLERANCE = 1e-9
NEW, CHANGED, EQUAL = "nova", "alterada", "igual"


def changed_places(old: DataFrame, new: DataFrame) -> DataFrame:
    """Municipalities whose rows differ between two versions of a table; order does not matter, repeats do."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        # Nulls leave a hash as it is, so where they stand is hashed too.
        values = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(20,0)")
        return rows.select("id_municipio", F.lit(sign).alias("n"), (values * sign).alias("h"))

    return (signed(old, -1).union(signed(new.select(*old.columns), 1)).groupBy("id_municipio")
            .agg(F.sum("n").alias("n"), F.sum("h").alias("h")).filter("n <> 0 or h <> 0").select("id_municipio"))


def compare_series(new: DataFrame, old: DataFrame) -> DataFrame:
    """The new series with ``situacao`` against the old one; equal rows keep their time stamp."""
    before = old.select(*KEY, F.struct(*[c for c in SERIES_COLUMNS if c not in KEY]).alias("antes"))

    def differs(column: str) -> Column:
        now, then = F.col(column), F.col(f"antes.{column}")
        same = now.eqNullSafe(then)
        if dict(new.dtypes)[column] == "double":
            same = same | F.coalesce(F.abs(now - then) <= TOLERANCE, F.lit(False))
        return ~same

    any_differs = reduce(lambda a, b: a | b, [differs(c) for c in SERIES_COLUMNS if c not in (*KEY, STAMP)])
    status = F.when(F.col("antes").isNull(), NEW).when(any_differs, CHANGED).otherwise(EQUAL)
    return (new.join(before, KEY, "left").withColumn("situacao", status)
            .withColumn(STAMP, F.when(F.col("situacao") == EQUAL, F.col(f"antes.{STAMP}")).otherwise(F.col(STAMP)))
            .select(*SERIES_COLUMNS, "situacao"))


def inputs_of(lake: Lake, day: str, series: DataFrame) -> dict[str, DataFrame] | None:
    """The bronze snapshots that a day's series was built from; None if one was loaded again since."""
    built, found = series.agg(F.max(STAMP)).first()[0], {}
    for table in (*BY_PLACE, "dicionario"):
        days = [d for d in lake.complete_days("bronze", table) if d.split(".")[0] <= day]
        if not days or built is None:
            return None
        rows = lake.dated_snapshot("bronze", table, days[-1].split(".")[0])
        loaded = rows.select(LINEAGE[0]).first()
        if loaded is None or loaded[0] > built:
            return None
        found[table] = rows.drop(*LINEAGE)
    return found


def update_series(spark: SparkSession, lake: Lake, log: EventLog, day: str | None = None,
                  clock: RunClock | None = None, publish_as: str | None = GOLD_TABLE) -> DataFrame:
    """Bring the newest series up to date with the newest bronze snapshots and the event log.

    Writes the series, and the estimates it holds, as new snapshots of ``day``; earlier ones
    stay as they are. Readers see them, and the SQL table is repointed, only after they
    passed their checks. Returns the series with ``situacao``: nova, alterada or igual. If what
    the last series was built from is no longer there, or the dictionary changed, every
    municipality is computed.
    """
    clock = clock or RunClock()
    day = day or clock.day
    last = lake.latest_day("gold", GOLD_TABLE, "silver_to_gold").split(".")[0]
    series, estimates = lake.dated_snapshot("gold", GOLD_TABLE, last), lake.dated_snapshot("silver", "estimativa_2025", last)
    tables, before = bronze_inputs(lake), inputs_of(lake, last, series)
    events = log.accepted().select(*C.EVENT_FIELDS)
    now = Indicator(spark, "", clock, tables=tables, accepted=events)
    current = lambda given: {**given, "meta_alfabetizacao_municipio": targets.latest_vintage(given["meta_alfabetizacao_municipio"], "ano")}
    labels = lambda given: {tuple(r) for r in given["dicionario"].filter("nome_coluna = 'rede'").select("id_tabela", "chave", "valor").distinct().collect()}
    changed = None
    if before and labels(before) == labels(tables):
        old, new = current(before), current(tables)
        arrived = (public_events(events, now.student_networks).filter("id_municipio is not null").groupBy("id_municipio").agg(F.count(F.lit(1)).alias("n"))
                   .union(estimates.select("id_municipio", -F.col("alunos_no_fluxo"))).groupBy("id_municipio").agg(F.sum("n").alias("n"))
                   .filter("n <> 0").select("id_municipio"))
        changed = reduce(DataFrame.union, [arrived, *[changed_places(old[t], new[t]) for t in BY_PLACE]]).distinct().persist()
        only = lambda rows: rows.join(changed, "id_municipio", "left_semi")
        now = Indicator(spark, "", clock, tables={**new, **{t: only(new[t]) for t in BY_PLACE}}, accepted=only(events))
    checks.run_checks([checks.Check("event ids repeated in the event log", checks.repeated_keys(now.accepted.select("id_evento"), ["id_evento"])),
                       *now.input_checks()])
    now.mark_verified()

    def merged(computed: DataFrame, old: DataFrame) -> DataFrame:
        return computed if changed is None else computed.unionByName(old.join(changed, "id_municipio", "left_anti"))

    fresh = compare_series(merged(now.series, series), series).drop("situacao").persist()
    staged = lake.stage(fresh, "gold", GOLD_TABLE, day)
    staged_estimates = lake.stage(merged(now.estimates, estimates), "silver", "estimativa_2025", day)
    written = spark.read.parquet(staged.path)
    if staged.rows != fresh.count():
        raise checks.CheckFailed(f"{fresh.count()} rows of the series computed, {staged.rows} read back")
    checks.run_checks([checks.Check("rows of the series with the same key", checks.repeated_keys(written, KEY))])
    # In this order, a stop in between only makes the next update compute more.
    lake.release(staged, staged_estimates)
    if publish_as:
        lake.publish(publish_as, staged.path)
    fresh.unpersist()
    if changed is not None:
        changed.unpersist()
    return compare_series(written, series)
