"""Silver and gold plans of the municipal literacy indicator.

Each builder takes DataFrames, so the same code runs on source tables, on bronze
snapshots or on test rows. :class:`Indicator` wires them over one folder of source
tables and memoises every intermediate plan for the queries that share it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.flags import at_least
from ratelake.operators import checks, indicators, quality, targets, transform
from ratelake.plans import events as ev
from ratelake.session import RunClock
from ratelake.sources.tables import read_table

DIRECTORY_COLUMNS = ["nome", "sigla_uf", "nome_uf", "nome_regiao"]
SERIES_COLUMNS = ["ano", "id_municipio", "nome", "sigla_uf", "taxa", "percentual_participacao",
                  "taxa_ajustada", "alunos_presentes", "origem", "alunos_no_fluxo", "meta_taxa",
                  "distancia_meta", "atingiu_meta", "_processing_timestamp"]
STUDENT_COLUMNS = ["ano", "id_municipio", "id_aluno", "rede", "presenca", "alfabetizado",
                   "proficiencia", "peso_aluno", "presente", "rede_nome"]
METRIC_COLUMNS = ["percentual_participacao", "taxa_ajustada", "alunos_presentes"]


def quarantine_rules() -> list:
    """Presence-score rules, checked in order; the first match names the reason."""
    return [
        (C.REASON_PRESENT_NO_SCORE, F.col("presente") & F.col("proficiencia").isNull()),
        (C.REASON_ABSENT_WITH_SCORE, ~F.col("presente") & F.col("proficiencia").isNotNull()),
    ]


def network_pairs(dictionary: DataFrame, table: str) -> DataFrame:
    """The network-code slice of the dictionary for one table ("alunos" or "uf")."""
    return transform.dictionary_slice(dictionary, table, "rede")


def silver_students(alunos: DataFrame, student_networks: DataFrame,
                    clock: RunClock) -> tuple[DataFrame, DataFrame]:
    """Approved and quarantined student rows, decoded and stamped."""
    prepared = transform.prepare_students(alunos, student_networks)
    approved, quarantined = quality.quarantine_split(prepared, quarantine_rules())
    stamp = clock.timestamp()
    return (approved.select(*STUDENT_COLUMNS).withColumn("_processing_timestamp", stamp),
            quarantined.select(*STUDENT_COLUMNS, "motivo_quarentena")
            .withColumn("_processing_timestamp", stamp))


def public_students(students: DataFrame) -> DataFrame:
    """Students of the public network (state and municipal schools)."""
    return transform.segment_filter(students, "rede_nome", C.PUBLIC_NETWORK_LABELS)


def municipal_metrics(approved: DataFrame) -> DataFrame:
    """Participation metrics per (ano, id_municipio) from approved public-network students."""
    rows = public_students(approved).filter(F.col("ano").isNotNull() & F.col("id_municipio").isNotNull())
    return indicators.participation_metrics(rows, ["ano", "id_municipio"])


def municipal_sums(approved: DataFrame) -> DataFrame:
    """Additive partial sums per (ano, id_municipio), for rolling up to states and regions."""
    rows = public_students(approved).filter(F.col("ano").isNotNull())
    return indicators.rate_sums(rows, ["ano", "id_municipio"], "peso_aluno",
                                F.col("alfabetizado").eqNullSafe("1"), F.col("presente"))


def rolled_up_metrics(approved: DataFrame, directory: DataFrame, key: str) -> DataFrame:
    """Participation metrics per (ano, ``key``) of the directory; unmatched municipalities drop out.

    The microdata is aggregated to municipality grain before the join, so the join and the
    second aggregation run on one row per municipality and year.
    """
    sums = municipal_sums(approved).join(directory.select("id_municipio", key), "id_municipio", "inner")
    return indicators.metrics_from_sums(indicators.rollup_sums(sums, ["ano", key]), ["ano", key])


def current_targets_long(wide_targets: DataFrame, keys: list[str]) -> DataFrame:
    """Targets of the table-wide newest vintage in long form: keys, ``ano_meta``, ``meta_taxa``."""
    long = transform.unpivot_targets(wide_targets, keys + ["rede"])
    return targets.latest_vintage(long).select(*keys, "ano_meta", "meta_taxa")


def silver_targets(wide_targets: DataFrame, keys: list[str], clock: RunClock) -> DataFrame:
    """Wide yearly target columns as one row per vintage, place, network and target year."""
    long = transform.unpivot_targets(wide_targets, keys + ["rede"])
    return long.withColumn("_processing_timestamp", clock.timestamp())


def silver_results(municipio: DataFrame, directory: DataFrame, result_networks: DataFrame,
                   wide_targets: DataFrame, clock: RunClock) -> DataFrame:
    """Official results with network label, directory names and the current-vintage target.

    The target is kept only on the public-network rows. Check first (:meth:`Indicator.input_checks`):
    a result without a directory row, or a repeated directory or current-target key in
    use, must abort the job.
    """
    decoded = transform.decode(municipio, result_networks, "rede", "rede_nome")
    dim = directory.select("id_municipio", *DIRECTORY_COLUMNS)
    named = decoded.join(dim, "id_municipio", "left")
    current = current_targets_long(wide_targets, ["id_municipio"])
    with_target = targets.attach_target(named, current, ["id_municipio"])
    masked = with_target.withColumn(
        "meta_taxa", F.when(F.col("rede") == C.PUBLIC_NETWORK_CODE, F.col("meta_taxa")))
    return masked.select(*municipio.columns, "rede_nome", *DIRECTORY_COLUMNS, "meta_taxa") \
        .withColumn("_processing_timestamp", clock.timestamp())


def event_success() -> "F.Column":
    return at_least("proficiencia", C.LITERACY_CUTOFF)


def public_events(accepted: DataFrame, student_networks: DataFrame) -> DataFrame:
    """Accepted events of the public network, decoded with the microdata's network labels."""
    decoded = transform.decode(accepted, student_networks, "rede", "rede_nome")
    return public_students(decoded)


def current_targets_of_year(wide_targets: DataFrame, year: int) -> DataFrame:
    """Current-vintage target of one year per municipality."""
    return (current_targets_long(wide_targets, ["id_municipio"])
            .filter(F.col("ano_meta") == year).select("id_municipio", "meta_taxa"))


def estimate_from_sums(sums: DataFrame, directory: DataFrame, wide_targets: DataFrame,
                       clock: RunClock, year: int = C.ESTIMATE_YEAR) -> DataFrame:
    """Estimate rows from per-municipality event sums: rate, names and the current target."""
    rated = sums.select("id_municipio", F.col("alunos_total").alias("alunos_no_fluxo"),
                        F.when(F.col("soma_peso") != 0,
                               F.lit(100.0) * F.col("soma_peso_sucesso") / F.col("soma_peso"))
                        .alias("taxa_estimada"))
    dim = directory.select("id_municipio", *DIRECTORY_COLUMNS)
    current = current_targets_of_year(wide_targets, year)
    out = rated.join(dim, "id_municipio", "left").join(current, "id_municipio", "left")
    return out.select(
        F.lit(year).cast("bigint").alias("ano"), "id_municipio", "taxa_estimada",
        "alunos_no_fluxo", F.lit(C.ORIGIN_STREAM).alias("origem"), *DIRECTORY_COLUMNS,
        "meta_taxa", clock.timestamp().alias("_processing_timestamp"))


def estimate_checks(estimated_ids: DataFrame, directory: DataFrame, wide_targets: DataFrame,
                    year: int = C.ESTIMATE_YEAR) -> list[checks.Check]:
    """Rules of the estimate enrichment: many-to-one directory and target lookups."""
    return [
        checks.many_to_one(estimated_ids, directory.select("id_municipio"), ["id_municipio"],
                           name="estimate x directory"),
        checks.many_to_one(estimated_ids, current_targets_of_year(wide_targets, year),
                           ["id_municipio"], name="estimate x target"),
    ]


def event_sums(accepted: DataFrame, student_networks: DataFrame) -> DataFrame:
    """Per municipality: public-network events and the two weighted sums."""
    rows = public_events(accepted, student_networks).filter(F.col("id_municipio").isNotNull())
    return indicators.rate_sums(rows, ["id_municipio"], "peso_aluno", event_success())


def estimate(accepted: DataFrame, directory: DataFrame, student_networks: DataFrame,
             wide_targets: DataFrame, clock: RunClock, year: int = C.ESTIMATE_YEAR) -> DataFrame:
    """Preliminary public-network rate per municipality from accepted stream events."""
    return estimate_from_sums(event_sums(accepted, student_networks), directory, wide_targets,
                              clock, year)


def indicator_series(results: DataFrame, metrics: DataFrame, estimates: DataFrame,
                     clock: RunClock, drop_superseded: bool = True) -> DataFrame:
    """Official public-network history plus stream estimates, each against its current target.

    An estimate is dropped once an official row exists for its year and municipality.
    """
    official = (results.filter(F.col("rede") == C.PUBLIC_NETWORK_CODE)
                .select("ano", "id_municipio", "nome", "sigla_uf",
                        F.col("taxa_alfabetizacao").alias("taxa"), "meta_taxa"))
    official = indicators.attach_metrics(official, metrics, ["ano", "id_municipio"], METRIC_COLUMNS)
    official = official.withColumns({"origem": F.lit(C.ORIGIN_OFFICIAL),
                                     "alunos_no_fluxo": F.lit(None).cast("bigint")})
    est = estimates.select("ano", "id_municipio", "nome", "sigla_uf",
                           F.col("taxa_estimada").alias("taxa"), "alunos_no_fluxo", "meta_taxa",
                           F.lit(C.ORIGIN_STREAM).alias("origem"))
    if drop_superseded:
        est = indicators.supersede(est, official, ["ano", "id_municipio"])
    series = indicators.series_union(official, est)
    decided = ((F.col("origem") == C.ORIGIN_OFFICIAL) & F.col("taxa").isNotNull()
               & F.col("meta_taxa").isNotNull())
    series = targets.gap_and_verdict(series, decided=decided)
    return series.withColumn("_processing_timestamp", clock.timestamp()).select(*SERIES_COLUMNS)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class Indicator:
    """All plans of the indicator over one folder of source tables, built once and shared."""

    def __init__(self, spark: SparkSession, folder: str, clock: RunClock | None = None,
                 guard: bool = True, tables: dict[str, DataFrame] | None = None,
                 accepted: DataFrame | None = None):
        self.spark, self.folder = spark, folder
        self.clock = clock or RunClock()
        self.guard = guard
        self._tables = dict(tables or {})
        self._accepted = accepted
        self._verified: set[str] = set()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @cached_property
    def student_networks(self) -> DataFrame:
        return network_pairs(self.table("dicionario"), "alunos")

    @cached_property
    def result_networks(self) -> DataFrame:
        return network_pairs(self.table("dicionario"), "uf")

    def input_checks(self, *scopes: str, municipio: DataFrame | None = None) -> list[checks.Check]:
        """Rules the silver inputs must satisfy before plans of ``scopes`` are built.

        Scopes are "students", "results" and "estimates"; none means all of them. Rules on
        the same lookup table are merged (the facts of every scope are checked against one
        pass over the lookup side), so all of them together take a handful of stages.
        """
        scopes = scopes or ("students", "results", "estimates")
        municipio = municipio if municipio is not None else self.table("municipio")
        directory = self.table("diretorio_municipio").select("id_municipio")
        current = targets.latest_vintage(self.table("meta_alfabetizacao_municipio"), "ano").select("id_municipio")
        slices = []
        if "students" in scopes or "estimates" in scopes:
            slices.append(("alunos", "rede"))
        if "results" in scopes:
            slices.append(("uf", "rede"))
        out = [transform.dictionary_conflicts_of(self.table("dicionario"), slices)]
        by_place = []
        if "results" in scopes:
            by_place.append(municipio.select("id_municipio"))
            out.append(checks.all_match(municipio, directory, ["id_municipio"], name="results x directory"))
        if "estimates" in scopes:
            estimated = event_sums(self.accepted, self.student_networks).select("id_municipio")
            by_place.append(estimated)
        if by_place:
            out.append(checks.many_to_one(_union(by_place), directory, ["id_municipio"],
                                          name="directory lookups"))
            out.append(checks.many_to_one(_union(by_place), current, ["id_municipio"],
                                          name="current target lookups"))
        return out

    def mark_verified(self) -> None:
        """Record that the caller already ran every rule of :meth:`input_checks`."""
        self._verified.update(("students", "results", "estimates"))

    def verify(self, *scopes: str, municipio: DataFrame | None = None) -> None:
        """Run, in one Spark job, the rules of the scopes not verified yet (when guarding)."""
        if not self.guard:
            return
        if municipio is not None:
            checks.run_checks(self.input_checks("results", municipio=municipio))
            return
        todo = [s for s in (scopes or ("students", "results", "estimates")) if s not in self._verified]
        if todo:
            checks.run_checks(self.input_checks(*todo))
            self._verified.update(todo)

    @cached_property
    def students(self) -> tuple[DataFrame, DataFrame]:
        self.verify("students")
        return silver_students(self.table("alunos"), self.student_networks, self.clock)

    @property
    def approved(self) -> DataFrame:
        return self.students[0]

    @property
    def quarantined(self) -> DataFrame:
        return self.students[1]

    @cached_property
    def results(self) -> DataFrame:
        return self.results_of(self.table("municipio"))

    def results_of(self, municipio: DataFrame) -> DataFrame:
        """Silver results of a given results table, with this indicator's other inputs."""
        if municipio is self._tables.get("municipio"):
            self.verify("results")
        else:
            self.verify(municipio=municipio)
        return silver_results(municipio, self.table("diretorio_municipio"), self.result_networks,
                              self.table("meta_alfabetizacao_municipio"), self.clock)

    @cached_property
    def metrics(self) -> DataFrame:
        return municipal_metrics(self.approved)

    @cached_property
    def classified(self) -> DataFrame:
        return ev.classify_messages(self.table(C.MESSAGES_TABLE))

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted events: the given event log, or the batch form over the message table."""
        if self._accepted is not None:
            return self._accepted
        return ev.first_valid(self.classified)

    @cached_property
    def estimates(self) -> DataFrame:
        self.verify("estimates")
        return estimate(self.accepted, self.table("diretorio_municipio"), self.student_networks,
                        self.table("meta_alfabetizacao_municipio"), self.clock)

    @cached_property
    def series(self) -> DataFrame:
        self.verify("students", "results", "estimates")
        return indicator_series(self.results, self.metrics, self.estimates, self.clock)

    def official_public(self) -> DataFrame:
        return self.results.filter(F.col("rede") == C.PUBLIC_NETWORK_CODE)
