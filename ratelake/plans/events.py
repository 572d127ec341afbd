"""Raw messages to accepted events: contract validation and first-valid-wins deduplication.

The same functions serve the batch form (a whole backlog at once) and each micro-batch
of the stream consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.contract import added_fields, event_columns, parse_payload, payload_text, rejection_reason

ARRIVAL_ORDER = ("publicado_em", "id_mensagem")


def classify_messages(messages: DataFrame, versions: tuple[int, ...] = (C.EVENT_SCHEMA_VERSION,)) -> DataFrame:
    """Each delivery with ``motivo``, the first contract check it fails (null when valid),
    and the fields of the contract's ``versions`` as far as they can be read (meaningful when valid).

    The payload is parsed once into a variant that every check and field reads, and
    the verdict and fields are produced by a one-element ``explode``. A generator's
    output cannot be inlined by the optimizer, so a consumer's filter on ``motivo`` is
    not rewritten into dozens of copies of the parse and checks below it: each row is
    parsed and judged exactly once whatever consumers do with the result.
    """
    text = payload_text(F.col("payload"))
    parsed = messages.select(*messages.columns, parse_payload(text).alias("__v"))
    verdict = F.struct(rejection_reason(F.col("__v"), text, versions).alias("motivo"),
                       *event_columns(F.col("__v"), versions))
    judged = parsed.select(*messages.columns, F.explode(F.array(verdict)).alias("__c"))
    return judged.select(*messages.columns, "__c.motivo", *[f"__c.{c}" for c in (*C.EVENT_FIELDS, *added_fields(versions))])


def contract_verdicts(messages: DataFrame) -> DataFrame:
    """One row per delivery, repeats included: message id, publish time and reason (or null)."""
    return classify_messages(messages).select("id_mensagem", "publicado_em", "motivo")


def dead_letters(classified: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Original bytes and reason of every delivery that fails the contract."""
    return classified.filter(F.col("motivo").isNotNull()).select("payload", "motivo", *[c for c in ARRIVAL_ORDER if with_arrival])


def first_valid(classified: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The first valid delivery of each event id, in arrival order, as the contract's fields.

    Implemented as a grouped minimum of ``(publicado_em, id_mensagem, fields...)``: the
    aggregate is computed partially on each task before the shuffle, so a heavily
    re-delivered event id costs one row per task, not all its copies in one place.
    """
    added = [c for names in C.EVENT_ADDED_FIELDS.values() for c in names if c in classified.columns]
    other = [c for c in (*C.EVENT_FIELDS, *added) if c != "id_evento"]
    valid = classified.filter(F.col("motivo").isNull())
    firsts = valid.groupBy("id_evento").agg(
        F.min(F.struct(*ARRIVAL_ORDER, *other)).alias("__first"))
    arrival = [F.col(f"__first.{c}").alias(c) for c in ARRIVAL_ORDER] if with_arrival else []
    return firsts.select("id_evento", *[F.col(f"__first.{c}").alias(c) for c in other], *arrival) \
        .select(*C.EVENT_FIELDS, *added, *[c for c in ARRIVAL_ORDER if with_arrival])


def accepted_events(messages: DataFrame) -> DataFrame:
    """Batch form of the consumer: the accepted events of a whole backlog."""
    return first_valid(classify_messages(messages))
