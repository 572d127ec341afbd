"""The event contract as column expressions, for batch and streaming plans alike.

The payload is parsed once into a VARIANT. Variants tell a missing field (SQL null)
from a JSON null (variant type VOID) and from a mistyped one, which a struct schema
cannot. Strict JSON is required: invalid UTF-8, bare NaN, repeated keys and text
after the value are all rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelake import config as C

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def payload_text(payload: Column) -> Column:
    """The payload as text when it is valid UTF-8, else null."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_payload(text: Column) -> Column:
    """VARIANT of a strictly valid JSON text, else null.

    ``try_parse_json`` already rejects NaN and repeated keys but stops after the first
    value. Wrapping the text as ``[text]`` and ``[text,0]`` and asking for one and two
    elements respectively is true only when nothing but whitespace follows the value.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    strict = F.coalesce((one == 1) & (two == 2), F.lit(False))
    return F.when(strict, F.try_parse_json(text))


def field(v: Column, name: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{name}", type_)


def _type_of(v: Column, name: str) -> Column:
    return F.schema_of_variant(field(v, name))


def _is_number(v: Column, name: str) -> Column:
    return F.coalesce(_type_of(v, name).rlike(_NUMERIC_TYPE), F.lit(False))


def _name_list(names: list[str], flagged) -> Column:
    """``'a', 'b'`` of the names whose flag is true, in the order given (nulls skipped)."""
    return F.concat_ws(", ", *[F.when(flagged(n), F.lit(f"'{n}'")) for n in names])


def version_text(v: Column, text: Column) -> Column:
    """The schema version as the payload writes it: ``99.0`` stays so, strings are unquoted.

    A variant keeps a number's value only, so its text is searched for; what is found must
    have that value, since an extra field may hold a version of its own.
    """
    written = F.regexp_extract(text, r'"schema_version"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    value = F.coalesce(field(v, "schema_version", "string"), F.to_json(field(v, "schema_version")))
    same = _is_number(v, "schema_version") & (written.try_cast("double") == field(v, "schema_version", "double"))
    return F.when(same, written).otherwise(value)


def added_fields(versions: tuple[int, ...]) -> dict[str, int]:
    """Fields that ``versions`` of the contract add to those of the first, and the version that needs each."""
    return {name: n for n in versions for name in C.EVENT_ADDED_FIELDS.get(n, ())}


def has_version(v: Column, *versions: int) -> Column:
    value = field(v, "schema_version", "double")
    return _is_number(v, "schema_version") & F.coalesce(reduce(lambda a, b: a | b, [value == float(n) for n in versions]), F.lit(False))


def rejection_reason(v: Column, text: Column, versions: tuple[int, ...] = (C.EVENT_SCHEMA_VERSION,)) -> Column:
    """The first contract check a parsed payload fails, or null when it is valid.

    An event may have any of the contract's ``versions`` and is judged by its own.

    ``v`` is the result of :func:`parse_payload` for ``text``; null means it was not strict JSON.
    Lists of field names are built with ``concat_ws`` over conditional literals (which
    skips nulls) rather than array lambdas, so the whole check stays in generated code.
    """
    added = added_fields(versions)

    def needed(n: str, wrong: Column) -> Column:
        return has_version(v, added[n]) & wrong if n in added else wrong

    def absent(n: str) -> Column:
        return needed(n, field(v, n).isNull())

    def not_text(n: str) -> Column:
        return needed(n, _type_of(v, n) != "STRING")

    required, texts = sorted([*C.EVENT_FIELDS, *added]), [*C.EVENT_STRING_FIELDS, *added]
    any_missing = reduce(lambda a, b: a | b, [absent(n) for n in required])
    any_not_text = reduce(lambda a, b: a | b, [not_text(n) for n in texts])
    root_type = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (root_type == "VOID"), F.lit(C.REASON_INVALID_JSON))
        .when(~root_type.startswith("OBJECT"), F.lit(C.REASON_NOT_OBJECT))
        .when(any_missing, F.concat(F.lit(C.REASON_MISSING_FIELDS + "["),
                                    _name_list(required, absent), F.lit("]")))
        .when(~has_version(v, *versions),
              F.concat(F.lit(C.REASON_UNKNOWN_VERSION), version_text(v, text)))
        .when(~_is_number(v, "proficiencia"), F.lit(C.REASON_SCORE_NOT_NUMBER))
        .when(~_is_number(v, "peso_aluno"), F.lit(C.REASON_WEIGHT_NOT_NUMBER))
        .when(F.coalesce(any_not_text, F.lit(True)),
              F.concat(F.lit(C.REASON_FIELD_NOT_TEXT + "["),
                       _name_list(texts,
                                  lambda n: F.coalesce(not_text(n), F.lit(True))), F.lit("]")))
    )


def event_columns(v: Column, versions: tuple[int, ...] = (C.EVENT_SCHEMA_VERSION,)) -> list[Column]:
    """The contract's fields of a valid payload, typed as bronze stores them; null where its version has no such field."""
    types = {"schema_version": "bigint", "proficiencia": "double", "peso_aluno": "double"}
    return [*[field(v, n, types.get(n, "string")).alias(n) for n in C.EVENT_FIELDS],
            *[F.when(has_version(v, needs), field(v, n, "string")).alias(n) for n, needs in added_fields(versions).items()]]
