"""Strict validation of raw records against version 1 of the event contract.

Nearly every record is valid and in the producers' standard format: compact JSON with its fields in order.
A fast path validates these with a single regex match. Only the rest are parsed and validated field by field.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    forall,
    inline_outer,
    json_object_keys,
    length,
    lit,
    map_values,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from millrace.events.codec import subscribed
from millrace.functions.ids import UUID_PATTERN
from millrace.functions.json import ANY, ANY_MAP, STRING, Field, is_string
from millrace.functions.text import matches
from millrace.functions.times import read_instant
from millrace.operators.parse import with_json_fields
from millrace.schemas import RECORD_POSITION

# Values defined by the contract.
EVENT_VERSION = 1
PRODUCERS = ("python-generator", "php-generator")
MAX_LABEL_LENGTH = 100


@dataclass(frozen=True)
class _Rule:
    """A validation rule for one field.

    `broken` returns the name of the rule that a parsed value violates, or null. `plain` is the fast-path
    regex: raw JSON that matches it is always valid.
    """

    field: Field
    broken: Callable[[Column], Column]
    plain: str


def _build_string_rule(
    name: str, is_valid: Callable[[Column], Column], fast_path_pattern: str
) -> _Rule:
    return _Rule(
        STRING,
        lambda text: when(text.isNull(), "type").when(~is_valid(text), name),
        f'"{fast_path_pattern}"',
    )


def _build_rule(
    field: Field,
    name: str,
    is_valid: Callable[[Column], Column],
    fast_path_pattern: str,
) -> _Rule:
    return _Rule(
        field,
        lambda value: when(~is_valid(value).eqNullSafe(True), name),
        fast_path_pattern,
    )


_JSON_CHAR_PATTERN = r'[^"\\\x00-\x1f]'
_JSON_STRING_PATTERN = rf'"{_JSON_CHAR_PATTERN}*+(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_JSON_CHAR_PATTERN}*+)*+"'
_NON_LEAP_MONTH_DAY_PATTERN = (
    r"(?!02-29|02-3|04-31|06-31|09-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)

_UUID_RULE = _build_string_rule(
    "format", lambda text: matches(text, UUID_PATTERN), UUID_PATTERN
)
_TIMESTAMP_RULE = _build_string_rule(
    "format",
    lambda text: read_instant(text).isNotNull(),
    rf"[1-9]\d{{3}}-{_NON_LEAP_MONTH_DAY_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}Z",
)
_LABEL_RULE = _build_string_rule(
    "length",
    lambda text: length(text).between(1, MAX_LABEL_LENGTH),
    f"{_JSON_CHAR_PATTERN}{{1,{MAX_LABEL_LENGTH}}}+",
)

_CONTRACT = {
    "event_id": _UUID_RULE,
    "event_type": _LABEL_RULE,
    "event_version": _build_rule(
        ANY,
        "const",
        lambda value: to_json(value).try_cast("double") == EVENT_VERSION,
        str(EVENT_VERSION),
    ),
    "producer": _build_rule(
        STRING,
        "enum",
        lambda text: text.isin(*PRODUCERS),
        f'"(?:{"|".join(PRODUCERS)})"',
    ),
    "occurred_at": _TIMESTAMP_RULE,
    "ingested_at": _TIMESTAMP_RULE,
    "correlation_id": _UUID_RULE,
    "partition_key": _LABEL_RULE,
    "payload": _build_rule(
        ANY_MAP,
        "type",
        lambda entries: forall(map_values(entries), is_string),
        rf"\{{{_JSON_STRING_PATTERN}:{_JSON_STRING_PATTERN}(?:,{_JSON_STRING_PATTERN}:{_JSON_STRING_PATTERN})*+\}}",
    ),
}


def _is_fast_path_valid() -> Column:
    fields_pattern = ",".join(
        f'"{name}":{rule.plain}' for name, rule in _CONTRACT.items()
    )
    return matches(col("record_value"), rf"\{{{fields_pattern}\}}").eqNullSafe(True)


def filter_fast_path_valid(records: DataFrame) -> DataFrame:
    return subscribed(records).filter(_is_fast_path_valid())


def filter_needs_validation(records: DataFrame) -> DataFrame:
    return subscribed(records).filter(~_is_fast_path_valid())


def _build_violation(field_name: Column | str, rule: Column | str) -> Column:
    return struct(lit(field_name).alias("field_name"), lit(rule).alias("rule"))


def with_violations(records: DataFrame) -> DataFrame:
    """Add `violations`: the name of each invalid field and the first rule that it violates."""
    field_names = col("_names")
    field_checks = [
        _build_violation(
            name,
            when(array_contains(field_names, name), rule.broken(col(name))).otherwise(
                "required"
            ),
        )
        for name, rule in _CONTRACT.items()
    ]
    failed_checks = F.filter("_verdicts", lambda check: check["rule"].isNotNull())
    extra_fields = transform(
        array_except(field_names, lit(list(_CONTRACT))),
        lambda name: _build_violation(name, "additional"),
    )
    violations = when(
        col("well_formed"), concat(failed_checks, extra_fields)
    ).otherwise(array(_build_violation("$", "json")))
    return (
        with_json_fields(
            records,
            "record_value",
            {name: rule.field for name, rule in _CONTRACT.items()},
        )
        .withColumn("_names", json_object_keys("record_value"))
        .withColumn("_verdicts", array(*field_checks))
        .select(*records.columns, violations.alias("violations"))
    )


def list_violations(records: DataFrame) -> DataFrame:
    """Return one row per invalid field for each record from the event topics."""
    violations = with_violations(filter_needs_validation(records)).select(
        *RECORD_POSITION, inline_outer("violations")
    )
    return violations.dropna(subset="rule").distinct()


def with_reasons(records: DataFrame) -> DataFrame:
    """Add `reasons`, a record's violations as a comma-separated string; null for a valid record."""
    labels = transform(
        "violations",
        lambda violation: concat_ws(":", violation["field_name"], violation["rule"]),
    )
    reasons = when(size("violations") > 0, array_join(sort_array(labels), ","))
    return with_violations(records).select(*records.columns, reasons.alias("reasons"))
