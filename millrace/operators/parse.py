"""Parse a column of untrusted JSON strings into typed columns."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    lit,
    regexp_replace,
    struct,
    transform_values,
    try_parse_json,
    when,
)

from millrace.functions.json import ANY, STRING, TEXT, TEXT_MAP, Field, struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Marks the JSON this module injects. It is random, so input cannot spoof the markers or close the wrapper.
_SENTINEL = f"s{secrets.token_hex(8)}"

# Spark converts numbers with a fraction or exponent to strings via a double, losing the original digits. The first
# pattern detects input that may contain such a number; the second matches each one outside string literals.
_MAYBE_FLOAT_PATTERN = r"[:,\[]\s*+-?\d++[.eE][-+\deE]*+\s*+[,\]}]"
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[-+.\deE]*+)'
)


def _parse(text: Column, fields: Mapping[str, Field]) -> Column:
    # from_json ignores anything after the first value. Appending a sentinel element makes trailing text an error.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_type = struct_type({**fields, _SENTINEL: Field("boolean")})
    return from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>, flaw string", _STRICT_JSON_OPTIONS
    )


def _restore_number_literals(field: Field, rounded: Column, quoted: Column) -> Column:
    """Restore the original number literals in a field's text values, using the parse with quoted numbers."""

    def unquote_numbers(text: Column) -> Column:
        return regexp_replace(text, rf'"?{_SENTINEL}([-+.\deE]++)"?', "$1")

    if field.members:
        members = (
            _restore_number_literals(member, rounded[name], quoted[name]).alias(name)
            for name, member in field.members
        )
        return when(rounded.isNotNull(), struct(*members))
    if field is TEXT_MAP:
        return transform_values(quoted, lambda _, text: unquote_numbers(text))
    return unquote_numbers(quoted) if field is TEXT else rounded


def _resolve_field(
    field: Field, typed: Column, untyped: Column, quoted: Column
) -> Column:
    """Resolve a field of a reparsed record from its typed, untyped and quoted parse results."""
    if field.holds_text:
        typed = when(col("_quoted").isNull(), typed).otherwise(
            _restore_number_literals(field, typed, quoted)
        )
    if field.is_object:
        return when(col("_untyped").isNull() | untyped.startswith("{"), typed)
    if field.parsed_as == ANY.parsed_as:
        is_nested = untyped.rlike(r"\A[\[{]") & ~STRING.read(typed).eqNullSafe(untyped)
        is_invalid_variant = is_nested & try_parse_json(untyped).isNull()
        return when(is_invalid_variant, array(untyped).cast("variant")).otherwise(typed)
    return typed


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Add `well_formed` and one column per field of the JSON object in `json_col`. Never fails on bad input.

    Unless the input is exactly one JSON object, `well_formed` is false and all fields are null. A missing or
    unparseable field is null and does not affect the others. For duplicate keys, the last value is used.

    A valid record is parsed once. If the typed parse fails, it is reparsed with every field as text to distinguish
    syntax errors from type mismatches. Records with float literals are reparsed to preserve their exact digits.
    """
    raw_json = col(json_col)
    parses = [
        expr(f"get({name}.{_SENTINEL}, 0)")
        for name in ("_typed", "_untyped", "_quoted")
    ]
    ends_with_sentinel = expr(
        f"size(_typed.{_SENTINEL}) = 2 AND get(_typed.{_SENTINEL}, 1).{_SENTINEL}"
    )
    well_formed = (
        parses[0].isNotNull() & ends_with_sentinel & col("_untyped.flaw").isNull()
    )
    quoted = regexp_replace(raw_json, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    fallback_parses = {
        "_untyped": when(
            col("_typed.flaw").isNotNull(),
            _parse(raw_json, dict.fromkeys(fields, TEXT)),
        ),
        "_quoted": when(raw_json.rlike(_MAYBE_FLOAT_PATTERN), _parse(quoted, fields)),
    }
    resolved = [
        _resolve_field(field, *(parse[name] for parse in parses)).alias(name)
        for name, field in fields.items()
    ]
    # Every parsed element includes the sentinel field, so both branches need it for their schemas to match.
    parsed = when(expr("_untyped IS NULL AND _quoted IS NULL"), parses[0]).otherwise(
        struct(*resolved, lit(False).alias(_SENTINEL))
    )
    values = [
        field.read(col("_object")[name]).alias(name) for name, field in fields.items()
    ]
    return (
        df.withColumn("_typed", _parse(raw_json, fields))
        .withColumns(fallback_parses)
        .withColumn("_object", when(well_formed, parsed))
        .withColumn(
            "_fields", struct(col("_object").isNotNull().alias("well_formed"), *values)
        )
        # The generator blocks predicate pushdown. Without it, each filter on a field would reparse the JSON.
        .select(*df.columns, inline_outer(array("_fields")))
    )
