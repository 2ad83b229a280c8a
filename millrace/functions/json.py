"""Field types for reading untrusted JSON, and canonical JSON for writing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    map_entries,
    map_from_entries,
    map_keys,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from millrace.functions.text import matches, cast_if_matches
from millrace.functions.times import from_epoch_millis, read_instant

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def to_compact_json(value: Column) -> Column:
    """A struct or map as JSON with nulls written out and times in UTC milliseconds."""
    return to_json(value, _WRITE_OPTIONS)


def sort_map_by_key(entries: Column) -> Column:
    """The map with its keys in code point order."""
    return map_from_entries(sort_array(map_entries(entries)))


def canonical_json(entries: Column) -> Column:
    """A map as JSON text that is equal for equal maps, whatever the order of their entries."""
    return to_compact_json(sort_map_by_key(entries))


def last_of_repeated_keys(entries: Column) -> Column:
    """Reduce a parsed map to the last entry of each key; `from_json` keeps them all."""
    keys = map_keys(entries)

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    reduced = map_from_entries(F.filter(map_entries(entries), is_last))
    return when(size(array_distinct(keys)) < size(keys), reduced).otherwise(entries)


def is_string(value: Column) -> Column:
    """Whether a variant holds a JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING")


def _parse_strict_string(value: Column) -> Column:
    return when(is_string(value), value.cast("string"))


def _parse_epoch_millis(value: Column) -> Column:
    return from_epoch_millis(
        when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))
    )


def _parse_money(value: Column) -> Column:
    text = value.cast("string")
    return when(
        matches(text, r"-?\d+(?:\.\d+)?") | ~is_string(value),
        text.try_cast("decimal(12,2)"),
    )


@dataclass(frozen=True)
class Field:
    """How to read one JSON field: the type to parse it as, and what to make of the parsed value."""

    parsed_as: str
    read: Callable[[Column], Column] = lambda value: value
    members: Sequence[tuple[str, "Field"]] = ()

    @property
    def holds_text(self) -> bool:
        """Whether a value that is no string may show up as text in it."""
        return (
            self is TEXT
            or self is TEXT_MAP
            or any(member.holds_text for _, member in self.members)
        )

    @property
    def is_object(self) -> bool:
        return self.parsed_as.startswith(("struct", "map"))


def struct_type(fields: Mapping[str, Field]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: {field.parsed_as}" for name, field in fields.items())
        + ">"
    )


def object_field(fields: Mapping[str, Field]) -> Field:
    """A nested object with declared fields; null for any value that is not an object."""

    def read(parsed: Column) -> Column:
        members = [
            field.read(parsed[name]).alias(name) for name, field in fields.items()
        ]
        return when(parsed.isNotNull(), struct(*members))

    return Field(struct_type(fields), read, tuple(fields.items()))


# Each type gives null for a value that it cannot read.
ANY = Field(
    "variant"
)  # what a variant cannot hold, such as repeated names, comes as an array with its text
TEXT = Field("string")  # a string unchanged, any other value as its compact JSON
STRING = Field("variant", _parse_strict_string)
INT = Field(
    "string", lambda text: cast_if_matches(text, r"-?\d+", "int")
)  # quoted or not
BIGINT = Field("string", lambda text: cast_if_matches(text, r"-?\d+", "bigint"))
MONEY = Field("variant", _parse_money)  # to the cent, halves away from zero
INSTANT = Field("string", read_instant)
EPOCH_MILLIS = Field("variant", _parse_epoch_millis)
TEXT_MAP = Field("map<string,string>", last_of_repeated_keys)
ANY_MAP = Field("map<string,variant>", last_of_repeated_keys)
