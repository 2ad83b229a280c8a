"""Chat template that wraps each turn in role markers and escapes its text to prevent marker injection.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANS]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

A control string inside a text is escaped by inserting a backslash after its first character, even if there are already
backslashes in that position. Escaping is reversible and leaves all other text unchanged.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
# Markers for all other roles: the first two enclose the role name, and the third closes the turn.
_ROLE = "[ROLE]"
_END_OF_ROLE = "[/ROLE]"
_END_OF_TURN = "[/TURN]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _END_OF_ROLE,
    _END_OF_TURN,
)


def _any_of(*literals: str) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in literals)


_CONTROL_FIRST_CHAR_PATTERN = (
    f"({_any_of(*sorted({control[0] for control in CONTROL_STRINGS}))})"
)
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{_any_of(*(control[1:] for control in CONTROL_STRINGS))}))"
)
_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values())
_TURN_PATTERN = (
    rf"(?s)({_any_of(*_OPENERS)}|{_any_of(_ROLE)}(.*?){_any_of(_END_OF_ROLE)})"
    rf"(.*?)(?:{_any_of(*_CLOSERS, _END_OF_TURN)})"
)


def escape(text: Column) -> Column:
    return regexp_replace(
        text, _CONTROL_FIRST_CHAR_PATTERN + _CONTROL_SUFFIX_LOOKAHEAD, r"$1\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(
        text, _CONTROL_FIRST_CHAR_PATTERN + r"\\" + _CONTROL_SUFFIX_LOOKAHEAD, "$1"
    )


def _look_up(key: Column, mapping: dict[str, str], default: Column) -> Column:
    return reduce(
        lambda acc, entry: when(key == entry[0], entry[1]).otherwise(acc),
        mapping.items(),
        default,
    )


def opening(role: Column) -> Column:
    return _look_up(
        role,
        dict(zip(ROLE_MARKERS, _OPENERS)),
        concat(lit(_ROLE), escape(role), lit(_END_OF_ROLE)),
    )


def closing_marker(role: Column) -> Column:
    return _look_up(role, dict(zip(ROLE_MARKERS, _CLOSERS)), lit(_END_OF_TURN))


def parse(formatted: Column | str) -> Column:
    """Parse formatted text into an array of unescaped (`role`, `text`) turns."""
    groups = {"opening": 1, "role": 2, "text": 3}
    captures = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group).alias(name)
        for name, group in groups.items()
    )

    def parse_turn(match: Column) -> Column:
        role = _look_up(
            match["opening"], dict(zip(_OPENERS, ROLE_MARKERS)), unescape(match["role"])
        )
        return struct(role.alias("role"), unescape(match["text"]).alias("text"))

    return transform(arrays_zip(*captures), parse_turn)
