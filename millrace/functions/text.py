"""Strict parsing and Unicode-aware trimming for untrusted text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, make_valid_utf8, replace, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. A `$` anchor would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches `pattern`, else return null. A plain cast also accepts whitespace, `+` and `1e3`."""
    return when(matches(text, pattern), text.try_cast(data_type))


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only ASCII spaces."""
    return btrim(text, lit(characters))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and lone CR to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
