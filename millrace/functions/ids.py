"""Deterministic identifiers."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, sha1, translate

UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_URL) -> Column:
    """Return the name-based UUIDv5 (RFC 9562): a SHA-1 digest with the version and variant bits set."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("5"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
