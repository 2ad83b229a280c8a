"""Group statements by query template so that each group can be executed as a single join.

Statements share a template (the `form` column) if they differ only in their limit and in the literal of their first
`FROM table WHERE column <comparison> literal`. The literals become a parameter table, and Spark plans the template
once, as a lateral subquery. Statements that cannot be rewritten this way are left to run unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from millrace.assistant.guard import GuardedSession

TRAILING_LIMIT_PATTERN = r"(?i)(?<!\s)\s++limit\s++(\d{1,9})(?![\s\S])"

# Up to this threshold, Spark applies the per-key limit before the shuffle.
_SMALL_LIMIT_THRESHOLD = 1_000

_FILTER_PATTERN = (
    r"(?is)\A(.*?\bfrom\s+(([\w.]+)(?:\s+(?:as\s+)?\w+)?)\s+where\s+)([a-z_][\w.]*+)\s*"
    r"(<=|>=|<>|!=|=|<|>|like(?=\s*'[^'%_]*%'))\s*"
    r"(-?\d{1,18}(?:\.\d{1,18})?|'[^'\\]*')((?:\s*\)|\s+(?:and|or|group|limit)\b).*)"
)
_HEAD = 1
_COLUMN = 4
_OPERATOR = 5
_CONSTANT = 6
_TAIL = 7

# Joins do not preserve row order, and IDENTIFIER can obscure which table is referenced.
_UNJOINABLE_PATTERN = (
    r"(?i)\b(?:order|sort|cluster|distribute|limit|offset|tablesample|identifier)\b"
)
_AGGREGATION_PATTERN = (
    r"(?i)\b(?:group\s+by\b|distinct\b|(?:count|sum|min|max|avg)\s*\()"
)

# Numeric and string literals in positions where they cannot be part of a type or a typed literal like DATE '2026-01-01'.
_LITERAL_PATTERN = r"(?i)([=<>]\s*+|\blimit\s++|(?:[(,]|\blike)\s*+(?='))(\d{1,18}(?![\w.])|'[^'\\\r\n]*')"


def wording(statement_col: str) -> Column:
    """Return a query fingerprint with literals reduced to their type and length, or null if masking is ambiguous."""
    masked_sql = regexp_replace(statement_col, _LITERAL_PATTERN, "$1;")
    literals = regexp_extract_all(statement_col, lit(_LITERAL_PATTERN), 2)
    signatures = transform(
        literals,
        lambda literal: array(_is_string_literal(literal).cast("int"), length(literal)),
    )
    return when(
        ~masked_sql.rlike(r"(?i)['\"`]|\bidentifier\b"),
        concat(masked_sql, to_json(signatures)),
    )


def with_query_template(statements: DataFrame) -> DataFrame:
    """Add the filter literal (`constant`) and template hash (`form`), derived from `safe_sql` and `row_limit`.

    `form` is null for statements that are not eligible for the join rewrite.
    """
    head, column, operator, literal, tail = (
        regexp_extract("safe_sql", _FILTER_PATTERN, group)
        for group in (_HEAD, _COLUMN, _OPERATOR, _CONSTANT, _TAIL)
    )
    parts = {
        "head": head,
        "operator": lower(operator),
        "tail": regexp_replace(tail, TRAILING_LIMIT_PATTERN, ""),
    }
    statements = statements.withColumns({**parts, "constant": literal})
    head, operator, tail, literal = map(col, [*parts, "constant"])
    text = concat(head, tail)
    is_prefix = operator == "like"
    is_quoted = regexp_replace(head, r"'[^'\\]*'", "").rlike("['\"`]")
    # Without an equi-join key, every literal is compared with every row. That is only worthwhile for full-scan queries.
    benefits_from_join = text.rlike(_AGGREGATION_PATTERN) | (
        operator.isin("=", "like") & ~tail.rlike(r"(?i)\bor\b")
    )
    is_large_result = (col("row_limit") > _SMALL_LIMIT_THRESHOLD) & ~text.rlike(
        _AGGREGATION_PATTERN
    )
    key = struct(
        head,
        column,
        operator,
        tail,
        is_large_result,
        _is_string_literal(literal),
        when(is_prefix, length(literal)),
    )
    is_joinable = (
        (head != "")
        & ~is_quoted
        & ~text.rlike(_UNJOINABLE_PATTERN)
        & benefits_from_join
    )
    return statements.withColumn(
        "form", when(is_joinable, sha2(to_json(key), 256))
    ).drop(*parts)


def _is_string_literal(literal: Column) -> Column:
    return literal.startswith("'")


def _value(data_type: DataType, is_prefix: bool) -> Column:
    """Cast `constant` to the filter column's type, or return null if casting could change the comparison result."""
    literal = col("constant")
    if data_type == StringType() or (
        not is_prefix and data_type in (DateType(), TimestampType(), TimestampNTZType())
    ):
        text = substring(literal, 2, length(literal) - (3 if is_prefix else 2))
        return when(_is_string_literal(literal), text).try_cast(data_type)
    if not is_prefix and isinstance(data_type, IntegralType | DecimalType | DoubleType):
        number = literal.try_cast(data_type)
        decimal_type = DecimalType(38, 18)
        return when(
            number.try_cast(decimal_type) == literal.try_cast(decimal_type), number
        )
    return lit(None).cast(data_type)


def plan_template_join(
    session: GuardedSession, example_sql: str, statements: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Plan a single lateral join for `statements` that share the template of `example_sql`.

    Return the statements the join covers, and those statements joined to their result rows (the `found` struct).
    Return None if the template cannot be rewritten safely.
    """
    expected_schema = session.prepare(example_sql).schema
    head, source, table, column, operator, literal, tail = re.match(
        _FILTER_PATTERN, example_sql, re.ASCII
    ).groups()
    if re.search(rf"(?is)\bwith\b.*(?<![\w.]){re.escape(table)}\b.*\bfrom\b", head):
        # The table name may refer to a CTE defined in the statement.
        return None
    values_df = session.prepare(f"SELECT {column} AS value FROM {source}")
    is_prefix = operator.lower() == "like"
    # The empty union moves the statements to the guarded session, so their literals are parsed in its time zone.
    params_df = values_df.limit(0).unionByName(statements, allowMissingColumns=True)
    params_df = params_df.withColumn(
        "value", _value(values_df.schema[0].dataType, is_prefix)
    ).filter("value IS NOT NULL")
    comparison = (
        f"left({column}, {len(literal) - 3}) = "
        if is_prefix
        else f"{column} {operator} "
    )
    results = session.prepare_for_each(
        params_df,
        head + comparison,
        re.sub(TRAILING_LIMIT_PATTERN, "", tail, flags=re.ASCII),
    )
    # Unaliased columns are named after their expression, which may contain the literal.
    return (
        (params_df, results)
        if results.schema["found"].dataType.simpleString()
        == expected_schema.simpleString()
        else None
    )
