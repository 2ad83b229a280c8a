"""Validate SQL statements in batch against a read-only policy.

The policy matches keywords rather than parsing the SQL, so it has false positives, such as 'delete' in a
string literal. It is not a security boundary on its own; `guard` checks what a statement actually reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, left, length, lit, when

from millrace.functions.text import strip

# Policy settings: statement length bounds in code points, forbidden keywords, and the default row limit.
MIN_LENGTH, MAX_LENGTH = 6, 10_000
FORBIDDEN_KEYWORDS = (
    "insert update delete drop alter create truncate grant revoke load export set use call execute"
).split()
DEFAULT_LIMIT = 100

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _build_keyword_pattern(*keywords: str) -> str:
    return rf"(?<!{_WORD_CHARACTER})(?iu:{'|'.join(keywords)})(?!{_WORD_CHARACTER})"


def _contains(text: Column, pattern: str) -> Column:
    # Java regex lookbehind only operates on full code points if the pattern contains a supplementary (non-BMP) character.
    return text.rlike(pattern + "\U00010000{0}")


def validate_statements(
    df: DataFrame, statement_col: str, *, check_length: bool = True
) -> DataFrame:
    """Add a rejection `reason` for invalid statements, or `safe_sql` with a trailing LIMIT for valid ones."""
    stripped = strip(col(statement_col))
    body = col("_body")
    without_semicolon = strip(left(stripped, length(stripped) - 1))
    is_valid_length = (
        length(statement_col).between(MIN_LENGTH, MAX_LENGTH)
        if check_length
        else lit(True)
    )
    reason = (
        when(body.isNull() | ~is_valid_length, "length")
        .when(body.rlike(r";|--|/\*"), "multiple_or_comment")
        .when(
            ~body.rlike(r"\A" + _build_keyword_pattern("select", "with")), "not_select"
        )
        .when(
            _contains(body, _build_keyword_pattern(*FORBIDDEN_KEYWORDS)),
            "forbidden_word",
        )
    )
    has_limit = _contains(
        body, _build_keyword_pattern("limit") + r"\p{IsWhite_Space}+\p{Nd}+\z"
    )
    sql_with_limit = when(has_limit, body).otherwise(
        concat(body, lit(f" LIMIT {DEFAULT_LIMIT}"))
    )
    return (
        df.withColumn(
            "_body", when(stripped.endswith(";"), without_semicolon).otherwise(stripped)
        )
        .withColumn("reason", reason)
        .withColumn("safe_sql", when(col("reason").isNull(), sql_with_limit))
        .drop("_body")
    )
