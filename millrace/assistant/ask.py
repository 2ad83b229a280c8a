"""Process questions in batch: retrieve context, get the model's plan, and route each request."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from millrace.assistant.policy import validate_statements
from millrace.context.retrieval import INDEX_DIMENSIONS, assemble_context
from millrace.functions.json import ANY, STRING
from millrace.operators.keyed import lookup_join
from millrace.operators.parse import with_json_fields

# Fallback used when the model returns no answer.
NO_ANSWER = "No answer was produced."

# JSON values of the `sql` field that mean no query is needed.
_EMPTY_SQL_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Adds a `model_reply` column to requests that have `question` and `context` columns.
ReplySource = Callable[[DataFrame], DataFrame]


def logged_replies(requests: DataFrame) -> DataFrame:
    """Pass-through `ReplySource` for logged requests, which already contain the model's reply."""
    return requests


def route_replies(requests: DataFrame) -> DataFrame:
    """Parse each `model_reply`, expected to be {"answer": ..., "sql": ...}, and add its `route`.

    The 'direct' route populates `answer`, 'sql' populates `safe_sql`, and 'rejected' populates `reason`
    with the policy violation. 'error' means the reply is not a JSON object.
    """
    plans = with_json_fields(requests, "model_reply", {"answer": STRING, "sql": ANY})
    statement = coalesce(STRING.read(col("sql")), lit(""))
    route = (
        when(~col("well_formed"), "error")
        .when(col("sql").isNull() | to_json("sql").isin(*_EMPTY_SQL_VALUES), "direct")
        .when(col("reason").isNull(), "sql")
        .otherwise("rejected")
    )
    route_by_col = {"answer": "direct", "safe_sql": "sql", "reason": "rejected"}
    return (
        validate_statements(
            plans.withColumn("statement", statement), "statement", check_length=False
        )
        .withColumns({"route": route, "answer": coalesce("answer", lit(NO_ANSWER))})
        .select(
            *requests.columns,
            "route",
            *(
                when(col("route") == route_name, col(name)).alias(name)
                for name, route_name in route_by_col.items()
            ),
        )
    )


def plan_requests(
    requests: DataFrame,
    questions: DataFrame,
    index: DataFrame,
    reply_source: ReplySource = logged_replies,
    dimensions: int = INDEX_DIMENSIONS,
    tie_break_cols: Sequence[str] = ("chunk_id",),
) -> DataFrame:
    """Enrich each request with its question, retrieved sources and reply route, without executing the planned SQL.

    Retrieval runs once per distinct question. Requests without a valid question are routed to
    'invalid_question' and do not block other requests.
    """
    requested_questions = questions.join(
        requests.select("question_id").distinct(), "question_id", "left_semi"
    )
    enriched_df = lookup_join(
        requests,
        assemble_context(requested_questions, index, dimensions, tie_break_cols),
        "question_id",
    )
    is_valid = col("question").isNotNull()
    output_cols = {
        name: when(is_valid, col(name)) for name in ("answer", "safe_sql", "reason")
    }
    route = when(is_valid, col("route")).otherwise("invalid_question")
    return route_replies(reply_source(enriched_df)).withColumns(
        {"route": route, **output_cols}
    )
