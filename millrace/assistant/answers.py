"""Answer questions with an LLM, using retrieved context and, if the model requests them, live query results."""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from millrace.assistant.ask import logged_replies, plan_requests
from millrace.assistant.guard import QueryGuard
from millrace.assistant.replay import run_statements
from millrace.context.embedding import Embedder
from millrace.context.retrieval import INDEX_DIMENSIONS, filter_valid_questions
from millrace.operators.keyed import lookup_join
from millrace.session import parallelism
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import checkpoint

# Larger results are sent to the model in batches of this many rows, each with the previous answer.
ROWS_PER_PROMPT = 1_000

PLANNING_PROMPT = """Answer the question about our data platform from the sources below and nothing else.
Reply with one JSON object: {"answer": <text>, "sql": <text or null>}.
Give sql only if the question needs current figures. It must be a single Spark SQL SELECT on tables of the
analytics or marts database that the sources mention.

%s

QUESTION: %s"""

ANSWER_PROMPT = """Answer the question in plain words. Use only figures that appear in the rows.
%s
QUESTION: %s
QUERY: %s
ROWS: [%s]"""

CONTINUATION_PROMPT = """The rows below continue a longer result. Revise your answer so that it covers them too.

ANSWER FROM THE FIRST %d ROWS: %s"""

# Takes a prompt and returns the model's reply.
ChatModel = Callable[[str], str]


def load_quoting_model() -> ChatModel:
    """Return an offline stub model that produces empty plans and answers with the row count and the first row."""

    def generate_reply(prompt: str) -> str:
        if not prompt.startswith(ANSWER_PROMPT.partition("\n")[0]):
            return "{}"
        rows = json.loads(prompt.rpartition("\nROWS: ")[2])
        if continuation := re.search(
            r"^ANSWER FROM THE FIRST (\d+) ROWS: .*?, beginning with (.*)",
            prompt,
            re.MULTILINE,
        ):
            return f"The query returned {int(continuation[1]) + len(rows)} rows, beginning with {continuation[2]}"
        return f"The query returned {len(rows)} rows, beginning with {json.dumps(rows[:1])}"

    return generate_reply


def _generate_plan(model: ChatModel, context: str, question: str) -> str:
    return model(PLANNING_PROMPT % (context, question))


def _generate_answer(
    model: ChatModel, question: str, safe_sql: str, sql_rows: Sequence[str]
) -> str:
    answer = None
    for batch_index, batch in enumerate(
        list(batched(sql_rows, ROWS_PER_PROMPT)) or [()]
    ):
        continuation = (
            CONTINUATION_PROMPT % (batch_index * ROWS_PER_PROMPT, answer)
            if batch_index
            else ""
        )
        answer = model(
            ANSWER_PROMPT % (continuation, question, safe_sql, ",".join(batch))
        )
    return answer


def _with_model_reply(
    df: DataFrame,
    keep_cols: list[str],
    generate: Callable[..., str],
    inputs: Column,
    load_model: Callable[[], ChatModel],
) -> DataFrame:
    """Run inference on non-null `inputs`. Return `keep_cols` with `model_reply`, or `model_error` if the model raised."""

    @arrow_udf("model_reply string, model_error string")
    def chat(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()

        def call_model(prompt_args: dict | None) -> dict[str, str]:
            try:
                return (
                    {}
                    if prompt_args is None
                    else {"model_reply": generate(model, **prompt_args)}
                )
            except Exception as error:
                return {"model_error": repr(error)}

        reply_type = pa.struct({"model_reply": pa.string(), "model_error": pa.string()})
        for batch in batches:
            yield pa.array(
                [call_model(prompt_args.as_py()) for prompt_args in batch], reply_type
            )

    # Model calls are expensive and non-deterministic, so checkpoint to avoid repeating them after executor loss.
    repartitioned_df = df.repartition(parallelism(df.sparkSession))
    return checkpoint(
        repartitioned_df.withColumn("_reply", chat(inputs)).select(
            *keep_cols, "_reply.*"
        )
    )


def answer_questions(
    questions: DataFrame,
    index: DataFrame,
    load_model: Callable[[], ChatModel],
    guard: QueryGuard,
    dimensions: int = INDEX_DIMENSIONS,
    requests: DataFrame | None = None,
    tie_break_cols: Sequence[str] = ("chunk_id",),
) -> DataFrame:
    """Return one row per embedded question with its `route`, its `answer` or `error`, and supporting evidence.

    The evidence is the `safe_sql` with all its `sql_rows` or its `sql_error`, plus each source's path, kind and distance.
    `load_model` is called once per task, on the executor. The model first generates a plan. If the plan contains a
    query that passes the guard, the model is called again with the query results.

    If `requests` is given, return one row per request instead. Its `model_reply` column, if present, is used as the plan.
    """

    def generate_plans(df: DataFrame) -> DataFrame:
        inputs = when(col("question").isNotNull(), struct("context", "question"))
        return _with_model_reply(df, df.columns, _generate_plan, inputs, load_model)

    requests = questions.select("question_id") if requests is None else requests
    request_cols = requests.drop("model_reply").columns
    reply_source = generate_plans
    if "model_reply" in requests.columns:
        requests = requests.withColumn("model_error", lit(None).cast("string"))
        reply_source = logged_replies
    plans = checkpoint(
        plan_requests(
            requests, questions, index, reply_source, dimensions, tie_break_cols
        ).drop("context")
    )

    collected_rows = collect_list(
        when(col("row_no").isNotNull(), struct("row_no", "row_json"))
    )
    results = checkpoint(
        run_statements(plans.select("safe_sql").dropna().distinct(), guard)
        .groupBy("safe_sql")
        .agg(
            sort_array(collected_rows)["row_json"].alias("sql_rows"),
            F.max("error").alias("sql_error"),
        )
        .withColumn("sql_rows", when(col("sql_error").isNull(), col("sql_rows")))
    )
    parse_error = when(col("route") == "error", "the model's plan is not a JSON object")
    validated_df = plans.withColumns(
        {
            "error": coalesce("model_error", parse_error, "reason"),
            "_asked": struct("question", "safe_sql"),
        }
    ).drop("model_reply", "model_error")

    # Deduplicate prompts so each gets one reply. Each result is stored once and only joined to its requests at the end.
    prompts = lookup_join(
        validated_df.select("_asked", "question", "safe_sql").distinct(),
        results,
        "safe_sql",
        "inner",
    )
    inputs = struct("question", "safe_sql", "sql_rows")
    answers = _with_model_reply(
        prompts.filter(col("sql_rows").isNotNull()),
        ["_asked"],
        _generate_answer,
        inputs,
        load_model,
    )
    return lookup_join(
        lookup_join(validated_df, answers, "_asked"), results, "safe_sql"
    ).select(
        *request_cols,
        "route",
        coalesce("model_reply", "answer").alias("answer"),
        coalesce("error", "sql_error", "model_error").alias("error"),
        "safe_sql",
        "sql_rows",
        array_size("sql_rows").cast("bigint").alias("row_count"),
        "sql_error",
        "source_paths",
        "source_kinds",
        "source_distances",
    )


def answer_texts(
    questions: DataFrame,
    index: KeyedTable,
    embed: Embedder,
    dimensions: int,
    load_model: Callable[[], ChatModel],
    guard: QueryGuard,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Embed (`question_id`, `question`, `max_sources`) rows and pass them to `answer_questions`.

    `embed` must be the embedder used to build the index.
    """
    embedded_df = embed(
        filter_valid_questions(questions).select(
            "question_id", "question", "max_sources"
        ),
        "question",
    )
    return answer_questions(
        embedded_df,
        index.read(),
        load_model,
        guard,
        dimensions,
        requests,
        ["path", "chunk_index"],
    )
