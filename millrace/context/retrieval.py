"""Retrieve the chunks relevant to a question, and assemble them into context for a language model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    format_string,
    length,
    lit,
    sort_array,
    struct,
)

from millrace.functions.numbers import is_finite_nonzero_vector
from millrace.operators.nearest import find_nearest_neighbours

INDEX_DIMENSIONS = 64

# Limits on question length (in code points) and on the number of sources requested.
MIN_QUESTION_LENGTH, MAX_QUESTION_LENGTH = 3, 2000
DEFAULT_SOURCES, MAX_SOURCES = 6, 12


def filter_valid_questions(questions: DataFrame) -> DataFrame:
    """Keep questions within the limits, and add `k`, the number of sources to retrieve."""
    return questions.withColumn(
        "k", coalesce("max_sources", lit(DEFAULT_SOURCES))
    ).filter(
        length("question").between(MIN_QUESTION_LENGTH, MAX_QUESTION_LENGTH)
        & col("k").between(1, MAX_SOURCES)
    )


def filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose embedding is valid for cosine distance: finite, non-zero and of the expected length."""
    return df.filter(is_finite_nonzero_vector(col("embedding"), dimensions))


def retrieve(
    questions: DataFrame,
    chunks: DataFrame,
    dimensions: int = INDEX_DIMENSIONS,
    tie_breakers: Sequence[str] = ("chunk_id",),
) -> DataFrame:
    """Return the nearest chunks per valid question: `question_id`, `hit_rank`, the chunk's columns and `distance`."""
    queries = filter_valid_embeddings(
        filter_valid_questions(questions), dimensions
    ).withColumnRenamed("question_id", "query_id")
    hits = find_nearest_neighbours(
        queries,
        filter_valid_embeddings(chunks, dimensions),
        tie_breakers,
        dimensions,
        MAX_SOURCES,
    )
    return hits.withColumnRenamed("query_id", "question_id")


def assemble_context(
    questions: DataFrame,
    index: DataFrame,
    dimensions: int = INDEX_DIMENSIONS,
    tie_breakers: Sequence[str] = ("chunk_id",),
) -> DataFrame:
    """Return each valid question with its `context` text and sources, both empty if there are no hits."""
    required_columns = dict.fromkeys(
        [*tie_breakers, "path", "kind", "content", "embedding"]
    )
    hits = retrieve(
        questions, index.select(*required_columns), dimensions, tie_breakers
    )
    block = format_string("SOURCE %s (%s):\n%s", "path", "kind", "content").alias(
        "block"
    )
    # A question has at most MAX_SOURCES hits, so the collected lists stay small.
    ranked_hits = sort_array(
        collect_list(struct("hit_rank", "path", "kind", "distance", block))
    )
    sources = coalesce("sources", array())
    return (
        filter_valid_questions(questions)
        .join(
            hits.groupBy("question_id").agg(ranked_hits.alias("sources")),
            "question_id",
            "left",
        )
        .select(
            "question_id",
            "question",
            array_join(sources["block"], "\n\n").alias("context"),
            sources["path"].alias("source_paths"),
            sources["kind"].alias("source_kinds"),
            sources["distance"].alias("source_distances"),
        )
    )
