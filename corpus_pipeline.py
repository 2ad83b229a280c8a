"""Pipeline that turns raw documents into a mixed training corpus.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All stages except the
last return the `documents` schema, dropping any extra columns. Labels and benchmark items are read from `data_dir`.
The first stage filters rows independently; the others deduplicate by ID, as described in
`millrace.llm.corpus.deduplicate_by_doc_id`. Empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from millrace.llm.chunk_dedup import remove_duplicate_passages
from millrace.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_doc_id,
    read_documents,
    read_table,
    materialize_to_scratch,
    settled,
)
from millrace.llm.decontamination import find_contamination
from millrace.llm.queries import MIN_QUALITY, labelled_quality_model, standard_mix
from millrace.llm.simhash import near_duplicate_groups


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with a quality score of at least `MIN_QUALITY`. Null text is scored as empty text."""
    return docs.select(DOCUMENT_COLUMNS).filter(
        labelled_quality_model(spark, data_dir).score("text") >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Documents with no words form a single group."""
    docs = deduplicate_by_doc_id(docs.select(DOCUMENT_COLUMNS))
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return docs.join(
        materialize_to_scratch(
            groups.filter("doc_id != component_id").select("doc_id")
        ),
        "doc_id",
        "left_anti",
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but their first document, dropping documents left blank as a result."""
    is_unchanged = col("n_removed") == 0
    return (
        remove_duplicate_passages(docs.select(DOCUMENT_COLUMNS))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    docs = deduplicate_by_doc_id(docs.select(DOCUMENT_COLUMNS))
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return docs.join(
        materialize_to_scratch(
            contamination_df.filter("contaminated").select("doc_id")
        ),
        "doc_id",
        "left_anti",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the blocks of the standard source mix. Null counts as a source; texts with no words contribute nothing."""
    return standard_mix(docs).blocks()


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents` in `data_dir`, materializing each stage's output to shared scratch storage."""
    docs = read_documents(spark, data_dir)
    with ExitStack() as intermediate_results:
        for _, stage in STAGES[:-1]:
            docs = intermediate_results.enter_context(
                settled(stage(spark, docs, data_dir))
            )
        _, last_stage = STAGES[-1]
        return materialize_to_scratch(last_stage(spark, docs, data_dir))
