"""End-to-end corpus jobs that read their input from a data directory."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, length, lit, lower, lpad, sha2, size

from millrace.llm.chunk_dedup import remove_duplicate_passages
from millrace.llm.corpus import held_out, read_documents, read_table
from millrace.llm.decontamination import find_contamination
from millrace.llm.language import fit_language_model
from millrace.llm.mixing import Mix, plan_mix
from millrace.llm.quality import QualityModel, fit_quality_model
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.suffix_dedup import remove_repeated_windows
from millrace.llm.token_files import scan_documents, write_token_files
from millrace.llm.tokenizer import Tokenizer
from millrace.storage.scratch import scratch_folder

MIN_QUALITY = 0.7


def labelled_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    return fit_quality_model(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 150% of the total word count, cycling source weights 3, 1, 2 with at most two epochs per source."""
    return plan_mix(
        docs,
        lambda sources: dict(zip(sources, cycle((3, 1, 2)))),
        scale=1.5,
        max_epochs=2,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out documents."""
    docs = read_documents(spark, data_dir)
    prediction = fit_language_model(docs.filter(~held_out())).predict("text")
    return docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the `MIN_QUALITY` threshold."""
    score = labelled_quality_model(spark, data_dir).score("text")
    scored = read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Export the corpus to flat token files and read back each document's token count."""
    tokenizer = Tokenizer.load(spark, vocabulary)
    scratch_dir = scratch_folder(spark, "tokens")
    try:
        manifest = write_token_files(
            read_documents(spark, data_dir), str(scratch_dir.absolute()), tokenizer
        )
        scanned_docs = scan_documents(
            manifest.select("path"), tokenizer.end_of_document, tokenizer.dtype
        )
    finally:
        scratch_dir.remove_temporary()
    # Force a sort-merge join: repeated paths compress so well that Spark would underestimate and broadcast either side.
    return manifest.join(scanned_docs.hint("merge"), ["path", "ordinal"]).select(
        "doc_id", "n_tokens"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte window that also occurs in an earlier document and return per-document statistics."""
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_windows(read_documents(spark, data_dir), window=50).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return remove_duplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    usage = standard_mix(read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")
