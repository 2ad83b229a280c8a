"""Select the workspace files that document the platform, and classify them by kind."""

import glob

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from millrace.functions.text import decode_utf8, matches, normalize_line_endings

# Glob patterns for the files to index.
INDEXED_PATTERNS = (
    "README.md",
    "docs/**/*.md",
    "contracts/*.json",
    "config/debezium/*.json",
    "flink/sql/*.sql",
    "dbt/**/*.sql",
    "dbt/**/*.yml",
    "quality/*.yml",
    "airflow/dags/*.py",
)

# Maps a folder prefix to its document kind.
KIND_BY_FOLDER = {
    "contracts/": "data-contract",
    "dbt/": "dbt-metadata",
    "quality/": "quality-rule",
    "airflow/": "orchestration",
    "flink/": "streaming-sql",
    "config/debezium/": "cdc-config",
}
DEFAULT_KIND = "documentation"


def is_indexed() -> Column:
    """Return whether `path` matches one of the indexed patterns."""
    patterns = (
        glob.translate(pattern, recursive=True, include_hidden=True, seps="/")
        for pattern in INDEXED_PATTERNS
    )
    return matches(col("path"), "|".join(patterns))


def select_documents(files: DataFrame) -> DataFrame:
    """Filter files by `path` and decode their binary `content`, returning `path`, `kind` and `doc_text`."""
    kind_cases = [
        when(col("path").startswith(folder), kind)
        for folder, kind in KIND_BY_FOLDER.items()
    ]
    return files.filter(is_indexed()).select(
        "path",
        coalesce(*kind_cases, lit(DEFAULT_KIND)).alias("kind"),
        normalize_line_endings(decode_utf8(col("content"))).alias("doc_text"),
    )
