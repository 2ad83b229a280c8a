"""SQL model lineage, parsed from the model source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract, regexp_extract_all

from millrace.functions.text import decode_utf8
from millrace.operators.graph import shortest_hops

# Workspace directory containing the SQL models.
MODEL_FOLDER = "dbt/models/"

# Matches a dbt model reference, {{ ref('name') }}, with single or double quotes.
_REF_PATTERN = r"""\{\{ *ref\( *(['"])(\w+)\1 *\) *\}\}"""


def direct_dependencies(files: DataFrame) -> DataFrame:
    """Return one edge per `ref()` call, from the upstream model (`source`) to the downstream model (`target`)."""
    path = col("path")
    refs = regexp_extract_all(decode_utf8(col("content")), lit(_REF_PATTERN), 2)
    return files.filter(path.startswith(MODEL_FOLDER) & path.endswith(".sql")).select(
        explode(refs).alias("source"),
        regexp_extract(path, r"([^/]*)\.sql\z", 1).alias("target"),
    )


def downstream_models(files: DataFrame) -> DataFrame:
    """Return every direct or transitive model dependency with its shortest path length."""
    return shortest_hops(direct_dependencies(files)).toDF(
        "upstream_model", "downstream_model", "hops"
    )
