"""The daily job that brings the context index in line with the workspace files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when, zeroifnull

from millrace.context.chunks import chunk_documents, with_chunk_ids
from millrace.context.documents import select_documents
from millrace.context.embedding import Embedder
from millrace.operators.keyed import compare_rows
from millrace.operators.pruning import build_semi_join_filter
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import stage


@dataclass(frozen=True)
class RefreshReport:
    chunk_count: int
    file_count: int


def refresh_index(
    files: DataFrame, embed: Embedder, index: KeyedTable
) -> RefreshReport:
    """Chunk and embed all selected files, and replace the index with the result.

    The old index stays in use until the new one is complete, and for good if any chunk fails.
    """
    documents = select_documents(files)
    index.replace(embed(with_chunk_ids(chunk_documents(documents)), "content"))
    return RefreshReport(chunk_count=index.read().count(), file_count=documents.count())


def update_index(files: DataFrame, embed: Embedder, index: KeyedTable) -> DataFrame:
    """Reach the same index as `refresh_index` by embedding only new chunks and deleting vanished ones.

    A chunk's id covers its place and its content, so only ids are compared, and only additions and deletions
    are written. Returns each chunk of the old or new index with its `index_action`: 'add', 'delete' or 'keep'.
    """
    place = ["path", "chunk_index"]
    stored = index.state().select("chunk_id", *place, "revision", "deleted")
    wanted = with_chunk_ids(chunk_documents(select_documents(files))).select(
        "chunk_id", *place
    )
    old = col("old")
    new = col("new")
    action = col("index_action")
    was_live = old["deleted"].eqNullSafe(False)
    plan, seen = stage(
        compare_rows(stored, wanted, ["chunk_id"], place)
        .filter(was_live | new.isNotNull())
        .select(
            "chunk_id",
            *(coalesce(new[name], old[name]).alias(name) for name in place),
            when(~was_live, "add")
            .when(new.isNull(), "delete")
            .otherwise("keep")
            .alias("index_action"),
            (zeroifnull(old["revision"]) + 1).alias("revision"),
        ),
        changes=count_if(action != "keep"),
    )
    if seen["changes"]:
        # Staged on their own, few additions are known to be few, and their texts need no shuffle.
        additions, _ = stage(plan.filter(action == "add"))
        rechunked = with_chunk_ids(
            chunk_documents(
                select_documents(build_semi_join_filter(additions, "path")(files))
            )
        )
        added = embed(
            rechunked.join(
                additions.select("chunk_id", "revision", "index_action"), "chunk_id"
            ),
            "content",
        )
        changes = added.unionByName(
            plan.filter(action == "delete"), allowMissingColumns=True
        )
        index.upsert(changes.withColumn("deleted", action == "delete"), unique=True)
    return plan.drop("revision")
