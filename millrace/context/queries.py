"""Context jobs that read from a dataset folder. Jobs that write tables use a scratch warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.context import cell_index, chunks, documents, embedding, retrieval
from millrace.sources.datasets import read_dataset
from millrace.sources.folders import read_folder
from millrace.storage.warehouse import Warehouse


def context_document_scan(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Read the documents to index from the `workspace` folder if given, otherwise from the dataset."""
    if workspace:
        return documents.select_documents(
            read_folder(spark, workspace, documents.is_indexed())
        )
    return documents.select_documents(read_dataset(spark, data_dir, "workspace_files"))


def context_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into overlapping chunks."""
    return chunks.chunk_documents(context_document_scan(spark, data_dir).drop("kind"))


def context_chunk_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk with the word vector model."""
    embed = embedding.word_embedder(read_dataset(spark, data_dir, "word_vectors"))
    return embed(context_chunking(spark, data_dir), "content").drop("content")


def external_model_embedding(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], embedding.Model] = embedding.load_trigram_model,
    dimensions: int = retrieval.INDEX_DIMENSIONS,
) -> DataFrame:
    """Embed each chunk with a caller-supplied model. The job fails if any chunk cannot be embedded."""
    # Inference costs far more per chunk than a shuffle, so rebalance to remove the skew caused by large files.
    chunks_with_ids = chunks.with_chunk_ids(context_chunking(spark, data_dir)).hint(
        "rebalance"
    )
    return embedding.model_embedder(load_model, dimensions)(
        chunks_with_ids, "content"
    ).select("chunk_id", "path", "chunk_index", "embedding")


def context_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the nearest stored chunks for each question using exact search."""
    index = read_dataset(spark, data_dir, "stored_chunks").select(
        "chunk_id", "path", "kind", "content", "embedding"
    )
    return retrieval.retrieve(read_dataset(spark, data_dir, "questions"), index)


def context_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's context text and source list for the language model."""
    questions, index = (
        read_dataset(spark, data_dir, name) for name in ("questions", "stored_chunks")
    )
    return retrieval.assemble_context(questions, index)


def context_search_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end search, embedding chunks and questions with the same model."""
    embed = embedding.word_embedder(read_dataset(spark, data_dir, "word_vectors"))
    index = embed(context_chunking(spark, data_dir), "content").select(
        "path", "chunk_index", "embedding"
    )
    questions = embed(
        read_dataset(spark, data_dir, "questions").drop("embedding"), "question"
    )
    return retrieval.retrieve(
        questions, index, embedding.WORD_DIMENSIONS, ["path", "chunk_index"]
    )


def context_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the chunks into 16 cells to show what the index covers."""
    centroids_table = cell_index.cells_table(Warehouse.scratch(spark))
    return cell_index.cluster_chunks(
        read_dataset(spark, data_dir, "stored_chunks"), centroids_table
    )


def approx_context_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate nearest-neighbour index once, then retrieve chunks for each question."""
    index = cell_index.CellIndex.of(Warehouse.scratch(spark))
    index.build(read_dataset(spark, data_dir, "stored_chunks"))
    return index.search(read_dataset(spark, data_dir, "questions"))
