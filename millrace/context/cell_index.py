"""Approximate nearest-neighbour index (IVF): vectors are clustered into cells, and queries probe only the nearest."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from millrace.context.retrieval import (
    INDEX_DIMENSIONS,
    MAX_SOURCES,
    retrieve,
    filter_valid_embeddings,
)
from millrace.operators.cells import (
    Cells,
    deterministic_sample,
    split_into_blocks,
    fit_cells,
    distance_scores,
    with_cell,
)
from millrace.operators.nearest import find_nearest_neighbours
from millrace.operators.vectors import to_matrix, normalise_rows
from millrace.session import create_local_dataframe
from millrace.storage.warehouse import Table, Warehouse

# Safety factor: real questions are further from the chunks than trial queries, which are sampled from the chunks.
_PROBE_MARGIN = 1.5


def cells_table(warehouse: Warehouse, name: str = "context.cells") -> Table:
    return Table(
        warehouse,
        name,
        "cell int, anchor array<double>, centre array<double>, size bigint, probes int",
    )


def store_cells(cells: Cells, table: Table, num_probes: int | None = None) -> None:
    columns = (cells.anchors.tolist(), cells.centres.tolist(), cells.sizes.tolist())
    rows = [
        (cell_id, *values, num_probes) for cell_id, values in enumerate(zip(*columns))
    ]
    table.replace(create_local_dataframe(table.spark, rows, table.schema))


def cluster_chunks(
    chunks: DataFrame,
    table: Table,
    num_cells: int = 16,
    dimensions: int = INDEX_DIMENSIONS,
) -> DataFrame:
    """Cluster chunks into `num_cells` cells, store the centroids, and return each chunk's cell assignment."""
    vectors = filter_valid_embeddings(
        chunks.select("chunk_id", "embedding"), dimensions
    )
    cells = fit_cells(vectors, "chunk_id", num_cells, dimensions, unsettled_share=0.02)
    store_cells(cells, table)
    return with_cell(vectors, cells).drop("embedding")


@dataclass(frozen=True)
class CellIndex:
    """An index backed by two tables: cell metadata, and vectors sorted by cell.

    For n vectors there are sqrt(n) cells. Their anchors are broadcast to every task, which takes 51 MB for
    ten billion 64-dimensional vectors.
    """

    cells: Table
    vectors: Table
    dimensions: int

    @classmethod
    def of(
        cls, warehouse: Warehouse, dimensions: int = INDEX_DIMENSIONS
    ) -> "CellIndex":
        vectors = Table(
            warehouse,
            "context.search_vectors",
            "cell int, chunk_id string, embedding array<float>",
        )
        return cls(cells_table(warehouse, "context.search_cells"), vectors, dimensions)

    def build(
        self, chunks: DataFrame, recall: float = 0.98, num_trials: int = 256
    ) -> None:
        """Build an index of about sqrt(n) cells, and calibrate the number of probes for the target `recall`.

        The probe count depends on how clustered the vectors are, so it is estimated by running an exact
        search for `num_trials` sampled vectors.
        """
        vectors = filter_valid_embeddings(
            chunks.select("chunk_id", "embedding"), self.dimensions
        )
        cells = fit_cells(
            vectors,
            "chunk_id",
            math.isqrt(vectors.count()) + 1,
            self.dimensions,
            unsettled_share=0.05,
        )
        # Rebalancing splits a skewed cell across several files.
        self.vectors.replace(
            with_cell(vectors, cells)
            .hint("rebalance", "cell")
            .sortWithinPartitions("cell")
        )
        store_cells(cells, self.cells, self._probes_needed(cells, recall, num_trials))

    def search(self, questions: DataFrame) -> DataFrame:
        """Return the approximate nearest chunks for each valid question, with exact distances."""
        stored_cells = self.cells.read().toArrow().sort_by("cell")
        if not len(stored_cells):
            return retrieve(
                questions, self.vectors.read().drop("cell"), self.dimensions
            )
        num_probes = stored_cells["probes"][0].as_py()
        dimensions = self.dimensions
        cell_metadata = (
            to_matrix(stored_cells["anchor"], dimensions),
            np.asarray(stored_cells["size"]),
        )
        broadcast_metadata = questions.sparkSession.sparkContext.broadcast(
            cell_metadata
        )

        @arrow_udf("array<int>")
        def select_probe_cells(embeddings: pa.Array) -> pa.Array:
            anchors, sizes = broadcast_metadata.value
            probe_lists = []
            for block in split_into_blocks(
                normalise_rows(to_matrix(embeddings, dimensions)), anchors
            ):
                ranked_cells = (
                    distance_scores(block, anchors).argsort().astype(np.int32)
                )
                chunks_before = sizes[ranked_cells].cumsum(axis=1) - sizes[ranked_cells]
                mask = (np.arange(len(anchors)) < num_probes) | (
                    chunks_before < MAX_SOURCES
                )
                probe_lists.append(
                    pa.ListArray.from_arrays(
                        np.append(0, mask.sum(axis=1).cumsum()), ranked_cells[mask]
                    )
                )
            return pa.concat_arrays(probe_lists)

        queries = filter_valid_embeddings(questions, dimensions).withColumn(
            "probes", select_probe_cells("embedding")
        )
        return retrieve(queries, self.vectors.read(), dimensions).drop("cell")

    def _probes_needed(self, cells: Cells, recall: float, num_trials: int) -> int:
        """Estimate the probe count from the ranks of the cells containing the exact neighbours of sampled chunks."""
        vectors = self.vectors.read().withColumnRenamed("cell", "home")
        sample = (
            deterministic_sample(vectors, "chunk_id", num_trials, "trial")
            .select("embedding")
            .toArrow()
        )
        sample = sample.append_column(
            "query_id", pa.array(range(len(sample)), pa.int64())
        )
        queries = self.cells.spark.createDataFrame(sample).withColumn(
            "k", lit(MAX_SOURCES + 1)
        )
        hits = find_nearest_neighbours(
            queries, vectors, ["chunk_id"], self.dimensions, MAX_SOURCES + 1
        )
        # Exclude self-matches and duplicates: they are always found, so they do not reflect recall on real questions.
        hits = hits.filter(col("distance") > 0).select("query_id", "home").toArrow()
        if not len(hits):
            return len(cells.anchors)
        unit_vectors = normalise_rows(to_matrix(sample["embedding"], self.dimensions))
        cell_ranks = (
            distance_scores(unit_vectors, cells.anchors).argsort().argsort() + 1
        )
        estimated_probes = np.quantile(
            cell_ranks[np.asarray(hits["query_id"]), np.asarray(hits["home"])], recall
        )
        # Near-duplicates of a sampled chunk bias the estimate downwards, so apply a lower bound.
        return math.ceil(
            max(estimated_probes * _PROBE_MARGIN, math.sqrt(len(cells.anchors)))
        )
