"""Cluster normalised vectors into cells with k-means.

Initial centroids are sampled by hash, so they do not depend on partitioning or row order.
Each iteration scans all vectors and emits one partial sum per cell from each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

from millrace.operators.vectors import to_list_array, to_matrix, normalise_rows

# Approximate limit on the number of elements in a vector-by-centroid matrix product.
_MAX_PRODUCT_ELEMENTS = 2**22


@dataclass(frozen=True)
class Cells:
    """Fitted k-means cells. `anchors` are the centroids used for assignment; `centres` are the resulting cell means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def distance_scores(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return scores that rank the centroids by Euclidean distance from each vector."""
    return (centroids**2).sum(axis=1) - 2 * unit_vectors @ centroids.T


def split_into_blocks(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> list[np.ndarray]:
    return np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _MAX_PRODUCT_ELEMENTS + 1
    )


def _assign_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distance_scores(block, centroids).argmin(axis=1)
            for block in split_into_blocks(unit_vectors, centroids)
        ]
    )


def _cell_sums(matrix: np.ndarray, cell_ids: np.ndarray, num_cells: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(cell_ids, values, num_cells) for values in matrix.T]
    )


def _cell_means(
    sums: np.ndarray, sizes: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute each cell's mean. Empty cells keep their current centroid."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)


def deterministic_sample(df: DataFrame, key: str, size: int, salt: str) -> DataFrame:
    """Return a reproducible sample of up to `size` rows, chosen by a salted hash of `key`."""
    return df.orderBy(xxhash64(key, lit(salt))).limit(size)


def _initial_anchors(
    vectors: DataFrame, key: str, num_cells: int, dimensions: int
) -> np.ndarray:
    def sample_centroids(df: DataFrame, hash_col: str) -> np.ndarray:
        sample = (
            deterministic_sample(df, hash_col, 2 * num_cells, "start")
            .select("embedding")
            .toArrow()
        )
        unit_vectors = normalise_rows(to_matrix(sample["embedding"], dimensions))
        return unit_vectors[
            np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:num_cells]
        ]

    centroids = sample_centroids(vectors, key)
    # Duplicates may dominate the sample. Resample from distinct embeddings if there are too few centroids.
    return (
        centroids
        if len(centroids) == num_cells
        else sample_centroids(vectors.select("embedding").distinct(), "embedding")
    )


def _run_kmeans_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray | None
) -> tuple[Cells, float]:
    """Assign all vectors, returning the cells and the number of vectors reassigned since `previous_centroids`."""
    num_cells, dimensions = centroids.shape
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        (centroids, previous_centroids)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_centroids.value
        totals = np.zeros((num_cells, dimensions + 2))
        for batch in batches:
            unit_vectors = normalise_rows(to_matrix(batch["embedding"], dimensions))
            cell_ids = _assign_cells(unit_vectors, current)
            is_reassigned = cell_ids != (
                cell_ids if previous is None else _assign_cells(unit_vectors, previous)
            )
            totals += _cell_sums(
                np.column_stack([unit_vectors, np.ones(len(cell_ids)), is_reassigned]),
                cell_ids,
                num_cells,
            )
        nonempty_cells = np.flatnonzero(totals[:, dimensions])
        yield pa.record_batch(
            {"cell": nonempty_cells, "totals": to_list_array(totals[nonempty_cells])}
        )

    elementwise_sum = expr(
        "array(" + ", ".join(f"sum(totals[{i}])" for i in range(dimensions + 2)) + ")"
    )
    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell bigint, totals array<double>"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(elementwise_sum.alias("totals")).toArrow()
    )
    totals = np.zeros((num_cells, dimensions + 2))
    totals[np.asarray(cell_totals["cell"])] = to_matrix(
        cell_totals["totals"], dimensions + 2
    )
    sizes = totals[:, dimensions].astype(np.int64)
    return (
        Cells(centroids, _cell_means(totals[:, :dimensions], sizes, centroids), sizes),
        totals[:, -1].sum(),
    )


def fit_cells(
    vectors: DataFrame,
    key: str,
    num_cells: int,
    dimensions: int,
    unsettled_share: float,
) -> Cells:
    """Fit up to `num_cells` cells to `vectors`. Each `embedding` must have a finite, non-zero norm.

    Iterates until the fraction of vectors closer to another cell's centre than their own is at most `unsettled_share`.
    """
    centroids = _initial_anchors(vectors, key, num_cells, dimensions)
    if not len(centroids):
        return Cells(centroids, centroids, np.zeros(0, dtype=np.int64))
    cells, _ = _run_kmeans_iteration(vectors, centroids, None)
    while True:
        next_cells, num_reassigned = _run_kmeans_iteration(
            vectors, cells.centres, cells.anchors
        )
        if num_reassigned <= unsettled_share * cells.sizes.sum():
            return cells
        cells = next_cells


def with_cell(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add each vector's `cell` and its cosine similarity to that cell's centre as `centre_similarity`."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        (cells.anchors, normalise_rows(cells.centres))
    )

    @arrow_udf("cell int, centre_similarity double")
    def predict_cell(embeddings: pa.Array) -> pa.Array:
        anchors, centres = broadcast_centroids.value
        unit_vectors = normalise_rows(to_matrix(embeddings, anchors.shape[1]))
        cell_ids = _assign_cells(unit_vectors, anchors).astype(np.int32)
        similarity = (unit_vectors * centres[cell_ids]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids, similarity], ["cell", "centre_similarity"]
        )

    return vectors.withColumn("_place", predict_cell("embedding")).select(
        *vectors.columns, "_place.*"
    )
