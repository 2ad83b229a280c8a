"""Nearest neighbour search by cosine distance, without materialising the query-item cross join.

Each task multiplies a batch of items by the query matrix and emits only the candidates within its
running top k. A small query set is broadcast, which avoids shuffling the items. For a large query set,
both queries and items are split into tiles, and each pair of tiles is searched independently.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.keyed import top_per_key
from millrace.operators.vectors import to_matrix, normalise_rows
from millrace.storage.scratch import stage

MAX_BROADCAST_NUMBERS = 2**21
ITEM_TILE_NUMBERS = 2**22

# Distances are compared as integer multiples of 1e-9, so floating-point noise cannot break a tie.
_SCALE = 10**9

_QUERY_BLOCK_SIZE = 128
_ITEM_BLOCK_SIZE = 10_000


class _TopKTracker:
    """Tracks the k smallest distances seen so far for each query within a task."""

    def __init__(self, queries: pa.Table, dimensions: int, max_k: int):
        self.ids = np.asarray(queries["query_id"])
        self.wanted = np.asarray(queries["k"])
        self._directions = normalise_rows(to_matrix(queries["embedding"], dimensions))
        self._probed_cell = np.asarray(pc.list_flatten(queries["probes"]))
        self._probing_query = np.asarray(pc.list_parent_indices(queries["probes"]))
        self._best = np.full((len(queries), max_k), np.iinfo(np.int64).max)

    def enter(
        self, cell: int, items: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Score a cell's items against the queries that probe it. Yield query indices, row indices and distances."""
        probing_queries = self._probing_query[self._probed_cell == cell]
        max_k = self._best.shape[1]
        for start in range(0, len(probing_queries), _QUERY_BLOCK_SIZE):
            query_idx = probing_queries[start : start + _QUERY_BLOCK_SIZE]
            distances = np.rint(
                (1 - self._directions[query_idx] @ items.T) * _SCALE
            ).astype(np.int64)
            # Pack the distance and row index into one integer, so ties go to the earlier row.
            sort_keys = distances * len(items) + np.arange(len(items))
            if len(items) > max_k:
                sort_keys = np.partition(sort_keys, max_k - 1)[:, :max_k]
            distances, row_idx = np.divmod(sort_keys, len(items))
            self._best[query_idx] = np.sort(
                np.hstack([self._best[query_idx], distances])
            )[:, :max_k]
            in_top_k = (
                distances <= self._best[query_idx, self.wanted[query_idx] - 1][:, None]
            )
            yield query_idx[in_top_k.nonzero()[0]], row_idx[in_top_k], distances[
                in_top_k
            ]


@dataclass(frozen=True)
class _KnnSearch:
    dimensions: int
    tie_break: Sequence[str]
    max_k: int
    hits: StructType

    def with_broadcast_queries(self, queries: pa.Table, items: DataFrame) -> DataFrame:
        queries_bc = items.sparkSession.sparkContext.broadcast(queries)
        cells = (
            ", ".join(
                map(str, pc.unique(pc.list_flatten(queries["probes"])).to_pylist())
            )
            or "NULL"
        )
        return items.where(f"cell IN ({cells})").mapInArrow(
            lambda batches: self._run(queries_bc.value, batches), self.hits
        )

    def in_tiles(
        self, queries: DataFrame, items: DataFrame, queries_per_tile: int
    ) -> DataFrame:
        queries, metrics = stage(queries)
        max_cell_size = (
            items.groupBy("cell").count().agg(F.max("count")).first()[0] or 1
        )
        num_query_tiles = math.ceil(metrics["row_count"] / queries_per_tile)
        num_item_tiles = math.ceil(max_cell_size * self.dimensions / ITEM_TILE_NUMBERS)
        tiled_queries = (
            queries.withColumn("query_tile", _hash_to_tile(num_query_tiles, "query_id"))
            .withColumn("item_tile", _explode_tiles(num_item_tiles))
            .withColumn("cell", explode("probes"))
            .withColumn("probes", array("cell"))
            .groupBy("cell", "query_tile", "item_tile")
        )
        tiled_items = (
            items.withColumn(
                "item_tile", _hash_to_tile(num_item_tiles, *self.tie_break)
            )
            .withColumn("query_tile", _explode_tiles(num_query_tiles))
            .groupBy("cell", "query_tile", "item_tile")
        )

        def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
            batches = tile_items.drop_columns(["query_tile", "item_tile"]).to_batches(
                _ITEM_BLOCK_SIZE
            )
            return pa.Table.from_batches(
                self._run(tile_queries, batches), to_arrow_schema(self.hits)
            )

        return tiled_queries.cogroup(tiled_items).applyInArrow(search_tile, self.hits)

    def _run(
        self, queries: pa.Table, item_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tracker = _TopKTracker(queries.combine_chunks(), self.dimensions, self.max_k)
        schema = to_arrow_schema(self.hits)
        for unsorted_batch in item_batches:
            batch = unsorted_batch.sort_by(
                [(name, "ascending") for name in ("cell", *self.tie_break)]
            )
            items = normalise_rows(to_matrix(batch["embedding"], self.dimensions))
            candidates = [
                (query_idx, start + row_idx, distances)
                for cell, start, size in zip(
                    *np.unique(batch["cell"], return_index=True, return_counts=True)
                )
                for query_idx, row_idx, distances in tracker.enter(
                    cell, items[start : start + size]
                )
            ]
            if candidates:
                query_idx, row_idx, distances = map(np.concatenate, zip(*candidates))
                item_cols = batch.drop_columns("embedding").take(row_idx).columns
                yield pa.record_batch(
                    [
                        *item_cols,
                        tracker.ids[query_idx],
                        tracker.wanted[query_idx],
                        distances / _SCALE,
                    ],
                    schema,
                )


def _hash_to_tile(num_tiles: int, *key_cols: str) -> Column:
    return pmod(F.hash(*key_cols), lit(num_tiles))


def _explode_tiles(num_tiles: int) -> Column:
    return explode(sequence(lit(0), lit(num_tiles - 1)))


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    tie_break: Sequence[str],
    dimensions: int,
    max_k: int,
) -> DataFrame:
    """Return each query's `k` nearest items as `query_id`, `hit_rank`, `distance` and the items' other columns.

    `queries` has `query_id`, `k` (at most `max_k`) and `embedding`; `items` has `embedding`. All vectors
    must pass `is_finite_nonzero_vector`. If the queries have a `probes` list, each is compared only with
    items whose `cell` is in that list; otherwise the search is exact.
    """
    item_cols = items.drop("embedding").columns
    if "probes" not in queries.columns:
        queries = queries.withColumn("probes", lit([0]))
        items = items.withColumn("cell", lit(0))
    queries = queries.select("query_id", "k", "embedding", "probes")
    hit_schema = StructType(
        [
            *items.drop("embedding").schema,
            *StructType.fromDDL("query_id bigint, k int, distance double"),
        ]
    )
    search = _KnnSearch(dimensions, tie_break, max_k, hit_schema)

    query_limit = MAX_BROADCAST_NUMBERS // dimensions
    collected_queries = queries.limit(query_limit + 1).toArrow()
    if len(collected_queries) <= query_limit:
        candidates = search.with_broadcast_queries(collected_queries, items)
    else:
        candidates = search.in_tiles(queries, items, query_limit)
    ranked = top_per_key(
        candidates, ["query_id"], ["distance", *tie_break], max_k, "hit_rank"
    )
    return ranked.where(col("hit_rank") <= col("k")).select(
        "query_id", "hit_rank", *item_cols, "distance"
    )
