"""Weighted source mixing using fixed-size blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard samples a
block count for each source. A source's samples are indexed across all shards, and a per-epoch pseudorandom permutation
maps each index to a block. Slots are then filled by joining on the block index. Blocks are therefore sampled without
replacement within an epoch, and the mix is deterministic for a given seed.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.llm.arrays import (
    to_bytes_and_offsets,
    mix64,
    concat_ranges,
    split_batches,
    find_true_spans,
)
from millrace.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_to_scratch,
    get_shuffle_partitions,
    sanitize_text,
)
from millrace.operators.running import Ordering, before, with_running_aggregates
from millrace.session import create_local_dataframe

type Source = str | None

# The targets table has one row per source, is held in memory and is broadcast to every task.
MAX_SOURCES = 100_000
_SOURCE_TARGET_SCHEMA = (
    "name string, source_number long, source_size long, target double"
)
_PLACEMENT_TYPE = (
    "struct<shard: long, position: long, offset: long, first_word: long, n_words: long>"
)
_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_SHARDS_PER_GROUP = 64
_FEISTEL_ROUNDS = 4


def count_words(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""

    @arrow_udf("long")
    def count_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.as_py().split()) for text in texts], pa.int64())

    return count_words_udf(sanitize_text(text).cast("binary"))


def allocate_by_weight(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    sources = sorted(
        (source for source in sizes if weights.get(source, 0) > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(sources)]
    ).tolist()
    for source in sources:
        targets[source] = float(
            min(
                total * weights[source] / remaining_weights.pop(),
                max_epochs * sizes[source],
            )
        )
        total -= targets[source]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network with the bit width rounded up to an even number, cycle-walking until the value is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    pending = np.arange(len(indices))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ mix64(mix64(keys[pending] + np.uint64(round_idx)) ^ right) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_samples: int, capacity: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to `capacity`, resampling any overflow from the remaining capacity."""
    counts = np.zeros_like(capacity)
    while shortfall := n_samples - counts.sum():
        remaining = capacity - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def shard_counts(
    shard: int, quotas: np.ndarray, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for a shard and the cumulative counts for all preceding shards.

    Quotas are bisected down to a small group of shards, which then sample sequentially from the group's quota.
    Each shard deterministically replays the splits leading to it, so the counts sum to the quotas without coordination.
    """
    start = 0
    end = math.ceil(quotas.sum() / shard_blocks)
    counts, offsets = quotas, np.zeros_like(quotas)
    while end - start > 1:
        should_bisect = end - start > _SHARDS_PER_GROUP
        split = (start + end) // 2 if should_bisect else start + 1
        slots = (split - start) * shard_blocks
        lower = (
            (counts * (slots / counts.sum())).astype(np.int64)
            if should_bisect
            else np.zeros_like(counts)
        )
        lower += _sample_capped_multinomial(
            np.random.default_rng([seed, start, end]),
            slots - lower.sum(),
            counts - lower,
        )
        if shard < split:
            end, counts = split, lower
        else:
            start = split
            counts = counts - lower
            offsets = offsets + lower
    return counts, offsets


@dataclass(frozen=True)
class Layout:
    """Output layout with `block_words` words per block and `shard_blocks` blocks per shard.

    A source's last block, the block that reaches its target, and the last shard may be partial.
    """

    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def slots(
        self, shard: int, sizes: np.ndarray, targets: np.ndarray
    ) -> pa.RecordBatch:
        """Return the source number, block index and sampled word count for each position in a shard."""
        blocks = self.blocks(sizes)
        quotas = self.quotas(sizes, targets)
        counts, offsets = shard_counts(shard, quotas, self.shard_blocks, self.seed)
        sources = np.repeat(np.arange(len(sizes)), counts)
        epochs, indices = np.divmod(concat_ranges(offsets, counts), blocks[sources])
        epoch_words = np.minimum(
            targets[sources] - epochs * sizes[sources], sizes[sources]
        )
        slot_words = np.minimum(
            epoch_words - indices * self.block_words, self.block_words
        )
        # Exclude a partial last block from the permutation so the target word count is met exactly.
        n_full = sizes[sources] // self.block_words
        keys = mix64(
            mix64(sources + self.seed * MAX_SOURCES) + epochs.astype(np.uint64)
        )
        is_full = indices < n_full
        indices[is_full] = permute(indices[is_full], n_full[is_full], keys[is_full])
        positions = np.random.default_rng([self.seed, shard]).permutation(len(sources))
        columns = [
            np.full(len(sources), shard),
            positions,
            sources,
            indices,
            slot_words,
        ]
        return pa.record_batch(
            columns, ["shard", "position", "source_number", "block", "slot_words"]
        )

    def blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def quotas(self, sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        return epochs * self.blocks(sizes) + self.blocks(remainder)


def _slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(batch["text"].cast(pa.string()), "", " ")
        )
        starts, ends = find_true_spans(_IS_WORD_BYTE[data])
        rows = pc.list_parent_indices(batch["places"]).to_numpy()
        placements = batch["places"].flatten()
        first = (
            np.searchsorted(starts, offsets[rows])
            + placements.field("first_word").to_numpy()
        )
        last = first + placements.field("n_words").to_numpy() - 1
        texts = pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(starts[first], ends[last])
            ],
            pa.string(),
        )
        yield batch.select(["doc_id", "source"]).take(rows).append_column(
            "place", placements
        ).append_column("text", texts)


@dataclass(frozen=True)
class Mix:
    """A mixing plan for `docs`.

    `sizes` holds each document's `size` and its source's `source_size` and `target`, all in words. `pieces` maps
    document spans to output blocks: `n_words` words of document `doc_id`, starting at `first_word`, are placed at
    word `offset` of the block identified by `shard` and `position`.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `sizes` with a `taken` column: the number of words sampled from each document, including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Assemble the output blocks: `shard`, `position`, `source`, `doc_ids`, `n_words` and `text`.

        Whitespace within each span is preserved. Spans from different documents are separated by a blank line.
        """
        placement = struct("shard", "position", "offset", "first_word", "n_words")
        placements = self.pieces.groupBy("doc_id").agg(
            collect_list(placement.cast(_PLACEMENT_TYPE)).alias("places")
        )
        piece = struct("place.offset", "doc_id", "text")
        return (
            self.docs.join(placements, "doc_id")
            .mapInArrow(
                _slice_texts,
                f"doc_id long, source string, place {_PLACEMENT_TYPE}, text string",
            )
            .withColumns(
                {"shard": col("place.shard"), "position": col("place.position")}
            )
            .repartition("shard", "position")
            .groupBy("shard", "position", "source")
            .agg(
                sort_array(collect_list(piece)).alias("pieces"),
                F.sum("place.n_words").alias("n_words"),
            )
            .withColumns(
                {
                    "doc_ids": col("pieces.doc_id"),
                    "text": array_join("pieces.text", "\n\n"),
                }
            )
            .select("shard", "position", "source", "doc_ids", "n_words", "text")
        )


def _source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total word count per source, with sources in code point order and null last."""
    rows = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES:,} sources; group them more coarsely"
        )
    return dict(rows)


def _pack_into_blocks(
    doc_sizes: DataFrame, n_documents: int, layout: Layout
) -> DataFrame:
    """Return one row per document and `block` it overlaps, with the document's `start` offset within its source."""
    # Split the prefix sum into about sqrt(n) buckets of sqrt(n) documents, regardless of source skew.
    bucket = shiftright("rank", 63 - n_documents.bit_length() // 2)
    rank = xxhash64("doc_id", lit(layout.seed))
    doc_offsets = with_running_aggregates(
        doc_sizes.filter("size > 0").select(
            "doc_id", "source_number", "size", rank.alias("rank")
        ),
        Ordering(["source_number"], ["rank", "doc_id"], bucket),
        start=before(F.sum, col("size")),
    ).fillna({"start": 0})
    blocks_sql = f"sequence(start div {layout.block_words}, (start + size - 1) div {layout.block_words})"
    return doc_offsets.select(
        "doc_id",
        "source_number",
        "start",
        "size",
        explode(expr(blocks_sql)).alias("block"),
    )


def _assign_shard_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, layout: Layout
) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield layout.slots(shard, sizes, targets)

    n_shards = math.ceil(layout.quotas(sizes, targets).sum() / layout.shard_blocks)
    shards = spark.range(
        0,
        n_shards,
        numPartitions=min(
            n_shards // _SHARDS_PER_GROUP + 1, get_shuffle_partitions(spark)
        ),
    )
    return shards.mapInArrow(
        generate_slots,
        "shard long, position long, source_number long, block long, slot_words long",
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]],
    scale: float = 1.0,
    max_epochs: float = 2.0,
    layout: Layout = Layout(),
) -> Mix:
    """Plan a mix of documents weighted by `source`, targeting `scale` times their total word count.

    `weights` may be a callable that receives the distinct sources in code point order, null last. Sources without a
    weight are excluded. Each source contributes its target (see `allocate_by_weight`), rounded to a whole word.

    Null is treated as a regular source. Null, empty and blank texts have size 0 and are never sampled. Other columns
    are ignored. See `deduplicate_by_doc_id` for the handling of null and duplicate IDs.
    """
    spark = docs.sparkSession
    docs = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        sanitize_text().alias("text"),
    )
    docs = deduplicate_by_doc_id(docs)
    doc_sizes = materialize_to_scratch(
        docs.select("doc_id", "source", count_words().alias("size"))
    )
    sizes = _source_sizes(doc_sizes)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_by_weight(
        sizes, weights, scale * sum(sizes.values()), max_epochs
    )
    source_targets = [
        (source, number, sizes[source], targets[source])
        for number, source in enumerate(sizes)
    ]
    source_targets = create_local_dataframe(
        spark, source_targets, StructType.fromDDL(_SOURCE_TARGET_SCHEMA)
    )
    docs_with_targets = doc_sizes.join(
        broadcast(source_targets), col("source").eqNullSafe(col("name"))
    )

    rounded_counts = (
        np.array([round(counts[source]) for source in sizes], np.int64)
        for counts in (sizes, targets)
    )
    block_start = col("block") * layout.block_words
    start = greatest("start", block_start)
    end = least(col("start") + col("size"), block_start + col("slot_words"))
    pieces = (
        _pack_into_blocks(docs_with_targets, doc_sizes.count(), layout)
        # Force a sort-merge join: slots grow with the corpus, but Spark estimates their size from the small input range.
        .join(
            _assign_shard_slots(spark, *rounded_counts, layout).hint("merge"),
            ["source_number", "block"],
        )
        .filter(start < end)
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - col("start"),
                "n_words": end - start,
            }
        )
        .select("shard", "position", "offset", "doc_id", "first_word", "n_words")
    )
    return Mix(
        docs,
        docs_with_targets.select("doc_id", "source", "size", "source_size", "target"),
        pieces,
    )
