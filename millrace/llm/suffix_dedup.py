"""Exact substring deduplication, using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted most significant digit first, and only as deep as the window: those still in the same group at
that depth are exactly the repeated windows. The first passes are Spark shuffles, and the rest run inside a task
once a bucket is small enough.

The leading digits of a suffix come from its *anchor* (minimizer), the n-gram in its window with the smallest hash.
Equal windows have equal anchors, as they would have equal prefixes, but adjacent suffixes also tend to share one.
They are shuffled together as a *run* that stores their bytes once, so a pass shuffles about 4x the text size
instead of 50x.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc

from millrace.llm.arrays import (
    sizes_to_offsets,
    changes,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    merge_spans,
    mix64,
    concat_ranges,
    sliding_minimum,
    split_batches,
    slice_by_size,
)
from millrace.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize_to_scratch,
    settled,
    get_shuffle_partitions,
)

# Anchors are computed for 2 ** 16 suffixes at a time, so an n-gram's position fits in the low bits of its hash.
_BLOCK_SIZE = 1 << 16
_POSITION_BITS = 17
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)

# Sampling interval, in suffixes, for estimating the load on each anchor.
_LOAD_UNIT = 4096
# The list of hot anchors is capped because it is broadcast. It only affects load balancing, never the result.
_MAX_HOT_ANCHORS = 1 << 20

# If one shuffle is not enough, the first digit partitions the data into this many materialized waves. They are
# sorted sequentially to limit the disk space used by shuffle files.
_WAVES = 16

# A run is (doc_id, start, anchor, text, repeated). `anchor` is the offset of its anchor in `text`, or this sentinel
# for a single suffix keyed by its whole window. A run that is a known duplicate drops its text and stores its length
# in `repeated`.
_WHOLE_WINDOW = -1
_RUN_ENCODINGS = {
    "doc_id": "DELTA_BINARY_PACKED",
    "start": "BYTE_STREAM_SPLIT",
    "anchor": "BYTE_STREAM_SPLIT",
    "text": "DELTA_LENGTH_BYTE_ARRAY",
    "repeated": "BYTE_STREAM_SPLIT",
}
_PACKED_RUNS_SCHEMA = "bucket long, sender long, runs binary"


def _sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), f"{byte_order}u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def _ngram_hashes(
    words: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the `size` bytes at each of `positions`, leaving the position bits clear."""
    hashes = np.uint64(0)
    for offset in range(0, size, 8):
        word = words[offset:][positions] << 8 * max(offset + 8 - size, 0)
        hashes = (hashes ^ hashes >> 29 ^ word) * np.uint64(0x9FB21C651E98DF25)
    return hashes & ~_POSITION_MASK


def _spans_multiple_documents(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group spans multiple documents. `group_ids` must be sorted and start at 1."""
    is_multi_doc = np.zeros(len(group_ids) + 1, bool)
    is_multi_doc[group_ids[changes(doc_ids) & ~changes(group_ids)]] = True
    return is_multi_doc[group_ids]


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_ids: np.ndarray,
    doc_ids: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine groups of suffixes with an MSD radix sort on their first `depth` bytes.

    A digit is as many bytes as fit in a 64-bit word alongside the group id. Each pass is stable and drops groups
    confined to a single document. Returns the remaining (suffixes, group_ids, doc_ids) in sorted order.
    """
    words = _sliding_uint64(data, ">").astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        digit_bits = 8 * min(
            (64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes
        )
        keys = group_ids.view(np.uint64) << digit_bits | words[sorted_bytes:][
            suffixes
        ] >> (64 - digit_bits)
        order = np.argsort(keys, kind="stable")
        group_ids = np.cumsum(changes(keys[order]))
        doc_ids = doc_ids[order]
        is_multi_doc = _spans_multiple_documents(group_ids, doc_ids)
        suffixes = suffixes[order[is_multi_doc]]
        group_ids = group_ids[is_multi_doc]
        doc_ids = doc_ids[is_multi_doc]
        sorted_bytes += digit_bits // 8
    return suffixes, group_ids, doc_ids


def _find_shared_prefix_runs(runs: pa.RecordBatch, digits: np.ndarray) -> np.ndarray:
    """Return the indices of unresolved runs whose leading digits span documents, sorted by digits and document."""
    doc_ids = runs["doc_id"].to_numpy()
    indices = np.flatnonzero(runs["repeated"].to_numpy() == 0)
    indices = indices[np.argsort(digits[indices])]
    indices = indices[
        _spans_multiple_documents(np.cumsum(changes(digits[indices])), doc_ids[indices])
    ]
    return indices[np.lexsort((doc_ids[indices], digits[indices]))]


def _duplicate_run_mask(runs: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the runs that exactly duplicate a run with a smaller `doc_id` in this batch."""
    text_codes = runs["text"].dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return doc_ids > min_doc_ids[text_codes]


def _mark_repeated(runs: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    repeated = (
        runs["repeated"].to_numpy() + mask * pc.binary_length(runs["text"]).to_numpy()
    )
    return pa.record_batch(
        [*runs.columns[:3], pc.if_else(mask, b"", runs["text"]), repeated],
        schema=runs.schema,
    )


def _merge_spans_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    starts, ends = merge_spans(doc_indices << 32 | starts, doc_indices << 32 | ends)
    return pa.table(
        {
            "doc_id": unique_ids[starts >> 32],
            "start": starts % 2**32,
            "end": ends % 2**32,
        }
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the input into batches of about `limit` bytes."""
    batches = filter(len, batches)

    def take_until_limit(first_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        for batch in chain([first_batch], batches):
            yield batch
            if (total_bytes := total_bytes + batch.nbytes) >= limit:
                return

    return (
        pa.concat_batches(list(take_until_limit(first_batch)))
        for first_batch in batches
    )


def _pack_runs(runs: pa.RecordBatch) -> bytes:
    """Serialize runs into one compressed Parquet payload. Shuffling them as rows would take three times the space."""
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        pa.table(runs),
        sink,
        compression="zstd",
        column_encoding=_RUN_ENCODINGS,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def _unpack_runs(packed_runs: pa.Table) -> pa.RecordBatch:
    tables = (
        pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
        for payload in packed_runs["runs"]
    )
    return pa.concat_batches(
        [batch for table in tables for batch in table.to_batches()]
    )


@dataclass(frozen=True)
class _RadixSplit:
    """A split of `bucket`, one of the current `buckets`, into `radix` sub-buckets by the next digit."""

    bucket: int
    buckets: int
    radix: int


@dataclass(frozen=True)
class _SortPasses:
    """Executor-side logic for the passes of one radix sort."""

    window: int

    @property
    def gram(self) -> int:
        return math.ceil(self.window / 3)

    def _anchored(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each block's runs as arrays of (text row, run start, suffix count, anchor hash, anchor offset)."""
        for base in range(0, len(data) - self.window + 1, _BLOCK_SIZE):
            block = data[base : base + _BLOCK_SIZE + self.window - 1]
            hashes = _ngram_hashes(
                _sliding_uint64(block, "<").copy(),
                slice(len(block) - self.gram + 1),
                self.gram,
            )
            minimizers = sliding_minimum(
                hashes | np.arange(len(hashes), dtype=np.uint64),
                self.window - self.gram + 1,
            )
            is_run_start = changes(minimizers >> _POSITION_BITS)
            is_run_start[
                offsets[
                    slice(*np.searchsorted(offsets, [base, base + len(minimizers)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_run_start)
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            remaining_windows = offsets[rows + 1] - self.window + 1 - (base + starts)
            counts = np.minimum(
                np.diff(starts, append=len(minimizers)), remaining_windows
            )
            rows, starts, counts = (
                values[remaining_windows > 0] for values in (rows, starts, counts)
            )
            anchor_offsets = (minimizers[starts] & _POSITION_MASK).view(
                np.int64
            ) - starts
            yield rows, base + starts, counts, minimizers[
                starts
            ] & ~_POSITION_MASK, anchor_offsets

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample the anchor of one suffix in every `_LOAD_UNIT`."""
        for batch in batches:
            samples = [
                np.repeat(
                    anchors, (starts + counts) // _LOAD_UNIT - starts // _LOAD_UNIT
                )
                for _, starts, counts, anchors, _ in self._anchored(
                    *to_bytes_and_offsets(batch["text"])
                )
            ]
            if samples:
                yield pa.record_batch(
                    {"anchor": np.concatenate(samples).view(np.int64)}
                )

    def runs(
        self, batch: pa.RecordBatch, hot_anchors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Group all suffixes with a full window into runs. Each suffix with a hot anchor gets its own run."""
        (data, offsets), doc_ids = (
            to_bytes_and_offsets(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        for rows, starts, counts, anchors, anchor_offsets in self._anchored(
            data, offsets
        ):
            is_hot = np.searchsorted(hot_anchors, anchors, "right") > np.searchsorted(
                hot_anchors, anchors
            )
            n_splits = np.where(is_hot, counts, 1)
            rows = np.repeat(rows, n_splits)
            starts = concat_ranges(starts, n_splits)
            sizes = np.repeat(counts // n_splits, n_splits) + self.window - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "anchor": np.repeat(
                        np.where(is_hot, _WHOLE_WINDOW, anchor_offsets), n_splits
                    ).astype(np.int32),
                    "text": from_bytes_and_offsets(
                        data.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
                    ),
                    "repeated": np.zeros(len(starts), np.int32),
                }
            )

    def _leading_digits(self, runs: pa.RecordBatch) -> np.ndarray:
        """Compute a partition key shared by equal windows. Known duplicates need no co-location, so use `doc_id`."""
        data, offsets = to_bytes_and_offsets(runs["text"])
        words = _sliding_uint64(data, "<")
        anchors = runs["anchor"].to_numpy()
        is_unresolved = np.diff(offsets) > 0
        is_anchored = is_unresolved & (anchors != _WHOLE_WINDOW)
        is_hot = is_unresolved & (anchors == _WHOLE_WINDOW)
        digits = runs["doc_id"].to_numpy().astype(np.uint64)
        digits[is_anchored] = _ngram_hashes(
            words, (offsets[:-1] + anchors)[is_anchored], self.gram
        )
        digits[is_hot] = _ngram_hashes(words, offsets[:-1][is_hot], self.window)
        return mix64(digits)

    def distribute(
        self, runs: pa.RecordBatch, split: _RadixSplit, sender: int
    ) -> pa.RecordBatch:
        """Partition runs for one shuffle pass, returning one packed payload per target bucket.

        Duplicates of an earlier document in this batch are resolved map-side, so a hot passage is sent only once.
        """
        digits = self._leading_digits(runs)
        is_duplicate = np.zeros(len(runs), bool)
        candidates = _find_shared_prefix_runs(runs, digits)
        is_duplicate[candidates] = _duplicate_run_mask(runs.take(candidates))
        digits[is_duplicate] = mix64(runs["doc_id"].to_numpy()[is_duplicate])
        bucket_ids = (digits // split.buckets % split.radix).astype(
            np.min_scalar_type(split.radix)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = split.bucket + split.buckets * bucket_ids[order].astype(np.int64)
        starts = np.flatnonzero(changes(bucket_ids))
        packed = [
            _pack_runs(_mark_repeated(runs.take(rows), is_duplicate[rows]))
            for rows in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {
                "bucket": bucket_ids[starts],
                "sender": np.full(len(starts), sender),
                "runs": packed,
            }
        )

    def finish(self, packed_runs: pa.Table) -> pa.Table:
        """Run the remaining passes over one bucket and return its duplicate spans as (doc_id, start, end)."""
        runs = _unpack_runs(packed_runs)
        # Arrow would otherwise retain the payloads' memory on top of the arrays that NumPy is about to allocate.
        pa.default_memory_pool().release_unused()
        doc_ids, starts, repeated = (
            runs[name].to_numpy().astype(np.int64)
            for name in ("doc_id", "start", "repeated")
        )
        spans = [np.stack([doc_ids, starts, starts + repeated])[:, repeated > 0]]

        digits = self._leading_digits(runs)
        candidates = _find_shared_prefix_runs(runs, digits)
        group_offsets = np.append(
            np.flatnonzero(changes(digits[candidates])), len(candidates)
        )
        sizes = pc.binary_length(runs["text"]).to_numpy()
        for chunk in slice_by_size(
            np.diff(sizes_to_offsets(sizes[candidates])[group_offsets]), 2 * _BLOCK_SIZE
        ):
            rows = candidates[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            run, start, end = self._repeats(
                runs["text"].take(rows), np.cumsum(changes(digits[rows])), doc_ids[rows]
            )
            spans.append(
                np.stack(
                    [
                        doc_ids[rows[run]],
                        starts[rows[run]] + start,
                        starts[rows[run]] + end,
                    ]
                )
            )
        return _merge_spans_by_document(*np.concatenate(spans, axis=1))

    def _repeats(
        self, texts: pa.Array, group_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find (run, start, end) spans that occur in an earlier document. Runs must be sorted by group and document."""
        data, offsets = to_bytes_and_offsets(texts)
        counts = np.diff(offsets) - self.window + 1
        suffixes, group_ids, doc_ids = sort_suffixes(
            data,
            concat_ranges(offsets[:-1], counts),
            np.repeat(group_ids, counts),
            np.repeat(doc_ids, counts),
            self.window,
        )
        is_group_start = changes(group_ids)
        duplicates = suffixes[
            doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
        ]
        starts, ends = merge_spans(duplicates, duplicates + 1)
        run_indices = np.searchsorted(offsets, starts, "right") - 1
        return (
            run_indices,
            starts - offsets[run_indices],
            ends + self.window - 1 - offsets[run_indices],
        )


def _estimate_size_and_skew(
    docs: DataFrame, passes: _SortPasses, crowd: int
) -> tuple[int, np.ndarray]:
    """Return the estimated suffix count and the sorted hot anchors: those with more than `crowd` suffixes."""
    with settled(
        docs.select("text").mapInArrow(passes.loads, "anchor long")
    ) as samples:
        hot_anchors = (
            samples.groupBy("anchor").count().filter(col("count") * _LOAD_UNIT > crowd)
        )
        top_anchors = (
            hot_anchors.orderBy(desc("count"), "anchor")
            .limit(_MAX_HOT_ANCHORS)
            .toArrow()
        )
        return samples.count() * _LOAD_UNIT, np.sort(
            top_anchors["anchor"].to_numpy().view(np.uint64)
        )


def _next_pass(
    packed_runs: DataFrame, passes: _SortPasses, n_buckets: int, radix: int, lanes: int
) -> DataFrame:
    """Split each bucket `radix` ways. A bucket is still too large for one task, so it is salted across `lanes` tasks."""

    def split_bucket(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            passes.distribute(
                _unpack_runs(group),
                _RadixSplit(key[0].as_py(), n_buckets, radix),
                sender=key[1].as_py(),
            )
        )

    return (
        packed_runs.withColumn("lane", col("sender") % lanes)
        .groupBy("bucket", "lane")
        .applyInArrow(split_bucket, _PACKED_RUNS_SCHEMA)
    )


def _repeated_spans(
    docs: DataFrame, window: int, bucket_suffixes: int, fan_out: int
) -> DataFrame:
    spark = docs.sparkSession
    passes = _SortPasses(window)
    n_suffixes, hot_anchors = _estimate_size_and_skew(
        docs, passes, crowd=bucket_suffixes // 32
    )
    hot_anchors = spark.sparkContext.broadcast(hot_anchors)
    n_waves = min(_WAVES, fan_out) if n_suffixes > bucket_suffixes * fan_out else 1
    n_buckets = max(
        math.ceil(n_suffixes / n_waves / bucket_suffixes),
        min(2 * get_shuffle_partitions(spark), fan_out),
    )
    n_shuffles = math.ceil(math.log2(n_buckets) / math.log2(fan_out))
    radix = math.ceil(n_buckets ** (1 / n_shuffles))

    def build_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return passes.runs(batch, hot_anchors.value)

    def unpack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _unpack_runs(pa.table(batch.slice(row, 1))) for row in range(len(batch))
        )

    def partition_runs(
        df: DataFrame, get_runs: Callable, split: _RadixSplit
    ) -> DataFrame:
        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for runs in _coalesce_batches(
                chain.from_iterable(map(get_runs, batches)), limit=5 * bucket_suffixes
            ):
                sender = (
                    hash((runs["doc_id"][0].as_py(), runs["start"][0].as_py()))
                    % radix**n_shuffles
                )
                yield passes.distribute(runs, split, sender)

        return df.mapInArrow(partition_batches, _PACKED_RUNS_SCHEMA)

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        return passes.finish(bucket)

    def find_wave_spans(wave: int, df: DataFrame, get_runs: Callable) -> DataFrame:
        packed_runs = partition_runs(df, get_runs, _RadixSplit(wave, n_waves, radix))
        for level in range(1, n_shuffles):
            packed_runs = _next_pass(
                packed_runs,
                passes,
                n_waves * radix**level,
                radix,
                lanes=radix ** (n_shuffles - level),
            )
        return materialize_to_scratch(
            packed_runs.groupBy("bucket").applyInArrow(
                find_bucket_spans, "doc_id long, start long, end long"
            )
        )

    # A deterministic row order ensures that a retried task emits exactly the same payloads.
    docs = docs.sortWithinPartitions("doc_id")
    if n_waves == 1:
        return find_wave_spans(0, docs, build_runs)
    with settled(
        partition_runs(docs, build_runs, _RadixSplit(0, 1, n_waves)), "bucket"
    ) as packed_runs:
        spans = [
            find_wave_spans(
                wave, packed_runs.filter(col("bucket") == wave), unpack_batch
            )
            for wave in range(n_waves)
        ]
    return reduce(DataFrame.union, spans)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches):
        texts, removed_spans = batch["text"].cast(pa.binary()).to_pylist(), [[]] * len(
            batch
        )
        for row in pc.indices_nonzero(batch["starts"].is_valid()).to_pylist():
            starts, ends = merge_spans(
                *(batch[name][row].values.to_numpy() for name in ("starts", "ends"))
            )
            removed_spans[row] = list(zip(starts.tolist(), ends.tolist()))
            texts[row] = b"".join(
                texts[row][end:start] for end, start in zip([0, *ends], [*starts, None])
            )
        columns = {
            "kept": pa.array(texts, pa.binary()),
            "removed": pa.array(removed_spans, span_list_type),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 50,
    *,
    bucket_suffixes: int = 5_000_000,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per document: `doc_id`, the remaining bytes in `kept`, and the maximal `removed` spans as byte
    offsets (`start`, `end`). A removal may split a character, so `kept` is binary. Windows never cross documents and
    are all matched against the original input; repeats within one document are retained. A null text is treated as
    empty, a text shorter than the window is unchanged, and other columns are ignored. See `deduplicate_by_doc_id`
    for null and duplicate ids.

    A task sorts about `bucket_suffixes` suffixes, and one shuffle splits a bucket at most `fan_out` ways: by default
    one shuffle handles 2.5 GB of text. Larger inputs are sorted in sequential waves, with one shuffle each up to
    40 GB and two up to 20 TB. Neither setting changes the result.
    """
    if not 2 <= window <= _BLOCK_SIZE:
        raise ValueError(f"window must be between 2 and {_BLOCK_SIZE} bytes")
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    spans = _repeated_spans(docs, window, bucket_suffixes, fan_out)
    doc_spans = spans.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    output_schema = (
        "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
    )
    return docs.join(doc_spans, "doc_id", "left").mapInArrow(
        _remove_spans, output_schema
    )
