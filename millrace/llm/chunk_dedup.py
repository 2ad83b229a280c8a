"""Deduplicate passages across documents using content-defined chunking.

A gear rolling hash splits texts into variable-length chunks. A boundary depends only on the bytes just before it, so
an insertion does not affect later boundaries, and copies of a passage share their inner chunks at any offset. Chunks
are deduplicated by digest: the first occurrence is kept and later ones reference it. The bytes around each duplicate
are then compared with the source, which rules out digest collisions and finds the exact bounds of each passage.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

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
    find_true_spans,
)
from millrace.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize_to_scratch,
    settled,
    sanitize_text,
)
from millrace.llm.key_filter import KeyFilter
from millrace.operators.keyed import lookup_join

# The hash has 16 bits and shifts by one per byte, so it depends only on the last 16 bytes.
_GEAR_BITS = 16
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)

# Shorter matches are treated as coincidental, so a shorter chunk's digest also covers the bytes that follow it.
_MIN_MATCH_BYTES = 32
# Duplicate chunks are compared with their source in segments of at most this length, plus a margin on either side.
_SEGMENT_BYTES = 4096

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_PARTIAL_WORD_PATTERN = re.compile(rb"\S{1,32}(?=\s)")


@dataclass(frozen=True)
class ChunkingConfig:
    """Boundary rules for content-defined chunking.

    A cut follows a byte if the top `mask_bits` of its hash are zero and were nonzero for the preceding `min_size`
    bytes. Any `max_size` bytes without such a cut are split at their minimum hash. Unlike distance from the last cut,
    neither rule depends on how the text starts, so copies of a passage are chunked identically except within `reach`
    bytes of either end. The defaults give an average chunk size of about 33 bytes.
    """

    mask_bits: int = 4
    min_size: int = 16
    max_size: int = 64

    @property
    def reach(self) -> int:
        return _GEAR_BITS + self.min_size + self.max_size

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries for a buffer of concatenated texts."""
        hashes = compute_gear_hashes(data)
        # The first hashes of a text still depend on the previous text, so set them to the maximum to rank them last.
        hashes[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), _GEAR_BITS - 1))
        ] = (2**_GEAR_BITS - 1)
        candidates = _sorted_union(
            1 + np.flatnonzero(hashes >> (_GEAR_BITS - self.mask_bits) == 0), offsets
        )
        cuts = _sorted_union(
            candidates[np.diff(candidates, prepend=0) >= self.min_size], offsets
        )
        cuts = _sorted_union(cuts, self._backup_cuts(hashes, cuts))
        return _sorted_union(_prune_periodic_cuts(hashes, cuts), offsets)

    def _backup_cuts(self, hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        oversized = np.flatnonzero(np.diff(cuts) > self.max_size)
        positions = concat_ranges(cuts[oversized] + 1, np.diff(cuts)[oversized] - 1)
        argmins = (
            sliding_minimum(
                hashes[positions - 1].astype(np.int64) << 32 | positions, self.max_size
            )
            % 2**32
        )
        argmins = argmins[
            positions[self.max_size - 1 :] - positions[: len(argmins)] < self.max_size
        ]
        return argmins[changes(argmins)]


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate((left, right)), kind="stable")
    return merged[changes(merged)]


def _index_within_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    return (
        np.arange(len(is_run_start))
        - np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    )


def _prune_periodic_cuts(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Keep just enough cuts to cover a short repeating pattern, which is otherwise cut at the same hash each period."""
    starts, sizes = cuts[:-1], np.diff(cuts)
    repeat_indices = _index_within_runs(changes(hashes[starts]) | changes(sizes))
    return starts[repeat_indices % np.maximum(_MIN_MATCH_BYTES // sizes, 1) == 0]


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + gear[byte]` after every byte."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def split_content_defined_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig(), at_least: int = 0
) -> DataFrame:
    """Split texts into UTF-8 byte chunks: (`doc_id`, `start`, `chunk`, `turn`). Null and empty texts yield no rows.

    A chunk shorter than `at_least` bytes is extended into the next, but not past the end of its text. `turn` counts
    the identical chunks immediately before it, which distinguishes long runs of a repeating pattern from short ones.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = to_bytes_and_offsets(batch["text"])
            cuts = config.cuts(data, offsets)
            doc_indices = np.searchsorted(offsets, cuts[:-1], "right") - 1
            sizes = np.minimum(
                np.maximum(np.diff(cuts), at_least),
                offsets[doc_indices + 1] - cuts[:-1],
            )
            chunks = from_bytes_and_offsets(
                data.take(concat_ranges(cuts[:-1], sizes)), sizes_to_offsets(sizes)
            )
            is_run_start = changes(doc_indices)
            is_run_start[1:] |= pc.not_equal(chunks[1:], chunks[:-1]).to_numpy(
                zero_copy_only=False
            )
            locations = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": cuts[:-1] - offsets[doc_indices],
            }
            yield pa.record_batch(
                {**locations, "chunk": chunks, "turn": _index_within_runs(is_run_start)}
            )

    return select_id_and_text(docs).mapInArrow(
        chunk_batches, "doc_id long, start long, chunk binary, turn long"
    )


def _find_duplicate_segments(chunks: DataFrame) -> DataFrame:
    """Find segments whose chunks also occur in an earlier document, `source_id`, offset by `shift` bytes."""
    first_occurrences = (
        chunks.groupBy("digest")
        .agg(
            F.min(struct("doc_id", "start")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(col("first.doc_id") < col("last_id"))
        .select(
            "digest",
            col("first.doc_id").alias("source_id"),
            col("first.start").alias("source_start"),
        )
    )
    shift = col("source_start") - col("start")
    end = col("start") + col("size")
    return (
        lookup_join(
            chunks, materialize_to_scratch(first_occurrences), "digest", "inner"
        )
        .filter(col("source_id") < col("doc_id"))
        .groupBy(
            "doc_id",
            "source_id",
            shift.alias("shift"),
            floor(col("start") / _SEGMENT_BYTES),
        )
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .select("doc_id", "source_id", "shift", "start", "end")
    )


def with_source_text(
    segments: DataFrame, docs: DataFrame, lane_stretches: int = 4096
) -> DataFrame:
    """Join each segment to its `source` text, salting hot sources with one `lane` per `lane_stretches` segments."""
    salt_counts = segments.groupBy("source_id").agg(
        ceil(count("*") / lane_stretches).alias("lanes")
    )
    hot_sources = materialize_to_scratch(salt_counts.filter("lanes > 1"))
    n_salts = coalesce("lanes", lit(1))
    sources = (
        docs.filter(KeyFilter.of(salt_counts, "source_id").condition("doc_id"))
        .select(
            col("doc_id").alias("source_id"),
            sanitize_text().cast("binary").alias("source"),
        )
        .join(hot_sources, "source_id", "left")
        .select(
            "source_id", "source", explode(sequence(lit(0), n_salts - 1)).alias("lane")
        )
    )
    # Segments are small, so Spark would not treat a hot source as skewed and would broadcast them to its single task.
    segments = segments.join(hot_sources, "source_id", "left").withColumn(
        "lane", pmod(xxhash64("doc_id"), n_salts)
    )
    return segments.join(sources.hint("merge"), ["source_id", "lane"])


def _extract_source_excerpts(
    segments: DataFrame, docs: DataFrame, margin: int
) -> DataFrame:
    """Collect the source `excerpts` around each document's segments, with their aligned offsets in that document."""
    start = greatest(col("start") - margin, -col("shift"), lit(0))
    size = col("end") + margin - start
    excerpt = col("source").substr(
        (start + col("shift") + 1).cast("int"), size.cast("int")
    )
    return (
        with_source_text(segments, docs)
        .select(
            "doc_id",
            struct(start.alias("start"), excerpt.alias("bytes")).alias("excerpt"),
        )
        .groupBy("doc_id")
        .agg(collect_list("excerpt").alias("excerpts"))
    )


def _iter_merged_spans(spans: np.ndarray) -> Iterator[tuple[int, int]]:
    return zip(*(endpoints.tolist() for endpoints in merge_spans(*spans)))


def _find_matching_spans(
    text: bytes, excerpts: list[dict]
) -> Iterator[tuple[int, int]]:
    """Return the maximal spans of `text` covered by byte-for-byte matches with the excerpts."""
    matches = []
    for excerpt in excerpts:
        text_slice = np.frombuffer(text, np.uint8)[excerpt["start"] :][
            : len(excerpt["bytes"])
        ]
        spans = np.stack(
            find_true_spans(
                text_slice == np.frombuffer(excerpt["bytes"], np.uint8, len(text_slice))
            )
        )
        matches.append(
            excerpt["start"] + spans[:, spans[1] - spans[0] >= _MIN_MATCH_BYTES]
        )
    return _iter_merged_spans(np.concatenate(matches, axis=1))


def _extend_periodic_span(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Extend a periodic span (one whose middle third recurs within it) to cover the whole repeating run."""
    third = (end - start) // 3
    period = text.find(text[start + third : end - third], start + third + 1, end) - (
        start + third
    )
    if period < 0:
        return start, end
    data = np.frombuffer(text, np.uint8)
    starts, ends = find_true_spans(data[period:] == data[:-period])
    run_index = np.searchsorted(starts, start + third, "right") - 1
    return min(start, int(starts[run_index])), max(end, int(ends[run_index]) + period)


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span so that removing it splits no word or character and leaves whitespace between its neighbours."""

    def is_inside_word(offset: int) -> bool:
        return (
            0 < offset < len(text)
            and text[offset - 1] not in _WHITESPACE_BYTES
            and text[offset] not in _WHITESPACE_BYTES
        )

    def is_continuation_byte(offset: int) -> bool:
        return offset < len(text) and text[offset] & 0xC0 == 0x80

    if is_inside_word(start) and (
        partial_word := _PARTIAL_WORD_PATTERN.match(text, start, end)
    ):
        start = partial_word.end()
    if is_inside_word(end) and (
        partial_word := _PARTIAL_WORD_PATTERN.match(text[start:end][::-1])
    ):
        end -= partial_word.end()
    start += 0 < start < end < len(text) and text[start] in _WHITESPACE_BYTES
    while is_continuation_byte(start):
        start += 1
    while is_continuation_byte(end):
        end -= 1
    return start, end


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_bytes: int = 400,
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller `doc_id`.

    A passage needs at least `min_words` words, or `min_bytes` bytes for scripts written without spaces. It may combine
    matches from several earlier documents. Duplicates of twice `config.reach` (192 bytes by default) always share a
    chunk, even if they just repeat one word. Matches extend only as far as they agree with the first document that
    contains each chunk.

    Returns the documents with the deduplicated `text`, the `removed` spans as byte offsets (`start`, `end`) into the
    original, and their total length `n_removed`. These overwrite input columns of the same names; other columns pass
    through. Null and empty texts are unchanged, a full duplicate becomes empty, and repeats within one document are
    kept. See `deduplicate_by_doc_id` for how null and duplicate ids are handled.
    """
    docs = deduplicate_by_doc_id(docs)
    digests = split_content_defined_chunks(
        docs, config, at_least=_MIN_MATCH_BYTES
    ).select(
        "doc_id",
        "start",
        length("chunk").alias("size"),
        xxhash64("chunk", "turn").alias("digest"),
    )
    with settled(digests.filter(col("size") >= _MIN_MATCH_BYTES)) as chunks:
        segments = materialize_to_scratch(_find_duplicate_segments(chunks))
    excerpts = materialize_to_scratch(
        _extract_source_excerpts(segments, docs, margin=config.reach + _MIN_MATCH_BYTES)
    )

    def meets_min_length(text: bytes, start: int, end: int) -> bool:
        return end - start >= min_bytes or len(text[start:end].split()) >= min_words

    def remove_passages(text: bytes, source_excerpts: list[dict]) -> dict:
        spans = (
            span
            for span in _find_matching_spans(text, source_excerpts)
            if meets_min_length(text, *_trim_to_word_boundaries(text, *span))
        )
        spans = np.array(
            [_extend_periodic_span(text, *span) for span in spans], np.int64
        ).reshape(-1, 2)
        spans = [
            _trim_to_word_boundaries(text, *span)
            for span in _iter_merged_spans(spans.T)
        ]
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        return {
            "text": b"".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            ).decode(),
            "removed": spans,
        }

    @arrow_udf("text string, removed array<struct<start: long, end: long>>")
    def remove_passages_udf(texts: pa.Array, source_excerpts: pa.Array) -> pa.Array:
        rows = [{"removed": []}] * len(texts)
        for i in pc.indices_nonzero(texts.is_valid()).to_pylist():
            rows[i] = remove_passages(texts[i].as_py(), source_excerpts[i].as_py())
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            rows, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
        )

    docs = docs.drop("removed", "n_removed")
    affected_text = when(
        col("excerpts").isNotNull(), sanitize_text("row.text").cast("binary")
    )
    output_columns = {name: col("row")[name] for name in docs.columns} | {
        "text": coalesce("cut.text", "row.text")
    }
    n_removed = aggregate(
        "cut.removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        # Force a sort-merge join: excerpts of a hot source compress so well that Spark would wrongly broadcast them.
        .join(excerpts.hint("merge"), "doc_id", "left")
        # Mark the UDF as nondeterministic so that Spark does not evaluate it again in downstream filters.
        .select(
            "row",
            remove_passages_udf.asNondeterministic()(affected_text, "excerpts").alias(
                "cut"
            ),
        ).select(
            *(column.alias(name) for name, column in output_columns.items()),
            "cut.removed",
            n_removed.alias("n_removed"),
        )
    )
