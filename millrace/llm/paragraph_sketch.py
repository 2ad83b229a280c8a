"""Subtractable document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph is inserted into three cells of a small table. Subtracting the tables of two versions cancels their
shared paragraphs regardless of document length, and peeling pure cells (those holding a single paragraph) recovers the
difference. If the difference is too large, decoding fails and the comparison is retried with a larger table. See
Eppstein et al., "What's the Difference? Efficient Set Reconciliation without Prior Context" (2011).
"""

import base64
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, unbase64
from xxhash import xxh64_intdigest

from millrace.llm.arrays import sizes_to_offsets, mix64, slice_by_size
from millrace.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize_to_scratch,
    sanitize_text,
)

# Each digest hashes to one cell in each of a table's three rows. This width can usually decode a dozen digests.
DEFAULT_WIDTH = 8
_NUM_HASHES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
_CELLS_PER_BATCH = 1 << 20

# A paragraph ends at a line break or the first sentence boundary after 200 bytes, so long lines are also split.
_PARAGRAPH = re.compile(rb"\S(?:[^\r\n]{200,}?[.!?](?= )|[^\r\n]*)")

_COMPARISON_SCHEMA = (
    "likeness double, removed array<long>, added array<long>, width int"
)
_DIGEST_LIST_TYPE = pa.list_(pa.int64())
_COMPARISON_TYPE = pa.struct(
    {
        "likeness": pa.float64(),
        "removed": _DIGEST_LIST_TYPE,
        "added": _DIGEST_LIST_TYPE,
        "width": pa.int32(),
    }
)


def paragraph_digests(text: bytes) -> np.ndarray:
    """Return the XXH64 digest of each whitespace-stripped paragraph. The k-th duplicate is hashed with seed k."""
    counts = Counter(map(bytes.strip, _PARAGRAPH.findall(text)))
    return np.array(
        [
            xxh64_intdigest(para, k)
            for para, count in counts.items()
            for k in range(count)
        ],
        np.uint64,
    )


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


def _add_digests(
    tables: np.ndarray,
    table_ids: np.ndarray,
    digests: np.ndarray,
    counts: np.ndarray | int,
) -> None:
    checksums = _checksums(digests)
    for row in range(_NUM_HASHES):
        cells = (
            table_ids,
            row,
            mix64(digests + np.uint64(row)) % np.uint64(tables.shape[2]),
        )
        np.add.at(tables["count"], cells, counts)
        np.bitwise_xor.at(tables["digest"], cells, digests)
        np.bitwise_xor.at(tables["check"], cells, checksums)


def _build_sketches(digests: list[np.ndarray], width: int) -> np.ndarray:
    """Build one IBLT per text from its paragraph digests."""
    tables = np.zeros((len(digests), _NUM_HASHES, width), _CELL_DTYPE)
    _add_digests(
        tables,
        np.repeat(np.arange(len(digests)), list(map(len, digests))),
        np.concatenate(digests),
        1,
    )
    return tables


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Peel pure cells in place. Return each recovered digest's table index and cell, sorted by table and digest."""
    table_ids, cells, stalled_rows = [], [], 0
    while stalled_rows < _NUM_HASHES:
        row = tables[:, len(cells) % _NUM_HASHES]
        table_idx, column_idx = np.nonzero(np.abs(row["count"]) == 1)
        candidates = row[table_idx, column_idx]
        is_pure = candidates["check"] == _checksums(candidates["digest"])
        table_ids.append(table_idx[is_pure])
        cells.append(candidates[is_pure])
        _add_digests(tables, table_ids[-1], cells[-1]["digest"], -cells[-1]["count"])
        stalled_rows = 0 if is_pure.any() else stalled_rows + 1
    table_ids = np.concatenate(table_ids)
    cells = np.concatenate(cells)
    order = np.lexsort((cells["digest"].view(np.int64), table_ids))
    return table_ids[order], cells[order]


def _compare_sketches(old: np.ndarray, new: np.ndarray) -> list[dict | None]:
    """Subtract and decode each pair of tables. The result is None for pairs that fail to decode."""
    diff = old.copy()
    diff["count"] -= new["count"]
    diff["digest"] ^= new["digest"]
    diff["check"] ^= new["check"]
    table_ids, cells = _peel(diff)
    decode_failed = (diff != np.zeros((), _CELL_DTYPE)).any(axis=(1, 2))
    n_changed = np.bincount(table_ids, minlength=len(diff))
    n_paragraphs = old["count"][:, 0].sum(axis=1) + new["count"][:, 0].sum(axis=1)
    jaccard = 1 - 2 * n_changed / np.maximum(n_paragraphs + n_changed, 1)

    def get_digests(sign: int) -> list[list[int]]:
        mask = cells["count"] == sign
        offsets = sizes_to_offsets(np.bincount(table_ids[mask], minlength=len(diff)))
        return pa.ListArray.from_arrays(
            offsets, cells["digest"][mask].view(np.int64)
        ).to_pylist()

    return [
        (
            None
            if failed
            else {
                "likeness": similarity,
                "removed": removed,
                "added": added,
                "width": diff.shape[2],
            }
        )
        for failed, similarity, removed, added in zip(
            decode_failed, jaccard.tolist(), get_digests(1), get_digests(-1)
        )
    ]


def _batch_slices(count: int, width: int) -> list[slice]:
    return slice_by_size(np.full(count, _NUM_HASHES * width), _CELLS_PER_BATCH)


def fingerprint(text: Column | str = "text", width: int = DEFAULT_WIDTH) -> Column:
    """Return the IBLT of all paragraphs in a text, encoded as `64 * width` Base64 characters.

    Paragraph order, blank lines and line ending style do not affect the result. Null is treated as empty text.
    """

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        digests = [paragraph_digests(text.as_py()) for text in texts]
        tables = (
            table
            for batch in _batch_slices(len(digests), width)
            for table in _build_sketches(digests[batch], width)
        )
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return fingerprint_udf(sanitize_text(text).cast("binary"))


def compare_fingerprints(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compute the paragraph-level diff of two texts using only their fingerprints.

    Returns a struct of the `removed` and `added` paragraph digests, the table `width`, and `likeness`: the Jaccard
    similarity of the paragraphs, or 1 if neither text has any. Returns null if the difference is too large to decode,
    or if either fingerprint is null or was built with a different width.
    """
    n_bytes = _NUM_HASHES * width * _CELL_DTYPE.itemsize

    @arrow_udf(_COMPARISON_SCHEMA)
    def compare_udf(old_sketches: pa.Array, new_sketches: pa.Array) -> pa.Array:
        pairs = list(
            zip(
                old_sketches.fill_null(b"").to_pylist(),
                new_sketches.fill_null(b"").to_pylist(),
            )
        )
        valid_rows = [
            row
            for row, pair in enumerate(pairs)
            if len(pair[0]) == len(pair[1]) == n_bytes
        ]
        tables = np.frombuffer(
            b"".join(table for row in valid_rows for table in pairs[row]), _CELL_DTYPE
        )
        results = dict(
            zip(
                valid_rows,
                _compare_sketches(
                    *tables.reshape(-1, 2, _NUM_HASHES, width).swapaxes(0, 1)
                ),
            )
        )
        return pa.array(
            [results.get(row) for row in range(len(pairs))], _COMPARISON_TYPE
        )

    return compare_udf(unbase64(old), unbase64(new))


def compare_texts(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two texts as in `compare_fingerprints`, doubling the width until decoding succeeds. Never returns null."""

    @arrow_udf(_COMPARISON_SCHEMA)
    def compare_udf(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        versions = [
            [paragraph_digests(text.as_py()) for text in texts]
            for texts in (old_texts, new_texts)
        ]
        results, current_width = [None] * len(old_texts), width
        while pending := [
            row for row, comparison in enumerate(results) if comparison is None
        ]:
            for batch in _batch_slices(len(pending), current_width):
                tables = (
                    _build_sketches(
                        [digests[row] for row in pending[batch]], current_width
                    )
                    for digests in versions
                )
                for row, comparison in zip(pending[batch], _compare_sketches(*tables)):
                    results[row] = comparison
            current_width *= 2
        return pa.array(results, _COMPARISON_TYPE)

    return compare_udf(
        sanitize_text(old).cast("binary"), sanitize_text(new).cast("binary")
    )


def compare_snapshots(
    old: DataFrame, new: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two corpus snapshots, returning the `compare_texts` fields for each `doc_id` in either one.

    The first pass joins only fingerprints; full texts are joined for documents that fail to decode. A document
    missing from one snapshot is treated as empty there, as is null text. Other columns are ignored. See
    `deduplicate_by_doc_id` for the handling of null and duplicate IDs.
    """
    old, new = (deduplicate_by_doc_id(select_id_and_text(docs)) for docs in (old, new))
    old_sketches, new_sketches = (
        docs.select("doc_id", fingerprint("text", width)) for docs in (old, new)
    )
    pairs = old_sketches.toDF("doc_id", "old").join(
        new_sketches.toDF("doc_id", "new"), "doc_id", "full"
    )
    first_pass = materialize_to_scratch(
        pairs.select(
            "doc_id", compare_fingerprints("old", "new", width).alias("comparison")
        )
    )
    second_pass = (
        first_pass.filter(col("comparison").isNull())
        .join(old.toDF("doc_id", "old"), "doc_id", "left")
        .join(new.toDF("doc_id", "new"), "doc_id", "left")
        .select("doc_id", compare_texts("old", "new", 2 * width).alias("comparison"))
    )
    return first_pass.dropna().union(second_pass).select("doc_id", "comparison.*")
