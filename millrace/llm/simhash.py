"""Cluster near-duplicate documents by joining their SimHash fingerprints on Golay-code keys."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from millrace.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize_to_scratch,
    settled,
    sanitize_text,
)
from millrace.llm.golay import fuzzy_keys
from millrace.operators.graph import connected_components
from millrace.operators.keyed import lookup_join

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_BATCH = 1 << 10
# The number of keys per fingerprint grows steeply with the Hamming distance.
_MAX_DISTANCE = 4


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count every time. A text
    with fewer than `shingle_words` words is a single shingle; a null text or one without words has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts),
                "<i8",
            )
        )

    return simhash_udf(sanitize_text(text).cast("binary"))


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def _with_bucket_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                chunk = batch.slice(offset, _FINGERPRINTS_PER_BATCH)
                row_indices, keys = fuzzy_keys(
                    chunk["fingerprint"].to_numpy(), max_distance
                )
                yield chunk.take(row_indices).append_column("key", pa.array(keys))

    return nodes.select("node", "fingerprint").mapInArrow(
        explode_keys, "node long, fingerprint long, key long"
    )


def _verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    candidates = members.select(
        "key", col("node").alias("other"), col("fingerprint").alias("other_fingerprint")
    )
    is_match = (col("other") < col("node")) & (
        _hamming_distance("fingerprint", "other_fingerprint") <= max_distance
    )
    return members.join(candidates, "key").filter(is_match).select("node", "other")


def _links_through_midpoints(members: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for hot buckets that give the same components as all matching pairs, with a linear edge count.

    Each fingerprint is expanded to the points within half of `max_distance`, flipping only bits that vary in its
    buckets. Two matching fingerprints share a midpoint. The fingerprint nearest to that point is within
    `max_distance` of both, so it serves as the hub that connects them.
    """
    points = members.groupBy("node", "fingerprint").agg(
        bit_or("varying").alias("varying")
    )
    points = points.withColumn("point", col("fingerprint"))
    flip_masks = array(
        lit(0).cast("long"), *(shiftleft(lit(1).cast("long"), bit) for bit in range(64))
    )
    flip_masks = F.filter(
        flip_masks, lambda mask: mask.bitwiseAND(col("varying")) == mask
    )
    for _ in range((max_distance + 1) // 2):
        points = points.withColumn("flip", explode(flip_masks))
        points = points.withColumn("point", col("point").bitwiseXOR(col("flip")))
    neighbour = struct(_hamming_distance("fingerprint", "point").alias("away"), "node")
    midpoints = points.groupBy("point").agg(
        sort_array(collect_set(neighbour)).alias("visitors")
    )
    return (
        midpoints.filter(size("visitors") > 1)
        .select(
            col("visitors")[0].alias("hub"),
            inline(F.slice("visitors", 2, size("visitors"))),
        )
        .filter(col("hub.away") + col("away") <= max_distance)
        .select("node", col("hub.node").alias("other"))
    )


def fingerprint_groups(
    fingerprints: DataFrame, max_distance: int = 2, *, crowd: int = 16
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows: the minimum `doc_id` in each connected component.

    Identical fingerprints are first collapsed into one node. Nodes are then self-joined on bucket key and filtered by
    Hamming distance. Buckets with more than `crowd` nodes skip the pairwise join but yield the same components.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    nodes = materialize_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    keyed_nodes = _with_bucket_keys(nodes, max_distance)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = (
        keyed_nodes.groupBy("key")
        .agg(count("*").alias("size"), varying_bits.alias("varying"))
        .filter("size > 1")
    )
    with settled(lookup_join(keyed_nodes, buckets, "key", "inner")) as members:
        edges = _verified_pairs(
            members.filter(col("size") <= crowd), max_distance
        ).union(
            _links_through_midpoints(members.filter(col("size") > crowd), max_distance)
        )
        roots = connected_components(edges)
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup_join(fingerprints, groups, "fingerprint", "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with its `doc_id`, `fingerprint` (see `simhash`) and `component_id`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    minimum `doc_id` in the connected component. Null, empty and blank texts all have fingerprint zero, so they share
    a component. Other columns are ignored. See `deduplicate_by_doc_id` for null and duplicate ids.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    fingerprints = materialize_to_scratch(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return fingerprint_groups(fingerprints, max_distance)
