"""Split documents into overlapping chunks sized for an embedding model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sha2,
    transform,
)

from millrace.functions.ids import uuid5
from millrace.functions.text import WHITE_SPACE, strip

# Chunk length and overlap, in code points.
CHUNK_SIZE = 1800
CHUNK_OVERLAP = 200

# Whitespace plus the four ASCII information separators.
_WHITESPACE_CHARS = WHITE_SPACE + "\x1c\x1d\x1e\x1f"


def chunk_documents(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Explode `doc_text` into one row per chunk, replacing it with `chunk_index` and `content`.

    A chunk has at most `size` code points, overlaps the previous chunk by `overlap`, and ends at the last
    line break in its second half if there is one. Chunks are stripped, and blank ones are dropped.

    A regular expression splits the text into non-overlapping segments in a single pass. Each chunk is
    a segment prefixed with the last `overlap` code points of the previous segment.
    """
    if not 0 <= 4 * overlap <= size or size < 2:
        raise ValueError(
            "a chunk must have two code points or more, and the overlap at most a quarter of them"
        )
    max_len = size - overlap
    min_len = size // 2 - overlap
    until_end = rf".{{1,{max_len}}}+\z"
    until_newline = rf".{{{min_len},{max_len - 1}}}(?=\n)"
    full_length = rf".{{{max_len}}}"
    pattern = rf"(?s)(?:\A.{{{overlap}}})?(?:{until_end}|{until_newline}|{full_length})"

    def build_chunk(segment: Column, index: Column) -> Column:
        return strip(
            concat_ws("", right(get("_pieces", index - 1), lit(overlap)), segment),
            _WHITESPACE_CHARS,
        )

    chunks = array_remove(transform("_pieces", build_chunk), "")
    segmented = documents.withColumn(
        "_pieces",
        regexp_extract_all(strip(col("doc_text"), _WHITESPACE_CHARS), lit(pattern), 0),
    )
    return segmented.select(
        *documents.drop("doc_text").columns,
        posexplode(chunks).alias("chunk_index", "content"),
    )


def with_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add `content_hash` and a deterministic `chunk_id` derived from the chunk's path, index and content."""
    hashed = chunks.withColumn("content_hash", sha2("content", 256))
    return hashed.withColumn(
        "chunk_id", uuid5(concat_ws(":", "path", "chunk_index", "content_hash"))
    )
