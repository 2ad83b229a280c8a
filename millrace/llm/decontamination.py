"""Detect benchmark items in training documents, allowing for word substitutions, insertions and deletions.

Rare word n-grams from the items serve as seeds. Joining them to the corpus n-grams yields candidate passages, which are
scored by word-level Smith-Waterman alignment. Case, punctuation and whitespace are ignored.

A seed is rare if its *words* are unlikely to co-occur by chance. The n-gram's own frequency would be misleading,
because the most widely leaked items would appear to be the most common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    floor,
    inline,
    lit,
    struct,
    xxhash64,
)

from millrace.llm.arrays import merge_spans, split_batches
from millrace.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize_to_scratch,
    sanitize_text,
)
from millrace.llm.key_filter import KeyFilter
from millrace.llm.words import Words, code_points, ngram_hashes
from millrace.operators.keyed import lookup_join

MATCH, MISMATCH, GAP = 2, -1, -1

# Words are counted in 2 ** 16 hash buckets. Collisions make a very rare word look only moderately rare.
_CELL_BITS = 16
# Seed hits whose implied item starts fall in the same band of this many words share one alignment.
_BAND_WORDS = 16

_ALIGNMENT_SCHEMA = "doc_id long, item_id long, score double, start long, end long, contaminated boolean"


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for seed selection and contamination detection.

    Seeds are n-grams of `seed_words` words whose probability of occurring at a given position is below `max_chance`.
    The rarer half of an item's n-grams is always included.

    An alignment scores one word per match, minus half a word per substitution, insertion or deletion. It counts as
    contamination if the score reaches both `min_share` of the item's length and `min_words` (or the full length of a
    shorter item), or if it reaches `enough_words`.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def words_needed(self, item_words: int) -> float:
        return min(
            max(self.min_share * item_words, min(self.min_words, item_words)),
            self.enough_words,
        )


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end offsets in the item and the passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # Use a running maximum to propagate scores along the row, applying the gap penalty at each step.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        if row[end := row.argmax()] > best[0]:
            best = (int(row[end]), item_end, int(end))
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _hash_buckets(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - _CELL_BITS)).view(np.int64)


def _word_log_frequencies(docs: DataFrame) -> np.ndarray:
    """Return the log relative frequency of each word hash bucket in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _hash_buckets(Words.of(*code_points(batch["text"])).hashes()),
                minlength=len(counts),
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select("text").mapInArrow(count_words, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << _CELL_BITS)
    counts[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    return np.log(counts / counts.sum())


def _items_with_seeds(
    benchmark: DataFrame, log_frequencies: np.ndarray, config: MatchingConfig
) -> DataFrame:
    """Return one row per distinct word sequence, with its hash (`item`), smallest `item_id`, `words` and `seeds`."""
    n = config.seed_words

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(*code_points(batch["text"]))
            hashes = words.hashes()
            ngrams, ngram_starts = ngram_hashes(hashes, words.bounds, n)
            log_probs = sum(
                log_frequencies[_hash_buckets(hashes[ngram_starts + offset])]
                for offset in range(n)
            )
            is_rare = log_probs <= np.log(config.max_chance)
            for start, end in pairwise(
                np.unique(np.searchsorted(ngram_starts, words.bounds))
            ):
                is_rare[start:end] |= log_probs[start:end] <= np.median(
                    log_probs[start:end]
                )
            ngrams, ngram_starts = ngrams[is_rare].view(np.int64), ngram_starts[is_rare]
            seed_offsets = np.searchsorted(ngram_starts, words.bounds)
            positions = ngram_starts - np.repeat(
                words.bounds[:-1], np.diff(seed_offsets)
            )
            seeds = pa.StructArray.from_arrays(
                [ngrams, positions], ["gram", "item_place"]
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": pa.ListArray.from_arrays(
                        words.bounds, hashes.view(np.int64)
                    ),
                    "seeds": pa.ListArray.from_arrays(seed_offsets, seeds),
                }
            )

    return (
        benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(
            select_seeds,
            "item_id long, words array<long>, seeds array<struct<gram: long, item_place: long>>",
        )
        .groupBy(xxhash64("words").alias("item"))
        .agg(
            F.min("item_id").alias("item_id"),
            first("words").alias("words"),
            first("seeds").alias("seeds"),
        )
    )


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, seed_words: int
) -> DataFrame:
    """Find (`doc_id`, `item`) pairs that share a seed, with the document `bands` in which the item could start."""
    seeds = items.select("item", inline("seeds"))
    seed_filter = KeyFilter.of(seeds, "gram")

    def extract_candidate_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(*code_points(batch["text"]))
            ngrams, ngram_starts = ngram_hashes(
                words.hashes(), words.bounds, seed_words
            )
            is_candidate = seed_filter.passes(ngrams)
            ngrams = ngrams[is_candidate].view(np.int64)
            ngram_starts = ngram_starts[is_candidate]
            doc_indices = np.searchsorted(words.bounds, ngram_starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "gram": ngrams,
                    "place": ngram_starts - words.bounds[doc_indices],
                }
            )

    band = floor((col("place") - col("item_place")) / _BAND_WORDS)
    hits = docs.mapInArrow(
        extract_candidate_ngrams, "doc_id long, gram long, place long"
    ).join(seeds, "gram")
    return hits.groupBy("doc_id", "item").agg(collect_set(band).alias("bands"))


def _best_alignment(
    item: np.ndarray, text: np.ndarray, bands: np.ndarray
) -> tuple[int, int, int]:
    """Return the item's best alignment among the passages at `bands`, padded by half its length on either side."""
    padding = len(item) // 2
    starts = np.maximum(bands * _BAND_WORDS - padding, 0)
    ends = (bands + 1) * _BAND_WORDS + len(item) + padding
    alignments = [
        (smith_waterman(item, text[start:end]), start)
        for start, end in zip(*merge_spans(starts, ends))
    ]
    (score, match_start, end), offset = max(alignments, key=lambda entry: entry[0][0])
    return score, offset + match_start, offset + end


def _alignments(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Compute the best alignment for each document and item that share a seed."""
    items = materialize_to_scratch(
        _items_with_seeds(benchmark, _word_log_frequencies(docs), config)
    )
    passages = materialize_to_scratch(
        _find_candidate_passages(docs, items, config.seed_words)
    )
    candidates_by_doc = (
        lookup_join(passages, items.drop("seeds"), "item", "inner")
        .groupBy("doc_id")
        .agg(collect_list(struct("item_id", "words", "bands")).alias("candidates"))
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [
            pa.int64(),
            pa.int64(),
            pa.float64(),
            pa.int64(),
            pa.int64(),
            pa.bool_(),
        ]
        row_type = pa.struct(
            zip(("doc_id", "item_id", "score", "start", "end", "contaminated"), types)
        )
        for batch in split_batches(batches):
            words = Words.of(*code_points(batch["text"]))
            rows = []
            hashes = words.hashes().view(np.int64)
            for i, (doc_id, candidates) in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["candidates"])
            ):
                doc_slice = slice(*words.bounds[i : i + 2])
                doc_offset = words.origins[i]
                for candidate in candidates:
                    item, bands = (
                        candidate[name].values.to_numpy() for name in ("words", "bands")
                    )
                    score, start, end = _best_alignment(item, hashes[doc_slice], bands)
                    span = (
                        int(words.starts[doc_slice][start] - doc_offset),
                        int(words.ends[doc_slice][end - 1] - doc_offset),
                    )
                    is_contaminated = score >= MATCH * config.words_needed(len(item))
                    rows.append(
                        (
                            doc_id,
                            candidate["item_id"].as_py(),
                            score / (MATCH * len(item)),
                            *span,
                            is_contaminated,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    candidate_docs = docs.filter(KeyFilter.of(passages, "doc_id").condition("doc_id"))
    return candidate_docs.join(candidates_by_doc.hint("merge"), "doc_id").mapInArrow(
        align, _ALIGNMENT_SCHEMA
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Check every document against the items (`item_id`, `text`) of a benchmark.

    Returns one row per document with `doc_id`, a `contaminated` flag and the number of matched items (`n_items`). The
    best match is described by `item_id`, `score` (1 for a verbatim match of the whole item), and `start` and `end` in
    code points. Clean documents have a score of 0 and nulls in the other match columns.

    Null and empty texts are clean. Items with fewer words than a seed, including null items, never match. Items
    with the same words count once, and ties are broken by the smallest `item_id`. Other columns are ignored. See
    `deduplicate_by_doc_id` for how null and duplicate ids are handled.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    best_match = F.min(
        struct((-col("score")).alias("rank"), "item_id", "score", "start", "end")
    )
    matches = _alignments(docs, benchmark, config).filter("contaminated")
    matches = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.score", lit(0.0)).alias("score"),
            "best.start",
            "best.end",
        )
    )
