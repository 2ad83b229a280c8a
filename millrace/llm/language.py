"""Word-based language identification with backoff to progressively shorter character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of
its known n-grams, using the largest n that has a match. See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for
Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    struct,
)

from millrace.llm.arrays import (
    changes,
    hash_spans,
    map_in_batches,
    offsets_to_segment_ids,
    concat_ranges,
    split_batches,
)
from millrace.llm.corpus import settled, sanitize_text
from millrace.llm.words import Words, code_points

UNDETERMINED = "und"

_LETTERS_AND_MARKS = "LM"
# Feature level for whole words. Character n-grams use level n.
_WORD_LEVEL = 0
# Use larger batches than usual, since each distinct word is processed only once per batch.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Frequencies:
    """Sparse lookup table for one level, sorted by feature hash. Feature i has entries `bounds[i]:bounds[i + 1]`.

    Each entry holds a language and a gain: the log ratio of the feature's frequency to the unseen-feature frequency.
    """

    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, features: pa.Array, languages: np.ndarray, gains: np.ndarray
    ) -> "Frequencies":
        points, offsets = code_points(features)
        hashes = hash_spans(points, offsets[:-1], offsets[1:] - 1)
        order = np.argsort(hashes)
        starts = np.flatnonzero(changes(hashes[order]))
        return cls(
            hashes[order[starts]],
            np.append(starts, len(order)),
            languages[order],
            gains[order],
        )

    def add_mean_gains(
        self, scores: np.ndarray, word_ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to `scores` in place. Return a mask of matched words."""
        order = np.argsort(features)
        word_ids = word_ids[order]
        features = features[order]
        idx = np.searchsorted(self.features, features)
        is_known = self.features.take(idx, mode="clip") == features
        word_ids, idx = word_ids[is_known], idx[is_known]
        n_known = np.bincount(word_ids, minlength=len(scores))
        n_entries = self.bounds[idx + 1] - self.bounds[idx]
        word_ids = np.repeat(word_ids, n_entries)
        entries = concat_ranges(self.bounds[idx], n_entries)
        flat_idx = word_ids * scores.shape[1] + self.languages[entries]
        scores += np.bincount(
            flat_idx, self.gains[entries] / n_known[word_ids], scores.size
        ).reshape(scores.shape)
        return n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """`languages` is sorted by training word count, descending. `levels` maps each level to its `Frequencies`."""

    languages: list[str]
    levels: Broadcast

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        points, offsets = code_points(words)
        starts, ends = offsets[:-1], offsets[1:] - 1
        scores = np.zeros((len(words), len(self.languages)))
        unmatched = np.arange(len(words))
        for level in sorted(
            self.levels.value, key=lambda level: (level != _WORD_LEVEL, -level)
        ):
            if level == _WORD_LEVEL:
                word_ids = unmatched
                features = hash_spans(points, starts, ends)
            else:
                # N-grams can include the padding space on either side of the word.
                counts = np.maximum(ends[unmatched] - starts[unmatched] + 3 - level, 0)
                gram_starts = concat_ranges(starts[unmatched] - 1, counts)
                word_ids = np.repeat(unmatched, counts)
                features = hash_spans(points, gram_starts, gram_starts + level)
            unmatched = unmatched[
                ~self.levels.value[level].add_mean_gains(scores, word_ids, features)[
                    unmatched
                ]
            ]
        return scores

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = Words.of(*code_points(texts), _LETTERS_AND_MARKS)
        encoded = words.strings().dictionary_encode()
        text_ids = offsets_to_segment_ids(words.bounds)
        lang_scores = self._word_scores(encoded.dictionary).T
        totals = [
            np.bincount(text_ids, scores[encoded.indices.to_numpy()], len(texts))
            for scores in lang_scores
        ]
        means = np.array(totals) / np.maximum(np.diff(words.bounds), 1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        language = pc.if_else(
            has_letter,
            pa.array(self.languages).take(means.argmax(axis=0)),
            UNDETERMINED,
        )
        confidence = pc.if_else(
            has_letter, 1 / np.exp(means - means.max(axis=0)).sum(axis=0), 0.0
        )
        return pa.StructArray.from_arrays([language, confidence], ["lang", "score"])

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the `lang` with the highest mean word score and a confidence `score` from 0 to 1.

        The confidence is the softmax of the mean scores, so it is lower for mixed-language or unfamiliar text. Ties
        go to the language with more training words. Returns 'und' with score 0 if the text is null or has no letters,
        or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))

        @arrow_udf("lang string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return map_in_batches(self._predict, texts, _BATCH_BYTES)

        return predict_udf(sanitize_text(text))


def word_counts(docs: DataFrame) -> DataFrame:
    """Count lowercased words (runs of letters) per language. Returns `lang`, `word` and `n`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for sub_batch in split_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], _BATCH_BYTES
                ):
                    tokenized = Words.of(
                        *code_points(sub_batch["text"]), _LETTERS_AND_MARKS
                    )
                    words, counts = tokenized.strings().value_counts().flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(words)),
                            "word": words,
                            "n": counts,
                        }
                    )

    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, word string, n long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _count_ngrams(words: DataFrame, max_gram: int) -> DataFrame:
    """Count the longest n-gram at each position of each distinct word, then derive shorter n-grams as prefixes."""
    longest_grams = regexp_extract_all(
        concat(lit(" "), "word", lit(" ")), lit(f"(?=(.{{1,{max_gram}}}))")
    )
    return (
        words.select("lang", explode(longest_grams).alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("level", explode(sequence(lit(1), length("gram"))))
        .groupBy("lang", "level", left("gram", "level").alias("feature"))
        .agg(F.sum("n").alias("n"))
    )


def fit_language_model(
    docs: DataFrame, max_gram: int = 4, max_entries: int = 8_000_000
) -> LanguageModel:
    """Fit a language identification model on the full `text` of every document with a non-null `lang`.

    All words and n-grams are counted. A feature is kept for a language if its relative frequency exceeds the
    frequency assigned to unseen features: the number of languages times the number of levels, divided by
    `max_entries`. This caps the model at `max_entries` entries regardless of corpus size, and rarer words back off to
    their n-grams. With the defaults and four languages, the threshold is 1 in 400,000.

    Null and empty texts contribute nothing, rows are not deduplicated, and other columns are ignored.
    """
    with settled(word_counts(docs)) as words, settled(
        _count_ngrams(words, max_gram)
    ) as grams:
        languages = [
            row.lang
            for row in words.groupBy("lang")
            .sum("n")
            .orderBy(desc("sum(n)"), "lang")
            .collect()
        ]
        unseen_frequency = len(languages) * (max_gram + 1) / max_entries
        counts = grams.unionByName(
            words.select(
                "lang",
                lit(_WORD_LEVEL).alias("level"),
                words.word.alias("feature"),
                "n",
            )
        )
        # Safe to broadcast: one row per language and level is far smaller than the model itself.
        totals = counts.groupBy("lang", "level").agg(
            (F.sum("n") * unseen_frequency).alias("unseen")
        )
        entries = (
            counts.join(broadcast(totals), ["lang", "level"])
            .filter(col("n") > col("unseen"))
            .select(
                "level", "feature", "lang", log(col("n") / col("unseen")).alias("gain")
            )
            .toArrow()
        )

    def build_frequencies(level: int) -> Frequencies:
        level_entries = entries.filter(pc.field("level") == level)
        lang_ids = pc.index_in(level_entries["lang"], pa.array(languages)).to_numpy()
        return Frequencies.of(
            level_entries["feature"].combine_chunks(),
            lang_ids,
            level_entries["gain"].to_numpy(),
        )

    levels = {
        level: build_frequencies(level)
        for level in entries["level"].unique().to_pylist()
    }
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(levels))
