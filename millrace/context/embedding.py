"""Embedders: functions that add an `embedding` column for a text column, keeping jobs model-agnostic."""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    zeroifnull,
)
from pyspark.sql.udf import UserDefinedFunction

from millrace.functions.numbers import is_finite_vector
from millrace.operators.keyed import lookup_join
from millrace.operators.vectors import to_list_array, to_matrix, normalise_rows
from millrace.storage.scratch import checkpoint

WORD_DIMENSIONS = 32
MAX_BROADCAST_WEIGHTS = 2**23

Embedder = Callable[[DataFrame, str], DataFrame]
Model = Callable[[list[str]], np.ndarray]

# Translation table that lowercases ASCII letters and maps every other byte to a space.
_LETTERS_ONLY = bytes(
    ord(chr(byte).lower()) if bytes([byte]).isalpha() else ord(" ")
    for byte in range(256)
)


def _embed_once(embed_udf: UserDefinedFunction, text: str) -> Column:
    # Mark the UDF nondeterministic so Spark does not re-evaluate the model in filters on its result.
    return embed_udf.asNondeterministic()(text)


def _mean_word_vectors(
    texts: pa.Array, words: pa.Array, weights: np.ndarray
) -> pa.StructArray:
    """Tokenise a batch of texts and average the `weights` of each text's known words, using vectorised operations."""
    validity, offsets, characters = texts.buffers()
    letters = pa.py_buffer(characters.to_pybytes().translate(_LETTERS_ONLY))
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, letters], offset=texts.offset
        )
    )
    word_ids = np.asarray(pc.index_in(tokens.flatten(), words).fill_null(-1))
    text_ids = np.asarray(pc.list_parent_indices(tokens))
    # Sum in vocabulary order so the result is bitwise identical regardless of word order.
    pair_ids, term_counts = np.unique(
        (text_ids * len(words) + word_ids)[word_ids >= 0], return_counts=True
    )
    text_ids, word_ids = np.divmod(pair_ids, len(words))
    known_counts = np.bincount(text_ids, term_counts, len(texts))
    sums = np.column_stack(
        [
            np.bincount(text_ids, column[word_ids] * term_counts, len(texts))
            for column in weights.T
        ]
    )
    means = sums / np.maximum(known_counts, 1)[:, None]
    return pa.StructArray.from_arrays(
        [known_counts.astype(np.int64), to_list_array(means)],
        ["known_words", "embedding"],
    )


def _embed_by_join(
    rows: DataFrame, text: str, model: DataFrame, dimensions: int
) -> DataFrame:
    """Compute mean word vectors by joining word counts to the model. Duplicate texts are embedded only once."""
    rows = checkpoint(rows.withColumn("_text_id", sha2(text, 256)))
    words = explode(regexp_extract_all(text, lit("[A-Za-z]+"), 0))
    word_counts = (
        rows.dropDuplicates(["_text_id"])
        .select("_text_id", words.alias("word"))
        .groupBy("_text_id", lower("word").alias("word"))
        .count()
    )
    means = [
        F.sum(col("embedding")[i].cast("double") * col("count")) / F.sum("count")
        for i in range(dimensions)
    ]
    embeddings = (
        lookup_join(word_counts, model, "word", "inner")
        .groupBy("_text_id")
        .agg(F.sum("count").alias("known_words"), array(*means).alias("embedding"))
    )
    defaults = {
        "known_words": zeroifnull("known_words"),
        "embedding": coalesce("embedding", lit([0.0] * dimensions)),
    }
    return (
        lookup_join(rows, embeddings, "_text_id").withColumns(defaults).drop("_text_id")
    )


def word_embedder(
    word_vectors: DataFrame, dimensions: int = WORD_DIMENSIONS
) -> Embedder:
    """Return an embedder that averages the vectors of in-vocabulary words and counts them in `known_words`.

    Words are case-insensitive runs of ASCII letters. A small model is broadcast to avoid a shuffle;
    a model larger than `MAX_BROADCAST_WEIGHTS` is joined instead.
    """
    model = word_vectors.filter(
        is_finite_vector(col("embedding"), dimensions) & (col("word") != "")
    )
    word_limit = MAX_BROADCAST_WEIGHTS // dimensions
    head = model.limit(word_limit + 1).toArrow().sort_by("word")
    if len(head) > word_limit:
        return functools.partial(_embed_by_join, model=model, dimensions=dimensions)
    vocabulary = (
        head["word"].combine_chunks(),
        np.asfortranarray(to_matrix(head["embedding"], dimensions)),
    )
    broadcast_vocabulary = model.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("known_words bigint, embedding array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        return _mean_word_vectors(texts, *broadcast_vocabulary.value)

    return lambda rows, text: rows.withColumn(
        "_words", _embed_once(embed, text)
    ).select(*rows.columns, "_words.*")


def model_embedder(
    load_model: Callable[[], Model], dimensions: int, batch_size: int = 64
) -> Embedder:
    """Return an embedder for any model that maps a list of texts to a matrix, such as an ONNX session or a service.

    `load_model` runs once per task, on the executor. The job fails if the model raises or does not return
    one finite vector per text, because an incomplete index would silently return wrong results.
    """

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                texts = batch[start : start + batch_size].to_pylist()
                vectors = np.asarray(model(texts), dtype=np.float32)
                if (
                    vectors.shape != (len(texts), dimensions)
                    or not np.isfinite(vectors).all()
                ):
                    raise ValueError(
                        f"the model did not return {len(texts)} finite vectors of {dimensions} numbers"
                    )
                yield to_list_array(vectors)

    return lambda rows, text: rows.withColumn("embedding", _embed_once(embed, text))


def load_trigram_model(dimensions: int = 64) -> Model:
    """Return an offline model that passes hashed byte trigrams through a fixed random projection layer.

    The model is untrained, but texts with similar spelling get similar vectors.
    """
    feature_bits = 12
    projection = np.random.default_rng(0).standard_normal((2**feature_bits, dimensions))

    def extract_features(text: str) -> np.ndarray:
        codes = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(
            np.uint32
        )
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        return np.bincount(
            trigrams * np.uint32(2654435761) >> (32 - feature_bits),
            minlength=len(projection),
        )

    return lambda texts: np.tanh(
        normalise_rows(np.sqrt([extract_features(text) for text in texts])) @ projection
    )
