"""Pretrained tokenizers, loaded once from a vocabulary file and broadcast to the executors."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

type Encoder = Callable[[str], np.ndarray]

# Pre-tokenization pattern, applied before the BPE merges of a tiktoken rank file.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARACTERS = 100_000
_UP_TO_LAST_WORD = re.compile(r".*\S(?= \S)", re.DOTALL)


def _load_tiktoken(vocabulary: bytes) -> tuple[Encoder, int, int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    first_free_id = encoding.max_token_value + 1

    def encode(text: str) -> np.ndarray:
        return np.concatenate(
            [
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in _pieces(text)
            ]
        )

    return encode, first_free_id, first_free_id + 1


def _pieces(text: str) -> Iterator[str]:
    """Split a long text into chunks, because the pre-tokenization regex overflows on very long runs.

    Splits fall on word boundaries, where they do not affect tokenization. A chunk without such a boundary is split
    at the size limit.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARACTERS:
        match = _UP_TO_LAST_WORD.match(text, start, start + _CHUNK_CHARACTERS)
        end = match.end() if match else start + _CHUNK_CHARACTERS
        yield text[start:end]
        start = end
    yield text[start:]


def _load_tokenizer_json(vocabulary: bytes) -> tuple[Encoder, int, int]:
    model = tokenizers.Tokenizer.from_buffer(vocabulary)
    model.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        return np.array(model.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode, model.token_to_id("<|endoftext|>"), model.get_vocab_size()


def _load_sentencepiece(vocabulary: bytes) -> tuple[Encoder, int, int]:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return (
        lambda text: np.array(model.encode(text), np.uint32),
        model.eos_id(),
        model.vocab_size(),
    )


# Loaders by file extension. Each returns the encoder, the end-of-document id and the vocabulary size.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a broadcast vocabulary.

    No text encodes to `end_of_document`, even if it contains the literal special token. `dtype` fits every token id.
    """

    vocabulary: Broadcast
    suffix: str
    end_of_document: int
    dtype: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken`, `.json` or `.model` file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        vocabulary = vocab_path.read_bytes()
        _, end_of_document, vocab_size = _LOADERS[vocab_path.suffix](vocabulary)
        dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
        return cls(
            spark.sparkContext.broadcast(vocabulary),
            vocab_path.suffix,
            end_of_document,
            dtype,
        )

    def encoder(self) -> Encoder:
        """Build a function that encodes text as token ids. Building it is slow, so call this once per task."""
        return _LOADERS[self.suffix](self.vocabulary.value)[0]
