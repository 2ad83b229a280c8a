import os
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.errors import PythonException

from millrace.llm import queries
from millrace.llm.token_files import list_token_files, scan_documents, write_token_files
from millrace.llm.tokenizer import Tokenizer
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_empty_documents_df,
    create_edge_case_documents_df,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted_rows


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 1 << 22)]
)
def test_scan_handles_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    file_contents = [
        [],
        [9],
        [9, 9, 1, 9],
        [1, 2, 3],
        [0x0900, 0x0909, 9, 5],
        [1] * 5000 + [9] + [2] * 30,
    ]
    file_contents.append(np.random.default_rng(1).integers(0, 12, 400).tolist())
    paths = [
        str(tmp_path / f"part {index}%.bin") for index in range(len(file_contents))
    ]
    expected = []
    for path, tokens in zip(paths, file_contents):
        np.array(tokens, dtype).tofile(path)
        segments = "".join("|" if token == 9 else "t" for token in tokens).split("|")
        start = 0
        for ordinal, segment in enumerate(segments):
            if (terminated := ordinal < len(segments) - 1) or segment:
                expected.append((path, ordinal, start, len(segment), terminated))
            start += len(segment) + 1
    files_df = create_df(
        spark,
        "path string, total int",
        [(path, 1) for path in [*paths, paths[2], None]],
    )
    assert sorted(
        collect_sorted_rows(scan_documents(files_df, 9, dtype, block_tokens))
    ) == sorted(expected)


def test_file_truncated_mid_token_raises_error(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="whole number of 2-byte tokens"):
        scan_documents(list_token_files(spark, str(tmp_path)), 9)


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.tiktoken",
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_text_never_encodes_to_end_of_document_token(spark, name):
    tokenizer = Tokenizer.load(spark, vocabulary(name))
    encode = tokenizer.encoder()
    assert tokenizer.end_of_document not in encode("one <|endoftext|> two </s>")
    assert len(encode("")) == 0 < len(encode("one"))


def test_chunking_long_text_preserves_tokens(spark):
    expected_ids = (
        tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
        .encode(LONG_TEXT[:350_000])
        .ids
    )
    encode = Tokenizer.load(spark, vocabulary("byte_bpe_50k.tiktoken")).encoder()
    assert encode(LONG_TEXT[:350_000]).tolist() == expected_ids
    assert encode(" " * 1_500_000 + "x").tolist() == [*encode(" ")] * 1_500_000 + [
        *encode("x")
    ]


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    tokenizer = Tokenizer.load(spark)
    written_df = write_token_files(
        create_edge_case_documents_df(spark), f"file:{tmp_path}/all", tokenizer
    )
    scanned_df = scan_documents(
        list_token_files(spark, f"{tmp_path}/all"),
        tokenizer.end_of_document,
        block_tokens=50_000,
    )
    encode = tokenizer.encoder()
    expected = Counter((row[0], len(encode(row[1] or ""))) for row in EDGE_CASE_ROWS)
    assert (
        Counter(
            collect_sorted_rows(
                written_df.join(scanned_df, ["path", "ordinal"], "full"),
                "doc_id",
                "n_tokens",
            )
        )
        == expected
    )
    empty_df = write_token_files(
        create_empty_documents_df(spark), f"{tmp_path}/none", tokenizer
    )
    assert (
        collect_sorted_rows(scan_documents(empty_df, tokenizer.end_of_document)) == []
    )


def test_job_token_counts_match_reference_tokenizer(spark, data_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary("byte_bpe_50k.json")
    )
    actual = collect_by_doc_id(
        queries.token_counts(spark, data_dir, vocabulary("byte_bpe_50k.tiktoken"))
    )
    expected = {
        row["doc_id"]: len(reference_tokenizer.encode(row["text"]).ids)
        for row in read_sample_rows(data_dir)
    }
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == expected
