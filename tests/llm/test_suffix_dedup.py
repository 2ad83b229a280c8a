import random
from itertools import groupby

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.plain_sql import BYTES_REMOVED_SQL
from millrace.llm.suffix_dedup import remove_repeated_windows, sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, run_sql


def brute_force_deduplicate(texts: dict, window_size: int) -> dict:
    seen_windows, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_positions.__contains__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in duplicate_positions
        )
        removed_spans = [{"start": span[0], "end": span[-1] + 1} for span in spans]
        expected[doc_id] = {
            "doc_id": doc_id,
            "kept": retained_bytes,
            "removed": removed_spans,
        }
        seen_windows.update(windows)
    return expected


def test_suffixes_are_grouped_and_sorted_only_up_to_depth():
    data = np.frombuffer(b"abcdefghijkX" + b"abcdefghijkY" + b"abcdefghijZZ", np.uint8)
    suffixes = np.array([1, 0, 13, 12, 24])
    doc_ids = np.array([7, 7, 8, 8, 9])
    sorted_suffixes, group_ids, _ = sort_suffixes(
        data, suffixes, np.ones(5, np.int64), doc_ids, depth=10
    )
    assert (sorted_suffixes.tolist(), group_ids.tolist()) == (
        [0, 12, 24, 1, 13],
        [1, 1, 1, 2, 2],
    )
    assert sort_suffixes(data, suffixes, np.ones(5, np.int64), doc_ids, depth=11)[
        0
    ].tolist() == [0, 12]


def test_duplicate_requires_full_window_in_one_earlier_document(spark):
    text = generate_text(1, 60)
    texts = {
        -5: text[:100],
        3: text[100:200],
        4: f"%{text[10:59]}%",
        8: f"#{text[10:60]}#",
    }
    texts |= {9: text[60:140], 10: text[250:] * 2}
    actual = collect_by_doc_id(remove_repeated_windows(documents(spark, texts)))
    assert {
        doc_id: row["kept"] for doc_id, row in actual.items() if row["removed"]
    } == {8: b"##"}
    assert actual == brute_force_deduplicate(texts, 50)


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (2, {}),
        (13, {}),
        (50, {}),
        (13, {"bucket_suffixes": 4000, "fan_out": 4}),
        (50, {"bucket_suffixes": 30_000, "fan_out": 2}),
    ],
)
def test_matches_brute_force_on_skewed_input_for_any_shuffle_count(
    spark, window, settings
):
    rng = random.Random(window)
    passages = [generate_text(seed, 12, "bb") for seed in range(30)] + [
        "ab" * 200,
        "-" * 90,
    ]
    texts = {
        doc_id: "".join(
            rng.choice(passages)[rng.randint(0, 40) :] + rng.choice("xyz")
            for _ in range(6)
        )
        for doc_id in rng.sample(range(-(2**61), 2**61), 250)
    }
    texts |= {0: generate_text(5, 12_000), 1: generate_text(5, 12_000)[7:]}
    assert collect_by_doc_id(
        remove_repeated_windows(documents(spark, texts), window, **settings)
    ) == brute_force_deduplicate(texts, window)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_doc_id(
        remove_repeated_windows(create_edge_case_documents_df(spark))
    ) == brute_force_deduplicate(EDGE_CASE_TEXTS, 50)
    assert (
        collect_by_doc_id(remove_repeated_windows(create_empty_documents_df(spark)))
        == {}
    )
    short_texts = {0: "short", 1: None}
    assert collect_by_doc_id(
        remove_repeated_windows(documents(spark, short_texts))
    ) == brute_force_deduplicate(short_texts, 50)


def test_job_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sql = BYTES_REMOVED_SQL.replace(
        "FROM documents", f"FROM '{data_dir}/documents.parquet'"
    )
    assert_same_rows(
        queries.suffix_array_dedup(spark, data_dir), run_sql(data_dir, sql)
    )
