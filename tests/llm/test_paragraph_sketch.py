import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm.paragraph_sketch import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_snapshots,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents_df,
    create_edge_case_documents_df,
)
from tests.support import create_df


def split_paragraphs(text):
    for line in (text or "").encode().split(b"\n"):
        while line := line.strip():
            end = line.find(b". ", 201) + 1 or len(line)
            yield line[:end]
            line = line[end:]


def brute_force_diff(old, new):
    paragraph_counts = [Counter(split_paragraphs(text)) for text in (old, new)]
    old_digests, new_digests = (
        set(paragraph_digests((text or "").encode()).view(np.int64).tolist())
        for text in (old, new)
    )
    union_size = (paragraph_counts[0] | paragraph_counts[1]).total()
    similarity = (
        (paragraph_counts[0] & paragraph_counts[1]).total() / union_size
        if union_size
        else 1
    )
    return (
        pytest.approx(similarity),
        sorted(old_digests - new_digests),
        sorted(new_digests - old_digests),
    )


def evaluate_column(spark, pairs, column):
    return [
        row[0]
        for row in create_df(spark, "old string, new string", pairs)
        .coalesce(2)
        .select(column)
        .collect()
    ]


def test_sketch_decoding_recovers_exact_diff_and_retries_with_larger_width(spark):
    rng = random.Random(1)
    pairs = [
        (None, None),
        ("", "\n \n"),
        (None, "a"),
        ("a\na\na", "a"),
        ("a\nb", "b\r\n\n a"),
    ]
    for size in range(150):
        pairs.append(
            tuple(
                "\n".join(f"line {rng.randrange(2 * size)}" for _ in range(size))
                for _ in range(2)
            )
        )
    result = evaluate_column(spark, pairs, compare_texts("old", "new"))
    assert [tuple(comparison)[:3] for comparison in result] == [
        brute_force_diff(*pair) for pair in pairs
    ]
    assert result[3].width == DEFAULT_WIDTH < result[-1].width


def test_text_without_line_breaks_is_split_before_comparison(spark):
    text = LONG_TEXT[:3000].replace("\n", " ")
    assert (
        0.5
        < evaluate_column(spark, [(text, text[:2000])], compare_texts("old", "new"))[
            0
        ].likeness
        < 0.7
    )


def test_fixed_size_fingerprints_recover_small_edit_in_large_text(spark):
    lines = LONG_TEXT.split("\n")
    edited = "\n".join([*lines[:100], "a new paragraph", *lines[102:]])
    pairs = [
        (LONG_TEXT, edited),
        (LONG_TEXT, LONG_TEXT),
        (LONG_TEXT, "unrelated"),
        (None, ""),
    ]
    fingerprints = list(
        zip(
            *(
                evaluate_column(spark, pairs, fingerprint(col_name))
                for col_name in ("old", "new")
            )
        )
    )
    assert {len(value) for pair in fingerprints for value in pair} == {
        64 * DEFAULT_WIDTH
    }
    assert [old == new for old, new in fingerprints] == [False, True, False, True]
    result = evaluate_column(
        spark,
        [*fingerprints, (None, fingerprints[0][0]), ("AAAA", "AAAA")],
        compare_fingerprints("old", "new"),
    )
    assert tuple(result[0])[:3] == brute_force_diff(LONG_TEXT, edited)
    assert [comparison and comparison.likeness for comparison in result[1:]] == [
        1,
        None,
        1,
        None,
        None,
    ]
    assert evaluate_column(
        spark, [(None, None)], compare_fingerprints("old", "new")
    ) == [None]


def test_compare_snapshots_handles_edge_cases_and_empty_input(spark):
    new_texts = {
        1: "",
        4: LONG_TEXT[:500_000],
        5: EDGE_CASE_TEXTS[5] + "\nmore",
        8: "fresh",
    }
    result = collect_by_doc_id(
        compare_snapshots(
            create_edge_case_documents_df(spark), documents(spark, new_texts)
        )
    )
    expected = {
        doc_id: brute_force_diff(EDGE_CASE_TEXTS.get(doc_id), new_texts.get(doc_id))
        for doc_id in EDGE_CASE_TEXTS | new_texts
    }
    assert {
        doc_id: (row["likeness"], row["removed"], row["added"])
        for doc_id, row in result.items()
    } == expected
    assert (
        collect_by_doc_id(
            compare_snapshots(
                create_empty_documents_df(spark), create_empty_documents_df(spark)
            )
        )
        == {}
    )
