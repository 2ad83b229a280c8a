import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_contamination,
    smith_waterman,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents_df,
    create_edge_case_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df

BENCHMARK_ITEM = generate_text(900, 40)


def benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows).selectExpr(
        "*", "1 AS doc_id", "2 AS words"
    )


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark):
    words = BENCHMARK_ITEM.split()
    contaminated = [
        BENCHMARK_ITEM,
        "\n".join(re.sub(r"\W", "", word).upper() + "!" for word in words),
        " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words)),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(word + " extra" * (i % 4 == 0) for i, word in enumerate(words)),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:23]),
    ]
    clean = [
        " ".join(words[10:17]),
        " ".join(sorted(words)),
        *(generate_text(seed, 100) for seed in range(50)),
    ]
    texts = [
        f"Ünï 😀 {passage} {generate_text(seed, 50, 'bb')}"
        for seed, passage in enumerate(contaminated + clean)
    ]
    result = collect_by_doc_id(
        find_contamination(
            documents(spark, texts),
            benchmark(spark, [(4, BENCHMARK_ITEM), (5, generate_text(901, 20))]),
        )
    )
    assert [result[doc_id]["item_id"] for doc_id in range(len(texts))] == [4] * len(
        contaminated
    ) + [None] * len(clean)
    assert texts[0][result[0]["start"] : result[0]["end"]] == BENCHMARK_ITEM
    assert result[0]["score"] == result[1]["score"] == 1 > result[2]["score"] > 0.6


def test_detects_item_present_in_most_documents(spark):
    texts = [
        f"{generate_text(seed, 10)} {BENCHMARK_ITEM if seed % 10 else ''}"
        for seed in range(500)
    ]
    result = collect_by_doc_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, [(1, BENCHMARK_ITEM)])
        )
    )
    assert [result[doc_id]["contaminated"] for doc_id in range(500)] == [
        bool(seed % 10) for seed in range(500)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "greater text"),
            (9, suffix),
            (8, suffix),
            (None, EDGE_CASE_TEXTS[5]),
        ],
    )
    result = collect_by_doc_id(
        find_contamination(create_edge_case_documents_df(spark), items)
    )
    assert result.keys() == EDGE_CASE_TEXTS.keys()
    matches = {
        doc_id: (row["n_items"], row["item_id"], row["end"])
        for doc_id, row in result.items()
        if row["contaminated"]
    }
    assert matches == {4: (1, 8, len(LONG_TEXT)), 5: (1, None, len(EDGE_CASE_TEXTS[5]))}
    assert (
        collect_by_doc_id(find_contamination(create_empty_documents_df(spark), items))
        == {}
    )
    assert not collect_by_doc_id(
        find_contamination(documents(spark, [BENCHMARK_ITEM]), benchmark(spark, []))
    )[0]["contaminated"]


def test_job_flags_exactly_the_documents_with_benchmark_ngram_overlap(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_rows(data_dir, "benchmark")
        )
    )
    expected = {
        row["doc_id"]
        for row in read_sample_rows(data_dir)
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    result = collect_by_doc_id(queries.benchmark_decontamination(spark, data_dir))
    assert (
        {doc_id for doc_id, row in result.items() if row["contaminated"]}
        == expected
        != set()
    )
