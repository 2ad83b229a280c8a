import numpy as np

from millrace.llm import queries
from millrace.llm.chunk_dedup import (
    ChunkingConfig,
    split_content_defined_chunks,
    compute_gear_hashes,
    remove_duplicate_passages,
    with_source_text,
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


def test_gear_hashes_match_rolling_recurrence():
    data = np.frombuffer(generate_text(1, 50, "bb").encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for i in range(len(data)):
        rolling_hash = (
            2 * rolling_hash + int(compute_gear_hashes(data[i : i + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    text = generate_text(2, 2000, "bb")
    texts = [text, text[:500] + "an insertion" + text[500:], "", None, text, "z" * 1000]
    rows = sorted(split_content_defined_chunks(documents(spark, texts)).collect())
    chunks = [
        [bytes(row.chunk) for row in rows if row.doc_id == doc_id]
        for doc_id in range(len(texts))
    ]
    assert [b"".join(doc_chunks).decode() for doc_chunks in chunks] == [
        text or "" for text in texts
    ]
    assert chunks[0] == chunks[4]
    assert len(set(chunks[0]) - set(chunks[1])) <= 3
    assert len({len(chunk) for chunk in chunks[0]}) > 30
    assert max(len(row.chunk) for row in rows) == ChunkingConfig().max_size


def test_duplicate_passages_share_interior_chunk_boundaries():
    def get_interior_boundaries(prefix, passage, suffix):
        data = np.frombuffer(prefix + passage + suffix, np.uint8)
        boundaries = config.cuts(data, np.array([0, len(data)])) - len(prefix)
        return boundaries[
            (boundaries >= config.reach) & (boundaries <= len(passage) - config.reach)
        ].tolist()

    for config in (ChunkingConfig(), ChunkingConfig(mask_bits=12)):
        for seed in range(300):
            passage = generate_text(seed, 60).encode()
            padding = (
                generate_text(seed + seed_offset, seed % 30, "bb").encode()
                for seed_offset in (1000, 2000)
            )
            assert (
                get_interior_boundaries(next(padding), passage, next(padding))
                == get_interior_boundaries(b"", passage, b"")
                != []
            )


def test_removes_duplicate_periodic_text_at_any_offset(spark):
    texts, expected = {}, {}
    for doc_id in range(180):
        prefix = f"{generate_text(doc_id, doc_id % 7)} h{doc_id}x"
        suffix = f"x{doc_id}t"
        pattern = [
            f"w{doc_id % 60}",
            *generate_text(doc_id % 60, doc_id % 60 % 5).split(),
        ]
        texts[doc_id] = " ".join([prefix, *(pattern * 60)[:60], suffix])
        expected[doc_id] = texts[doc_id] if doc_id < 60 else f"{prefix} {suffix}"
    texts |= {200: "a " + "=" * 700, 201: "other " + "=" * 613 + " end"}
    expected |= {200: texts[200], 201: "other  end"}
    result = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected


def test_periodic_text_is_duplicate_only_if_source_meets_min_passage_length(spark):
    texts = [
        f"h{n_repeats} {'again ' * n_repeats}{n_repeats}t"
        for n_repeats in (20, 45, 56, 3007)
    ]
    result = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert [result[doc_id]["text"] for doc_id in range(4)] == [
        *texts[:3],
        "h3007 3007t",
    ]


def test_removes_entire_passage_from_all_but_first_document(spark):
    texts, expected = {}, {}
    for doc_id in range(600):
        prefix = f"{generate_text(doc_id, doc_id % 40)} h{doc_id}x"
        suffix = f"x{doc_id}t {generate_text(-doc_id, 30, 'cc')}"
        passage = generate_text(1000 + doc_id % 200, 51 + doc_id % 200 // 10)
        texts[doc_id] = f"{prefix} {passage} {suffix}"
        expected[doc_id] = texts[doc_id] if doc_id < 200 else f"{prefix} {suffix}"
    result = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected
    assert all(
        row["n_removed"] == len(texts[key].encode()) - len(row["text"].encode())
        for key, row in result.items()
    )


def test_removes_only_long_cross_document_duplicates(spark):
    short = generate_text(1, 45)
    long = generate_text(2, 70)
    unspaced = "".join(generate_text(3, 90, "cc").split())
    texts = [
        f"{short} | {long} {long}",
        f"one {short} two",
        f"я{unspaced}я",
        f"ы{unspaced}ю",
        LONG_TEXT,
        LONG_TEXT,
    ]
    result = collect_by_doc_id(remove_duplicate_passages(documents(spark, texts)))
    assert [result[doc_id]["text"] for doc_id in range(6)] == [
        *texts[:3],
        "ыю",
        LONG_TEXT,
        "",
    ]


def test_source_text_join_salts_hot_keys(spark):
    spans_df = spark.range(10, 1010).selectExpr(
        "id AS doc_id", "if(id < 20, 1L, 0L) AS source_id"
    )
    rows = collect_by_doc_id(
        with_source_text(
            spans_df, documents(spark, ["hot", "cold", "unused"]), lane_stretches=100
        )
    )
    assert [rows[doc_id]["source"] for doc_id in range(10, 1010)] == [b"cold"] * 10 + [
        b"hot"
    ] * 990
    assert {(row["source_id"], row["lane"]) for row in rows.values()} == {
        (1, 0),
        *((0, salt) for salt in range(10)),
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents_df(spark)
    result = collect_by_doc_id(remove_duplicate_passages(docs))
    assert {doc_id: row["text"] for doc_id, row in result.items()} == EDGE_CASE_TEXTS
    assert result[5].keys() == {*docs.columns, "n_removed"}
    assert (result[5]["cut"], result[5]["removed"], result[5]["source"]) == (
        "clash",
        [],
        "web",
    )
    assert (
        collect_by_doc_id(remove_duplicate_passages(create_empty_documents_df(spark)))
        == {}
    )


def test_job_removes_long_duplicates_and_preserves_unique_documents(spark, data_dir):
    def extract_ngrams(text, n):
        words = text.split()
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    result = collect_by_doc_id(queries.substring_dedup(spark, data_dir))
    seen_long_ngrams = set()
    seen_short_ngrams = set()
    for row in sorted(read_sample_rows(data_dir), key=lambda row: row["doc_id"]):
        deduped_text = result[row["doc_id"]]["text"]
        assert not extract_ngrams(deduped_text, 51) & seen_long_ngrams
        assert (
            deduped_text == row["text"]
            or extract_ngrams(row["text"], 12) & seen_short_ngrams
        )
        seen_long_ngrams |= extract_ngrams(row["text"], 51)
        seen_short_ngrams |= extract_ngrams(row["text"], 12)
