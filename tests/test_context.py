"""Tests for chunking, embedding, indexing and approximate nearest neighbour search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from millrace import schemas, tables
from millrace.context import embedding, queries
from millrace.context.cell_index import CellIndex, cells_table, cluster_chunks
from millrace.context.chunks import chunk_documents
from millrace.context.retrieval import retrieve
from millrace.plans.index_refresh import RefreshReport, refresh_index, update_index
from millrace.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def collect_chunks(spark, texts, **chunk_options):
    documents_df = create_df(spark, "n int, doc_text string", list(enumerate(texts)))
    chunks_by_doc = [[] for _ in texts]
    for doc_index, chunk_index, content in sorted(
        collect_sorted_rows(chunk_documents(documents_df, **chunk_options))
    ):
        assert chunk_index == len(chunks_by_doc[doc_index])
        chunks_by_doc[doc_index].append(content)
    return chunks_by_doc


def test_chunks_split_at_last_newline_in_second_half(spark):
    cases = {
        " \n \x1c": [],
        "\U0001f600" * 1800: [1800],
        "\U0001f600a" * 900 + "b": [1800, 201],
        "a" * 200: [200],
        "a" * 899 + "\n" + "b" * 1000: [1800, 300],
        "a" * 900 + "\n" + "b" * 1000: [900, 1201],
        "a" * 1000 + "\n" + "b" * 798 + "\ncc": [1799, 203],
        "a" + " " * 5000 + "b": [1, 1],
    }
    assert [list(map(len, chunks)) for chunks in collect_chunks(spark, cases)] == list(
        cases.values()
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from("xxx \n"), max_size=120), min_size=10),
    st.integers(2, 30),
    st.data(),
)
def test_chunks_respect_size_limit_and_preserve_text(spark, templates, size, data):
    # Every non-whitespace character is unique, so each chunk can be traced to its position in the source text.
    texts = [
        "".join(
            chr(0x1F600 + i) if char == "x" else char for i, char in enumerate(template)
        )
        for template in templates
    ]
    overlap = data.draw(st.integers(0, size // 4))
    for text, chunks in zip(
        texts, collect_chunks(spark, texts, size=size, overlap=overlap)
    ):
        assert all(0 < len(chunk) <= size and chunk in text for chunk in chunks)
        assert "".join(dict.fromkeys("".join("".join(chunks).split()))) == "".join(
            text.split()
        )


def test_chunking_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(queries.context_chunking(spark, data_dir))
    assert "Python" not in plan and "Exchange" not in plan


def test_workspace_scan_selects_and_decodes_documents(spark, tmp_path):
    indexed_paths = [
        "README.md",
        "airflow/dags/__init__.py",
        "dbt/models/_sources.yml",
        "docs/a b/é%20/.draft.md",
    ]
    # Synthetic files with a deliberately invalid UTF-8 byte.
    for path in [*indexed_paths, "src/README.md", "docs/notes.txt"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"" if path.endswith(".py") else b"a\r\nb\xff")
    documents_df = queries.context_document_scan(
        spark, "unused", workspace=str(tmp_path)
    )
    assert collect_sorted_rows(documents_df, "path", "doc_text") == [
        (path, "" if path.endswith(".py") else "a\nb�") for path in indexed_paths
    ]


def test_join_fallback_for_large_word_model_matches_broadcast_embeddings(
    spark, data_dir, monkeypatch
):
    broadcast_df = queries.context_chunk_embedding(spark, data_dir)
    monkeypatch.setattr(embedding, "MAX_BROADCAST_WEIGHTS", 100)
    joined_df = queries.context_chunk_embedding(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        broadcast_df
    ) and "Python" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, broadcast_df)


@pytest.mark.parametrize("vocabulary", [[], [("up", [1.0, 2.0])]])
@pytest.mark.parametrize("text", [None, "", "down"])
def test_text_without_known_words_gets_zero_vector(spark, vocabulary, text):
    embed = embedding.word_embedder(
        create_df(spark, schemas.DATASET_SCHEMAS["word_vectors"], vocabulary),
        dimensions=2,
    )
    assert collect_sorted_rows(
        embed(create_df(spark, "text string", [(text,)]), "text")
    ) == [(text, 0, (0.0, 0.0))]


def test_external_model_embeds_every_chunk(spark, data_dir):
    chunks = collect_sorted_rows(queries.context_chunking(spark, data_dir))
    actual = collect_sorted_rows(
        queries.external_model_embedding(spark, data_dir),
        "path",
        "chunk_index",
        "embedding",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in chunks]
    expected = embedding.load_trigram_model()([content for _, _, content in chunks])
    np.testing.assert_allclose([row[2] for row in actual], expected, atol=1e-6)


def create_files_df(spark, **texts):
    return create_df(
        spark,
        "path string, content binary",
        [(f"docs/{name}.md", text.encode()) for name, text in texts.items()],
    )


def make_length_embedder(refuse: str | None = None):
    def embed_texts(texts):
        return np.array([[np.nan if text == refuse else len(text)] for text in texts])

    return embedding.model_embedder(lambda: embed_texts, dimensions=1)


def test_embedding_failure_aborts_refresh_and_preserves_existing_index(
    spark, warehouse
):
    index = tables.context_index(warehouse)
    assert refresh_index(
        create_files_df(spark, a="old", blank=" "), make_length_embedder(), index
    ) == RefreshReport(1, 2)
    with pytest.raises((PySparkException, Py4JJavaError), match="finite vectors"):
        refresh_index(
            create_files_df(spark, a="new", b="bad"),
            make_length_embedder(refuse="bad"),
            index,
        )
    assert collect_sorted_rows(index.read(), "content", "embedding") == [
        ("old", (3.0,))
    ]


def test_incremental_update_embeds_only_new_chunks_and_matches_full_refresh(
    spark, warehouse
):
    index = tables.context_index(warehouse)
    embedder_rejecting_unchanged = make_length_embedder(refuse="kept")
    initial_df = create_files_df(spark, a="kept", b="one")
    updated_df = create_files_df(spark, a="kept", b="other", c="new")
    refresh_index(initial_df, make_length_embedder(), index)
    initial_rows = collect_sorted_rows(index.read())

    def run_update(files_df):
        return [
            action
            for _, action in collect_sorted_rows(
                update_index(files_df, embedder_rejecting_unchanged, index),
                "path",
                "index_action",
            )
        ]

    assert run_update(updated_df) == ["keep", "add", "delete", "add"]
    assert collect_sorted_rows(index.recent.read(), "content", "deleted") == [
        ("new", False),
        ("other", False),
        (None, True),
    ]
    written_files = index.read().inputFiles()
    assert run_update(updated_df) == ["keep"] * 3 and sorted(
        index.read().inputFiles()
    ) == sorted(written_files)
    assert run_update(initial_df) == ["keep", "add", "delete", "delete"]
    assert collect_sorted_rows(index.read()) == initial_rows


def test_clustering_converges_and_is_independent_of_partitioning(
    spark, warehouse, data_root
):
    chunks_df = read_dataset(spark, f"{data_root}/sf0.1", "stored_chunks")
    centroids_table = cells_table(warehouse)
    assignments = collect_sorted_rows(
        queries.context_index_cells(spark, f"{data_root}/sf0.1")
    )
    assert_same_rows(
        cluster_chunks(chunks_df.repartition(5), centroids_table), assignments
    )

    embeddings = {
        chunk_id: vector
        for chunk_id, vector in collect_sorted_rows(chunks_df, "chunk_id", "embedding")
        if vector and any(vector)
    }
    chunk_ids, cells, similarities = map(np.array, zip(*assignments))
    assert sorted(chunk_ids) == sorted(embeddings) and set(cells) == set(range(16))
    unit_vectors = np.array(
        [
            embeddings[chunk_id] / np.linalg.norm(embeddings[chunk_id])
            for chunk_id in chunk_ids
        ]
    )
    means = np.array([unit_vectors[cells == cell].mean(axis=0) for cell in range(16)])
    np.testing.assert_allclose(
        [
            centroid
            for _, centroid in sorted(
                collect_sorted_rows(centroids_table.read(), "cell", "centre")
            )
        ],
        means,
    )
    np.testing.assert_allclose(
        similarities,
        (unit_vectors * means[cells]).sum(axis=1)
        / np.linalg.norm(means[cells], axis=1),
    )
    assert (
        np.linalg.norm(unit_vectors[:, None] - means, axis=2).argmin(axis=1) == cells
    ).mean() >= 0.95


def compute_recall(approximate_df, exact_df):
    columns = ("question_id", "hit_rank", "distance")
    approximate_hits = sorted(collect_sorted_rows(approximate_df, *columns))
    exact_hits = sorted(collect_sorted_rows(exact_df, *columns))
    assert [row[:2] for row in approximate_hits] == [row[:2] for row in exact_hits]
    max_distances = {question_id: distance for question_id, _, distance in exact_hits}
    return np.mean(
        [
            distance <= max_distances[question_id]
            for question_id, _, distance in approximate_hits
        ]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approximate_search_meets_recall_target(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    approximate_df = queries.approx_context_retrieve(spark, data_dir)
    assert (
        compute_recall(approximate_df, queries.context_retrieve(spark, data_dir))
        >= 0.95
    )


@pytest.mark.parametrize(
    ("spread", "most_probed"), [(0.2, 0.2), (100, 2)], ids=["clustered", "no structure"]
)
def test_probe_count_adapts_to_vector_distribution(
    spark, warehouse, spread, most_probed
):
    rng = random.Random(8)
    centroids = [[rng.gauss() for _ in range(64)] for _ in range(30)]

    def sample_vector():
        return [rng.gauss(mean, spread) for mean in rng.choice(centroids)]

    chunks_df = create_df(
        spark,
        "chunk_id string, embedding array<float>",
        [(str(n), sample_vector()) for n in range(2500)],
    )
    questions_df = create_df(
        spark,
        schemas.DATASET_SCHEMAS["questions"],
        [(n, "why?", None, sample_vector()) for n in range(50)],
    )
    index = CellIndex.of(warehouse)
    index.build(chunks_df)
    assert (
        index.cells.read().first()["probes"] <= most_probed * index.cells.read().count()
    )
    assert (
        compute_recall(index.search(questions_df), retrieve(questions_df, chunks_df))
        >= 0.95
    )


def test_index_without_valid_vectors_returns_no_results(spark, warehouse, data_dir):
    chunks_df = create_df(
        spark, "chunk_id string, embedding array<float>", [("a", None)]
    )
    index = CellIndex.of(warehouse)
    index.build(chunks_df)
    assert index.search(read_dataset(spark, data_dir, "questions")).isEmpty()
    assert cluster_chunks(chunks_df, cells_table(warehouse)).isEmpty()
