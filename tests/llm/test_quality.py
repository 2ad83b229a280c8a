import zlib

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries
from millrace.llm.quality import fit_quality_model
from millrace.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    create_empty_documents_df,
    create_edge_case_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, write_rows

LABEL_SCHEMA = "doc_id long, quality int"


def spoiled(seed: int) -> str:
    """Generate synthetic text that is deliberately corrupted."""
    words = generate_text(seed, 60 + seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:4] * 30)][
        seed % 3
    ]


TEXTS = [
    generate_text(seed, 60 + seed) if seed % 4 else spoiled(seed) for seed in range(200)
]
QUALITY_LABELS = np.array([seed % 4 > 0 for seed in range(200)], int)


def test_text_statistics_are_independent_of_batching():
    texts = ["", None, "Ω", "a a a a", *TEXTS[:5], "\n"]
    batch_stats = text_statistics(pa.array(texts))
    assert (
        batch_stats.shape == (len(texts), len(STATISTICS))
        and np.isfinite(batch_stats).all()
    )
    assert batch_stats.tolist() == [
        text_statistics(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]


def test_model_matches_reference_discriminant_and_generalizes(spark):
    docs_df = documents(spark, TEXTS)
    model = fit_quality_model(
        docs_df,
        create_df(spark, LABEL_SCHEMA, list(enumerate(QUALITY_LABELS[:120].tolist()))),
        0.3,
        0.1,
    )
    features = text_statistics(pa.array(TEXTS))
    features_by_class = [
        features[:120][QUALITY_LABELS[:120] == label] for label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) / 120 * np.cov(samples.T, bias=True)
        for samples in features_by_class
    )
    for samples, class_model in zip(features_by_class, (model.bad, model.good)):
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(features[:120].var(0) + 1e-4)
        centered = features - samples.mean(0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        expected = (
            np.log(len(samples) / 120)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert class_model.log_density(features) == pytest.approx(expected, rel=1e-6)
    actual = collect_by_doc_id(docs_df.select("doc_id", model.score().alias("score")))
    assert [
        actual[doc_id]["score"] >= 0.7 for doc_id in range(120, 200)
    ] == QUALITY_LABELS[120:].tolist()


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark)

    def fit_and_score(labels, train_df=docs_df):
        model = fit_quality_model(train_df, create_df(spark, LABEL_SCHEMA, labels))
        return [row[0] for row in docs_df.select(model.score()).collect()]

    scores = fit_and_score(
        [
            (1, 0),
            (4, 1),
            (4, 1),
            (5, 1),
            (6, 0),
            (6, 1),
            (7, None),
            (None, 1),
            (99, 0),
            (3, 7),
        ]
    )
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )
    assert set(fit_and_score([(5, 0)])) == {0}
    assert (
        set(fit_and_score([(5, 1)]))
        == set(fit_and_score([]))
        == set(fit_and_score([(5, 0)], create_empty_documents_df(spark)))
        == {1}
    )


def test_job_is_accurate_without_held_out_label_leakage(spark, data_dir, tmp_path):
    predictions = collect_by_doc_id(queries.quality_classifier(spark, data_dir))
    labels = read_sample_rows(data_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        label for label in labels if predictions[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out_labels
            ]
        )
        > 0.97
    )

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    write_rows(tmp_path / "labels.parquet", LABEL_SCHEMA, labels)
    write_rows(
        tmp_path / "documents.parquet", DOCUMENT_SCHEMA, read_sample_rows(data_dir)
    )
    rerun_predictions = collect_by_doc_id(
        queries.quality_classifier(spark, str(tmp_path))
    )
    assert [
        rerun_predictions[doc_id]["score"] for doc_id in predictions
    ] == pytest.approx([row["score"] for row in predictions.values()])
