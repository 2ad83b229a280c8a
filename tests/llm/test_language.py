import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.language import fit_language_model
from tests.llm.texts import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    create_empty_documents_df,
    create_edge_case_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df

TRAINING_SAMPLES = [
    (lang, generate_text(seed, 100 + 50 * rank, lang))
    for rank, lang in enumerate(SYLLABLES)
    for seed in range(5)
]


def tokenize(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def features(word, level):
    return (
        [f" {word} "[start : start + level] for start in range(len(word) + 3 - level)]
        if level
        else [word]
    )


def brute_force_predict(text, unseen_frequency):
    counts = defaultdict(Counter)
    for lang, example in TRAINING_SAMPLES:
        for level in range(5):
            counts[lang, level].update(
                feature
                for word in tokenize(example)
                for feature in features(word, level)
            )

    def score_feature(feature, level):
        frequencies = (
            counts[lang, level][feature] / counts[lang, level].total()
            for lang in SYLLABLES
        )
        return [
            math.log(max(frequency / unseen_frequency, 1)) for frequency in frequencies
        ]

    def score_word(word):
        for level in (0, 4, 3, 2, 1):
            if known_scores := [
                scores
                for feature in features(word, level)
                if any(scores := score_feature(feature, level))
            ]:
                return np.mean(known_scores, axis=0)

    odds = np.exp(np.mean([score_word(word) for word in tokenize(text)], axis=0))
    return list(SYLLABLES)[odds.argmax()], pytest.approx(odds.max() / odds.sum())


def collect_predictions(model, docs):
    return [tuple(row[0]) for row in docs.select(model.predict()).collect()]


@pytest.mark.parametrize("max_entries", [5003, 8_000_000])
def test_scores_match_brute_force_backoff(spark, max_entries):
    model = fit_language_model(
        create_df(spark, "lang string, text string", TRAINING_SAMPLES),
        max_entries=max_entries,
    )
    assert sum(len(level.gains) for level in model.levels.value.values()) <= max_entries
    texts = [generate_text(9, 20, lang) for lang in SYLLABLES] + [
        "BABEBIBOKAKEKI",
        "qöq",
        "qжиq",
        "ba,sch-12 ung ung ξξ",
    ]
    assert collect_predictions(model, documents(spark, texts)) == [
        brute_force_predict(text, 15 / max_entries) for text in texts
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_by_training_size(spark):
    model = fit_language_model(
        create_df(
            spark, "lang string, text string", [("aa", "same"), ("zz", "same same")]
        )
    )
    texts = [None, "", "12 -- 😀", "\u0301", "same"]
    assert collect_predictions(model, documents(spark, texts)) == [("und", 0)] * 4 + [
        ("zz", 0.5)
    ]
    assert collect_predictions(model, documents(spark, [None])) == [("und", 0)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents_df(spark)
    model = fit_language_model(docs)
    assert [
        lang for lang, _ in collect_predictions(model, docs)
    ] == "und und und aa aa aa bb bb und aa bb".split()
    assert collect_predictions(model, create_empty_documents_df(spark)) == []
    assert set(
        collect_predictions(fit_language_model(create_empty_documents_df(spark)), docs)
    ) == {("und", 0)}


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    result = collect_by_doc_id(queries.language_id(spark, data_dir))
    held_out_rows = [
        row for row in read_sample_rows(data_dir) if result[row["doc_id"]]["held_out"]
    ]
    assert len(held_out_rows) > 200
    assert (
        np.mean(
            [result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows]
        )
        > 0.98
    )
