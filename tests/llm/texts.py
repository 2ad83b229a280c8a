"""Small synthetic text corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split(),
    "bb": "sch ung keit zü ßt pf ä ö wur zt dt ch tz gl gr ff".split(),
    "cc": "ка ло ми ну ра се ти во жи да".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words with occasional line breaks. Different seeds produce no shared passages."""
    rng = random.Random(f"{lang}{seed}")
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n")


def documents(spark, texts):
    """Create a documents DataFrame from a list of texts (IDs start at 0) or a dict keyed by doc_id."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", list(rows)).coalesce(2)


def collect_by_doc_id(df) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


LONG_TEXT = generate_text(-1, 150_000)

# Covers null, blank, oversized and duplicate rows. IDs 1 to 7 and -2 ** 62 each identify one document.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, " \n\t ", "aa", "web", 4),
    (4, LONG_TEXT, "aa", None, len(LONG_TEXT)),
    (5, generate_text(-2, 80), "aa", "web", None),
    (5, generate_text(-2, 80), "aa", "web", None),
    (6, "a lesser text", "bb", "web", 13),
    (6, "the greater text", "bb", "web", 16),
    (7, "😀" * 3000 + "\0", None, "books", 3001),
    (None, "no id", "aa", "web", 5),
    (-(2**62), "x" * 200_000, "bb", "books", 200_000),
]
EDGE_CASE_TEXTS = {row[0]: row[1] for row in EDGE_CASE_ROWS if row[0] is not None}

CONFLICTING_COLUMN_NAMES = "start end size rank row rows count score fingerprint key block digest excerpts cut removed quality n"


def create_edge_case_documents_df(spark):
    """Create a DataFrame of `EDGE_CASE_ROWS` with extra columns that collide with the operators' column names."""
    conflicting_columns = (
        f"'clash' AS {name}" for name in CONFLICTING_COLUMN_NAMES.split()
    )
    return (
        create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
        .coalesce(2)
        .selectExpr("*", *conflicting_columns)
    )


def create_empty_documents_df(spark):
    return create_df(spark, DOCUMENT_SCHEMA, [])
