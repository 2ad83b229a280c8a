import pytest

import corpus_pipeline
from millrace.llm.corpus import DOCUMENT_COLUMNS, read_table, materialize_to_scratch
from tests.llm.test_quality import LABEL_SCHEMA, QUALITY_LABELS, TEXTS
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    create_empty_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import write_rows

ITEM = generate_text(700, 30)
PASSAGE = generate_text(701, 60)
INJECTED_TEXTS = {
    300: TEXTS[1],
    301: TEXTS[199].replace(" ", "  ", 3),
    302: f"{generate_text(702, 80)} {PASSAGE} {generate_text(703, 80)}",
    303: f"{generate_text(704, 80)} {PASSAGE} {generate_text(705, 80)}",
    304: PASSAGE,
    305: f"{generate_text(706, 80)} {ITEM} {generate_text(707, 80)}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(TEXTS)) | INJECTED_TEXTS
    rows = [
        (doc_id, text, "aa", f"source{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    write_rows(corpus_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_rows(
        corpus_dir / "labels.parquet",
        LABEL_SCHEMA,
        list(enumerate(QUALITY_LABELS.tolist())),
    )
    write_rows(
        corpus_dir / "benchmark.parquet", "item_id long, text string", [(1, ITEM)]
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, folder):
    docs = read_table(spark, folder, "documents")
    expected = collect_by_doc_id(docs)
    dropped_ids_by_stage = [range(0, 200, 4), [300, 301], [304], [305]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        schema = docs.schema
        docs = materialize_to_scratch(stage(spark, docs, folder))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            deduped_text = f"{generate_text(704, 80)} {generate_text(705, 80)}"
            expected[303] |= {"text": deduped_text, "n_chars": len(deduped_text)}
        assert docs.schema == schema
        assert collect_by_doc_id(docs) == expected

    blocks = corpus_pipeline.run(spark, folder).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= expected.keys()
    n_words = sum(len(row["text"].split()) for row in expected.values())
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    result = stage(spark, create_edge_case_documents_df(spark), folder).toArrow()
    assert len(result) > 0
    assert name == "source_mixing" or result.column_names == DOCUMENT_COLUMNS
    assert stage(spark, create_empty_documents_df(spark), folder).collect() == []
