"""Test that every job with a deterministic, exact result matches its reference SQL."""

from pathlib import Path

import pytest

from millrace import schemas
from millrace.operators import running
from tests.hostile import generate_adversarial_datasets
from tests.support import QUERIES_WITH_SQL, assert_matches_sql, write_datasets


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_datasets(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.DATASET_SCHEMAS, [])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    assert len(assert_matches_sql(spark, data_dir, name)) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_nulls_and_duplicates(spark, data_root, name):
    edge_case_dir = Path(data_root, "odd")
    assert_matches_sql(
        spark,
        edge_case_dir if edge_case_dir.exists() else Path(data_root, "sf0.001"),
        name,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_hot_keys_ties_and_out_of_order_timestamps(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 10)
    assert len(assert_matches_sql(spark, hostile_dir, name)) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(spark, empty_dir, name)
