"""Test the Kafka and JDBC source logic that runs without a broker or database."""

import re

from millrace import schemas
from millrace.events.codec import EVENT_TOPICS
from millrace.sources import databases, topics
from millrace.streaming.queries import orders_cdc_to_serving
from tests.support import (
    at,
    change,
    create_df,
    order,
    make_kafka_record,
    collect_sorted_rows,
    naive_timestamp,
    write_rows,
)


def test_subscribe_pattern_matches_only_event_topics():
    pattern = topics.kafka_options("broker.example.test:9092", EVENT_TOPICS, cores=4)[
        "subscribePattern"
    ]
    topic_names = [
        *EVENT_TOPICS,
        "app_php.events.v1",
        "app.php.events.v1.retry",
        "app.ruby.events.v1",
    ]
    assert [name for name in topic_names if re.fullmatch(pattern, name)] == list(
        EVENT_TOPICS
    )


def test_converts_kafka_rows_to_and_from_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    # Synthetic record with a deliberately invalid UTF-8 byte.
    records_df = topics.from_kafka_rows(
        create_df(spark, kafka_schema, [(None, b"{\xff}", "t", 1, 2**40, at())])
    )
    assert records_df.dtypes == create_df(spark, schemas.RECORD_SCHEMA, []).dtypes
    assert collect_sorted_rows(records_df) == [
        (None, "{�}", "t", 1, 2**40, naive_timestamp())
    ]
    assert topics.to_kafka_rows(records_df).first().asDict() == {
        "topic": "t",
        "key": None,
        "value": "{�}",
    }


def test_jdbc_read_is_partitioned_by_id_unless_table_is_empty():
    assert databases.range_options(None, None, 8) == {}
    assert databases.range_options(0, 2**40, 8) == {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": str(2**40),
        "numPartitions": "8",
    }


def test_reads_dataset_from_directory_of_part_files(spark, tmp_path):
    for n in range(2):
        rows = [make_kafka_record(n, change("c", after=order(n)))]
        write_rows(
            tmp_path / "order_records.parquet" / f"part-{n}.parquet",
            schemas.RECORD_SCHEMA,
            rows,
        )
    assert collect_sorted_rows(orders_cdc_to_serving(spark, str(tmp_path)), "id") == [
        (0,),
        (1,),
    ]
