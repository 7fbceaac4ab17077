"""Tests for KafkaTopic using an in-process fake of Spark's Kafka connector."""

import pickle
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    InputPartition,
    WriterCommitMessage,
)

from tallymart.operators.star import CUSTOMER, INVOICES
from tallymart.plans.mart import Mart
from tallymart.runtime.streams import StreamRun
from tallymart.sources.topics import KafkaTopic
from tallymart.streaming.progress import compute_offset_lag
from tallymart.streaming.publish import publish_log
from tests.tables import assert_rows, create_df, line, logged


def make_fake_kafka_connector(storage_dir, expected_options):
    """Create a data source with Kafka's schema that requires ``expected_options`` on read.

    Records are stored in files. Each task's records are read in reverse order to simulate
    out-of-order arrival at the broker.
    """
    topic = expected_options["subscribe"]

    def load_records():
        files = sorted(storage_dir.glob("*.records"))
        return [
            record
            for file in files
            for record in reversed(pickle.loads(file.read_bytes()))
        ]

    class FakeKafkaReader(DataSourceStreamReader):
        def initialOffset(self):
            return {topic: {"0": 0}}

        def latestOffset(self):
            return {topic: {"0": len(load_records())}}

        def partitions(self, start, end):
            return [InputPartition(range(start[topic]["0"], end[topic]["0"]))]

        def read(self, partition):
            for offset in partition.value:
                topic_name, key, value, headers = load_records()[offset]
                yield key, value, topic_name, 0, offset, datetime(
                    2025, 1, 1, tzinfo=UTC
                ), 0, headers

    class FakeKafkaWriter(DataSourceStreamWriter):
        def write(self, rows):
            records = [
                (row.topic, row.key, row.value, list(map(tuple, row.headers)))
                for row in rows
            ]
            (storage_dir / f"{uuid.uuid4().hex}.records").write_bytes(
                pickle.dumps(records)
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int, "
                "headers array<struct<key: string, value: binary>>"
            )

        def streamReader(self, schema):
            if any(
                self.options.get(key) != value
                for key, value in expected_options.items()
            ):
                raise ValueError(f"unexpected options {self.options}")
            return FakeKafkaReader()

        def streamWriter(self, schema, overwrite):
            return FakeKafkaWriter()

    return FakeKafkaDataSource


def test_log_round_trip_through_configured_topic_preserves_order(spark, home, tmp_path):
    expected_options = {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "shop.sales",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "4",
    }
    spark.dataSource.register(make_fake_kafka_connector(tmp_path, expected_options))
    topic_config = {
        "servers": "broker.example.com:9092",
        "name": "shop.sales",
        "options": {"minPartitions": "4"},
        "format": "kafka_stand_in",
    }
    mart = Mart.at(spark, home, topic=topic_config, log_progress=True)
    lines = logged([line(), line(customer_name="Renamed"), line(crm=None)])
    mart.log.ensure(create_df(spark, "transaction_log", lines).coalesce(1))
    publish_log(mart.log, mart.topic, StreamRun(f"{home}/publishing"))
    mart.refresh()
    assert_rows(mart.warehouse.read(INVOICES).select("total_amount"), [(8400.0,)])
    assert_rows(mart.warehouse.read(CUSTOMER).select("customer_name"), [("Renamed",)])
    progress_df = mart.progress.read().select(
        "accepted_lines", "rejected_lines", "backlog"
    )
    assert_rows(progress_df, [(2, 1, 0)])


def test_offset_lag_is_summed_across_partitions():
    assert (
        compute_offset_lag({"t": {"0": 70, "1": 5, "2": 3}}, {"t": {"0": 50, "1": 5}})
        == 23
    )


def test_rejects_topic_override_via_subscribe_option(spark):
    with pytest.raises(ValueError, match="by its name"):
        KafkaTopic(spark, "broker.example.com:9092", {"subscribe": "other"})
