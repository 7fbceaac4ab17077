"""Tests that streaming results are unaffected by batching, ordering, replays and restarts."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.expected import expected_sql
from tallymart.operators.messages import decode_lines, filter_sales_messages
from tallymart.operators.star import (
    CUSTOMER,
    STAGING_ROW_SCHEMA,
    STAR_TABLES,
    union_tables,
)
from tallymart.runtime.session import ROCKSDB_PROVIDER, STATE_STORE_SETTING
from tallymart.runtime.streams import StreamRun
from tallymart.sources import files
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.files import read_table, table_path
from tallymart.sources.staging import Staging
from tallymart.sources.topics import FolderTopic
from tallymart.streaming import queries
from tallymart.streaming.heavy_hitters import track_heavy_hitters
from tallymart.streaming.publish import archive_topic
from tallymart.streaming.quarantine import quarantine, open_rejects_table
from tallymart.streaming.sinks import sink_keyed_rows
from tallymart.streaming.star import stage_sales_topic
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    remove_last_commit,
    create_df,
    line,
    record,
    collect_sorted_rows,
    write_tables,
)

MICROS_PER_MINUTE = 60_000_000
STREAMING_TABLES = ("topic_records", "change_events")
RESUMABLE_QUERIES = [
    "archive_change_stream",
    "cdc_merge_lines",
    "cdc_net_sales",
    "publish_changes",
    "quarantine_bad_messages",
    "read_change_stream",
    "sink_keyed_rows",
    "sink_snapshot",
    "stream_capture_latency",
    "stream_credit_alerts",
    "stream_customer_dim",
    "stream_hourly_sales",
    "stream_order_sessions",
    "stream_price_check",
    "stream_running_totals",
    "stream_sales_fact",
    "stream_star_schema",
]


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def topic(spark, data_dir):
    return FolderTopic(spark, table_path(data_dir, "topic_records"))


@pytest.fixture
def run(home):
    return StreamRun(f"{home}/checkpoint")


def write_input_batches(data_dir, num_batches=3):
    """Write the edge-case tables, splitting the streaming tables into out-of-order batches."""
    tables = generate_edge_case_tables()
    write_tables(
        data_dir,
        **{name: tables[name] for name in tables if name not in STREAMING_TABLES},
    )
    for batch_id in range(num_batches):
        write_tables(
            data_dir,
            **{name: tables[name][batch_id::num_batches] for name in STREAMING_TABLES},
        )
        yield batch_id


def run_with_restarts(query, spark, data_dir, home):
    for batch_id in write_input_batches(data_dir):
        if batch_id == 2:
            remove_last_commit(*Path(home).glob("*/checkpoint"))
        result_df = query(spark, data_dir, home)
    return result_df


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_results_are_unaffected_by_restarts_and_batch_replay(
    spark, tmp_path, side_by_side
):
    def check_query(name):
        data_dir = str(tmp_path / name / "data")
        home = str(tmp_path / name / "home")
        result_df = run_with_restarts(getattr(queries, name), spark, data_dir, home)
        assert_matches_sql(result_df, name, data_dir)

    side_by_side(check_query)


def test_two_jobs_can_share_home_directory(spark, small_dir, home):
    for name in ("stream_time_dim", "stream_hourly_sales"):
        assert_matches_sql(
            getattr(queries, name)(spark, small_dir, home), name, small_dir
        )


def test_resends_are_deduplicated_across_restarts(spark, data_dir, home):
    resumed_df = run_with_restarts(queries.stream_dedupe_resends, spark, data_dir, home)
    single_run_df = queries.stream_dedupe_resends(spark, data_dir)
    position_cols = ("msg_partition", "msg_offset")
    assert_rows(
        resumed_df.drop(*position_cols),
        collect_sorted_rows(single_run_df.drop(*position_cols)),
    )


def test_recovers_after_partial_write_and_compaction(
    spark, data_dir, home, topic, run, monkeypatch
):
    staging = Staging.at(spark, f"{home}/staging")
    original_append = BatchTable.append

    def fail_on_invoices(table, *args):
        if table.path.endswith("/invoices"):
            raise OSError("lost the disk")
        original_append(table, *args)

    for batch_id in write_input_batches(data_dir):
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(BatchTable, "append", fail_on_invoices)
                stage_sales_topic(topic, staging, f"{home}/rejects", run)
            staging.compact()
            for table in STAR_TABLES:
                assert (
                    staging.stored(table).stored_rows().count()
                    == staging.read(table).count()
                )
        else:
            stage_sales_topic(topic, staging, f"{home}/rejects", run)
    assert_matches_sql(
        union_tables(staging.read_all(), STAGING_ROW_SCHEMA),
        "stream_star_schema",
        data_dir,
    )
    rejects_df = open_rejects_table(spark, f"{home}/rejects").read()
    assert (
        rejects_df.count() == queries.quarantine_bad_messages(spark, data_dir).count()
    )


def test_each_message_is_either_accepted_or_rejected(spark, odd_dir, home, run):
    topic = FolderTopic(spark, table_path(odd_dir, "topic_records"))
    valid_df, rejects_df = quarantine(
        topic.stream(), f"{home}/passed", f"{home}/rejects", run
    )
    messages_df = filter_sales_messages(topic.read())
    position_cols = ("msg_partition", "msg_offset")
    combined_df = valid_df.select(*position_cols).union(
        rejects_df.select(*position_cols)
    )
    assert_rows(combined_df, collect_sorted_rows(messages_df.select(*position_cols)))
    assert rejects_df.select(*messages_df.columns).exceptAll(messages_df).isEmpty()


def test_archive_can_be_replayed_as_topic(spark, small_dir, home, run):
    topic = FolderTopic(spark, table_path(small_dir, "topic_records"))
    archive_topic(topic.stream(), f"{home}/archive", StreamRun(f"{home}/archiving"))
    staging = Staging.at(spark, f"{home}/staging")
    stage_sales_topic(
        FolderTopic(spark, f"{home}/archive"), staging, f"{home}/rejects", run
    )
    assert_matches_sql(
        union_tables(staging.read_all(), STAGING_ROW_SCHEMA),
        "stream_star_schema",
        small_dir,
    )


def test_late_record_merges_two_sessions(spark, data_dir, home):
    def process_batch(*minutes):
        records = [record(m, line(order_time=m * MICROS_PER_MINUTE)) for m in minutes]
        write_tables(data_dir, topic_records=records)
        sessions_df = queries.stream_order_sessions(spark, data_dir, home)
        return sessions_df.select("line_count", "invoice_count")

    assert_rows(process_batch(10, 70), [(1, 1), (1, 1)])
    assert_rows(process_batch(40), [(3, 1)])


def test_hourly_sales_and_sessions_exclude_dates_outside_timestamp_range(
    spark, data_dir
):
    epoch_seconds_line = line(order_date=1_700_000_000)
    write_tables(
        data_dir, topic_records=[record(0, line()), record(1, epoch_seconds_line)]
    )
    for query in (queries.stream_hourly_sales, queries.stream_order_sessions):
        assert_rows(query(spark, data_dir).select("line_count"), [(1,)])


def test_state_store_defaults_to_rocksdb_without_leaking_config(spark, small_dir, home):
    assert spark.conf.get(STATE_STORE_SETTING, None) is None
    queries.sink_snapshot(spark, small_dir, home)
    assert (
        ROCKSDB_PROVIDER
        in Path(home, "snapshot", "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_topics_are_staged_independently_and_can_be_added_later(spark, data_dir, home):
    lines = [line(), line(), line(crm=None)]
    north_records = [
        record(offset, row, topic="north/sales") for offset, row in enumerate(lines)
    ]
    other_records = [
        record(0, line(quantity=5), topic=name) for name in ("south", "South")
    ]
    write_tables(data_dir, topic_records=north_records[:1] + other_records)
    queries.stage_chosen_topics(spark, data_dir, home, ["north/sales"])
    remove_last_commit(*Path(home, "topics", "checkpoint").iterdir())
    write_tables(data_dir, topic_records=north_records[1:])
    result_df = queries.stage_chosen_topics(
        spark, data_dir, home, ["north/sales", "south", "quiet"]
    )
    rows = {(row.topic, row.table_name): row for row in result_df.collect()}
    assert len(rows) == 27
    expected_by_topic = {
        "north/sales": (2, 1, 4),
        "south": (1, 0, 5),
        "quiet": (0, 0, None),
    }
    for topic, expected in expected_by_topic.items():
        counts = [rows[topic, name].row_count for name in ("accepted", "rejected")]
        assert (*counts, rows[topic, "inventory_track"].total_quantity) == expected


def test_out_of_order_return_retracts_credit_alert(spark, data_dir, home):
    def process_record(offset, amount):
        transaction = line(credit_limit=Decimal(100), total_price=Decimal(amount))
        write_tables(data_dir, topic_records=[record(offset, transaction)])
        alerts_df = queries.stream_credit_alerts(spark, data_dir, home)
        return alerts_df.select("msg_offset", "running_amount")

    assert_rows(process_record(5, 150), [(5, 150)])
    assert_rows(process_record(9, -150), [(5, 150)])
    assert_rows(process_record(1, -50), [])


def test_credit_alerts_with_slightly_out_of_order_records(
    spark, medium_dir, data_dir, home
):
    rng = random.Random(6)
    records = read_table(spark, medium_dir, "topic_records").toArrow().to_pylist()
    records.sort(
        key=lambda msg: msg["msg_timestamp"] + timedelta(days=rng.uniform(0, 5))
    )
    for start in range(0, len(records), 1_300):
        write_tables(data_dir, topic_records=records[start : start + 1_300])
        alerts_df = queries.stream_credit_alerts(spark, data_dir, home)
    assert_matches_sql(alerts_df, "stream_credit_alerts", data_dir)


def test_backlog_is_processed_in_bounded_batches(spark, data_dir, home, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES_PER_TASK", 1)
    batch_ids = list(write_input_batches(data_dir))
    result_df = queries.stream_invoice_dim(spark, data_dir, home)
    assert len(list(Path(home).rglob("segment=batch-*"))) == len(batch_ids)
    assert_matches_sql(result_df, "stream_invoice_dim", data_dir)


def test_processing_time_trigger_picks_up_new_files(spark, data_dir, home, topic):
    counts = Queue()
    write_tables(data_dir, topic_records=[record(0, line())])
    stream_run = StreamRun(f"{home}/checkpoint", every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        pool.submit(
            stream_run.each_batch, topic.stream(), lambda df, _: counts.put(df.count())
        )
        try:
            assert counts.get(timeout=60) == 1
            new_df = create_df(
                spark, "topic_records", [record(1, line()), record(2, line())]
            )
            new_df.coalesce(1).write.mode("append").parquet(topic.path)
            assert counts.get(timeout=60) == 2
        finally:
            for query in spark.streams.active:
                query.stop()


def test_overwrite_sink_keeps_only_last_batch(data_dir, home, topic, run):
    for offset, crm in enumerate(["C1", "C2"]):
        write_tables(data_dir, topic_records=[record(offset, line(crm=crm))])
        df = decode_lines(topic.stream()).select("crm", "msg_offset")
        result_df = sink_keyed_rows(
            df, CUSTOMER.keys, ["msg_offset"], f"{home}/rows", run, False
        )
    assert_rows(result_df, [("C2", 1)])


def test_heavy_hitter_error_bounds_hold_with_few_counters(data_dir, home, topic, run):
    rng = random.Random(4)
    num_counters = 20
    min_share = 0.15
    # One customer is frequent only at first, one only at the end, among hundreds of rare ones.
    batches = [["early"] * 300, [], ["steady"] * 100, ["late"] * 300 + ["steady"] * 50]
    batches = [
        customers + [f"C{rng.randrange(400)}" for _ in range(300)]
        for customers in batches
    ]
    for batch_id, customers in enumerate(batches):
        lines = [line(crm=crm, product_code=f"P{n}") for n, crm in enumerate(customers)]
        records = [record(1_000 * batch_id + n, row) for n, row in enumerate(lines)]
        write_tables(data_dir, topic_records=records)
        if batch_id == 2:
            remove_last_commit(run.checkpoint)
        result_df = track_heavy_hitters(
            topic.stream(), f"{home}/summary", run, min_share, num_counters
        )
    exact_counts = Counter(crm for customers in batches for crm in customers)
    assert_rows(
        result_df.select("dimension", "member"), [("crm", "early"), ("crm", "late")]
    )
    for _, member, estimate, total in collect_sorted_rows(result_df):
        assert total == exact_counts.total()
        assert 0 <= exact_counts[member] - estimate <= total / num_counters


def test_heavy_hitter_error_bounds_hold_on_sample_topic(spark, large_dir):
    lines_pdf = connect_duckdb(large_dir).sql(expected_sql("accepted_messages")).df()
    reported = collect_sorted_rows(queries.approx_heavy_hitters(spark, large_dir))
    for dimension in ("crm", "product_code"):
        exact_counts = lines_pdf[dimension].value_counts()
        estimates = {
            member: count for name, member, count, _ in reported if name == dimension
        }
        assert set(exact_counts[exact_counts >= 0.01 * len(lines_pdf)].index) <= set(
            estimates
        )
        for member, estimate in estimates.items():
            assert exact_counts[member] >= 0.005 * len(lines_pdf)
            assert abs(exact_counts[member] - estimate) <= 0.0025 * len(lines_pdf)
    assert {total for *_, total in reported} == {len(lines_pdf)}


def test_progress_log_accounts_for_every_message_across_restart(spark, small_dir):
    batches = (
        queries.stream_progress_log(spark, small_dir).orderBy("batch_id").collect()
    )
    messages = filter_sales_messages(
        read_table(spark, small_dir, "topic_records")
    ).collect()
    batch_sizes = [batch.accepted_lines + batch.rejected_lines for batch in batches]
    assert [batch.batch_id for batch in batches] == [0, 1, 2]
    assert batches[0].run_id == batches[1].run_id != batches[2].run_id
    assert sum(batch_sizes) == len(messages)
    assert [batch.backlog for batch in batches] == [batch_sizes[1], 0, 0]
    assert all(batch.duration_ms > 0 for batch in batches)
    rejected_count = queries.quarantine_bad_messages(spark, small_dir).count()
    assert sum(batch.rejected_lines for batch in batches) == rejected_count
    ranges = [offset_range for batch in batches for offset_range in batch.offsets]
    for msg in messages:
        assert any(
            p == msg.msg_partition and lo <= msg.msg_offset <= hi
            for p, lo, hi in ranges
        )
