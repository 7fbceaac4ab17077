"""Run each streaming job over all available data in a data folder's topic or change feed.

A job stores its tables and checkpoint under ``home`` and returns the output read back from
there. Calling it again with the same ``home`` resumes from the checkpoint; without ``home``, it
starts from the beginning in a scratch folder.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tallymart.functions.text import utf8_text
from tallymart.operators import star
from tallymart.operators.messages import (
    decode_key_value,
    decode_lines,
    parse_transactions,
    filter_sales_messages,
)
from tallymart.operators.skew import repartition_if_needed
from tallymart.runtime.scratch import create_scratch_folder
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    CHANGE_EVENT_SCHEMA,
    LINE_SCHEMA,
    SALES_TOPIC,
)
from tallymart.sources.describe import compute_staging_totals
from tallymart.sources.files import read_table, stream_files, table_path
from tallymart.sources.staging import Staging, StagingExport
from tallymart.sources.topics import FolderTopic
from tallymart.streaming import publish, sinks
from tallymart.streaming.corrections import maintain_net_sales, merge_lines
from tallymart.streaming.credit import maintain_credit_alerts
from tallymart.streaming.dedupe import deduplicate_messages
from tallymart.streaming.heavy_hitters import track_heavy_hitters
from tallymart.streaming.hourly import maintain_hourly_sales
from tallymart.streaming.latency import track_capture_latency
from tallymart.streaming.price_check import check_prices
from tallymart.streaming.progress import ProgressLog
from tallymart.streaming.quarantine import quarantine
from tallymart.streaming.running_totals import TOTAL_KEYS, running_totals
from tallymart.streaming.sessions import track_order_sessions
from tallymart.streaming.star import (
    stage_accepted_lines,
    stage_sales_topic,
    stage_topics,
)

_RECORD_COLUMNS = ("msg_partition", "msg_offset", "msg_timestamp")


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_records"))


def _stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _open_topic(spark, data_dir).stream()


def _stream_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, "change_events"), CHANGE_EVENT_SCHEMA
    )


def _stream_accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = repartition_if_needed(
        filter_sales_messages(_stream_records(spark, data_dir)), "msg_offset"
    )
    return star.accepted_messages(decode_lines(messages))


def _prepare_job(
    spark: SparkSession, job: str, home: str | None = None
) -> tuple[str, StreamRun]:
    """Return a job's output path and stream run. Paths are per job, so jobs can share ``home``."""
    job_dir = f"{home or create_scratch_folder(spark)}/{job}"
    return f"{job_dir}/output", StreamRun(f"{job_dir}/checkpoint")


def _maintain_table(
    spark: SparkSession,
    data_dir: str,
    home: str | None,
    table: star.StarTable,
    initial: StagingExport | None = None,
) -> DataFrame:
    output, run = _prepare_job(spark, table.name, home)
    staging = Staging.at(spark, output, [table])
    staging.ensure(initial)
    stage_accepted_lines(_stream_records(spark, data_dir), staging, run)
    return staging.read(table)


def read_change_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Mirror the sales topic and return its records with hex-encoded keys and values."""
    output, run = _prepare_job(spark, "mirror", home)
    mirror = FolderTopic(spark, output)
    mirror.publish(filter_sales_messages(_stream_records(spark, data_dir)), run)
    return mirror.read().select(
        *_RECORD_COLUMNS,
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def publish_changes(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish the change feed to a topic and return the parsed messages."""
    output, run = _prepare_job(spark, "published", home)
    topic = FolderTopic(spark, output)
    publish.publish_changes(_stream_change_events(spark, data_dir), topic, run)
    published = parse_transactions(
        repartition_if_needed(topic.read(publish.PUBLISHED_CHANGE_SCHEMA), "msg_offset")
    )
    return published.select("topic", "lsn", *LINE_SCHEMA.names)


def archive_change_stream(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Archive the sales topic and return the archived records decoded as text."""
    output, run = _prepare_job(spark, "archive", home)
    archive = publish.archive_topic(_stream_records(spark, data_dir), output, run)
    value_size = length("msg_value").alias("value_bytes")
    decoded = decode_key_value(archive)
    return decoded.select(
        *_RECORD_COLUMNS, "arrival_date", "key_text", "value_text", value_size
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Quarantine invalid sales messages and return them with the rejection reason and raw text."""
    output, run = _prepare_job(spark, "quarantine", home)
    records = _stream_records(spark, data_dir)
    _, rejects = quarantine(records, f"{output}/passed", f"{output}/rejects", run)
    raw_text = utf8_text(col("msg_value")).alias("raw_text")
    return rejects.select(*_RECORD_COLUMNS, "reason", "null_columns", raw_text)


def stream_star_schema(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Load all seven staging tables from the sales topic and return their union."""
    output, run = _prepare_job(spark, "star", home)
    staging = Staging.at(spark, f"{output}/staging")
    stage_sales_topic(_open_topic(spark, data_dir), staging, f"{output}/rejects", run)
    return star.union_tables(staging.read_all(), star.STAGING_ROW_SCHEMA)


def stage_chosen_topics(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    topics: Sequence[str] = (SALES_TOPIC, f"{SALES_TOPIC}_test"),
) -> DataFrame:
    """Stage each topic into its own star schema and return a summary covering all records."""
    staged = stage_topics(
        _open_topic(spark, data_dir), topics, *_prepare_job(spark, "topics", home)
    )
    return reduce(DataFrame.union, [topic.summary() for topic in staged])


def stream_sales_fact(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain running amount and weight totals per invoice, product and day."""
    return _maintain_table(spark, data_dir, home, star.SALES)


def stream_invoice_dim(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain running amount totals per invoice, day and customer."""
    return _maintain_table(spark, data_dir, home, star.INVOICES)


def stream_logistics_dim(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain running weight totals per invoice, customer and location."""
    return _maintain_table(spark, data_dir, home, star.LOGISTICS)


def stream_inventory_track(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain running totals of units sold per product and day."""
    return _maintain_table(spark, data_dir, home, star.INVENTORY)


def stream_time_dim(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain one calendar row per order date, with the time of its latest line."""
    return _maintain_table(spark, data_dir, home, star.TIME)


def stream_customer_dim(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert each customer's latest line into the staged customer dimension."""
    return _maintain_table(
        spark, data_dir, home, star.CUSTOMER, StagingExport(spark, data_dir)
    )


def stream_product_dim(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert each product's name and unit weight from its latest line."""
    return _maintain_table(spark, data_dir, home, star.PRODUCTS)


def compact_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two periods of the topic, compact, stage the third, and return per-table totals."""
    output, run = _prepare_job(spark, "compaction")
    topic = FolderTopic(spark, f"{output}/topic")
    staging = Staging.at(spark, f"{output}/staging")
    for period in topic.replay(_open_topic(spark, data_dir).read(), periods=3):
        if period == 2:
            staging.compact()
        stage_sales_topic(topic, staging, f"{output}/rejects", run)
    return compute_staging_totals(staging)


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a two-period backlog, restart for a third period, and return the progress log."""
    output, run = _prepare_job(spark, "progress")
    topic = FolderTopic(spark, f"{output}/topic")
    staging = Staging.at(spark, f"{output}/staging")
    replay_periods = topic.replay(_open_topic(spark, data_dir).read(), periods=3)
    next(replay_periods)
    files_per_period = len(topic.read().inputFiles())
    throttled_topic = FolderTopic(
        spark, topic.path, {"maxFilesPerTrigger": str(files_per_period)}
    )
    progress = ProgressLog(throttled_topic, f"{output}/progress")
    for _ in replay_periods:
        stage_sales_topic(throttled_topic, staging, f"{output}/rejects", run, progress)
    return progress.read()


def stream_running_totals(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain the star schema's four aggregates in the state store and upsert changed rows."""
    totals = running_totals(_stream_accepted_lines(spark, data_dir))
    output, run = _prepare_job(spark, "running_totals", home)
    return sinks.upsert_updates(totals, TOTAL_KEYS, output, run)


def sink_snapshot(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write a full snapshot of units sold per product and day after every batch."""
    totals = star.INVENTORY.of(_stream_accepted_lines(spark, data_dir))
    output, run = _prepare_job(spark, "snapshot", home)
    return sinks.sink_snapshot(totals, output, run)


def sink_keyed_rows(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert each customer's latest line, along with its source record's metadata."""
    customers = _stream_accepted_lines(spark, data_dir).select(
        *star.CUSTOMER.columns, *_RECORD_COLUMNS
    )
    output, run = _prepare_job(spark, "keyed_rows", home)
    return sinks.sink_keyed_rows(
        customers, star.CUSTOMER.keys, ARRIVAL_SCHEMA.names, output, run
    )


def cdc_merge_lines(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Apply all CDC inserts, updates and deletes, and return the current invoice lines."""
    output, run = _prepare_job(spark, "current_lines", home)
    return merge_lines(_stream_change_events(spark, data_dir), output, run)


def cdc_net_sales(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Maintain daily product totals net of CDC corrections."""
    output, run = _prepare_job(spark, "net_sales", home)
    return maintain_net_sales(_stream_change_events(spark, data_dir), output, run)


def stream_dedupe_resends(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate sales messages and return them with their main line fields."""
    output, run = _prepare_job(spark, "distinct", home)
    deduplicated = deduplicate_messages(_stream_records(spark, data_dir), output, run)
    fields = ("invoice_number", "product_code", "order_date", "quantity", "total_price")
    return deduplicated.select("value_sha256", "msg_partition", "msg_offset", *fields)


def stream_capture_latency(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Measure the capture-to-publish latency of each CDC insert."""
    records = _stream_records(spark, data_dir)
    output, run = _prepare_job(spark, "latency", home)
    return track_capture_latency(
        _stream_change_events(spark, data_dir), records, output, run
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Aggregate sales by local order hour and location."""
    output, run = _prepare_job(spark, "hourly", home)
    return maintain_hourly_sales(_stream_records(spark, data_dir), output, run)


def stream_order_sessions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Sessionize each customer's orders using a 30-minute inactivity gap."""
    output, run = _prepare_job(spark, "sessions", home)
    return track_order_sessions(_stream_records(spark, data_dir), output, run)


def stream_price_check(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Flag lines with an unknown product, a missing price or over 10% deviation from list price."""
    catalog = read_table(spark, data_dir, "product_catalog")
    output, run = _prepare_job(spark, "price_check", home)
    return check_prices(_stream_records(spark, data_dir), catalog, output, run)


def stream_credit_alerts(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return the first line that took each customer over their credit limit in each month."""
    output, run = _prepare_job(spark, "credit", home)
    return maintain_credit_alerts(_stream_records(spark, data_dir), output, run)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Estimate which customers and products appear on at least 1% of the topic's lines."""
    output, run = _prepare_job(spark, "heavy_hitters", home)
    return track_heavy_hitters(_stream_records(spark, data_dir), output, run)
