"""Tests that BatchTable stays consistent across batch replays, failures and compaction."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import array, col, inline, lit, raise_error, sha2, struct
from pyspark.sql.types import LongType, StringType

from tallymart.operators.keyed import sum_by_key
from tallymart.runtime.folders import Folder
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import build_schema
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.files import stream_files
from tests.tables import assert_rows

TOTALS_SCHEMA = build_schema(key=StringType(), total=LongType())


@pytest.fixture
def table(spark, home):
    return BatchTable(spark, home, TOTALS_SCHEMA, partial(sum_by_key, keys=["key"]))


@pytest.fixture
def totals(spark):
    def create_totals_df(**totals_by_key):
        rows = [
            struct(lit(key), lit(total).cast("bigint"))
            for key, total in totals_by_key.items()
        ]
        return spark.range(1).select(inline(array(*rows)).alias(*TOTALS_SCHEMA.names))

    return create_totals_df


@contextmanager
def stopping_in_mid_commit():
    original_write_text = Folder.write_text

    def write_partial_and_fail(file, text):
        original_write_text(file, text[: len(text) // 2])
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", write_partial_and_fail)
        yield


def test_append_is_idempotent_before_and_after_compaction(table, totals):
    table.append(totals(a=1, b=2), 0)
    table.append(totals(a=10), 1)
    table.append(totals(a=10), 1)
    assert table.stored_rows().count() == 3
    table.compact()
    table.append(totals(a=10), 1)
    assert_rows(table.stored_rows(), [("a", 11), ("b", 2)])
    table.append(totals(b=100), 2)
    assert_rows(table.read(), [("a", 11), ("b", 102)])


def test_auto_compaction_merges_batches(table, totals):
    table = replace(table, compact_after=2)
    for batch_id in range(5):
        table.append(totals(a=1), batch_id)
    assert_rows(table.stored_rows(), [("a", 4), ("a", 1)])


def test_auto_compaction_skips_large_segments(spark, table, totals, home):
    table = replace(table, compact_after=2)
    large_df = spark.range(50_000).select(sha2(col("id").cast("string"), 256), "id")
    table.append(large_df.toDF(*TOTALS_SCHEMA.names), 0)
    for batch_id in range(1, 5):
        table.append(totals(a=1), batch_id)
    assert f"{home}/segment=batch-0" not in table.superseded()
    assert_rows(table.stored_rows().filter("key = 'a'"), [("a", 3), ("a", 1)])


def test_append_and_read_avoid_directory_listing(table, totals, monkeypatch):
    table.append(totals(a=1), 0)
    monkeypatch.delattr(Folder, "names")
    table.append(totals(a=2), 1)
    assert_rows(table.read(), [("a", 3)])


def test_only_segments_written_by_current_process_expire(table, totals, home):
    table = replace(table, grace=timedelta(0))
    table.ensure()
    Path(home, "segment=merged-1").mkdir()
    for batch_id in range(4):
        table.replace(totals(a=batch_id), batch_id)
    assert table.superseded() == [f"{home}/segment=merged-1"]
    assert_rows(table.read(), [("a", 3)])


def test_followed_table_does_not_rewrite_files_on_retry(table, totals, home):
    table = replace(table, followed=True)
    table.ensure()
    with stopping_in_mid_commit():
        table.append(totals(a=1), 0)
    files = sorted(Path(home).rglob("*.parquet"))
    table.append(totals(a=1), 0)
    assert sorted(Path(home).rglob("*.parquet")) == files
    assert_rows(table.read(), [("a", 1)])


def test_append_rejects_directory_with_unrelated_files(table, totals, home):
    totals(a=1).write.parquet(home)
    with pytest.raises(ValueError, match="not those of a batch table"):
        table.append(totals(b=2), 0)


def test_uncommitted_batch_is_invisible_until_retried(table, totals):
    table.append(totals(a=1), 0)
    with stopping_in_mid_commit():
        table.append(totals(a=5), 1)
    assert_rows(table.read(), [("a", 1)])
    table.compact()
    table.append(totals(a=5), 1)
    assert_rows(table.read(), [("a", 6)])


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, totals):
    table.append(totals(a=1), 0)
    table.append(totals(a=2), 1)
    with stopping_in_mid_commit():
        table.compact()
    assert_rows(table.read(), [("a", 3)])
    assert table.superseded() == []
    table.append(totals(a=4), 2)
    table.compact()
    assert_rows(table.stored_rows(), [("a", 7)])


def test_failed_replace_preserves_existing_data(table, totals):
    table.ensure(totals(a=1))
    with pytest.raises(PySparkException):
        table.replace(
            totals(a=2).withColumn("total", raise_error("stop").cast("bigint")), 0
        )
    assert_rows(table.read(), [("a", 1)])
    table.replace(totals(b=2), 0)
    table.replace(totals(c=3), 0)
    assert_rows(table.read(), [("b", 2)])


def test_replace_preserves_reader_snapshot_and_superseded_segments(table, totals, home):
    table.append(totals(a=1), 0)
    snapshot_df = table.read()
    table.replace(totals(z=9))
    assert_rows(snapshot_df, [("a", 1)])
    assert table.superseded() == [f"{home}/segment=batch-0"]


def test_ensure_does_not_overwrite_existing_table(table, totals):
    assert table.ensure()
    assert table.stored_schema() == TOTALS_SCHEMA
    table.append(totals(a=1), 0)
    assert not table.ensure(totals(z=9))
    assert_rows(table.read(), [("a", 1)])


def test_read_near_prunes_unaffected_partitions(spark, totals, home):
    table = BatchTable(spark, home, TOTALS_SCHEMA, partition_by=["total"])
    table.append(totals(a=1, b=1, c=2), 0)
    assert_rows(table.read_near(totals(x=1)), [("a", 1), ("b", 1)])


def test_rejects_stream_writes_after_manual_append(spark, table, totals, tmp_path):
    table.append(totals(a=1), 0)
    totals(b=2).write.parquet(str(tmp_path / "source"))
    stream_df = stream_files(spark, str(tmp_path / "source"), TOTALS_SCHEMA)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        StreamRun(str(tmp_path / "checkpoint")).each_batch(stream_df, table.append)


def test_rejects_stream_writes_from_different_checkpoint(
    spark, table, totals, tmp_path
):
    source_dir = str(tmp_path / "source")
    totals(a=1).write.parquet(source_dir)
    stream_df = stream_files(spark, source_dir, TOTALS_SCHEMA)
    StreamRun(str(tmp_path / "first")).each_batch(stream_df, table.append)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        StreamRun(str(tmp_path / "next")).each_batch(stream_df, table.append)
    assert_rows(table.read(), [("a", 1)])
