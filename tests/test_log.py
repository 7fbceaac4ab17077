"""Tests that the transaction log records its maximum position and invoice number on write."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallymart.runtime.folders import Folder
from tallymart.sources.log import TransactionLog
from tests.tables import assert_rows, create_df, line, logged


@pytest.fixture
def log(spark, home):
    return TransactionLog(spark, home)


@pytest.fixture
def labelled(spark):
    def build_log_df(*labels):
        return create_df(
            spark,
            "transaction_log",
            logged(line(invoice_number=label) for label in labels),
        )

    return build_log_df


def assert_last_logged(log, expected_number):
    max_position = log.read().agg(zeroifnull(F.max("line_seq"))).first()[0]
    assert (log.last_position(), log.last_number()) == (max_position, expected_number)


def test_last_position_and_number_do_not_scan_data_files(log, labelled, monkeypatch):
    original_rename = Folder.rename

    def rename_and_corrupt(folder, target):
        original_rename(folder, target)
        for file in Path(target.path).glob("*.parquet"):
            file.write_text("deliberately corrupted for the test")

    # Deliberately corrupt the Parquet files so that any attempt to read them fails.
    monkeypatch.setattr(Folder, "rename", rename_and_corrupt)
    log.ensure(labelled("INV00007", "3"))
    assert (log.last_position(), log.last_number()) == (10, 7)
    log.append(labelled("INV00008").coalesce(1), 0)
    assert (log.last_position(), log.last_number()) == (11, 8)


@pytest.mark.parametrize(
    ("labels", "number"),
    [
        ([], 0),
        ([None, "", "VOID"], 0),
        (["INV100000", "INV100000", "INV99999", None], 100_000),
    ],
)
def test_log_metadata_handles_empty_invalid_and_duplicate_input(
    log, labelled, labels, number
):
    log.ensure(labelled(*labels))
    assert_last_logged(log, number)
    batches = [
        labelled(*labels),
        labelled(),
        labelled("9").filter("false"),
        labelled(None),
    ]
    for batch_id, batch_df in enumerate(batches):
        log.append(batch_df, batch_id)
        log.append(labelled("INV999999"), batch_id)
        assert_last_logged(log, number)
    assert_rows(log.read().select("invoice_number"), zip([*labels, *labels, None]))


def test_retry_is_ignored_when_failed_write_already_committed(
    log, labelled, monkeypatch
):
    original_rename = Folder.rename

    def rename_and_fail(folder, target):
        original_rename(folder, target)
        raise OSError("stopped")

    for write, number in [(log.ensure, 5), (lambda df: log.append(df, 0), 6)]:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Folder, "rename", rename_and_fail)
            write(labelled("1", str(number)))
        write(labelled("99"))
        assert_last_logged(log, number)
    assert_rows(log.read().select("invoice_number"), zip(["1", "5", "1", "6"]))
