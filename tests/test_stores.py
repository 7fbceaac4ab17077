"""Tests for the configurable storage backends. No external system is contacted."""

import uuid
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tallymart.operators.conform import (
    KEY,
    RequiredValueError,
    get_flagged_columns,
    filter_valid_rows,
)
from tallymart.operators.keyed import latest_by_key
from tallymart.operators.star import (
    INVENTORY,
    STAR_TABLES,
    WAREHOUSE_ROW_SCHEMA,
    get_accepted_log_lines,
    union_tables,
)
from tallymart.plans import queries
from tallymart.plans.mart import Mart, read_settings
from tallymart.runtime.folders import Folder
from tallymart.runtime.scratch import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
    create_temporary_folder,
)
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import TOPIC_RECORD_SCHEMA, get_column_types
from tallymart.sources.files import read_table, table_path
from tallymart.sources.queries import enforce_required_columns
from tallymart.sources.staging import Staging, StagingExport
from tallymart.sources.stores import (
    CatalogStore,
    ConnectorStore,
    DatabaseStore,
    FolderStore,
)
from tallymart.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tallymart.sources.upsert_table import LAST_BATCH
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.star import stage_accepted_lines
from tests.tables import (
    assert_matches_sql,
    assert_rows,
    remove_last_commit,
    collect_sorted_rows,
)

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "examples" / "external_stores.toml"


class UpsertingStore(ConnectorStore):
    """File-backed store that simulates upserts by reading the latest row per primary key."""

    def read(self, name):
        if name.endswith("_marks"):
            return super().read(name)
        (table,) = (table for table in STAR_TABLES if table.name == name)
        return latest_by_key(
            super().read(name),
            get_flagged_columns(table.staging_schema, KEY),
            [LAST_BATCH],
        )


def make_orc_config(folder):
    return {"format": "orc", "options": {"path": f"{folder}/{{table}}"}}


@pytest.fixture(params=["folder", "catalog", "connector"])
def store(request, spark, home):
    return {
        "folder": FolderStore(spark, home),
        "catalog": CatalogStore(
            spark, f"m_{uuid.uuid4().hex}", properties={"team": "it's ours"}
        ),
        "connector": ConnectorStore(spark, "parquet", {"path": f"{home}/{{table}}"}),
    }[request.param]


def test_store_creates_appends_and_overwrites(spark, store):
    df = spark.range(3)
    for expect_created in (True, False):
        store.ensure_namespace()
        assert store.ensure("time", df.schema) == expect_created
        store.append("time", df)
    assert store.read("time").count() == 6
    store.overwrite("time", spark.range(7, 8))
    assert_rows(store.read("time"), [(7,)])


def test_connector_create_fails_if_table_exists(spark, home):
    store = ConnectorStore(spark, **make_orc_config(home))
    store.append("kept", spark.range(3))
    with pytest.raises(AnalysisException):
        store.create("kept", spark.range(3).schema)
    assert store.read("kept").count() == 3


def test_upsert_store_applies_retried_partial_batch_exactly_once(
    spark, small_dir, home
):
    table = Staging(
        UpsertingStore(spark, upserts=True, **make_orc_config(home))
    ).stored(INVENTORY)
    batch_df = INVENTORY.summarise(
        get_accepted_log_lines(read_table(spark, small_dir, "transaction_log"))
    )
    table.ensure()
    table.append(batch_df, 0)
    table.append(batch_df.filter("order_date < '2024-01-01'"), 1)
    table.append(batch_df, 1)
    expected_df = batch_df.withColumn("total_quantity", 2 * batch_df.total_quantity)
    assert_rows(table.read(), collect_sorted_rows(expected_df))


def test_incremental_refresh_with_upsert_store(spark, small_dir, home):
    staging = Staging(
        UpsertingStore(spark, upserts=True, **make_orc_config(f"{home}/keyed"))
    )
    mart = replace(Mart.at(spark, home), staging=staging)
    for period in mart.topic.replay(
        read_table(spark, small_dir, "topic_records"), periods=2
    ):
        if period:
            remove_last_commit(f"{home}/checkpoints/stage")
        mart.refresh()
    loaded_df = union_tables(mart.warehouse.read_all(), WAREHOUSE_ROW_SCHEMA)
    assert_matches_sql(loaded_df, "incremental_refresh", small_dir)


def test_upsert_store_rejects_second_checkpoint(spark, small_dir, home):
    staging = Staging(
        UpsertingStore(spark, upserts=True, **make_orc_config(home)), [INVENTORY]
    )
    records_df = FolderTopic(spark, table_path(small_dir, "topic_records")).stream()
    staging.ensure()
    stage_accepted_lines(records_df, staging, StreamRun(f"{home}/first"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stage_accepted_lines(records_df, staging, StreamRun(f"{home}/second"))


def test_upsert_store_recovers_from_interrupted_seeding(
    spark, small_dir, home, monkeypatch
):
    staging = Staging(
        UpsertingStore(spark, upserts=True, **make_orc_config(home)), [INVENTORY]
    )
    export = StagingExport(spark, small_dir)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(UpsertingStore, "overwrite", None)
        staging.ensure(export)
    assert staging.ensure(export) == {INVENTORY.name}
    assert staging.ensure(export) == set()
    assert_rows(staging.read(INVENTORY), collect_sorted_rows(export.read(INVENTORY)))


def test_store_rejects_null_in_required_column(spark, odd_dir, store):
    warehouse = Warehouse(store)
    inventory_df = INVENTORY.for_warehouse(
        StagingExport(spark, odd_dir).read(INVENTORY)
    )
    valid_df = filter_valid_rows(inventory_df, INVENTORY.warehouse_schema)
    store.ensure_namespace()
    warehouse.overwrite(INVENTORY, valid_df)
    with pytest.raises(RequiredValueError) as exc_info:
        store.overwrite(INVENTORY.warehouse_name, valid_df.replace({"PA": None}))
    assert exc_info.value.column == "product_code"
    assert_rows(warehouse.read(INVENTORY), collect_sorted_rows(valid_df))


def test_row_counts_after_rejected_writes_match_warehouse_load(spark, odd_dir):
    counts = dict(
        queries.load_warehouse(spark, odd_dir).groupBy("table_name").count().collect()
    )
    attempts = enforce_required_columns(spark, odd_dir).collect()
    assert len(attempts) == 14 and not all(attempt.accepted for attempt in attempts)
    for attempt in attempts:
        assert attempt.stored_rows == counts[attempt.table_name]
        is_complete = attempt.offered_rows == attempt.stored_rows
        assert attempt.accepted == is_complete == (attempt.refused_column is None)


def test_settings_file_configures_catalog_warehouse(
    spark, small_dir, tmp_path, set_conf
):
    namespace = f"mart_{uuid.uuid4().hex}"
    settings_path = tmp_path / "mart.toml"
    settings_path.write_text(
        f'home = "{tmp_path}/home"\n[warehouse]\nnamespace = "{namespace}"\n'
    )
    set_conf(queries.CONFIG_FILE_SETTING, str(settings_path))
    queries.external_store_run(spark, small_dir)
    invoices_df = spark.table(f"{namespace}.invoice_dimension")
    assert_matches_sql(invoices_df, "orders_to_warehouse", small_dir)


def test_example_settings_load_without_exposing_password_in_repr(spark, monkeypatch):
    # These credentials are made up for the test.
    monkeypatch.setenv("SALES_DB_USER", "someone")
    monkeypatch.setenv("SALES_DB_PASSWORD", "not-a-real-password")
    mart = Mart.at(spark, **read_settings(EXAMPLE_SETTINGS))
    assert isinstance(mart.topic, KafkaTopic)
    assert isinstance(mart.staging.store, CatalogStore)
    assert isinstance(mart.database, DatabaseStore)
    assert mart.warehouse.store.format == "bigquery"
    assert mart.database.options["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(mart)


def test_store_config_requires_exactly_one_location(spark, home):
    with pytest.raises(ValueError, match="exactly one"):
        Mart.at(spark, home, warehouse={"path": home, "format": "orc"})


def test_staging_rejects_connector_without_upsert_support(spark, home):
    with pytest.raises(ValueError, match="upsert"):
        Mart.at(spark, home, staging=make_orc_config(home))


def test_kafka_rows_convert_to_topic_records_in_utc(spark):
    kafka_df = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,
                  TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, 0 AS timestampType"""
    )
    records_df = from_kafka(kafka_df)
    assert get_column_types(records_df.schema) == get_column_types(TOPIC_RECORD_SCHEMA)
    assert_rows(
        records_df, [(4, 3, "t", datetime(2024, 3, 10, 2, 30), 0, b"\x01", b"\x02")]
    )
    assert_rows(
        to_kafka(records_df).drop("headers"),
        collect_sorted_rows(kafka_df.select("topic", "key", "value")),
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert first.startswith(get_shared_folder(spark))


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    unrelated_df = materialize(spark.range(3))
    with create_temporary_folder(spark) as folder:
        assert materialize(spark.range(2), folder).count() == 2
    assert not Folder(spark, folder.path).exists()
    assert unrelated_df.count() == 3


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
