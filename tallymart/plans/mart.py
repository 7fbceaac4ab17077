"""A data mart deployment: its store configuration and the entry points for scheduled jobs.

Every store defaults to a folder under the mart's home. A settings file can point any of them to
an external system; see ``examples/external_stores.toml`` for an example of each.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallymart.plans.backfill import backfill_star_schema
from tallymart.plans.capture import Catalogs, capture_orders
from tallymart.plans.load import load_warehouse
from tallymart.plans.repair import repair_rejects
from tallymart.runtime.caching import cached_on_disk
from tallymart.runtime.folders import Folder
from tallymart.runtime.state import StateFile
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import CHANGE_EVENT_SCHEMA, ORDER_LINE_SCHEMA
from tallymart.sources.files import stream_files
from tallymart.sources.log import TransactionLog
from tallymart.sources.source_table import SourceTable
from tallymart.sources.staging import Staging, StagingExport
from tallymart.sources.stores import (
    CatalogStore,
    ConnectorStore,
    DatabaseStore,
    FolderStore,
    TableStore,
)
from tallymart.sources.topics import FolderTopic, KafkaTopic, Topic
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.progress import ProgressLog
from tallymart.streaming.publish import archive_topic, publish_changes, publish_log
from tallymart.streaming.quarantine import open_rejects_table
from tallymart.streaming.star import stage_sales_topic

# The store or topic type is inferred from which location key its config contains.
_STORE_KINDS = {
    "path": FolderStore,
    "namespace": CatalogStore,
    "format": ConnectorStore,
}
_TOPIC_KINDS = {"path": FolderTopic, "servers": KafkaTopic}


def read_settings(path: str) -> dict:
    """Read ``Mart.at`` arguments from a TOML file, expanding ``${NAME}`` environment variables."""

    def expand_env_vars(value):
        if isinstance(value, dict):
            return {key: expand_env_vars(item) for key, item in value.items()}
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )

    with open(path, "rb") as settings_file:
        return expand_env_vars(tomllib.load(settings_file))


def _create_from_config(
    spark: SparkSession, config: Mapping, registry: Mapping[str, type]
):
    matches = [cls for key, cls in registry.items() if key in config]
    if len(matches) != 1:
        raise ValueError(
            f"expected exactly one of {list(registry)}, found {list(config)}"
        )
    cls = DatabaseStore if config.get("format") == "jdbc" else matches[0]
    return cls(spark, **config)


@dataclass(frozen=True)
class Mart:
    """A data mart's stores and jobs. Checkpoints, rejects and the log are always under ``home``.

    Disable ``publish`` when change data capture (CDC) on ``database`` feeds the topic instead.
    """

    spark: SparkSession
    home: str
    topic: Topic
    staging: Staging
    warehouse: Warehouse
    database: TableStore | None = None
    publish: bool = True
    log_progress: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        home: str,
        topic: Mapping | None = None,
        staging: Mapping | None = None,
        warehouse: Mapping | None = None,
        database: Mapping | None = None,
        **options,
    ) -> "Mart":
        """Create a mart whose stores default to folders under ``home`` unless configured."""
        return cls(
            spark,
            home,
            _create_from_config(
                spark, topic or {"path": f"{home}/topic"}, _TOPIC_KINDS
            ),
            Staging(
                _create_from_config(
                    spark, staging or {"path": f"{home}/staging"}, _STORE_KINDS
                )
            ),
            Warehouse(
                _create_from_config(
                    spark, warehouse or {"path": f"{home}/warehouse"}, _STORE_KINDS
                )
            ),
            _create_from_config(spark, database, _STORE_KINDS) if database else None,
            **options,
        )

    @property
    def log(self) -> TransactionLog:
        """The mart's transaction log."""
        return TransactionLog(self.spark, f"{self.home}/log")

    @property
    def progress(self) -> ProgressLog:
        """The staging stream's batch progress log, written when ``log_progress`` is enabled."""
        return ProgressLog(self.topic, f"{self.home}/progress")

    def rejects_path(self, step: str) -> str:
        """Return the rejects path for ``capture``, ``stage``, ``load`` or ``backfill``."""
        return f"{self.home}/rejects/{step}"

    def _run(self, step: str, trigger_interval: str | None = None) -> StreamRun:
        return StreamRun(f"{self.home}/checkpoints/{step}", trigger_interval)

    def setup(
        self,
        history: DataFrame | None = None,
        staging_export: StagingExport | None = None,
    ) -> set[str]:
        """Create any missing stores and return the names of the newly created star tables.

        A new log is seeded from ``history``, and new staging tables from ``staging_export``.
        """
        self.log.ensure(history)
        self.topic.ensure()
        return self.staging.ensure(staging_export) | self.warehouse.ensure()

    def backfill(self, log: DataFrame | None = None) -> None:
        """Rebuild staging from ``log``, which defaults to the mart's transaction log.

        Backfilled lines of the mart's log are never staged again: pending topic messages are
        consumed first, and lines not yet published are skipped by the publisher. If the backfill
        is interrupted, the other steps fail until it has been rerun.
        """
        log = self.log.read() if log is None else log
        high_watermark = (self._backfill_state.read() or {}).get("through")
        if self.log.exists():
            self.topic.ensure()
            self._stage()
            max_seq = log.agg(zeroifnull(F.max("line_seq"))).first()[0]
            high_watermark = min(max_seq, self.log.last_position())
        self._backfill_state.write({"through": high_watermark, "finished": False})
        backfill_star_schema(log, self.staging, self.rejects_path("backfill"))
        self._backfill_state.write({"through": high_watermark, "finished": True})

    @property
    def _backfill_state(self) -> StateFile:
        return StateFile(Folder(self.spark, f"{self.home}/checkpoints/backfill"))

    def _finished_backfill(self) -> int | None:
        """Return the last backfilled log position, if any. Raise if a backfill is unfinished."""
        state = self._backfill_state.read()
        if state and not state["finished"]:
            raise RuntimeError("a backfill has not finished; run it again first")
        return state["through"] if state else None

    def capture(self, orders_path: str, catalogs: Catalogs) -> None:
        """Ingest the unprocessed order files at ``orders_path``.

        The files are processed in a single batch because an order can span multiple files.
        """

        def capture_batch(orders: DataFrame, batch_id: int) -> None:
            external_lines = source and source.read()
            # Cache: numbering and each lookup need one column, but micro-batches get no column pruning.
            with cached_on_disk(orders):
                lines = capture_orders(
                    orders, catalogs, self.log, batch_id, external_lines
                )
            if source:
                source.insert(
                    lines, f"{self.rejects_path('capture')}/delivery={batch_id}"
                )

        source = self.database and SourceTable(self.database)
        if source:
            source.ensure()
        self.log.ensure()
        new_orders = stream_files(
            self.spark, orders_path, ORDER_LINE_SCHEMA, in_one_batch=True
        )
        self._run("capture").each_batch(new_orders, capture_batch)
        if self.publish:
            publish_log(
                self.log, self.topic, self._run("publish"), self._finished_backfill()
            )

    def publish_changes(
        self, feed_path: str, trigger_interval: str | None = None
    ) -> None:
        """Publish CDC event files to the topic, for lines captured by an external system."""
        events = stream_files(self.spark, feed_path, CHANGE_EVENT_SCHEMA)
        publish_changes(
            events, self.topic, self._run("publish_changes", trigger_interval)
        )

    def archive(self, trigger_interval: str | None = None) -> None:
        """Copy the topic's new records to the archive."""
        run = self._run("archive", trigger_interval)
        archive_topic(self.topic.stream(), f"{self.home}/archive", run, self.topic.name)

    def stage(self, trigger_interval: str | None = None) -> None:
        """Consume new topic messages into staging, continuously if ``trigger_interval`` is set."""
        self._finished_backfill()
        self._stage(trigger_interval)

    def _stage(self, trigger_interval: str | None = None) -> None:
        progress = self.progress if self.log_progress else None
        run = self._run("stage", trigger_interval)
        stage_sales_topic(
            self.topic, self.staging, self.rejects_path("stage"), run, progress
        )

    def repair(self) -> DataFrame:
        """Stage recoverable rejected messages and return the repair outcome of every reject."""
        self._finished_backfill()
        rejects = open_rejects_table(self.spark, self.rejects_path("stage")).read()
        return repair_rejects(rejects, self.staging, f"{self.home}/repairs")

    def load(self) -> None:
        """Refresh the warehouse from staging."""
        self._finished_backfill()
        load_warehouse(self.staging, self.warehouse, self.rejects_path("load"))

    def refresh(self) -> None:
        """Stage new messages, load the warehouse, then stop.

        The load runs even when there are no new messages, to recover from an interrupted run.
        """
        self.stage()
        self.load()

    def run_hourly_chain(self, orders_path: str, catalogs: Catalogs) -> None:
        """Capture, publish, stage and load, stopping on failure. Retries are idempotent."""
        self.capture(orders_path, catalogs)
        self.refresh()
