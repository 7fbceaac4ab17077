"""The staging stream: a single query that decodes the sales topic and feeds the star schema."""

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallymart.operators.star import accepted_messages, is_accepted
from tallymart.runtime.caching import cached
from tallymart.runtime.concurrency import run_concurrently
from tallymart.runtime.streams import StreamRun
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.describe import compute_staging_totals
from tallymart.sources.staging import Staging
from tallymart.sources.topics import Topic
from tallymart.streaming.progress import ProgressLog
from tallymart.streaming.quarantine import (
    get_rejected_messages,
    open_rejects_table,
    clear_accepted_payloads,
)
from tallymart.streaming.sales_lines import (
    foreach_accepted_batch,
    foreach_decoded_batch,
)


def stage_sales_topic(
    topic: Topic,
    staging: Staging,
    rejects_path: str,
    run: StreamRun,
    progress: ProgressLog | None = None,
) -> None:
    """Incrementally load the topic into the staging tables.

    Each micro-batch is decoded once and reduced to one row per key for each table, so its cost
    scales with batch size rather than history, and executors accumulate no state. If a run stops
    between table writes, the next run replays the batch and writes it to the remaining tables.
    """
    staging.ensure()
    rejects = open_rejects_table(topic.spark, rejects_path)
    run_id = uuid.uuid4().hex

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.time()
        with cached(clear_accepted_payloads(batch_df)) as decoded_df:
            # Count first to materialize the cache before the concurrent writes read it.
            accepted_count = (
                rejects.notes().get("accepted", 0)
                + decoded_df.filter(is_accepted()).count()
            )
            rejected_df = get_rejected_messages(decoded_df)
            writes = [
                partial(
                    rejects.append,
                    rejected_df,
                    batch_id,
                    note=lambda _: {"accepted": accepted_count},
                ),
                partial(staging.add, accepted_messages(decoded_df), batch_id),
            ]
            run_concurrently(topic.spark, writes)
            if progress:
                progress.record(decoded_df, batch_id, run_id, start_time)

    foreach_decoded_batch(
        topic.stream(), run, stage_batch, topic.name, progress and progress.note_report
    )


@dataclass(frozen=True)
class StagedTopic:
    """The staging tables and rejects table written for one topic."""

    name: str
    staging: Staging
    rejects: BatchTable

    def summary(self) -> DataFrame:
        """Return per-table key counts and totals, plus ``accepted`` and ``rejected`` counts."""
        accepted_col = (
            lit(self.rejects.notes().get("accepted", 0))
            .cast("bigint")
            .alias("accepted")
        )
        counts_df = self.rejects.read().agg(accepted_col, count("*").alias("rejected"))
        unpivoted_df = counts_df.unpivot(
            [], counts_df.columns, "table_name", "row_count"
        )
        summary_df = compute_staging_totals(self.staging).unionByName(
            unpivoted_df, allowMissingColumns=True
        )
        return summary_df.select(lit(self.name).alias("topic"), "*")


def stage_topics(
    source: Topic, names: Iterable[str], path: str, run: StreamRun
) -> list[StagedTopic]:
    """Stage each named topic of a broker or directory into its own seven tables and rejects table.

    Topics run concurrently, each with its own subdirectory under ``path`` and under the run's
    checkpoint, so a topic added later still starts from its earliest record.
    """

    def stage_topic(name: str) -> StagedTopic:
        topic_dir = f"topic-{quote(name, safe='').replace('%', '+')}"
        staging = Staging.at(source.spark, f"{path}/{topic_dir}/staging")
        rejects_path = f"{path}/{topic_dir}/rejects"
        topic_run = replace(run, checkpoint=f"{run.checkpoint}/{topic_dir}")
        stage_sales_topic(replace(source, name=name), staging, rejects_path, topic_run)
        return StagedTopic(
            name, staging, open_rejects_table(source.spark, rejects_path)
        )

    return run_concurrently(
        source.spark, [partial(stage_topic, name) for name in dict.fromkeys(names)]
    )


def stage_accepted_lines(
    records_df: DataFrame, staging: Staging, run: StreamRun
) -> None:
    """Stage accepted lines without caching or recording rejects; meant for single-table staging."""
    foreach_accepted_batch(records_df, run, staging.add)
