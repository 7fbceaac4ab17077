"""Generic sinks for streams that are already aggregated or keyed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from tallymart.operators.keyed import latest_by_key
from tallymart.runtime.streams import BatchHandler, StreamRun
from tallymart.schemas import build_schema, get_column_types
from tallymart.sources.batch_table import BatchTable


def _foreach_stateful_batch(
    agg_df: DataFrame,
    output_mode: str,
    table: BatchTable,
    write: BatchHandler,
    run: StreamRun,
) -> None:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The table skips a replayed batch, but it must be computed to advance the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        write(batch_df, batch_id)

    run.each_batch(agg_df, process_batch, output_mode)


def sink_snapshot(agg_df: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Overwrite a table with a streaming aggregate's complete result after each micro-batch.

    Every batch rewrites all keys, so this suits low-cardinality aggregates. Use ``upsert_updates``
    to write only the changed rows.
    """
    table = BatchTable(
        agg_df.sparkSession, path, build_schema(**get_column_types(agg_df.schema))
    )
    _foreach_stateful_batch(agg_df, "complete", table, table.replace, run)
    return table.read()


def upsert_updates(
    agg_df: DataFrame, keys: Sequence[str], path: str, run: StreamRun
) -> DataFrame:
    """Upsert the rows of a streaming aggregate that changed in each micro-batch."""
    schema = build_schema(**get_column_types(agg_df.schema), revision=LongType())
    deduplicate = partial(latest_by_key, keys=keys, order_by=["revision"])
    table = BatchTable(agg_df.sparkSession, path, schema, deduplicate)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.append(updates_df.withColumn("revision", lit(batch_id)), batch_id)

    _foreach_stateful_batch(agg_df, "update", table, upsert_batch, run)
    return table.read().select(*agg_df.columns)


def sink_keyed_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    path: str,
    run: StreamRun,
    accumulate: bool = True,
) -> DataFrame:
    """Write the latest row for each key, as ordered by ``order_by``.

    If ``accumulate`` is false, each micro-batch overwrites the table, so it contains only the keys
    from the latest batch.
    """
    deduplicate = partial(latest_by_key, keys=keys, order_by=order_by)
    table = BatchTable(
        df.sparkSession, path, build_schema(**get_column_types(df.schema)), deduplicate
    )
    write = table.append if accumulate else table.replace
    run.each_batch(
        df, lambda batch_df, batch_id: write(deduplicate(batch_df), batch_id)
    )
    return table.read().select(*df.columns)
