"""Recover quarantined messages that are still in a CDC envelope or contain an ISO date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_substr,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StringType

from tallymart.functions.strict_json import nested_tokens, object_tokens, token_value
from tallymart.functions.text import utf8_text
from tallymart.operators.changes import INSERT, SNAPSHOT_READ, UPDATE
from tallymart.operators.messages import decode_wire_fields
from tallymart.operators.once import with_column_no_inline
from tallymart.operators.star import accepted_messages, is_accepted
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    DECODED_LINE_SCHEMA,
    WIRE_LINE_SCHEMA,
    build_schema,
    get_column_types,
)
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.staging import Staging

_REPAIR_RESULT_SCHEMA = build_schema(
    **get_column_types(ARRIVAL_SCHEMA),
    outcome=StringType(),
    **get_column_types(DECODED_LINE_SCHEMA)
)
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BATCH_SERIES = "repair"


def recover_lines(rejects: DataFrame) -> DataFrame:
    """Return each rejected message's arrival position, ``outcome`` and recovered line, if any.

    Insert, snapshot read and update envelopes are unwrapped to their after image, one level only.
    Valid ``yyyy-MM-dd`` strings are then parsed as dates. The outcome is ``unwrapped``,
    ``iso_date`` or ``both`` if the line now has all keys, and ``unrepaired`` otherwise.
    """
    outer = col("outer")
    tokens = col("tokens")
    string_type = StringType()
    envelope = object_tokens(
        utf8_text(col("msg_value")), ["op", "after", *WIRE_LINE_SCHEMA.names]
    )
    has_new_row = token_value(outer["op"], string_type).isin(
        INSERT, SNAPSHOT_READ, UPDATE
    )
    new_row = when(has_new_row, nested_tokens(outer["after"], WIRE_LINE_SCHEMA.names))
    df = with_column_no_inline(
        with_column_no_inline(rejects, "outer", envelope), "new_row", new_row
    )
    df = df.withColumn("tokens", coalesce("new_row", outer.dropFields("op", "after")))

    wire_fields = {
        field.name: token_value(tokens[field.name], field.dataType)
        for field in WIRE_LINE_SCHEMA
    }
    iso_date = regexp_substr(
        token_value(tokens["order_date"], string_type), lit(_ISO_DATE_PATTERN)
    )
    iso_epoch_days = unix_date(iso_date.try_cast("date"))
    wire_fields["order_date"] = coalesce(wire_fields["order_date"], iso_epoch_days)
    repair_type = (
        when(isnull("new_row"), "iso_date")
        .when(iso_epoch_days.isNull(), "unwrapped")
        .otherwise("both")
    )
    lines = decode_wire_fields(df.withColumns(wire_fields))
    line = when(is_accepted(), struct(*DECODED_LINE_SCHEMA.names)).alias("line")
    outcome = when(is_accepted(), repair_type).otherwise("unrepaired").alias("outcome")
    return lines.select(*ARRIVAL_SCHEMA.names, outcome, line).select(
        *ARRIVAL_SCHEMA.names, "outcome", "line.*"
    )


def repair_rejects(
    rejects: DataFrame, staging: Staging, repair_log_path: str
) -> DataFrame:
    """Stage recoverable rejects and return the repair log of all processed messages.

    Recovered lines keep their original arrival position, and the rejects are not modified.
    Each batch of results is logged before it is staged, so an interrupted or repeated repair
    stages every message exactly once. Staging must use a folder store and its stream must be idle.
    """
    repair_log = BatchTable(
        rejects.sparkSession, repair_log_path, _REPAIR_RESULT_SCHEMA
    )

    def stage_batch(batch_id: int) -> None:
        staging.add(
            accepted_messages(repair_log.batch_rows(batch_id)), batch_id, _BATCH_SERIES
        )

    batch_id = repair_log.next_batch()
    if batch_id:
        stage_batch(batch_id - 1)
    unprocessed = rejects.join(
        repair_log.read(), ["msg_partition", "msg_offset"], "left_anti"
    )
    if not unprocessed.isEmpty():
        repair_log.append(recover_lines(unprocessed), batch_id)
        stage_batch(batch_id)
    return repair_log.read()
