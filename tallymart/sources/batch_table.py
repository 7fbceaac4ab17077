"""A Parquet table with exactly-once writes keyed by batch ID.

Plain Parquet has no upsert, and rewriting the full table for every micro-batch is expensive.
Instead, each batch is written to its own segment folder, and segments are combined on read::

    sales/_state-0.json        active segments and committed batches
    sales/segment=merged-2/    replaces earlier segments
    sales/segment=batch-40/
    sales/segment=batch-41/

A segment becomes visible only once committed to the state file, so an interrupted write leaves
the table readable and a replayed batch is skipped. Concurrent writers are not supported.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.types import StructType

from tallymart.operators.conform import conform_to_schema, create_empty_df
from tallymart.runtime import retention
from tallymart.runtime.folders import Folder
from tallymart.runtime.state import StateFile
from tallymart.runtime.streams import ForeignStreamError, current_stream_id
from tallymart.sources.files import overwrite_files

# Batch IDs are scoped to a series. This series is used by the table's streaming writer.
STREAM_SERIES = "batch"

_SEGMENT_PREFIX = "segment="
_MAX_LISTED_PARTITIONS = 1_000
_SMALL_SEGMENT_BYTES = 2**20

Note = Callable[[DataFrame], dict]


def delivery_series(rows: DataFrame) -> str:
    """Derive a series name from a content hash, so only identical data counts as a replay."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(20,0)")
    row_count, hash_sum = rows.agg(count("*"), F.sum(row_hash)).first()
    return f"delivery-{row_count}-{int(hash_sum or 0) % 2**64:x}"


@dataclass
class _State:
    schema: dict | None = None
    stream_id: str | None = None
    next_batch: dict[str, int] = field(default_factory=dict)
    segment_bytes: dict[str, int] = field(default_factory=dict)
    merges: int = 0
    notes: dict = field(default_factory=dict)

    def holds(self, batch_id: int, series: str) -> bool:
        return batch_id < self.next_batch.get(series, 0)


@dataclass(frozen=True)
class BatchTable:
    """A folder of batch segments read as one table. Batch IDs must increase within a series.

    ``merge`` reduces rows to one per key. It must be associative and commutative, like sum, min
    or latest-by-position, and each incoming batch must already be reduced. Without it, the table
    is the union of its batches. Columns in ``partition_by`` must never be null.

    Compaction is size-tiered: once ``compact_after`` similarly sized segments accumulate, the
    next append merges them. This keeps the segment count low while rewriting each row only a
    logarithmic number of times. Superseded segments written by this process are deleted after
    ``grace``. Set ``followed`` if a file stream reads the table; this disables automatic
    compaction and publishes each batch's files atomically.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    compact_after: int = 16
    grace: timedelta = timedelta(hours=6)
    followed: bool = False

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._state().schema is not None

    def ensure(
        self, initial_df: DataFrame | None = None, note: Note | None = None
    ) -> bool:
        """Create the table if missing, empty or from ``initial_df``. Return True if created."""
        if self.exists():
            return False
        if initial_df is None:
            self._commit(_State())
        else:
            self.replace(initial_df, note=note)
        return True

    def stored_schema(self) -> StructType:
        """Return the schema the table was created with, including column metadata."""
        return StructType.fromJson(self._state().schema)

    def next_batch(self, series: str = STREAM_SERIES) -> int:
        """Return the next batch ID in the series."""
        return self._state().next_batch.get(series, 0)

    def holds(self, batch_id: int, series: str = STREAM_SERIES) -> bool:
        """Return whether the batch has already been committed."""
        return self._state().holds(batch_id, series)

    def has_folder(
        self, batch_id: int | None = None, series: str = STREAM_SERIES
    ) -> bool:
        """Return whether the batch's segment folder exists, even if it was never committed.

        Without ``batch_id``, check the segment for the initial load.
        """
        return self._segment(
            "merged-1" if batch_id is None else f"{series}-{batch_id}"
        ).exists()

    def notes(self) -> dict:
        """Return the metadata that writers have recorded to avoid scanning the table."""
        return self._state().notes

    def add_notes(self, **metadata) -> None:
        """Update the table metadata without writing any rows."""
        state = self._state()
        state.notes |= metadata
        self._commit(state)

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        series: str = STREAM_SERIES,
        note: Note | None = None,
    ) -> None:
        """Append a batch unless already committed, storing the metadata that ``note`` computes."""
        state = self._state_for_writing()
        if state.holds(batch_id, series):
            return
        if not self.followed:
            self._merge_similar(state)
        state.next_batch[series] = batch_id + 1
        self._add_segment(state, f"{series}-{batch_id}", rows, [], note)

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        series: str = STREAM_SERIES,
        note: Note | None = None,
    ) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table.

        Committed batch IDs are preserved, so a stream resumes where it stopped. With
        ``batch_id``, the overwrite is recorded as that batch and is applied only once.
        """
        state = self._state_for_writing()
        if batch_id is not None:
            if state.holds(batch_id, series):
                return
            state.next_batch[series] = batch_id + 1
        self._stand_in_for(state, list(state.segment_bytes), rows, note)

    def compact(self) -> None:
        """Compact all segments into one, regardless of size."""
        state = self._state()
        if set(state.segment_bytes) - {f"merged-{state.merges}"}:
            self.replace(self.read())

    def merges_on_read(self) -> bool:
        """Return whether ``read`` must merge rows across segments rather than just scan them."""
        return self.merge is not None and len(self._state().segment_bytes) > 1

    def stored_rows(self) -> DataFrame:
        """Return the stored rows without merging: up to one per key in each segment."""
        return self._scan(self._state().segment_bytes)

    def batch_rows(self, batch_id: int, series: str = STREAM_SERIES) -> DataFrame:
        """Return a batch's rows. Valid for the latest batch, or any batch if ``followed``."""
        return self._scan([f"{series}-{batch_id}"])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._combined(list(self._state().segment_bytes))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the table for comparison with ``rows``, pruning the partitions they do not touch."""
        df = self.read()
        for column in self.partition_by if self.exists() else ():
            partition_values = (
                rows.select(column).distinct().take(_MAX_LISTED_PARTITIONS + 1)
            )
            if len(partition_values) <= _MAX_LISTED_PARTITIONS:
                df = df.filter(
                    df[column].isin([row[column] for row in partition_values])
                )
        return df

    def superseded(self) -> list[str]:
        """Return the paths of replaced segments still in storage, for retention cleanup."""
        state, paths = self._state(), []
        for name in Folder(self.spark, self.path).names():
            segment = name.removeprefix(_SEGMENT_PREFIX)
            if segment == name or segment in state.segment_bytes:
                continue
            series, _, segment_id = segment.rpartition("-")
            if int(segment_id) < (state.next_batch | {"merged": state.merges + 1}).get(
                series, 0
            ):
                paths.append(self._segment(segment).path)
        return sorted(paths)

    def _segment(self, name: str) -> Folder:
        return Folder(self.spark, self.path) / f"{_SEGMENT_PREFIX}{name}"

    def _state(self) -> _State:
        folder = Folder(self.spark, self.path)
        stored_state = StateFile(folder).read()
        if stored_state is None and folder.has_data():
            raise ValueError(f"{self.path} holds files, but not those of a batch table")
        return _State(**stored_state or {})

    def _state_for_writing(self) -> _State:
        """Load the state, binding the table to the first stream that writes to it.

        A new checkpoint restarts batch IDs at 0, so any IDs the table has already committed
        would be wrongly skipped as replays.
        """
        state = self._state()
        stream_id = current_stream_id(self.spark)
        if state.schema is None:
            StateFile(Folder(self.spark, self.path)).write({})
        if stream_id not in (None, state.stream_id):
            if state.stream_id or state.holds(0, STREAM_SERIES):
                raise ForeignStreamError(self.path)
            state.stream_id = stream_id
        return state

    def _commit(self, state: _State) -> None:
        state.schema = state.schema or self.schema.jsonValue()
        StateFile(Folder(self.spark, self.path)).write(asdict(state))

    def _scan(self, segments: Iterable[str]) -> DataFrame:
        paths = [self._segment(name).path for name in segments]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _combined(self, segments: list[str]) -> DataFrame:
        df = self._scan(segments)
        return self.merge(df) if self.merge and len(segments) > 1 else df

    def _merge_similar(self, state: _State) -> None:
        """Compact each size tier that has enough segments. Tiers grow by a factor of four."""
        segments_by_tier = defaultdict(list)
        for name, size in state.segment_bytes.items():
            segments_by_tier[
                ((size // _SMALL_SEGMENT_BYTES).bit_length() + 1) // 2
            ].append(name)
        for segments in segments_by_tier.values():
            if len(segments) >= self.compact_after:
                self._stand_in_for(state, segments, self._combined(segments), None)

    def _stand_in_for(
        self, state: _State, old_segments: list[str], rows: DataFrame, note: Note | None
    ) -> None:
        state.merges += 1
        self._add_segment(state, f"merged-{state.merges}", rows, old_segments, note)

    def _add_segment(
        self,
        state: _State,
        name: str,
        rows: DataFrame,
        old_segments: list[str],
        note: Note | None,
    ) -> None:
        folder = self._segment(name)
        self._write(conform_to_schema(rows, self.schema), folder)
        for segment in old_segments:
            del state.segment_bytes[segment]
        state.segment_bytes[name] = folder.size()
        state.notes |= note(self._scan([name])) if note else {}
        self._commit(state)
        for segment in old_segments:
            retention.schedule_expiry(self._segment(segment), self.grace)
        retention.delete_expired()

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        is_new = not folder.exists()
        if not self.followed:
            overwrite_files(rows, folder.path, self.partition_by)
            if is_new:
                retention.register_folder(folder)
        elif is_new:
            # Write only once: a downstream file stream would ingest rewritten files as new rows.
            pending_folder = Folder(self.spark, self.path) / "_pending"
            overwrite_files(rows, pending_folder.path, self.partition_by)
            pending_folder.rename(folder)
