"""Per-application scratch space on shared storage that survives executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymart.runtime.folders import Folder, TemporaryFolder
from tallymart.runtime.session import session_default

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tallymart-")).as_uri()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a local one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder under the shared folder."""
    return TemporaryFolder(Folder(spark, get_shared_folder(spark)))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is kept until application exit and return its path."""
    return create_temporary_folder(spark).path


def materialize(df: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and, unlike caching, gives downstream joins
    accurate size statistics and downstream scans column pruning. Upstream shuffle files are
    cleaned up immediately. The table is kept until ``folder`` is deleted, or until application
    exit by default.
    """
    spark = df.sparkSession
    path = f"{(folder or create_temporary_folder(spark)).path}/{uuid.uuid4().hex}"
    with session_default(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoint for an iterative algorithm: a scratch table replaced on each iteration."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, which must not be read again."""
        folder = create_temporary_folder(df.sparkSession)
        checkpoint_df = materialize(df, folder)
        self.close()
        self._folder = folder
        return checkpoint_df

    def close(self) -> None:
        """Delete the latest checkpoint, which is otherwise kept until application exit."""
        if self._folder:
            self._folder.remove()
            self._folder = None
