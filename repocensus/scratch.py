"""Helpers that materialize intermediate results in shared storage to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from repocensus import storage
from repocensus.session import default_settings
from repocensus.sinks.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Limit memory use: Spark's default is 8x larger, and both the JVM and Python worker buffer batches.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_ACTIVE_SCRATCH_FOLDERS: ContextVar[list[storage.TemporaryFolder]] = ContextVar(
    "scratch folders"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = storage.TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_path(spark: SparkSession, name: str = "output") -> str:
    """Return an unused path in a new temporary folder that is deleted on application exit."""
    folder = storage.TemporaryFolder(spark, get_shared_folder(spark))
    _ACTIVE_SCRATCH_FOLDERS.get([]).append(folder)
    return f"{folder.path}/{name}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputation and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, *, bulky: bool = False, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back.

    This costs slightly more than :func:`checkpoint_eagerly`, but enables column pruning and gives
    Spark accurate size statistics for broadcast decisions. Set ``bulky`` to use stronger (zstd)
    compression for large rows, such as full texts. A table written to an explicit ``path``
    persists after the application exits.
    """
    spark = df.sparkSession
    path = path or create_scratch_path(spark, "staged")
    with default_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return write_table(df, path, codec="zstd" if bulky else None)


@contextmanager
def scratch_folders() -> Iterator[list[storage.TemporaryFolder]]:
    """Track the scratch folders created within the context so that they can be removed early."""
    token = _ACTIVE_SCRATCH_FOLDERS.set(folders := [])
    try:
        yield folders
    finally:
        _ACTIVE_SCRATCH_FOLDERS.reset(token)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate ``operator`` to materialize its result and then delete its intermediate tables.

    Use this for operators whose result is much smaller than their intermediate tables.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_folders() as folders:
            result = operator(*args, **kwargs)
        result = staged(result)
        for folder in folders:
            folder.remove()
        return result

    return wrapper
