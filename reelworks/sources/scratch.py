"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelworks.session import WRITE_SETTINGS, overridden
from reelworks.sources.files import Folder

CONCURRENT_JOBS = 8

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelworks-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = Folder(spark, new_folder(spark, prefix))
    folder.make()
    _remove_later(folder)
    return folder.path


def _remove_later(folder: Folder) -> None:
    if (scope := _SCOPE.get()) is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly compute a DataFrame once and truncate its lineage. Pass ``spark`` to read it back in another session.

    The result is written as Parquet, which, unlike a checkpoint, supports column pruning and gives Spark accurate size
    statistics. Upstream shuffle files are cleaned up immediately. The folder is deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    spark = spark or rows.sparkSession
    folder = Folder(spark, new_folder(spark, "scratch"))
    with overridden(rows.sparkSession, WRITE_SETTINGS):
        rows.write.parquet(folder.path)
    _remove_later(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. The DataFrames must not be read again."""
    for df in frames:
        _FOLDERS.pop(df).remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that long-running streams do not accumulate scratch files."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply a Spark action to independent items concurrently, so that small jobs do not leave the cluster idle."""
    with overridden(spark, WRITE_SETTINGS), ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(frames[0].sparkSession, materialize, frames)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
