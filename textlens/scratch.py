"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that is read more than once is written there as Parquet. Unlike a cached DataFrame, it
survives executor loss and is read column by column.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from textlens.filesystem import ManagedFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_dirs: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only a local session falls back to a temporary directory, which is deleted on application exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    fallback_dir = ManagedFolder(spark, tempfile.gettempdir(), "textlens")
    sc.setCheckpointDir(fallback_dir.path)
    fallback_dir.remove_at_exit()
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for use when no output path is given."""
    return ManagedFolder(spark, get_checkpoint_dir(spark), prefix).path


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory for intermediate data.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped.
    """
    temp_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "intermediate")
    temp_dir.make_folder()
    scope = _scoped_dirs.get()
    if scope is None:
        temp_dir.remove_at_exit()
    else:
        scope.append(temp_dir)
    return f"{temp_dir.path}/data"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting disables it, even when threads share the session.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "false")


def is_materialized(df: DataFrame) -> bool:
    return df in _materialized


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a ``temporary_path`` and return a DataFrame that reads it back.

    Its shuffle files are released immediately, since nothing will be recomputed from them.
    """
    if is_materialized(df):
        return df
    path = temporary_path(df.sparkSession)
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job.

    The estimate is based on compressed file sizes, so it can be far too low. Use it to choose a
    partition count or to rule out a broadcast, but never to decide that a broadcast is safe.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Sum the ``size_in_bytes`` of all tables that ``df`` scans; joins do not inflate this total."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate data created in this block or decorated function when it exits."""
    temp_dirs: list[ManagedFolder] = []
    token = _scoped_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
