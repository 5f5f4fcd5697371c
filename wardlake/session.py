"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wardlake import storage

T = TypeVar("T")

# Exceptions raised by a failed read, write or query.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents compress well and are expensive to parse, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs can also run in any existing session."""
    builder = SparkSession.builder.appName("wardlake").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        storage.qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    elif not current_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared scratch storage."""
    return (
        f"{_scratch_scope.get() or checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    folder = scratch_path(spark, purpose)
    filesystem, resolved_path = storage.resolve_filesystem(folder)
    filesystem.create_dir(resolved_path)
    try:
        yield folder
    finally:
        filesystem.delete_dir(resolved_path)


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """On exit, delete every ``scratch_path`` allocated in the block, including by ``run_concurrently`` actions.

    Results must be written before the block exits.
    """
    with scratch_folder(spark, purpose) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame with ``materialize`` and delete the checkpoint on exit."""
    checkpointed_df = materialize(rows)
    filesystem, checkpoint_path = storage.resolve_filesystem(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        filesystem.delete_dir(checkpoint_path)


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for smaller files, size statistics and column pruning."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], limit: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return the error message without the JVM stack trace."""
    return str(error).partition("\n\tat ")[0]
