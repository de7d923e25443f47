"""Intermediate tables, stored in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dwellgrid.sources.files import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For tables that are written once and read back soon; the default codec produces far larger files.
COMPRESSION = "zstd"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dwellgrid-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temp folder, deleted when ``short_lived_tables`` or the application exits."""
    folder = HadoopFolder(spark, get_shared_folder(spark))
    name = f"{prefix}-{uuid4().hex}"
    folder.make(name)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove, name)
    else:
        folder.remove_at_exit(name)
    return folder.child(name)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so it is computed once.

    Besides truncating the lineage, this gives Spark accurate size statistics for choosing
    downstream join strategies, and enables column pruning for each reader.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "intermediate")
    # Spark would otherwise keep the shuffle files until garbage collection runs.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        df.write.mode("append").parquet(path, compression=COMPRESSION)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialise ``df`` and compute an aggregate, or a struct of several, in the same pass."""
    observation = Observation()
    materialised_df = materialise(df.observe(observation, metric.alias("measure")))
    return materialised_df, observation.get["measure"]


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialised in this block on exit, so streams don't accumulate temp files."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
