"""Shared helpers for document tables: column selection, row keys and fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# With Spark's 64 MiB default, each task uses several times that much JVM and Python memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "7m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_text_columns(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions.

    Also lowers the session's Arrow batch size, unless it has been set explicitly.
    """
    conf = documents.sparkSession.conf
    conf.set(ARROW_BATCH_SETTING, conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE))
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def row_key() -> Column:
    """Build a join ``key`` from the id and text hash; using a struct makes the join null-safe."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash()).alias(
        "key"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)
