"""Repartitioning and skew handling for rows that are expensive to process.

Adaptive query execution coalesces and splits partitions by byte size, which is a poor cost estimate
for steps with high row fan-out. Such steps repartition their input explicitly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.sources.scratch import materialise_with_metric

ROWS_PER_SALT = 5_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the shuffle partition count, round-robin or by keys, regardless of data size."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting to spread the left rows of each skewed key across several tasks.

    Right rows are replicated only for skewed keys. A row's salt is a hash of its values, so
    ``left``, which is read twice, should have no duplicates and must be deterministic.
    Neither side is broadcast, as Spark cannot estimate the size of exploded rows.
    """
    salt_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("n_salts")
    )
    skewed_keys, n_skewed = materialise_with_metric(
        salt_counts.filter("n_salts > 1"), F.count("*")
    )
    if n_skewed:
        n_salts = F.coalesce("n_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(*left.columns), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        left = (
            left.join(skewed_keys, keys, "left")
            .withColumn("salt", row_salt)
            .drop("n_salts")
        )
        right = (
            right.join(skewed_keys, keys, "left")
            .withColumn("salt", all_salts)
            .drop("n_salts")
        )
        keys = [*keys, "salt"]
    return (
        repartition_rows(left, *keys)
        .join(repartition_rows(right, *keys).hint("merge"), keys)
        .drop("salt")
    )
