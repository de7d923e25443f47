"""Jaccard similarity search using MinHash LSH to avoid comparing all pairs of sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.numbers import clamp
from dwellgrid.operators.partitioning import (
    ROWS_PER_SALT,
    salted_join,
    repartition_rows,
)
from dwellgrid.sources.scratch import materialise

# Two sets become a candidate pair if all MinHash values in any band match. These settings select
# 99.8 percent of pairs with similarity 0.5 and 1 percent of pairs with similarity 0.1.
_BANDS = 96
_HASHES_PER_BAND = 4

# The theta sketch is exact up to 2^11 members and has about 2 percent error above that.
_SKETCH_BITS = 11

# Skewed buckets are salted into blocks of about this many sets, each joined independently.
_SETS_PER_BLOCK = 256


def find_similar_sets(
    members: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Find pairs of similar sets, given distinct rows of ``set_id`` and ``member``.

    Returns ``set_a`` < ``set_b``, the estimated ``similarity`` and the exact ``size_a`` and
    ``size_b``. Identical sets are deduplicated by fingerprint for the search and always paired.
    """
    hashed_members = materialise(members.withColumn("member", F.xxhash64("member")))
    sets = materialise(
        hashed_members.groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.array(F.bit_xor("member"), F.bit_xor(F.xxhash64("member"))).alias(
                "content"
            ),
            F.theta_sketch_agg("member", _SKETCH_BITS).alias("sketch"),
        )
        .filter(F.col("size") >= min_size)
    )
    unique_sets = sets.groupBy("content").agg(
        *(F.min(name).alias(name) for name in ("set_id", "size"))
    )
    candidates = _candidate_pairs(
        hashed_members.join(unique_sets.drop("content"), "set_id")
    )

    def select_with_suffix(suffix: str, *columns: str) -> DataFrame:
        return sets.select(*columns).toDF(*(f"{column}_{suffix}" for column in columns))

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = (
        F.theta_sketch_estimate("sketch_a")
        + F.theta_sketch_estimate("sketch_b")
        - intersection_size
    )
    similar_pairs = (
        candidates.join(
            select_with_suffix("a", "set_id", "content", "sketch"), "set_id_a"
        )
        .join(select_with_suffix("b", "set_id", "content", "sketch"), "set_id_b")
        .select(
            "content_a",
            "content_b",
            clamp(intersection_size / union_size, 0.0, 1.0).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    pairs = (
        similar_pairs.union(unique_sets.select("content", "content", F.lit(1.0)))
        .join(select_with_suffix("a", "content", "set_id", "size"), "content_a")
        .join(select_with_suffix("b", "content", "set_id", "size"), "content_b")
        .filter("content_a != content_b OR set_id_a < set_id_b")
    )
    is_ordered = F.expr("set_id_a < set_id_b")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return pairs.select(
        F.least("set_id_a", "set_id_b").alias("set_a"),
        F.greatest("set_id_a", "set_id_b").alias("set_b"),
        "similarity",
        F.when(is_ordered, size_a).otherwise(size_b).alias("size_a"),
        F.when(is_ordered, size_b).otherwise(size_a).alias("size_b"),
    )


def compute_lsh_buckets(hashed_members: DataFrame) -> DataFrame:
    """Compute each set's LSH ``bucket`` per band from its hashed ``member`` rows and ``size``.

    Each task shuffles one row per band for every set it processes, so members are first
    repartitioned by set, with large sets salted across several partitions.
    """
    minhashes = [
        F.min(F.xxhash64("band", F.lit(i), "member")) for i in range(_HASHES_PER_BAND)
    ]
    salt = F.pmod("member", F.ceil(F.col("size") / ROWS_PER_SALT))
    return (
        repartition_rows(
            hashed_members.withColumn("portion", salt), "set_id", "portion"
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(_BANDS))))
        .groupBy("set_id", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _candidate_pairs(hashed_members: DataFrame) -> DataFrame:
    buckets = materialise(compute_lsh_buckets(hashed_members))
    left, right = (
        buckets.withColumnRenamed("set_id", f"set_id_{suffix}") for suffix in "ab"
    )
    pairs = salted_join(left, right, ["bucket"], _SETS_PER_BLOCK).filter(
        "set_id_a < set_id_b"
    )
    return pairs.select("set_id_a", "set_id_b").distinct()
