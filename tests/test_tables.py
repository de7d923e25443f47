"""Tests for table-level operators: normalisation, row numbering, salted joins and regression."""

import pytest
from pyspark.sql import functions as F

from dwellgrid.operators.partitioning import salted_join
from dwellgrid.operators.ranking import with_global_row_number
from dwellgrid.operators.regression import fit_linear
from dwellgrid.operators.totals import min_max_normalise
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_tuples


def test_min_max_normalise_scales_per_column_and_returns_null_for_constants(spark):
    df = make_df(spark, "a int, b int", [(2, 7), (4, 7), (10, 7), (None, 7)])
    normalised_df = min_max_normalise(df, {"a": "norm_a", "b": "norm_b"})
    assert set(collect_sorted_tuples(normalised_df, "norm_a", "norm_b")) == {
        (a, None) for a in (0, 0.25, 1, None)
    }


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_global_row_number(
        spark.range(1000).repartition(7), "place", F.desc("id")
    )
    assert collect_sorted_tuples(numbered_df) == [(i, 1000 - i) for i in range(1000)]


def test_salted_join_distributes_skewed_key_and_matches_plain_join(spark):
    left = spark.range(900).selectExpr("if(id < 800, 0, id % 5) AS key", "id AS a")
    right = spark.range(8).selectExpr("id % 4 AS key", "id AS b")
    joined_df = salted_join(left, right, ["key"], rows_per_salt=20)
    with_partition_ids = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(with_partition_ids.drop_columns("task"), left.join(right, "key"))
    assert with_partition_ids.to_pandas().task.value_counts(normalize=True).max() < 0.3


def test_fit_linear_recovers_coefficients_and_returns_null_for_degenerate_groups(spark):
    features = [(0.1, 0.2), (0.7, 0.3), (0.4, 0.9), (0.6, 0.6)]
    rows = [
        *(("plane", u, v, 1 + 2 * u - 3 * v) for u, v in features),
        *(("collinear", u, 0.3 * u + 0.1, v) for u, v in features),
        *(("constant feature", u, 0.1, v) for u, v in features),
        *(("constant target", u, v, 0.1) for u, v in features),
        *(("two rows", u, v, u) for u, v in features[:2]),
    ]
    df = make_df(spark, "key string, u double, v double, target double", rows)
    fits = fit_linear(df, ["key"], ["u", "v"], "target")
    coefficients = {
        key: fit
        for key, *fit in collect_sorted_tuples(
            fits, "key", "intercept", "slope_u", "slope_v"
        )
    }
    assert coefficients.pop("plane") == pytest.approx([1, 2, -3])
    assert list(coefficients.values()) == [[None] * 3] * 4
