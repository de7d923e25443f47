"""Per-group least-squares regression in a single pass over the data.

MLlib fits one model per job. Here a single aggregation reduces every group, however large, to
one row of column covariances, from which that group's normal equations are solved.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_linear(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
) -> DataFrame:
    """Regress ``target`` on ``features`` within each group. These columns must not contain nulls.

    Returns the keys, ``n_rows``, ``mean_target``, ``intercept``, ``r_squared`` and one
    ``slope_<feature>`` per feature. The fit is null if the target is constant or the solution
    is not unique. A positive ``ridge`` applies an L2 penalty to the slopes, which makes it unique.
    """
    columns, n = [*features, target], len(features)
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)),
        *(
            _covariance(columns[i], columns[j]).alias(f"cov_{i}_{j}")
            for i, j in combinations_with_replacement(range(n + 1), 2)
        ),
    )
    mean = F.col(f"mean_{n}")
    variance = F.col(f"cov_{n}_{n}")
    slopes = [F.when(variance > 0, F.col(f"entry_{i}_{n}")) for i in range(n)]
    mean_linear_term = sum(slope * F.col(f"mean_{i}") for i, slope in enumerate(slopes))
    explained_variance = sum(
        slope * F.col(f"cov_{i}_{n}") for i, slope in enumerate(slopes)
    )
    return _solve_normal_equations(moments, n, ridge).select(
        *keys,
        "n_rows",
        mean.alias("mean_target"),
        (mean - mean_linear_term).alias("intercept"),
        F.try_divide(explained_variance, variance).alias("r_squared"),
        *(slope.alias(f"slope_{name}") for slope, name in zip(slopes, features)),
    )


def prediction(features: Sequence[str]) -> Column:
    """Predict the target for a row joined to its fit, using the target mean if the fit is null."""
    terms = (F.col(f"slope_{name}") * F.col(name) for name in features)
    return F.coalesce(sum(terms, start=F.col("intercept")), "mean_target")


def _covariance(col_a: str, col_b: str) -> Column:
    if col_a != col_b:
        return F.covar_pop(col_a, col_b)
    # Rounding error would otherwise give a constant column a tiny non-zero variance.
    return F.when(F.min(col_a) < F.max(col_a), F.var_pop(col_a)).otherwise(0.0)


def _solve_normal_equations(moments: DataFrame, n: int, ridge: float) -> DataFrame:
    """Solve by Gauss-Jordan elimination, leaving the solution in the ``entry_<i>_<n>`` columns."""
    names = {(i, j): f"entry_{i}_{j}" for i, j in product(range(n), range(n + 1))}
    matrix = {index: F.col(name) for index, name in names.items()}
    covariance = {(i, j): F.col(f"cov_{min(i, j)}_{max(i, j)}") for i, j in names}
    penalty = ridge / F.col("n_rows")
    system = moments.withColumns(
        {
            names[i, j]: value + penalty if i == j else value
            for (i, j), value in covariance.items()
        }
    )
    for step in range(n):
        pivot = F.when(
            matrix[step, step] > _COLLINEARITY_TOLERANCE * covariance[step, step],
            matrix[step, step],
        )
        reduced = {}
        for j in range(step + 1, n + 1):
            scaled = matrix[step, j] / pivot
            for i in range(n):
                value = scaled if i == step else matrix[i, j] - matrix[i, step] * scaled
                reduced[names[i, j]] = value
        system = system.withColumns(reduced)
    return system
