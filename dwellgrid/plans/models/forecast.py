"""Presence forecast per cell and day part.

The forecast is a linear combination of a series' mean on days of the same type (weekday or
weekend) and its mean on days of the other type. The coefficients are fitted across all cells by
predicting each day of the last training week from all other training days (leave-one-out).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import is_weekend
from dwellgrid.functions.dayparts import DAY_PARTS
from dwellgrid.functions.numbers import sum_if
from dwellgrid.operators.regression import fit_linear, prediction
from dwellgrid.operators.totals import with_global_aggregates
from dwellgrid.plans.mobility.counts import COUNT_KEY, load_presence_counts
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

HORIZON_DAYS = 3

_DAYS_PER_WEEK = 7
_FEATURES = ("alike_mean", "unlike_mean")
_RIDGE = 1.0


def forecast_presence(
    counts: DataFrame, horizon_days: int, backtest_days: int
) -> DataFrame:
    """Forecast the ``horizon_days`` after the training period. Scans ``counts`` multiple times.

    The last ``backtest_days`` are held out from training and include their ``actual`` count.
    ``last_week`` is the seasonal naive baseline.
    """
    forecast_start = F.date_add(F.max("date"), 1 - backtest_days).alias("start")
    series = materialise(
        _summarise_series(with_global_aggregates(counts, counts, forecast_start))
    )
    features = _build_daily_features(series, horizon_days)
    models = fit_linear(
        features.filter("is_known"), ["is_weekend"], _FEATURES, "actual", _RIDGE
    )
    horizon = features.filter("date >= start").join(
        F.broadcast(models), "is_weekend", "left"
    )
    forecast = F.greatest(F.coalesce(prediction(_FEATURES), "alike_mean"), F.lit(0.0))
    return horizon.select(
        *COUNT_KEY,
        F.when(F.datediff("date", "start") < backtest_days, F.col("actual")).alias(
            "actual"
        ),
        F.zeroifnull(
            F.try_element_at("recent", F.date_sub("date", _DAYS_PER_WEEK))
        ).alias("last_week"),
        forecast.alias("forecast"),
    )


def _summarise_series(counts: DataFrame) -> DataFrame:
    """Aggregate training totals and ``recent`` counts per training cell and day part."""
    date = F.col("date")
    is_training = date < F.col("start")
    is_recent = date >= F.date_sub("start", _DAYS_PER_WEEK)
    series_keys = (
        counts.filter(is_training)
        .select("grid_id", "start")
        .distinct()
        .withColumn("hour_class", F.explode(F.lit([part.name for part in DAY_PARTS])))
    )
    recent_entries = F.collect_list(F.when(is_recent, F.struct(date, "sum_device")))
    totals = counts.groupBy("grid_id", "hour_class").agg(
        sum_if(is_training, "sum_device").alias("known_sum"),
        sum_if(is_training & is_weekend(date), "sum_device").alias("weekend_sum"),
        F.map_from_entries(recent_entries).alias("recent"),
    )
    return with_global_aggregates(
        series_keys.join(totals, ["grid_id", "hour_class"], "left").fillna(0),
        counts.filter(is_training).select("date", "start").distinct(),
        F.count("*").alias("known_days"),
        F.count_if(is_weekend(date)).alias("weekend_days"),
        F.collect_list(F.when(is_recent, date)).alias("known_week"),
    )


def _build_daily_features(series: DataFrame, horizon_days: int) -> DataFrame:
    """Compute leave-one-out means for each day of the last training week and the horizon."""
    dates = F.sequence(
        F.date_sub("start", _DAYS_PER_WEEK), F.date_add("start", horizon_days - 1)
    )
    actual = F.zeroifnull(F.try_element_at("recent", "date"))
    is_training = F.array_contains("known_week", F.col("date"))
    on_weekend = is_weekend("date")

    def split_by_day_type(metric: str) -> tuple[Column, Column]:
        total = F.col(f"known_{metric}")
        weekend = F.col(f"weekend_{metric}")
        same_type = F.when(on_weekend, weekend).otherwise(total - weekend)
        return same_type, total - same_type

    same_type_sum, other_type_sum = split_by_day_type("sum")
    same_type_days, other_type_days = split_by_day_type("days")
    n_excluded = is_training.cast("int")
    same_type_mean = F.try_divide(
        same_type_sum - n_excluded * actual, same_type_days - n_excluded
    )
    other_type_mean = F.try_divide(other_type_sum, other_type_days)
    return series.withColumn("date", F.explode(dates)).withColumns(
        {
            "actual": actual,
            "is_known": is_training,
            "is_weekend": on_weekend,
            "alike_mean": F.coalesce(same_type_mean, other_type_mean, F.lit(0.0)),
            "unlike_mean": F.coalesce(other_type_mean, same_type_mean, F.lit(0.0)),
        }
    )


def cell_load_forecast(
    spark: SparkSession,
    inputs: Inputs,
    horizon_days: int = HORIZON_DAYS,
    backtest_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each cell's presence per day part for the next ``horizon_days``.

    By default this is a backtest on the last days of the data. With ``backtest_days=0`` it
    forecasts past the end of the data, and ``actual`` is null.
    """
    counts = materialise(load_presence_counts(spark, inputs))
    return forecast_presence(counts, horizon_days, backtest_days)
