"""Tests that the models meet their accuracy targets on held-out rows, without data leakage."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from dwellgrid.definitions import build_definition_sql
from dwellgrid.functions.dayparts import DAY_PARTS
from dwellgrid.plans.coverage.interpolation import compute_mean_levels
from dwellgrid.plans.coverage.job import load_crowd_signal, load_modelled_signal
from dwellgrid.plans.models import (
    forecast,
    imputation,
    rhythms,
    routines,
    signal,
    weights,
)
from dwellgrid.sources.layers import read_layer
from tests.building import MONDAY, make_df
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

TRACK_SCHEMA = """imsi string, hour_ts timestamp_ntz, hour_class string, grid_id string,
    cx double, cy double"""
HOUR_CLASSES = [part.name for part in DAY_PARTS for _ in range(part.n_hours)]

parametrize_layer_sets = pytest.mark.parametrize("layers", ["odd", "supplied"])

FITTED_MODELS = (
    weights.index_weight_fit,
    rhythms.cell_rhythm_clusters,
    forecast.cell_load_forecast,
    signal.crowd_signal_model,
    signal.blank_spot_risk_model,
)
RULE_BASED_MODELS = (
    routines.subscriber_routine_segments,
    routines.presence_by_segment,
    imputation.missing_hour_imputation,
    imputation.imputed_presence,
)
RUNS = [
    *((job, "supplied") for job in FITTED_MODELS),
    *((job, "odd") for job in FITTED_MODELS + RULE_BASED_MODELS),
]


@pytest.fixture(scope="module")
def counts(spark, folders):
    mobility = run_sql(build_definition_sql("subscriber_mobility"), folders["supplied"])
    return spark.createDataFrame(
        mobility.select(["grid_id", "date", "hour_class", "sum_device"])
    )


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def make_track_row(imsi: str, hour: int, cell: str | None, x: float = 0) -> tuple:
    return imsi, MONDAY + timedelta(hours=hour), HOUR_CLASSES[hour % 24], cell, x, 0


@parametrize_layer_sets
def test_weight_fit_matches_least_squares_on_all_rows(runs, folders, layers):
    scores = pd.DataFrame(
        run_sql_definition("scored_presence", folders[layers])
    ).dropna(subset="score")
    fits = {
        day_part: fit
        for day_part, *fit in collect_sorted_tuples(
            runs.result(weights.index_weight_fit, layers)
        )
    }
    assert len(fits) == 5
    for day_part, rows in scores.groupby("hour_class"):
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows[list(weights.FITTED_WEIGHTS)]]
        )
        coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, rows["n"])
        r_squared = 1 - residual / (len(rows) * rows["n"].var(ddof=0))
        assert fits[day_part] == pytest.approx(
            [len(rows), *coefficients, r_squared], rel=1e-7
        )


@parametrize_layer_sets
def test_temporal_clusters_are_compact_and_converged(runs, layers):
    cells = runs.result(rhythms.cell_rhythm_clusters, layers).to_pandas()
    profiles = cells[rhythms.SHARE_COLUMNS].to_numpy()
    centroids = cells.groupby("cluster")[rhythms.SHARE_COLUMNS].mean()
    sq_distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert (sq_distances.argmin(axis=1) == cells["cluster"]).mean() >= 0.98
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_temporal_clusters_do_not_depend_on_row_order(runs, counts):
    shuffled = rhythms.build_temporal_profiles(counts).repartition(3)
    expected = runs.result(rhythms.cell_rhythm_clusters, "supplied")
    assert_same_rows(rhythms.cluster_temporal_profiles(shuffled, 5), expected)


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    rows = [("a", "Working", 1), ("b", "Working", 7), ("c", "Home_1", 2)]
    df = make_df(spark, "grid_id string, hour_class string, sum_device bigint", rows)
    clustered = rhythms.cluster_temporal_profiles(
        rhythms.build_temporal_profiles(df), 5
    )
    assert collect_sorted_tuples(clustered, "grid_id", "cluster") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


@parametrize_layer_sets
def test_forecast_covers_every_training_cell_with_actual_counts(runs, folders, layers):
    mobility = run_sql_definition("subscriber_mobility", folders[layers])
    actual_counts = {
        (r["grid_id"], r["date"], r["hour_class"]): r["sum_device"] for r in mobility
    }
    test_dates = [max(r["date"] for r in mobility) - timedelta(i) for i in range(3)]
    train_cells = {r["grid_id"] for r in mobility if r["date"] < min(test_dates)}
    rows = collect_sorted_tuples(runs.result(forecast.cell_load_forecast, layers))
    assert sorted(row[:3] for row in rows) == sorted(
        (cell, date, day_part)
        for cell in train_cells
        for date in test_dates
        for day_part in set(HOUR_CLASSES)
    )
    for cell, date, day_part, actual, last_week, predicted in rows:
        assert actual == actual_counts.get((cell, date, day_part), 0)
        assert last_week == actual_counts.get((cell, date - timedelta(7), day_part), 0)
        assert 0 <= predicted < math.inf


def test_forecast_beats_seasonal_naive_baseline(runs):
    rows = runs.result(forecast.cell_load_forecast, "supplied").to_pandas()
    assert rmse(rows.forecast - rows.actual) <= 0.9 * rmse(rows.last_week - rows.actual)


def test_backtest_matches_forecast_trained_without_test_dates(runs, counts):
    backtest = runs.result(forecast.cell_load_forecast, "supplied")
    train_counts = counts.where(f"date < '{min(backtest['date'].to_pylist())}'")
    predictions = forecast.forecast_presence(
        train_counts, horizon_days=3, backtest_days=0
    ).toArrow()
    assert predictions["actual"].null_count == predictions.num_rows
    assert_same_rows(
        predictions.drop_columns("actual"), backtest.drop_columns("actual")
    )


@parametrize_layer_sets
def test_signal_model_predicts_every_operator_in_every_cell(runs, folders, layers):
    levels = run_sql_definition("measured_levels", folders[layers])
    expected = {
        (cell["grid_id"], operator): None
        for cell in run_sql_definition("cell_directory", folders[layers])
        for operator in {level["operator"] for level in levels}
    } | {
        (level["grid_id"], level["operator"]): level["measured_dbm"] for level in levels
    }
    rows = collect_sorted_tuples(runs.result(signal.crowd_signal_model, layers))
    assert len(rows) == len(expected)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected)
    assert all(-150 <= predicted <= 0 for *_, predicted in rows)


def test_signal_model_explains_most_of_the_variance(runs):
    rows = runs.result(signal.crowd_signal_model, "supplied").to_pandas().dropna()
    assert rmse(rows.predicted_dbm - rows.measured_dbm) <= 0.7 * rows.measured_dbm.std()


@parametrize_layer_sets
def test_risk_model_scores_every_cell(runs, folders, layers):
    rows = collect_sorted_tuples(runs.result(signal.blank_spot_risk_model, layers))
    cells = run_sql_definition("cell_directory", folders[layers])
    assert [cell for cell, *_ in rows] == sorted(cell["grid_id"] for cell in cells)
    assert all(0 <= risk <= 1 for *_, risk in rows)


def test_risk_model_ranks_blank_cells_first_and_is_calibrated(runs):
    rows = runs.result(signal.blank_spot_risk_model, "supplied").drop_null().to_pandas()
    blank, covered = (
        rows.risk[rows.observed_blank == is_blank] for is_blank in (True, False)
    )
    assert np.greater.outer(blank.to_numpy(), covered.to_numpy()).mean() >= 0.85
    assert rows.risk.mean() == pytest.approx(rows.observed_blank.mean(), abs=0.03)


def test_cell_measurements_do_not_leak_into_own_predictions(spark, runs, folders):
    demand = read_layer(spark, folders["odd"], "demand_grid")
    features = signal.build_cell_features(
        demand, load_modelled_signal(spark, folders["odd"])
    )
    train_signal = load_crowd_signal(spark, folders["odd"]).where("grid_id != 'C-3'")
    levels = signal.predict_levels(features, compute_mean_levels(train_signal))
    risks = signal.estimate_blank_probability(
        features, signal.label_observed_blanks(train_signal, "OwnNet")
    )
    for score_col, *results in (
        ("predicted_dbm", runs.result(signal.crowd_signal_model, "odd"), levels),
        ("risk", runs.result(signal.blank_spot_risk_model, "odd"), risks),
    ):
        pairs = zip(
            *(
                collect_sorted_tuples(result, "grid_id", score_col)
                for result in results
            ),
            strict=True,
        )
        changed_cells = {
            cell for (cell, before), (_, after) in pairs if abs(after - before) > 1e-9
        }
        assert changed_cells and "C-3" not in changed_cells


def test_subscribers_are_segmented_by_movement_pattern(spark):
    def is_working_hour(hour: int) -> bool:
        return 8 <= hour % 24 < 18 and hour < 5 * 24

    position_fns = {
        "fixed_device": lambda hour: 9000 if hour == 30 else 0,
        "commuter": lambda hour: 4000 * is_working_hour(hour) + 37 * (hour % 5),
        "driver": lambda hour: 900 * (hour % 17) * is_working_hour(hour)
        + 37 * (hour % 5),
        "stay_at_home": lambda hour: 37 * (hour % 5),
    }
    rows = [
        make_track_row(segment, h, "a", fn(h))
        for segment, fn in position_fns.items()
        for h in range(7 * 24)
    ]
    rows += [make_track_row("visitor", hour, "a", 100 * hour) for hour in range(30, 60)]
    rows += [make_track_row("rarely_seen", hour, "a", hour) for hour in (1, 150)]
    segments = collect_sorted_tuples(
        routines.segment_subscribers(make_df(spark, TRACK_SCHEMA, rows)),
        "imsi",
        "segment",
    )
    assert segments == [
        (segment, segment)
        for segment in sorted([*position_fns, "visitor", "rarely_seen"])
    ]


def test_segments_account_for_all_subscribers_and_presence(runs, folders):
    track = pd.DataFrame(run_sql_definition("hourly_cell_track", folders["odd"]))
    segments = runs.result(routines.subscriber_routine_segments, "odd").to_pandas()
    assert sorted(segments.imsi) == sorted(set(track.imsi))
    keys = ["grid_id", "hour_class", "segment"]
    expected = (
        track.merge(segments, on="imsi").groupby(keys).imsi.agg(["size", "nunique"])
    )
    actual = runs.result(routines.presence_by_segment, "odd")
    assert collect_sorted_tuples(
        actual, *keys, "device_hours", "n_subscribers"
    ) == sorted(expected.reset_index().itertuples(index=False))


def test_imputation_fills_short_gaps_and_marks_long_gaps_as_away(spark):
    hours = [h for h in range(4 * 24) if h not in (10, *range(69, 79))] + [200]
    rows = [
        make_track_row("a", h, "work" if 7 <= h % 24 < 21 else "home") for h in hours
    ]
    rows += [make_track_row("away", 0, None), make_track_row("away", 2, None)]
    track = imputation.impute_track(
        make_df(spark, TRACK_SCHEMA, rows), max_gap_hours=48
    )
    imputed = {
        (imsi, (hour_ts - MONDAY) // timedelta(hours=1)): (cell, basis)
        for imsi, hour_ts, cell, basis in collect_sorted_tuples(
            track, "imsi", "hour_ts", "grid_id", "basis"
        )
    }
    assert imputed["a", 9] == ("work", "observed")
    assert imputed["a", 10] == ("work", "bridged")
    assert imputed["a", 74] == ("home", "habit")
    assert imputed["away", 1] == (None, "bridged")
    assert imputed["a", 96] == (None, "away")
    assert {hour for imsi, hour in imputed if imsi == "a"} == {
        *range(97),
        *range(200, 216),
    }
    assert (
        sum(
            n
            for imsi, n in collect_sorted_tuples(track, "imsi", "n_hours")
            if imsi == "a"
        )
        == 9 * 24
    )


def test_first_and_last_days_are_filled_from_nearest_observation(spark):
    rows = [make_track_row("a", 23, "shop"), make_track_row("a", 24, "inn")]
    imputed = collect_sorted_tuples(
        imputation.impute_track(make_df(spark, TRACK_SCHEMA, rows), 48),
        "hour_ts",
        "grid_id",
    )
    assert [hour_ts for hour_ts, _ in imputed] == [
        MONDAY + timedelta(hours=h) for h in range(48)
    ]
    assert [cell for _, cell in imputed[12:37]] == ["shop"] * 12 + ["inn"] * 13


def test_imputation_beats_forward_fill_on_masked_hours(spark, folders):
    track = run_sql(
        build_definition_sql("hourly_cell_track"), folders["supplied"]
    ).sort_by([("imsi", "ascending"), ("hour_ts", "ascending")])
    is_masked = np.random.default_rng(1).random(track.num_rows) < 0.2
    imputed = imputation.impute_track(
        make_df(spark, TRACK_SCHEMA, collect_dicts(track.filter(~is_masked))), 48
    )
    truth = track.to_pandas()
    truth["last_seen"] = truth.grid_id.mask(is_masked).ffill()
    holdout = truth[is_masked].merge(
        imputed.toArrow().to_pandas(), on=["imsi", "hour_ts"]
    )
    is_correct = holdout.grid_id_x == holdout.grid_id_y
    assert len(holdout) >= 0.9 * is_masked.sum()
    assert is_correct.mean() >= max(
        0.75, (holdout.grid_id_x == holdout.last_seen).mean() + 0.05
    )
    assert (
        is_correct[holdout.confidence > 0.9].mean()
        > is_correct[holdout.confidence < 0.6].mean() + 0.2
    )


def test_imputation_recovers_fully_masked_nights(spark, runs):
    track = runs.result(imputation.missing_hour_imputation, "supplied").to_pandas()
    truth = track[track.basis == "observed"].sort_values(["imsi", "hour_ts"])
    shifted_ts = truth.hour_ts - timedelta(hours=19)
    is_masked = (shifted_ts.dt.hour < 12) & (shifted_ts.dt.dayofyear % 3 == 0)
    truth = truth.assign(last_seen=truth.grid_id.mask(is_masked).ffill())
    imputed = imputation.impute_track(
        make_df(spark, TRACK_SCHEMA, truth[~is_masked].to_dict("records")), 48
    )
    holdout = truth[is_masked & truth.grid_id.notna()]
    holdout = holdout.merge(imputed.toArrow().to_pandas(), "left", ["imsi", "hour_ts"])
    ffill_accuracy = (holdout.grid_id_x == holdout.last_seen).mean()
    assert (holdout.grid_id_x == holdout.grid_id_y).mean() >= max(
        0.75, ffill_accuracy + 0.1
    )


def test_imputation_covers_every_hour_from_first_to_last_day(runs):
    subscribers = (
        runs.result(imputation.missing_hour_imputation, "odd")
        .to_pandas()
        .groupby("imsi")
    )
    spans = (subscribers.hour_ts.max() - subscribers.hour_ts.min()) // timedelta(
        hours=1
    ) + 1
    assert subscribers.n_hours.sum().to_dict() == spans.to_dict()
    assert (spans % 24 == 0).all()


def test_imputed_presence_keeps_every_observed_hour(runs, folders):
    imputed = runs.result(imputation.missing_hour_imputation, "odd").to_pandas()
    track = pd.DataFrame(run_sql_definition("hourly_cell_track", folders["odd"]))
    observed = imputed[imputed.basis == "observed"]
    assert not imputed.duplicated(["imsi", "hour_ts"]).any()
    assert len(track.merge(observed, on=["imsi", "hour_ts", "grid_id"])) == len(track)
    totals = runs.result(imputation.imputed_presence, "odd").to_pandas()
    assert totals.observed_hours.sum() == len(observed) > len(track)
    away = imputed[imputed.basis == "away"]
    assert totals.imputed_hours.sum() == len(imputed) - len(observed) - len(away) > 0
    assert totals.away_hours.sum() == away.n_hours.sum() > 0
