"""Tests for dwell times, centres and traces on the default and hot-key code paths."""

import random
from datetime import timedelta

import pytest

from dwellgrid.operators.centres import weighted_mean_centre
from dwellgrid.operators.spans import merge_spans, to_spans
from dwellgrid.plans.mobility.counts import enrich_counts
from dwellgrid.plans.mobility.locations import locate_subscribers
from tests.building import MONDAY, make_df, make_ping
from tests.comparing import collect_sorted_tuples


def make_pings_df(spark, *pings):
    rows = [
        make_ping(imsi, MONDAY + timedelta(seconds=s), x, y) for imsi, s, x, y in pings
    ]
    return make_df(spark, "pings", rows)


def test_ping_weight_is_seconds_until_next_ping_in_same_hour(spark):
    pings_df = make_pings_df(
        spark,
        ("moves", 0, 0, 0),
        ("moves", 600, 400, 40),
        ("moves", 2400, 9999, 9999),
        ("moves", 3600, 5, 5),
        ("ties", 10, 2, 0),
        ("ties", 10, 1, 9),
        ("ties", 10, 2, 1),
        ("ties", 15, 7, 7),
        ("one second", 10, 1, 1),
        ("one second", 10, 3, 3),
    )
    locations = collect_sorted_tuples(
        locate_subscribers(pings_df), "imsi", "cx", "cy", "sum_weight", "n_pings"
    )
    assert locations == [("moves", 300, 30, 2400, 3), ("ties", 2, 1, 5, 4)]


def test_centre_of_identical_positions_has_no_rounding_error(spark):
    pings_df = make_pings_df(
        spark, *(("still", second, 0.1, -0.7) for second in (0, 1, 2, 3))
    )
    assert collect_sorted_tuples(locate_subscribers(pings_df), "cx", "cy") == [
        (0.1, -0.7)
    ]


@pytest.mark.parametrize(
    ("zero_weight", "expected"),
    [("drop", []), ("null", [(None, None)]), ("mean", [(2, 3)])],
)
def test_zero_weight_group_follows_configured_policy(spark, zero_weight, expected):
    points_df = make_df(
        spark, "key int, x double, y double, w int", [(1, 0, 0, 0), (1, 4, 6, 0)]
    )
    centres_df = weighted_mean_centre(points_df, ["key"], "w", zero_weight=zero_weight)
    assert collect_sorted_tuples(centres_df, "cx", "cy") == expected


def test_spans_split_only_when_gap_exceeds_threshold(spark):
    events_df = make_df(
        spark, "key int, second bigint", [(1, s) for s in (-10, 0, 10, 10, 21, 30, 50)]
    )
    spans_df = merge_spans(to_spans(events_df, ["key"], 10), ["key"], 10)
    assert collect_sorted_tuples(spans_df, "first_second", "last_second") == [
        (-10, 10),
        (21, 30),
        (50, 50),
    ]


def test_day_parts_rank_by_ascending_count_with_gaps_after_ties(spark):
    day = MONDAY.date()
    counts_df = make_df(
        spark,
        "grid_id string, date date, hour_class string, sum_device bigint",
        [("a", day, "Home_1", 5), ("a", day, "Home_2", 5), ("a", day, "Working", 9)],
    )
    assert collect_sorted_tuples(enrich_counts(counts_df), "relative_value") == [
        (1,),
        (1,),
        (3,),
    ]
