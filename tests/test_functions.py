"""Tests for the timestamp, day part, scoring and labelling column expressions."""

import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions import clock, dayparts
from dwellgrid.functions.polygons import from_wkt
from dwellgrid.functions.scoring import array_median, classify, weighted_index
from dwellgrid.functions.signal import blank_spot_label
from dwellgrid.functions.text import normalise_key
from dwellgrid.plans.mobility.attractiveness import CLASS_BREAKS, CLASS_LABELS
from tests.building import make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, column_type: str, values: list) -> list:
        df = make_df(spark, f"value {column_type}", [(value,) for value in values])
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_parse_timestamp_is_lenient_but_rejects_invalid_times(evaluate):
    morning = datetime(2024, 2, 9, 7, 5, 3)
    cases = {
        "2024-02-09 07:05:03": morning,
        "2024-2-9 7:5:3": morning,
        "  2024-02-09 07:05:03  ": morning,
        "2024-02-09 07:05:03.999": morning,
        "2024-02-09 07:05:03+09:00": morning,
        "2024-02-09 07:05:03\nmore": morning,
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "2023-02-29 00:00:00": None,
        "2024-02-09 24:00:00": None,
        "2024-02-09 07:05:60": None,
        "2024-02-09 07:05:031": None,
        "2024-02-09T07:05:03": None,
        "2024-02-09  07:05:03": None,
        "2024-02-09": None,
        "24-02-09 07:05:03": None,
        "now": None,
        "": None,
        None: None,
    }
    assert evaluate(clock.parse_timestamp("value"), "string", list(cases)) == list(
        cases.values()
    )


def test_parse_timestamp_matches_regex_on_corrupted_input(evaluate):
    def parse_with_regex(text: str) -> datetime | None:
        match = re.match(clock.TIME_PATTERN, text)
        try:
            return match and datetime(*map(int, re.split("[- :]", match[1])))
        except ValueError:
            return None

    # Generate synthetic input by randomly corrupting valid timestamps.
    rng, texts = random.Random(2), []
    for _ in range(50_000):
        chars = list(rng.choice(["2024-02-19 17:45:30", "2024-12-31 1:2:3+07"]))
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice("0169 \t-+:.TZé")
        texts.append("".join(chars))
    parsed = evaluate(clock.parse_timestamp("value"), "string", texts)
    assert [
        text for text, ts in zip(texts, parsed) if ts != parse_with_regex(text)
    ] == []


def test_hour_truncation_rounds_down_before_and_after_epoch(evaluate):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59), datetime(2024, 3, 10, 2, 30)]
    expected = [datetime(1969, 12, 31, 23), datetime(2024, 3, 10, 2)]
    assert evaluate(clock.hour_start("value"), "timestamp_ntz", timestamps) == expected
    assert evaluate(clock.hour_index("value"), "timestamp_ntz", timestamps[:1]) == [-1]


def test_subscriber_hour_key_round_trips(evaluate):
    key = clock.subscriber_hour_key(
        "value", F.expr("timestamp_ntz'2024-03-10 02:00:00'")
    )
    imsis = ["001", "001_2", "_", ""]
    assert evaluate(key, "string", ["001"]) == ["001_2024-03-10 02:00:00"]
    assert evaluate(clock.split_subscriber_hour_key(key), "string", imsis) == [
        {"imsi": imsi, "hour_ts": datetime(2024, 3, 10, 2)} for imsi in imsis
    ]


def test_every_hour_maps_to_its_day_part(evaluate):
    timestamps = [datetime(2024, 3, 10, hour, 59) for hour in range(24)]
    assert evaluate(dayparts.hour_class("value"), "timestamp_ntz", timestamps) == (
        ["Home_1"] * 6
        + ["Commute_1"] * 2
        + ["Working"] * 10
        + ["Commute_2"] * 3
        + ["Home_2"] * 3
    )


def test_utc_window_spans_first_hour_to_start_of_last_hour(evaluate):
    day = F.lit(date(2023, 8, 1))
    names = ["Home_1", "Home_2"]
    starts = evaluate(dayparts.day_part_start_utc(day, "value"), "string", names)
    ends = evaluate(dayparts.day_part_end_utc(day, "value"), "string", names)
    labels = evaluate(dayparts.day_part_label("value"), "string", names)
    custom_offset_ends = evaluate(
        dayparts.day_part_end_utc(day, "value", -3.5), "string", names
    )
    assert starts == ["2023-07-31 17:00:00", "2023-08-01 14:00:00"]
    assert ends == ["2023-07-31 22:00:00", "2023-08-01 16:00:00"]
    assert labels == ["Time: 00.00 - 06.00", "Time: 21.00 - 24.00"]
    assert custom_offset_ends == ["2023-08-01 08:30:00", "2023-08-02 02:30:00"]


def test_weighted_index_rounds_half_up_and_is_null_without_a_finite_term(evaluate):
    values = [0.001, 0.499, None, math.nan, math.inf]
    index = weighted_index({"value": 0.5}, digits=3)
    assert evaluate(index, "double", values) == [0.001, 0.25, None, None, None]


def test_classify_assigns_boundary_values_to_upper_class(evaluate):
    values = [-1, 0.249, 0.25, 0.5, 0.749, 0.75, None]
    expected = ["Low", "Low", "Moderate", "High", "High", "Very High", None]
    assert (
        evaluate(classify("value", CLASS_BREAKS, CLASS_LABELS), "double", values)
        == expected
    )
    with pytest.raises(ValueError, match="ascending"):
        classify("value", [2, 1], "abc")


def test_blank_spot_label_requires_exact_cluster_name(evaluate):
    clusters = ["High-Low", "Insignificant", "high-low", "Not Evaluated", None]
    expected = [
        "Blank Spot in High-Low",
        "Blank Spot in Insignificant",
        None,
        None,
        None,
    ]
    assert evaluate(blank_spot_label("value"), "string", clusters) == expected


def test_array_median_averages_middle_values_for_even_length(evaluate):
    arrays = [[4], [9, 1, 2], [9, 0, 1, 2]]
    assert evaluate(array_median("value"), "array<bigint>", arrays) == [4, 2, 1.5]


def test_normalise_key_ignores_only_spaces_and_ascii_case(evaluate):
    assert evaluate(normalise_key("value"), "string", [" ab-1 ", "\té"]) == [
        "AB-1",
        "\té",
    ]


def test_from_wkt_returns_all_rings_of_all_polygons(evaluate):
    wkt_strings = [
        "MULTIPOLYGON (((0 0,\n 4  -1e1 9), (1 x)), ((5.5 6)))",
        "POLYGON EMPTY",
        None,
    ]
    rings = [[(0, 0), (4, -10)], [(1, None)], [(5.5, 6)]]
    expected = [[{"x": x, "y": y} for x, y in ring] for ring in rings]
    assert evaluate(from_wkt("value"), "string", wkt_strings) == [expected, [], None]
