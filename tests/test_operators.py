"""Test the generic operators against brute-force reference implementations."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterhouse.operators import timeseries
from meterhouse.operators.asof import asof_join, build_event_minute_bitmaps, with_moment
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import skew_join, left_join_skewed_right
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.operators.reshape import deduplicate_by_first_column
from meterhouse.operators.running import (
    over_following,
    over_preceding,
    over_preceding_and_current,
    with_running_aggregates,
)
from meterhouse.operators.runs import find_equal_value_runs, with_period_start
from meterhouse.operators.trailing import aggregate_trailing_window
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal, assert_results_equal, at

POINTS_SCHEMA = "key string, time timestamp, value double"
START = at("1969-12-31 20:00")


def timestamp_at_minute(offset):
    return START + timedelta(minutes=offset)


def hour(offset):
    return timestamp_at_minute(60 * offset)


@pytest.fixture
def draw():
    return random.Random(11)


def random_points(rng, count, values=range(100)):
    keys = rng.choices([*"aaab", None], k=count)
    return [
        (key, timestamp_at_minute(rng.randrange(600)), float(rng.choice(values)))
        for key in keys
    ]


def test_deduplication_orders_by_code_point_with_nulls_last(spark):
    rows = [
        ("a", None, "1"),
        ("a", "é", None),
        ("a", "z", None),
        ("a", "z", "9"),
        ("b", None, None),
        (None, "x", "x"),
    ]
    assert_rows_equal(
        deduplicate_by_first_column(
            create_dataframe(spark, "id string, x string, y string", rows)
        ),
        [("a", "z", "9"), ("b", None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = create_dataframe(
        spark, "key string, x int", [("a", 1), ("a", 1), ("", 2), ("c", 3), (None, 4)]
    )
    right = create_dataframe(
        spark, "key string, y int", [("a", 5), ("a", 6), (None, 7)]
    )
    assert_results_equal(
        skew_join(left, right, "key", how), left.join(right, "key", how)
    )
    if how == "left":
        assert_results_equal(
            left_join_skewed_right(left, right, "key"), left.join(right, "key", how)
        )


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_running_aggregates_are_independent_of_slice_width(spark, draw, width):
    rows = [
        (draw.choice(["a", None]), position, draw.choice([None, draw.randrange(-9, 9)]))
        for position in range(80)
    ]
    value_col = F.col("value")
    result = with_running_aggregates(
        create_dataframe(spark, "key string, place int, value long", rows),
        ["key"],
        ["place"],
        F.floor(F.col("place") / width) if width else None,
        total=over_preceding_and_current(F.sum, value_col),
        highest=over_preceding(F.max, value_col),
        lowest=over_following(F.min, value_col),
    )

    def aggregate(agg_func, key, frame_rows):
        values = [
            value
            for row_key, _, value in frame_rows
            if row_key == key and value is not None
        ]
        return agg_func(values) if values else None

    assert_rows_equal(
        result,
        [
            (
                *row,
                aggregate(sum, row[0], rows[: i + 1]),
                aggregate(max, row[0], rows[:i]),
                aggregate(min, row[0], rows[i + 1 :]),
            )
            for i, row in enumerate(rows)
        ],
    )


@pytest.mark.parametrize("hot_key_rows", [0, 100, 10_000])
def test_asof_join_picks_latest_version_and_breaks_ties_by_max_value(
    spark, draw, hot_key_rows
):
    versions = [
        *random_points(draw, 12),
        ("a", timestamp_at_minute(60), 1.0),
        ("a", timestamp_at_minute(60), 2.0),
        ("a", timestamp_at_minute(61), None),
    ]
    probes = [(key, time) for key, time, _ in random_points(draw, 300) + versions] + [
        ("c", timestamp_at_minute(5))
    ]
    probes_df = create_dataframe(spark, "key string, time timestamp", probes)
    result = asof_join(
        probes_df,
        create_dataframe(spark, POINTS_SCHEMA, versions),
        ["key"],
        "time",
        hot_key_rows,
    )

    def get_value_asof(key, time):
        candidates = [
            row
            for row in versions
            if key and row[0] == key and row[1] <= time and row[2] is not None
        ]
        return max(candidates)[2] if candidates else None

    assert_rows_equal(result, [(*probe, get_value_asof(*probe)) for probe in probes])


def test_with_moment_truncates_to_coarsest_grain_without_events(spark):
    events = create_dataframe(
        spark,
        POINTS_SCHEMA,
        [("a", timestamp_at_minute(59.5), None), ("a", timestamp_at_minute(0), None)],
    )
    cases = [
        ("a", 59.25, 59.25),
        ("a", 27.5, 27),
        ("a", 0.5, 0.5),
        ("a", 119.5, 60),
        ("b", 59.75, 0),
    ]
    expected = [
        (key, timestamp_at_minute(time), timestamp_at_minute(truncated_time))
        for key, time, truncated_time in cases
    ]
    df = create_dataframe(
        spark, "key string, time timestamp", [row[:2] for row in expected]
    )
    event_bitmaps = build_event_minute_bitmaps(events, "time", ["key"])
    assert_rows_equal(with_moment(df, "time", event_bitmaps), expected)
    assert_rows_equal(with_moment(df, "time", event_bitmaps, max_slots=0), expected)


@pytest.mark.parametrize(
    ("min_points", "slice_seconds"), [(1, 60), (4, 600), (4, 7200)]
)
def test_equal_value_runs_span_slice_boundaries(spark, draw, min_points, slice_seconds):
    rows = random_points(draw, 900, values=[1, 1, 1, 1, 2])
    expected = []
    for key in ("a", "b", None):
        points = dict(sorted(row[1:] for row in rows if row[0] == key))
        runs = [(value, list(times)) for value, times in groupby(points, points.get)]
        expected += [
            (key, run[0], run[-1], len(run), value)
            for value, run in runs
            if len(run) >= min_points
        ]
    result = find_equal_value_runs(
        create_dataframe(spark, POINTS_SCHEMA, rows),
        ["key"],
        "time",
        "value",
        min_points,
        slice_seconds,
    )
    assert_rows_equal(result, expected)


def test_periods_merge_overlapping_adjacent_and_open_ended_intervals(spark):
    cases = [
        (0, 200, 0),
        (10, 20, 0),
        (200, 210, 0),
        (211, 211, 211),
        (300, None, 300),
        (9000, 9001, 300),
    ]
    expected = [
        (
            timestamp_at_minute(start),
            end and timestamp_at_minute(end),
            timestamp_at_minute(period_start),
        )
        for start, end, period_start in cases
    ]
    intervals = create_dataframe(
        spark, "start timestamp, end timestamp", [row[:2] for row in expected]
    )
    assert_rows_equal(with_period_start(intervals, [], "start", "end"), expected)


@pytest.mark.parametrize("bucket_width", [0.1, 7, 1e9])
def test_exact_percentiles(spark, draw, bucket_width):
    sizes = {"a": 100, "b": 1, None: 7}
    groups = {
        key: [draw.randrange(-50, 50) / 2 for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, value, values.count(value))
        for key, values in groups.items()
        for value in set(values)
    ]
    counts = create_dataframe(
        spark, "key string, value double, weight long", [*rows, ("a", None, 5)]
    )
    percentiles = {"low": 1, "median": 50, "high": 90, "top": 100}

    def compute_percentile(values, percent):
        return min(
            value
            for value in values
            if 100 * sum(other <= value for other in values) >= percent * len(values)
        )

    assert_rows_equal(
        exact_percentiles(
            counts, ["key"], "value", "weight", percentiles, bucket_width
        ),
        [
            (
                key,
                *(
                    compute_percentile(values, percent)
                    for percent in percentiles.values()
                ),
            )
            for key, values in groups.items()
        ],
    )


def test_trailing_window_bounds_are_inclusive(spark, draw):
    events = random_points(draw, 400)
    probes = random_points(draw, 400)

    def aggregate_window(key, time):
        values = [
            row[2]
            for row in events
            if key and row[0] == key and time - timedelta(minutes=30) <= row[1] <= time
        ]
        return len(values), sum(values) if values else None, max(values, default=None)

    result = aggregate_trailing_window(
        create_dataframe(spark, POINTS_SCHEMA, probes),
        create_dataframe(spark, POINTS_SCHEMA, events),
        ["key"],
        "time",
        "value",
        1800,
    )
    assert_rows_equal(
        result, {(key, time, *aggregate_window(key, time)) for key, time, _ in probes}
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark, draw):
    nodes = draw.sample(range(1000), 1000)
    chain = nodes[:300]
    star = nodes[300:990]
    cycle = nodes[990:999]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
        (nodes[999], nodes[999]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(create_dataframe(spark, "one int, other int", edges)),
        expected,
    )


def test_resampling_includes_empty_hours(spark):
    df = create_dataframe(
        spark,
        POINTS_SCHEMA,
        [
            ("a", timestamp_at_minute(5), 1.0),
            ("a", timestamp_at_minute(55), 3.0),
            ("a", hour(3), 8.0),
            ("a", None, 9.0),
        ],
    )
    expected = [(hour(0), 2.0), (hour(1), None), (hour(2), None), (hour(3), 8.0)]
    assert_rows_equal(timeseries.resample_hourly(df, "time", ["value"]), expected)


def test_fill_hours_covers_large_gap_from_clock_reset(spark):
    df = create_dataframe(
        spark, POINTS_SCHEMA, [("a", hour(-600_000), 1.0), ("a", hour(0), 2.0)]
    )
    grid = timeseries.fill_hours(df, "time", ["key"])
    assert_rows_equal(
        grid.agg(F.count("*"), F.count_distinct("time"), F.count("value")),
        [(600_001, 600_001, 2)],
    )


SERIES_STRATEGY = st.dictionaries(
    st.integers(0, 1200), st.none() | st.floats(-100, 100), min_size=1, max_size=8
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(SERIES_STRATEGY, min_size=10, max_size=20))
def test_interpolation_matches_pandas(spark, all_series):
    rows, expected = [], []
    for key, series in enumerate(all_series):
        rows += [(str(key), hour(offset), value) for offset, value in series.items()]
        grid = pd.Series(series, dtype=float).reindex(
            range(min(series), max(series) + 1)
        )
        expected += [
            (
                str(key),
                hour(offset),
                None if pd.isna(value) else value,
                pd.isna(grid[offset]) and pd.notna(value),
            )
            for offset, value in grid.interpolate().items()
        ]
    points = create_dataframe(spark, POINTS_SCHEMA, rows)
    assert_rows_equal(
        timeseries.interpolate_hourly(points, "time", ["value"], ["key"]), expected
    )
    ungrouped_result = timeseries.interpolate_hourly(
        points.where("key = '3'"), "time", ["value"]
    )
    assert_rows_equal(ungrouped_result, [row[1:] for row in expected if row[0] == "3"])


@pytest.mark.parametrize("kept", [0.3, 0.8, 0.999])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, draw, kept):
    hour_offsets = [-900_000, *sorted(draw.sample(range(9000), 4000))]
    expected, level = [], None
    for prev_offset, offset in pairwise([None, *hour_offsets]):
        value = draw.uniform(-1, 5)
        weight = 0 if prev_offset is None else kept ** (offset - prev_offset)
        level = weight * (level or 0) + (1 - weight) * value
        expected.append(("a", hour(offset), value, level))
    series = create_dataframe(spark, POINTS_SCHEMA, [row[:3] for row in expected])
    assert_rows_equal(
        timeseries.smooth_hourly(series, "time", "value", ["key"], kept, "level"),
        expected,
    )
