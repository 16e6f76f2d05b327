"""Tests for estimates against exact results, on sample tables and data that saturates sketches."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from questlens.plans.estimates import distinct_players, frequencies, sampling
from questlens.plans.live.views import approx_session_metrics
from questlens.plans.specs import load_spec_sql
from questlens.sources.tables import Table
from questlens.streaming.windows import estimated_metrics
from tests.builders import (
    NOON,
    collect_dicts,
    make_event,
    make_df,
    tuples,
    write_tables,
)
from tests.compare import run_sql, load_valid_events


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate events for players 0-199,999 on iOS one day and 100,000-299,999 on web the next."""
    is_day_two = col("id") >= 200_000
    user_id = when(is_day_two, col("id") - 100_000).otherwise(col("id")).cast("string")
    return spark.range(400_000).select(
        when(is_day_two, lit(NOON + timedelta(1)))
        .otherwise(lit(NOON))
        .alias("event_timestamp"),
        user_id.alias("user_id"),
        lit("").alias("session_id"),
        when(is_day_two, "web").otherwise("ios").alias("platform"),
        lit("US").alias("country"),
        lit("level_start").alias("event_name"),
    )


def close_to(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (scale or exact)))


def test_approx_session_metrics_are_within_tolerance_for_closed_windows(
    spark, data_dir
):
    key_columns = ("window_start", "event_name", "platform", "country")
    exact = run_sql(load_spec_sql("session_metrics_job"), data_dir).to_pylist()
    estimated = [
        row | {"window_start": f"{row['window_start']:%F %T}"}
        for row in collect_dicts(approx_session_metrics(spark, data_dir))
    ]
    assert len(estimated) == len(exact)
    assert {
        tuple(map(row.get, key_columns)): (
            row["event_count"],
            row["approx_users"],
            row["approx_sessions"],
        )
        for row in estimated
    } == {
        tuple(map(row.get, key_columns)): (
            row["event_count"],
            close_to(row["unique_users"]),
            close_to(row["unique_sessions"]),
        )
        for row in exact
    }


def test_rolling_active_players_are_within_tolerance(spark, data_dir):
    events = load_valid_events(data_dir).fillna({"country": ""})
    expected = []
    for country, group in events.groupby("country"):
        for day in set(group.event_date):
            window_masks = [
                group.event_date.between(day - timedelta(n - 1), day)
                for n in (1, 7, 28)
            ]
            player_counts = [group.user_id[mask].nunique() for mask in window_masks]
            expected.append((day, country, *map(close_to, player_counts)))
    actual = tuples(distinct_players.approx_rolling_active_players(spark, data_dir))
    assert actual == sorted(expected, key=lambda row: row[:2])


def test_new_day_is_merged_with_stored_sketches(spark, tmp_path):
    for day, users in [(0, "ab"), (7, "bc")]:
        events = [
            make_event(time=NOON + timedelta(day), user_id=user) for user in users
        ]
        data_dir = write_tables(tmp_path / f"day{day}", game_events=events)
        rolling_df = distinct_players.approx_rolling_active_players(
            spark, data_dir, str(tmp_path)
        )
    assert tuples(rolling_df, "approx_dau", "approx_wau", "approx_mau") == [
        (2, 2, 2),
        (2, 2, 3),
    ]


def test_platform_overlaps_are_within_tolerance(spark, data_dir):
    events = load_valid_events(data_dir)
    events["week"] = [day - timedelta(day.weekday()) for day in events.event_date]
    players = events.groupby(["week", "platform"]).user_id.agg(set).to_dict()
    expected = [
        (
            week,
            a,
            b,
            close_to(len(ids_a | ids_b)),
            close_to(len(ids_a & ids_b), len(ids_a | ids_b)),
        )
        for (week, a), ids_a in sorted(players.items())
        for (other_week, b), ids_b in sorted(players.items())
        if week == other_week and a < b
    ]
    assert tuples(distinct_players.approx_platform_overlap(spark, data_dir)) == expected


def test_saturated_sketches_have_bounded_size_and_error(crowd):
    sketches_df = distinct_players.build_daily_sketches(crowd)
    assert sketches_df.agg(F.max(length("players"))).first()[0] < 17_000
    assert tuples(
        distinct_players.estimate_rolling_audience(sketches_df), "approx_wau"
    ) == [
        (close_to(200_000),),
        (close_to(300_000),),
    ]
    overlap_df = distinct_players.estimate_weekly_platform_overlap(crowd)
    assert tuples(overlap_df, "approx_either", "approx_both") == [
        (close_to(300_000), close_to(100_000, 300_000))
    ]
    window_metrics = tuples(estimated_metrics(crowd), "approx_users", "approx_sessions")
    assert window_metrics == [(close_to(200_000), 1)] * 2


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_lag_quantiles_have_bounded_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = load_valid_events(data_dir)
    events["lag"] = (events.arrived_at - events.event_timestamp) // timedelta(
        milliseconds=1
    )
    groups = dict(list(events.groupby([events.arrived_at.dt.date, "platform"]).lag))
    actual = tuples(frequencies.approx_arrival_lag(spark, data_dir))
    assert len(actual) == len(groups)
    for day, platform, n, *quantiles, max_lag in actual:
        lags = groups[day, platform].to_numpy()
        assert (n, max_lag) == (len(lags), lags.max())
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            assert lag in lags
            assert (lags < lag).sum() <= (probability + 0.002) * n + 1
            assert (lags <= lag).sum() >= (probability - 0.002) * n - 1


def test_finds_all_heavy_hitters(spark, data_dir):
    counts = load_valid_events(data_dir).user_id.value_counts()
    total = counts.sum()
    assert tuples(frequencies.approx_heavy_players(spark, data_dir)) == sorted(
        (user, n_events, total)
        for user, n_events in counts.items()
        if n_events * 200 >= total
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    bucket = col("user_id").cast("long") % 10_000
    user_id = when(bucket < 3000, "guest").when(bucket < 3050, "at the bar")
    user_id = user_id.when(bucket < 3089, "below").otherwise(col("user_id"))
    skewed_df = crowd.withColumn("user_id", user_id)
    assert tuples(frequencies.find_heavy_hitters(skewed_df)) == [
        ("at the bar", pytest.approx(2000, abs=400), 400_000),
        ("guest", pytest.approx(120_000, abs=400), 400_000),
    ]


def test_sample_contains_all_events_for_ten_percent_of_players(
    spark, data_dir, tmp_path
):
    counts = load_valid_events(data_dir).user_id.value_counts()
    sample_df = sampling.sample_players(spark, data_dir, str(tmp_path))
    sampled_counts = dict(tuples(sample_df, "user_id", "events"))
    assert (
        abs(len(sampled_counts) - len(counts) / 10) <= 1.2 * math.sqrt(len(counts)) + 1
    )
    assert sampled_counts == {user: counts[user] for user in sampled_counts}
    stored_df = Table(spark, sampling.SAMPLED_EVENTS, f"{tmp_path}/tables").read()
    assert stored_df.count() == sum(sampled_counts.values())


def test_sampling_depends_only_on_user_id(spark):
    def get_sampled_users(events):
        return set(
            tuples(sampling.sample_events_by_player(make_df(spark, events)), "user_id")
        )

    users = [f"p{i}" for i in range(200)]
    subset_sample = get_sampled_users(
        [make_event(user_id=user) for user in users[:100]]
    )
    full_sample = get_sampled_users(
        [make_event("purchase", user_id=user, country="DE") for user in reversed(users)]
        * 2
    )
    assert subset_sample and subset_sample == full_sample & set(zip(users[:100]))
