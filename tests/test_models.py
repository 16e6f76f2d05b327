"""Test models against brute-force references, holdout weeks and synthetic ground truth."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime, time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from questlens.functions.times import add_seconds
from questlens.operators.sequences import session_slices
from questlens.plans.engagement.sessions import compute_transition_probabilities
from questlens.plans.models import (
    accounts,
    difficulty,
    journeys,
    recommendations,
    segments,
    traffic_forecast,
    week_ahead,
)
from questlens.sources.datasets import read_events
from tests.builders import (
    at,
    collect_dicts,
    make_event,
    make_df,
    purchase,
    tuples,
    write_tables,
)
from tests.compare import assert_same_table, select, subsequences, load_valid_events

SCORING_TIME = pd.Timestamp(week_ahead.SCORING_DATE)
WEEK = pd.Timedelta(weeks=1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sessions(data_dir):
    """Return each session as an ordered list of (event name, level) tuples."""
    sessions = select(
        """
        SELECT list({'name': event_name, 'level': level}
            ORDER BY event_timestamp, arrived_at, event_name, level NULLS FIRST) AS steps
        FROM valid WHERE session_id <> '' GROUP BY user_id, session_id
        """,
        data_dir,
    )
    return [
        [tuple(step.values()) for step in steps]
        for steps in sessions["steps"].to_pylist()
    ]


def load_quality_metrics(output_dir):
    [file] = Path(output_dir).rglob("quality/*.json")
    return json.loads(file.read_text())


def test_purchase_probabilities_satisfy_absorption_equations(spark, data_dir):
    probabilities_df = journeys.purchase_reach_probability(spark, data_dir)
    actual = {row[:2]: row[2:] for row in tuples(probabilities_df)}
    successors = {}
    for session in load_sessions(data_dir):
        for state, next_state in zip(session, [*session[1:], None]):
            if state[0] != "purchase":
                successors.setdefault(state, []).append(next_state)

    def get_probability(state):
        return 0 if state is None else 1 if state[0] == "purchase" else actual[state][1]

    assert actual == {
        state: (
            len(next_states),
            pytest.approx(
                np.mean([get_probability(s) for s in next_states]), abs=1e-10
            ),
        )
        for state, next_states in successors.items()
    }


def test_frequent_patterns_match_brute_force(spark, data_dir):
    sessions = load_sessions(data_dir)
    names = sorted({name for session in sessions for name, _ in session})
    support_counts = Counter()
    for session in sessions:
        support_counts.update(
            subsequences([chr(names.index(name)) for name, _ in session], 5)
        )
    assert tuples(journeys.frequent_session_patterns(spark, data_dir)) == sorted(
        (
            " > ".join(names[ord(symbol)] for symbol in pattern),
            len(pattern),
            n,
            n / len(sessions),
        )
        for pattern, n in support_counts.items()
        if len(pattern) > 1 and n * 20 >= len(sessions)
    )


def test_pattern_mining_does_not_truncate_long_sessions(spark):
    names = ["a", "b"] * 3000 + ["end"]
    events = [make_event(name, at(second)) for second, name in enumerate(names)]
    paths = tuples(
        journeys.mine_sequential_patterns(make_df(spark, events), max_length=2),
        "event_path",
    )
    assert paths == [
        (f"{first} > {second}",) for first in "ab" for second in ("a", "b", "end")
    ]


def test_heavily_duplicated_event_is_sliced_and_preserves_order(spark):
    num_resends = 250_000
    event_name = when(col("id") == 200_000, "between").otherwise("resent")
    events_df = (
        make_df(spark, [make_event()])
        .withColumn("id", explode(sequence(lit(0), lit(num_resends))))
        .withColumns(
            {
                "event_name": event_name,
                "arrived_at": add_seconds("arrived_at", col("id")),
            }
        )
        .drop("id")
        .union(make_df(spark, [make_event("first", at(-1)), make_event("last", at(1))]))
    )
    max_slice_size = (
        events_df.groupBy(*session_slices(events_df))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size == 600
    assert tuples(
        compute_transition_probabilities(events_df),
        "from_event",
        "to_event",
        "transitions",
    ) == [
        ("between", "resent", 1),
        ("first", "resent", 1),
        ("last", None, 1),
        ("resent", "between", 1),
        ("resent", "last", 1),
        ("resent", "resent", num_resends - 2),
    ]
    patterns_df = journeys.mine_sequential_patterns(events_df).where(
        "event_path LIKE 'first % between % last'"
    )
    assert ("first > resent > between > resent > last",) in tuples(
        patterns_df, "event_path"
    )


def fit_dense_newton(attempts_pdf):
    """Return stage totals and difficulty ratings, and player skills, from a dense Newton fit."""
    stages = attempts_pdf.groupby(["level_number", "difficulty"])
    players = attempts_pdf.groupby("user_id")
    stage_idx = stages.ngroup().to_numpy()
    player_idx = stages.ngroups + players.ngroup().to_numpy()
    wins = attempts_pdf.wins.to_numpy()
    attempts = attempts_pdf.attempts.to_numpy()
    params, step = np.zeros(stages.ngroups + players.ngroups), 1
    while np.abs(step).max() > 1e-7:
        win_prob = 1 / (1 + np.exp(params[stage_idx] - params[player_idx]))
        residuals = wins - attempts * win_prob
        weights = np.zeros((len(params), len(params)))
        weights[stage_idx, player_idx] = weights[player_idx, stage_idx] = (
            attempts * win_prob * (1 - win_prob)
        )
        gradient = (
            np.bincount(player_idx, residuals)
            - np.bincount(stage_idx, residuals, len(params))
            - params
        )
        step = np.linalg.solve(np.diag(1 + weights.sum(axis=0)) - weights, gradient)
        params += step
    approx_params = [pytest.approx(value, abs=0.01) for value in params]
    stage_ratings = [
        (*stage, len(rows), rows.attempts.sum(), rows.wins.sum(), rating)
        for (stage, rows), rating in zip(stages, approx_params)
    ]
    return stage_ratings, list(zip(players.groups, approx_params[stages.ngroups :]))


def test_ratings_match_dense_newton_fit(spark, data_dir, tmp_path):
    attempt_counts = select(
        """
        SELECT user_id, level_number, difficulty,
            count(*) FILTER (event_name = 'level_complete') AS wins,
            greatest(wins, count(*) - wins) AS attempts
        FROM stage_events GROUP BY user_id, level_number, difficulty
        """,
        data_dir,
    )
    expected_ratings, expected_skills = fit_dense_newton(attempt_counts.to_pandas())
    assert (
        tuples(difficulty.level_difficulty_ratings(spark, data_dir, str(tmp_path)))
        == expected_ratings
    )
    assert (
        tuples(spark.read.parquet(f"{tmp_path}/models/player_skills/*"))
        == expected_skills
    )


@pytest.mark.parametrize("block_stages", [3, 500])
def test_ratings_match_dense_newton_fit_with_skewed_attempts(spark, block_stages):
    rows = [
        ("rig", 1, 10**6, 900_000),
        ("rig", 2, 10**6, 950_000),
        ("stuck", 3, 10**7, 0),
    ]
    rows += [
        (f"p{i}", level, 3, (i + level) % 3) for i in range(9) for level in (1, 2, 3)
    ]
    rows += [("p1", 4, 2, 0), ("loner", 5, 1, 1)]
    attempts_pdf = pd.DataFrame(
        rows, columns=["user_id", "level_number", "attempts", "wins"]
    )
    attempts_pdf["difficulty"] = "hard"
    ratings = difficulty.fit_ratings(spark.createDataFrame(attempts_pdf), block_stages)
    assert tuple(map(tuples, ratings)) == fit_dense_newton(attempts_pdf)


def test_ratings_match_dense_newton_fit_with_2000_stages_in_multiple_blocks(spark):
    rng = random.Random(0)
    user_levels = {f"p{i}": rng.sample(range(2000), 30) for i in range(100)}
    user_levels["guest"] = range(2000)
    rows = [
        (user, level, 5, rng.randrange(6))
        for user in user_levels
        for level in user_levels[user]
    ]
    attempts_pdf = pd.DataFrame(
        rows, columns=["user_id", "level_number", "attempts", "wins"]
    )
    attempts_pdf["difficulty"] = "hard"
    ratings = difficulty.fit_ratings(spark.createDataFrame(attempts_pdf))
    assert tuple(map(tuples, ratings)) == fit_dense_newton(attempts_pdf)


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_dir, tmp_path
):
    result_df = segments.player_segments(spark, sample_dir, str(tmp_path))
    expected_features = select(
        """
        SELECT user_id, count(DISTINCT event_date)::INTEGER AS active_days,
            count(*) FILTER (event_name = 'level_start') AS levels_started,
            count(*) FILTER (event_name = 'purchase') AS purchase_events,
            count(*) FILTER (event_name = 'ad_impression') AS ads
        FROM valid GROUP BY user_id
        """,
        sample_dir,
    )
    assert_same_table(result_df.drop("segment").toArrow(), expected_features)

    players_pdf = result_df.toArrow().to_pandas()
    features = np.log1p(players_pdf[list(segments.BEHAVIOR_FEATURES)].to_numpy())
    features = (features - features.mean(0)) / features.std(0)
    assert set(players_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[players_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_segment == players_pdf.segment).mean() >= 0.95
    assert ((features - centroids[players_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()

    [model_dir] = tmp_path.glob("models/player_segments/*")
    model = PipelineModel.load(str(model_dir))
    assert tuples(segments.assign_segments(model, result_df.drop("segment"))) == tuples(
        result_df
    )


@pytest.mark.parametrize("players", [1, 3])
def test_assigns_distinct_segments_when_fewer_players_than_segments(
    spark, tmp_path, players
):
    events = [make_event(user_id=f"p{i}") for i in range(players) for _ in range(i + 1)]
    result_df = segments.player_segments(
        spark, write_tables(tmp_path, game_events=events)
    )
    assert tuples(result_df, "segment") == list(zip(range(players)))


def load_scoring_players(spark, data_dir):
    players_df = week_ahead.build_player_features(
        read_events(spark, data_dir), week_ahead.SCORING_DATE
    )
    return players_df.where(col("as_of") == week_ahead.SCORING_DATE)


def test_scoring_players_and_labels_match_reference(spark, data_dir):
    events_pdf = load_valid_events(data_dir)

    def get_events_between(start, end):
        return events_pdf[
            events_pdf.event_timestamp.between(start, end, inclusive="left")
        ]

    next_week_by_user = dict(
        list(get_events_between(SCORING_TIME, SCORING_TIME + WEEK).groupby("user_id"))
    )
    expected = []
    for user in sorted(
        set(get_events_between(SCORING_TIME - 2 * WEEK, SCORING_TIME).user_id)
    ):
        next_week_pdf = next_week_by_user.get(user, events_pdf[:0])
        spend = min(max(sum(next_week_pdf.amount.dropna()), 0), 100)
        expected.append(
            (
                user,
                next_week_pdf.empty,
                "purchase" in set(next_week_pdf.event_name),
                spend,
            )
        )
    players_df = load_scoring_players(spark, data_dir)
    assert (
        tuples(players_df, "user_id", "churned", "purchased", "actual_spend")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "outcome", "least_area"),
    [
        (week_ahead.churn_prediction, week_ahead.CHURN, 0.72),
        (week_ahead.purchase_propensity, week_ahead.BUYING, 0.78),
        (week_ahead.player_spend_forecast, week_ahead.SPENDING, 0.78),
    ],
    ids=["churn", "buying", "spending"],
)
def test_forecast_beats_constant_baseline(
    spark, large_dir, tmp_path, query, outcome, least_area
):
    result = query(spark, large_dir, str(tmp_path)).toArrow()
    scored_pdf = result.to_pandas()
    predicted = scored_pdf[outcome.predicted]
    actual = scored_pdf[outcome.actual].astype(float)
    is_positive = actual > 0
    auc = (predicted.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    mse = ((predicted - actual) ** 2).mean()
    assert predicted.between(0, outcome.maximum).all()
    assert auc >= least_area
    assert mse < actual.var(ddof=0)

    metrics = load_quality_metrics(tmp_path)
    assert metrics["area_under_roc"] == pytest.approx(auc, 1e-2)
    assert metrics["squared_error"] == pytest.approx(mse)
    [model_dir] = tmp_path.glob("models/*/*/model")
    players_df = load_scoring_players(spark, large_dir)
    model = GeneralizedLinearRegressionModel.load(str(model_dir))
    assert_same_table(
        week_ahead.predict_outcome(model, players_df, outcome).toArrow(), result
    )


def test_churn_probability_is_one_half_with_insufficient_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, game_events=[make_event()])
    scored_df = week_ahead.churn_prediction(spark, data_dir, as_of=date(2026, 3, 17))
    assert tuples(scored_df) == [("u1", pytest.approx(0.5), True)]


@pytest.mark.parametrize(
    ("query", "as_of", "learned"),
    [
        (week_ahead.churn_prediction, date(2026, 3, 9), slice(0, 2)),
        (week_ahead.player_spend_forecast, date(2026, 3, 9), slice(0, 2)),
        (traffic_forecast.hourly_traffic_forecast, date(2026, 3, 9), slice(0, 3)),
        (recommendations.item_recommendations, date(2026, 3, 2), slice(0, 4)),
    ],
    ids=["churn", "spending", "traffic", "recommendations"],
)
def test_future_events_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, query, as_of, learned
):
    cutoff_filters = [("event_timestamp", "<", datetime.combine(as_of, time(), UTC))]
    truncated_dir = write_tables(
        tmp_path,
        game_events=pq.read_table(
            f"{sample_dir}/game_events.parquet", filters=cutoff_filters
        ).to_pylist(),
        shop_catalog=pq.read_table(f"{sample_dir}/shop_catalog.parquet").to_pylist(),
    )
    full_result, truncated_result = (
        query(spark, path).toArrow() for path in (sample_dir, truncated_dir)
    )
    columns = full_result.column_names[learned]
    assert_same_table(full_result.select(columns), truncated_result.select(columns))


@pytest.fixture(scope="module")
def ten_week_histories(tmp_path_factory):
    """Write two histories that differ only in the oldest of the ten weeks before the scoring date."""

    def generate_week(week_index, seed):
        rng = random.Random(seed)
        for _ in range(150):
            event_time = at(
                weeks=-1 - week_index, days=rng.randrange(7), hours=rng.randrange(3)
            )
            fields = {"time": event_time, "user_id": f"p{rng.randrange(60)}"}
            yield purchase(5, **fields) if rng.random() < 0.3 else make_event(**fields)

    recent_events = [
        row for week_index in range(10) for row in generate_week(week_index, week_index)
    ]
    return [
        write_tables(
            tmp_path_factory.mktemp("history"),
            game_events=[*generate_week(10, seed), *recent_events],
        )
        for seed in (10, 11)
    ]


@pytest.mark.parametrize(
    "query",
    [
        week_ahead.churn_prediction,
        week_ahead.purchase_propensity,
        week_ahead.player_spend_forecast,
        traffic_forecast.hourly_traffic_forecast,
    ],
)
def test_oldest_week_affects_forecast(spark, ten_week_histories, query):
    forecast_a, forecast_b = (tuples(query(spark, path)) for path in ten_week_histories)
    assert (
        max(abs(a[-2] - b[-2]) for a, b in zip(forecast_a, forecast_b, strict=True))
        > 1e-4
    )


def load_player_items(data_dir):
    """Return each player's catalog items, split by whether they were first bought before the split date."""
    purchases_pdf = select(
        """
        SELECT user_id, item_id, min(event_date) < DATE '2026-03-02' AS is_early
        FROM valid JOIN shop_catalog USING (item_id) WHERE event_name = 'purchase' GROUP BY ALL
        """,
        data_dir,
    ).to_pandas()
    splits = (
        purchases_pdf[purchases_pdf.is_early],
        purchases_pdf[~purchases_pdf.is_early],
    )
    return [split.groupby("user_id").item_id.agg(set).to_dict() for split in splits]


def test_recommends_top_three_unowned_items_per_buyer(spark, data_dir):
    owned_items, _ = load_player_items(data_dir)
    catalog = set(
        select("SELECT item_id FROM shop_catalog", data_dir)["item_id"].to_pylist()
    )
    recs_by_user = {user: [] for user in owned_items}
    for user, *rec in tuples(recommendations.item_recommendations(spark, data_dir)):
        recs_by_user[user].append(rec)
    for user, recs in recs_by_user.items():
        unowned_items = catalog - owned_items[user]
        scores = [score for _, _, score in recs]
        assert [rank for rank, _, _ in recs] == [1, 2, 3][: len(unowned_items)]
        assert len({item for _, item, _ in recs} & unowned_items) == len(recs)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    owned_items, holdout_items = load_player_items(large_dir)
    owner_counts = Counter(item for items in owned_items.values() for item in items)
    popular_items = sorted(owner_counts, key=lambda item: (-owner_counts[item], item))
    baseline_hits = sum(
        not holdout_items.get(user, set()).isdisjoint(
            [item for item in popular_items if item not in items][:3]
        )
        for user, items in owned_items.items()
    )
    recs_df = recommendations.item_recommendations(spark, large_dir, str(tmp_path))
    hits = {
        user
        for user, _, item, _ in tuples(recs_df)
        if item in holdout_items.get(user, ())
    }
    assert len(hits) >= 1.2 * baseline_hits
    assert load_quality_metrics(tmp_path) == {
        "hits": len(hits),
        "most_owned_hits": baseline_hits,
    }


def test_traffic_forecast_beats_seasonal_naive_baseline(spark, large_dir, tmp_path):
    events_pdf = load_valid_events(large_dir)
    hourly_counts = Counter(
        zip(
            events_pdf.platform,
            events_pdf.event_timestamp.dt.floor("h").dt.tz_localize(UTC),
        )
    )
    forecast = tuples(
        traffic_forecast.hourly_traffic_forecast(spark, large_dir, str(tmp_path))
    )
    hours = pd.date_range(SCORING_TIME, periods=168, freq="h", tz=UTC)
    assert [(platform, hour, actual) for platform, hour, _, actual in forecast] == [
        (platform, hour, hourly_counts[platform, hour])
        for platform in traffic_forecast.PLATFORMS
        for hour in hours
    ]
    error = sum(abs(predicted - actual) for _, _, predicted, actual in forecast)
    baseline_error = sum(
        abs(hourly_counts[name, hour - WEEK] - actual)
        for name, hour, _, actual in forecast
    )
    assert min(predicted for _, _, predicted, _ in forecast) >= 0
    assert error <= 0.95 * baseline_error
    assert list(load_quality_metrics(tmp_path).values()) == pytest.approx(
        [error, baseline_error]
    )


def test_traffic_forecast_is_robust_to_isolated_spike_and_outage(spark):
    hourly_counts = {hour: 100 for hour in range(-4 * 168, 0)} | {-5: 10**9, -200: 1}
    counts_pdf = pd.DataFrame(
        {
            "platform": "ios",
            "hour": hourly_counts.keys(),
            "events": hourly_counts.values(),
        }
    )
    forecast_df = traffic_forecast.forecast_week(
        spark.createDataFrame(counts_pdf), ["ios"]
    )
    assert (
        tuples(forecast_df, "predicted_events")
        == [(pytest.approx(100, rel=0.15),)] * 168
    )


def test_flags_only_the_bot_account(spark):
    rng = random.Random(0)

    def generate_attempts(user, num_attempts, active_hours, duration_fn, win_rate):
        for i in range(num_attempts):
            start = at(days=i // 24, hours=i % active_hours, minutes=i % 24 * 2)
            account = {"user_id": user, "session_id": f"{user}-{i}"}
            yield make_event("level_start", start, **account)
            if rng.random() < win_rate:
                yield make_event(
                    "level_complete",
                    start + pd.Timedelta(seconds=duration_fn()),
                    **account,
                )

    def sample_human_duration():
        return rng.randrange(5, 90)

    events = [
        *generate_attempts("bot", 96, 24, lambda: 8, 1.0),
        *generate_attempts("lucky beginner", 2, 1, lambda: 8, 1.0),
        *generate_attempts("shared by experts", 96, 24, sample_human_duration, 1.0),
        *generate_attempts("regular", 96, 3, sample_human_duration, 0.6),
        make_event("ad_impression", user_id="passer-by", session_id=None),
    ]
    scored = sorted(
        collect_dicts(accounts.score_bots(make_df(spark, events))),
        key=lambda r: -r["bot_score"],
    )
    assert [row["user_id"] for row in scored if row["suspected"]] == ["bot"]
    assert [row["user_id"] for row in scored[-2:]] == ["regular", "passer-by"]
    assert all(0 <= row["bot_score"] <= 1 for row in scored)


def test_flags_bots_with_instant_wins_or_one_session_per_event(spark):
    def generate_wins(user, duration_seconds, session_id_fn):
        for i in range(500):
            for name, offset in (
                ("level_start", 0),
                ("level_complete", duration_seconds),
            ):
                account = {"user_id": user, "session_id": session_id_fn(i, name)}
                yield make_event(name, at(20 * i + offset), level=i % 50, **account)

    # So many people share this account that every second has several starts and wins.
    shared_account_events = [
        make_event(
            name, at(second), user_id="guest", session_id=f"{name}-{second}-{player}"
        )
        for second in range(300)
        for name, num_players in (("level_start", 3), ("level_complete", 2))
        for player in range(num_players)
    ]
    bot_events = [
        *generate_wins("instant", 0, lambda *_: "s"),
        *generate_wins("restless", 8, lambda *key: str(key)),
    ]
    scored_df = accounts.score_bots(make_df(spark, bot_events + shared_account_events))
    assert tuples(scored_df.where("suspected"), "user_id") == [
        ("instant",),
        ("restless",),
    ]


def test_bot_flags_agree_with_moderator_reviews(spark, large_dir):
    scored = sorted(
        collect_dicts(accounts.bot_detection(spark, large_dir)),
        key=lambda row: -row["events"],
    )
    reviews = select(
        """
        SELECT user_id, arg_max(verdict, review_id) = 'bot' AS is_bot
        FROM account_reviews WHERE verdict IN ('bot', 'human') GROUP BY user_id
        """,
        large_dir,
    )
    is_bot = dict(zip(*reviews.to_pydict().values()))
    reviewed = [row for row in scored if row["user_id"] in is_bot]
    assert (
        np.mean([is_bot[row["user_id"]] for row in reviewed if row["suspected"]]) >= 0.8
    )
    assert not scored[0]["suspected"]


def test_every_account_is_scored_on_all_its_events(spark, data_dir):
    scored_df = accounts.bot_detection(spark, data_dir)
    event_counts = load_valid_events(data_dir).user_id.value_counts()
    assert tuples(
        scored_df.where("bot_score BETWEEN 0 AND 1"), "user_id", "events"
    ) == sorted(event_counts.items())
