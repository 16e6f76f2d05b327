"""Test live views across batches and restarts: late events, batch replay and state eviction."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from questlens import schemas
from questlens.plans.specs import load_spec_sql
from questlens.sources.tables import Table
from questlens.streaming import (
    corrections,
    deduplication,
    leaderboard,
    lookback,
    players,
    windows,
)
from questlens.streaming.catalog import LIVE_VIEWS
from questlens.streaming.runner import Runner
from tests.awkward import generate_edge_case_tables
from tests.builders import Inbox, at, make_event, make_df, messages, purchase, tuples
from tests.compare import assert_matches_sql


class StreamFeeder:
    """Feeds a view one input batch at a time, restarting its streaming query for each."""

    def __init__(self, spark, base_dir, view):
        self.view = view
        self.inbox = Inbox(spark, base_dir / "inbox")
        self.runner = Runner(spark, f"{base_dir}/checkpoints")
        self.table = Table(spark, view.table, f"{base_dir}/tables")
        self.state_rows = None

    def deliver(self, *records, view=None):
        view = view or self.view
        self.inbox.deliver(messages(records))
        writer = view.writer(view.decode(self.inbox.stream), self.table.root)
        query = self.runner.run(view.name, writer)
        self.state_rows = sum(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )

    def deliver_and_crash(self, *records):
        """Fail after the batch is written, so that the next run replays it first."""

        def raise_connection_error(table, batch_df, batch_label):
            raise OSError("lost the connection")

        with pytest.raises(StreamingQueryException, match="lost the connection"):
            self.deliver(
                *records, view=replace(self.view, after_batch=raise_connection_error)
            )

    def rows(self, *columns):
        return tuples(self.table.records(), *columns)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamFeeder, spark, tmp_path)


def test_deduplicates_across_restarts_and_evicts_expired_state(feed):
    view = feed(deduplication.DISTINCT_EVENTS)
    first_batch = [
        make_event(),
        make_event(),
        make_event(country=None),
        make_event(country=""),
    ]
    view.deliver_and_crash(*first_batch)
    view.deliver(*first_batch, make_event(arrived_at=at(days=2)))
    assert view.rows("country") == [(None,), ("",), ("US",)]

    late_event = make_event(time=at(days=-400), country="DE", arrived_at=at(days=30))
    view.deliver(late_event)
    assert view.state_rows == 1
    view.deliver(*first_batch)
    assert view.rows("country") == [(None,), ("",), ("DE",), ("US",)]


def test_late_events_update_their_event_time_window(feed):
    view = feed(corrections.CORRECTED_METRICS)
    view.deliver(make_event(), make_event(time=at(days=9)))
    view.deliver_and_crash(
        make_event(time=at(5)), make_event(user_id="u2", session_id=None)
    )
    view.deliver(make_event(user_id="u2", session_id=""))
    assert view.rows(
        "window_start", "event_count", "unique_users", "unique_sessions"
    ) == [
        (at(0), 4, 2, 2),
        (at(days=9), 1, 1, 1),
    ]


@pytest.mark.parametrize("named_minutes", [0, 10])
def test_corrections_are_stateless_and_recount_affected_minutes(
    feed, monkeypatch, named_minutes
):
    monkeypatch.setattr(corrections, "_MAX_NAMED_MINUTES", named_minutes)
    change_counts = []

    def recount_spy(table, batch_df, batch_label):
        changes_df = corrections.recount_minutes(table, batch_df, batch_label)
        change_counts.append(changes_df.count())
        return changes_df

    view = feed(replace(corrections.CORRECTED_METRICS, before_batch=recount_spy))
    view.deliver(*[make_event(time=at(minutes=minute)) for minute in range(5)])
    view.deliver(make_event(user_id="late"))
    assert view.rows("unique_users") == [(1,)] * 4 + [(2,)]
    assert (change_counts, view.state_rows) == ([5, 1], 0)


@pytest.mark.parametrize(
    "view",
    [view for view in LIVE_VIEWS.values() if view.trusts_clocks],
    ids=lambda view: view.name,
)
def test_clock_guard_keeps_on_time_events_after_future_timestamps(feed, view):
    view = feed(view.with_clock_guard(60))
    clock_skew = {"time": at(days=30), "arrived_at": at(0)}
    view.deliver(purchase(**clock_skew), make_event(**clock_skew))
    on_time = [
        make_event(),
        make_event("level_complete", at(5)),
        *[purchase(value) for value in range(4)],
    ]
    view.deliver(*on_time, make_event(time=at(minutes=40), user_id="u2"))
    assert view.rows() != []


def test_estimated_metrics_window_uses_one_state_row_and_is_written_once(feed):
    view = feed(windows.ESTIMATED_METRICS)
    view.deliver(*[make_event(user_id=f"p{i}") for i in range(50)])
    assert (view.rows(), view.state_rows) == ([], 1)
    view.deliver(make_event(user_id="p0"), make_event(time=at(65)))
    view.deliver(make_event(user_id="late"))
    assert view.rows("event_count", "approx_users", "approx_sessions") == [(51, 50, 1)]


def test_sliding_revenue_counts_distinct_payers_and_evicts_old_windows(feed):
    view = feed(windows.SLIDING_REVENUE)
    view.deliver(purchase(1))
    view.deliver(purchase(2, at(minutes=5)), purchase(4, at(1), user_id="u2"))
    assert view.rows("window_start", "purchases", "revenue", "payers") == [
        (at(minutes=-10), 2, 5, 2),
        (at(minutes=-5), 3, 7, 2),
        (at(minutes=0), 3, 7, 2),
        (at(minutes=5), 1, 2, 1),
    ]
    view.deliver(purchase(1, at(hours=5)))
    assert view.state_rows == 6


def test_alert_tracks_running_reject_rate(feed):
    view = feed(windows.REJECT_RATES)
    view.deliver(make_event(), "junk")
    assert view.rows("messages", "bad_messages", "alert") == [(2, 1, True)]
    view.deliver(*[make_event()] * 8, make_event(time=at(hours=5)))
    assert view.rows("messages", "bad_messages", "alert") == [
        (1, 0, False),
        (10, 1, False),
    ]
    assert view.state_rows == 1


def test_session_stays_open_across_restarts_and_closes_once(feed):
    view = feed(players.PLAY_SESSIONS)
    view.deliver(make_event())
    view.deliver(
        purchase(time=at(minutes=30)),
        make_event(time=at(4.999, minutes=60), user_id="u2"),
    )
    assert view.rows() == []
    view.deliver(make_event(time=at(5, minutes=60), user_id="u2"))
    assert view.rows() == [("u1", at(0), at(minutes=30), 2, 0, 1)]
    assert view.state_rows == 1


def test_completion_matches_latest_start_regardless_of_arrival_order(feed):
    view = feed(lookback.LEVEL_ATTEMPTS)
    view.deliver(
        make_event("level_complete", at(minutes=30)), make_event(time=at(-0.001))
    )
    assert view.rows() == []
    view.deliver(make_event(time=at(0)))
    assert view.rows("duration_ms") == [(1_800_000,)]
    view.deliver(make_event(time=at(minutes=29)), make_event(time=at(hours=9)))
    assert view.rows("duration_ms") == [(60_000,)]
    assert view.state_rows == 2


def test_purchase_burst_spans_batches_and_ignores_duplicates(feed):
    view = feed(lookback.PURCHASE_BURSTS)
    view.deliver(
        purchase(1, at(30)),
        purchase(1, at(50)),
        purchase(1, at(90)),
        purchase(2, at(90)),
    )
    view.deliver(purchase(1, at(50), session_id="resent"))
    assert view.rows() == []
    view.deliver(purchase(1, at(30.001)), purchase(1, at(hours=9)))
    assert view.rows() == [("u1", at(90), at(30.001), 4)]
    assert view.state_rows == 2


def test_older_event_does_not_overwrite_newer_profile_values(feed):
    view = feed(players.PLAYER_PROFILES)
    view.deliver_and_crash(
        make_event(time=at(10), username="new", country="", level=None)
    )
    view.deliver(make_event(time=at(0), username="old", country="DE", level=3))
    assert view.rows() == [("u1", at(0), at(10), 2, "new", "ios", "DE", "1.0.0", 3)]


def test_refund_promotes_eleventh_player_to_leaderboard(spark, feed):
    view = feed(leaderboard.DAILY_SPENDING)
    leaderboard_table = Table(spark, leaderboard.DAILY_LEADERBOARD, view.table.root)

    def make_spend_record(user, amount, days=0):
        return {
            "event_timestamp": at(days=days),
            "user_id": user,
            "revenue_usd": str(amount),
        }

    def read_leaderboard(days=0):
        rankings = tuples(
            leaderboard_table.read([at(days=days).date()]),
            "place",
            "user_id",
            "revenue",
        )
        return [(user, revenue) for _, user, revenue in rankings]

    view.deliver(*[make_spend_record(f"p{amount}", amount) for amount in range(1, 12)])
    assert read_leaderboard() == [(f"p{amount}", amount) for amount in range(11, 1, -1)]
    view.deliver_and_crash(make_spend_record("p11", -20))
    view.deliver(make_spend_record("p1", 5, days=1))
    assert read_leaderboard() == [(f"p{amount}", amount) for amount in range(10, 0, -1)]
    assert read_leaderboard(days=1) == [("p1", 5)]


def test_leaderboard_stays_exact_with_few_rescans_of_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(leaderboard, "_CONTENDERS", 12)
    spec = leaderboard.DAILY_SPENDING.table
    rng = random.Random(0)
    totals_table = Table(spark, spec, str(tmp_path))
    leaderboard_table = Table(spark, leaderboard.DAILY_LEADERBOARD, str(tmp_path))
    expected = Counter()
    rescans = []
    read_stored = totals_table.read_stored

    def record_rescan(dates):
        rescans.append(batch_id)
        return read_stored(dates)

    def make_small_deltas():
        return {f"p{rng.randrange(40):02}": rng.randrange(-3, 4) for _ in range(9)}

    monkeypatch.setattr(totals_table, "read_stored", record_rescan)
    batches = [{f"p{rank:02}": 10 * rank for rank in range(30)}]
    batches += [make_small_deltas() for _ in range(3)]
    batches += [{"p05": 145}, {"new": 9 * 10**13}, {"new": 9 * 10**13}]
    batches += [{f"p{rank}": -500 for rank in range(25, 30)}]
    for batch_id, amounts in enumerate(batches):
        values = [(at(0).date(), *entry, 1) for entry in amounts.items()]
        rows = [dict(zip(spec.schema.names, row)) for row in values]
        spending_df = make_df(spark, rows, spec.schema)
        batch_label = f"stream.{batch_id}"
        totals_table.append_batch(spending_df, batch_label)
        for _ in range(2):
            leaderboard.refresh_board(totals_table, spending_df, batch_label)
        expected.update(amounts)
        top_users = sorted(expected, key=lambda user: (-expected[user], user))[:10]
        assert tuples(leaderboard_table.read(), "place", "user_id", "revenue") == [
            (place, user, expected[user] if expected[user] < 10**14 else None)
            for place, user in enumerate(top_users, 1)
        ]
    assert not {0, 1, 2, 3, 6} & set(rescans)


@pytest.mark.parametrize(
    ("view", "spec"),
    [
        (lookback.LEVEL_ATTEMPTS, "stream_level_attempts"),
        (lookback.PURCHASE_BURSTS, "stream_purchase_bursts"),
    ],
    ids=["level_attempts", "purchase_bursts"],
)
def test_lookback_results_are_independent_of_batching(
    spark, awkward_dir, tmp_path, view, spec
):
    late_tolerant_view = view.with_lateness("3000 days")
    events = generate_edge_case_tables()["game_events"]
    random.Random(0).shuffle(events)
    inbox = Inbox(spark, tmp_path / "inbox", schemas.EVENT_HISTORY)
    for offset in range(3):
        inbox.deliver(events[offset::3])
        Runner(spark, str(tmp_path)).run(
            "view", late_tolerant_view.writer(inbox.stream, str(tmp_path))
        )
    result_df = Table(spark, view.table, str(tmp_path)).records()
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, load_spec_sql(spec), awkward_dir)
