"""Test purging, expiry and job reruns against existing tables."""

from datetime import date
from pathlib import Path

import pytest

from questlens.plans.estimates.distinct_players import approx_rolling_active_players
from questlens.plans.maintenance.expiry import expire_session_metrics
from questlens.plans.maintenance.purge import purge_banned_accounts
from questlens.sources.warehouse import Warehouse
from tests.builders import at, make_event, tuples, write_tables


def list_files(directory, pattern="**/*.parquet"):
    return sorted(Path(directory).glob(pattern))


@pytest.fixture
def metrics_dir(tmp_path):
    rows = [(at(0), 9), (at(0), 2), (at(hours=11, minutes=59), 3), (at(hours=12), 4)]
    stored_metrics = [
        {
            "insert_id": insert_id,
            "window_start": start,
            "window_end": start,
            "platform": "ios",
        }
        | {
            "event_count": 10 * users,
            "unique_users": users,
            "unique_sessions": 5 - users,
        }
        for insert_id, (start, users) in enumerate(rows)
    ]
    return write_tables(tmp_path / "in", stored_metrics=stored_metrics)


EXPIRED_ROWS = [
    ("day", at(hours=-12), None, "ios", None, 2, 50, 3, 3),
    ("minute", at(hours=12), None, "ios", None, 1, 40, 4, 1),
]


def test_expiry_drops_rolled_up_partitions_and_is_idempotent(
    spark, metrics_dir, tmp_path
):
    for _ in range(2):
        result_df = expire_session_metrics(
            spark, metrics_dir, str(tmp_path), date(2026, 3, 17)
        )
        assert tuples(result_df) == EXPIRED_ROWS
        remaining_partitions = [
            file.parts[-3] for file in list_files(tmp_path / "tables")
        ]
        assert remaining_partitions == [
            "period_date=2026-03-16",
            "window_date=2026-03-17",
        ]


def test_late_event_is_merged_into_stored_active_players(spark, tmp_path):
    first_batch = [make_event(user_id=f"p{i}") for i in range(100)]
    second_batch = [
        make_event(user_id="late"),
        make_event(time=at(days=1), user_id="p0"),
    ]
    for name, events in [
        ("first", first_batch),
        ("second", second_batch),
        ("again", second_batch),
    ]:
        data_dir = write_tables(tmp_path / name, game_events=events)
        active_players_df = approx_rolling_active_players(
            spark, data_dir, str(tmp_path)
        )
    assert tuples(active_players_df, "approx_dau", "approx_wau") == [
        (1, 101),
        (101, 101),
    ]
