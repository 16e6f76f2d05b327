"""Tests for the CLI and work directory resolution."""

from types import SimpleNamespace

import pytest

from questlens import cli, workspace
from questlens.sources.json_lines import read_json_lines
from tests.builders import Inbox, make_event, messages, purchase, tuples


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_serve_compact_and_report(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    output_args = ("--output", tmp_path / "out")
    input_dir.mkdir()
    for amount in (2, 3):
        lines = [
            msg["payload"]
            for msg in messages([purchase(amount), make_event(platform=None)])
        ]
        (input_dir / f"{amount}.json").write_text("\n".join(lines))
        stdout = run(
            "serve",
            *output_args,
            "--json",
            input_dir,
            "--once",
            "--view",
            "daily_spending",
        )
        assert stdout.count(": finished") == 9

    assert len(run("compact", "player_revenue", *output_args).splitlines()) == 2
    run("report", "top-players", *output_args, "--save", tmp_path / "top")
    assert tuples(spark.read.parquet(f"{tmp_path}/top")) == [("u1", "ann", 5, 2)]
    assert "missing_platform" in run("report", "dead-letters", *output_args)
    assert "5.0000" in run(
        "read", "daily_board", *output_args, "--partition", "2026-03-16"
    )
    assert "|2 " in run("sql", "SELECT count(*) FROM raw_events", *output_args)
    assert read_json_lines(spark, str(input_dir)).count() == 4


def test_serve_single_job_and_query_live_tables(spark, run, tmp_path):
    path_args = ("--output", tmp_path / "out", "--topics", tmp_path / "the topics")
    Inbox(spark, tmp_path / "the topics" / "game_events").deliver(
        messages([purchase(2), make_event()])
    )
    stdout = run(
        "serve", *path_args, "--once", "--job", "raw_events", "--view", "event_history"
    )
    assert stdout.count(": finished") == 3

    def run_and_load(*args):
        run(*args, "--save", tmp_path / args[0])
        return spark.read.parquet(str(tmp_path / args[0]))

    assert dict(tuples(run_and_load("lag", *path_args), "job", "lag_messages")) == {
        "raw_events": 0,
        "session_metrics": 2,
        "player_revenue": 2,
        "dead_letter": 2,
    }
    assert tuples(
        run_and_load("query", "daily_monetization", "--data", path_args[1]), "revenue"
    ) == [(2,)]
    daily_df = run_and_load(
        "countries", *path_args[:2], "--date", "2026-03-16", "--country", "US"
    )
    assert tuples(daily_df, "events", "players") == [(2, 1)]


def test_queries_are_listed_and_run_by_name(run, awkward_dir):
    assert "active_players: Daily, weekly and monthly" in run("list")
    assert "stickiness" in run("query", "active_players", "--data", awkward_dir)
    with pytest.raises(SystemExit, match="takes no --as-of"):
        run("query", "active_players", "--data", awkward_dir, "--as-of", "2026-03-01")


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_work_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session("yarn", "hdfs:///shared/")
    first, second = (workspace.new_work_path(cluster_session, "step") for _ in range(2))
    assert first != second
    assert first.startswith("hdfs:///shared/questlens/step-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_work_path(make_fake_session(master, None), "step")
