"""Tests for streaming jobs and loaders across micro-batches, restarts, crashes and failures."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.streaming import DataStreamWriter

from questlens import schemas
from questlens.plans.ingest.loads import load_player_revenue
from questlens.plans.ingest.recovery import load_and_crash
from questlens.plans.ingest.service import live_broker_jobs, run_all_jobs
from questlens.sources.topics import FolderBroker, KafkaBroker
from questlens.sources.warehouse import Warehouse
from questlens.streaming import routes
from questlens.streaming.runner import Runner
from questlens.streaming.service import IngestService
from tests.builders import Inbox, at, make_event, make_df, messages, purchase, tuples
from tests.kafka_stand_in import FakeKafkaDataSource


@pytest.fixture
def broker(tmp_path):
    return FolderBroker(f"{tmp_path}/topics")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "topics" / routes.EVENT_TOPIC)


@pytest.fixture
def runner(spark, tmp_path):
    return Runner(spark, f"{tmp_path}/checkpoints")


@pytest.fixture
def tables(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/tables").create()


@pytest.fixture
def service(spark, broker, tmp_path):
    return IngestService.on_broker(
        spark, broker, f"{tmp_path}/tables", f"{tmp_path}/checkpoints"
    )


def test_minute_window_is_emitted_once_and_drops_late_events(
    spark, broker, inbox, runner
):
    route = routes.SESSION_METRICS

    def process_events(*events):
        inbox.deliver(messages(events))
        query = runner.run(route.job_name, route.job(inbox.stream, broker))
        columns = ("window_start", "event_count", "unique_users", "unique_sessions")
        num_state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return (
            tuples(route.rows(broker.read(spark, route.topic)), *columns),
            num_state_rows,
        )

    invalid_future_event = make_event(time=at(days=1), user_id="")
    assert process_events(
        make_event(time=at(10)), make_event(time=at(64.999)), invalid_future_event
    ) == (
        [],
        4,
    )
    closed_windows = [(at(0), 3, 2, 1)]
    on_time_events = [
        make_event(time=at(59)),
        make_event(time=at(1), user_id="u2", session_id=None),
    ]
    assert process_events(*on_time_events, make_event(time=at(65))) == (
        closed_windows,
        2,
    )
    assert process_events(make_event(time=at(20), user_id="late")) == (
        closed_windows,
        2,
    )


def test_catch_up_reports_stream_statuses_and_is_idempotent(service, inbox, tables):
    inbox.deliver(
        messages(
            [purchase(), make_event(time=at(120)), make_event(event_name=""), "junk"]
        )
    )
    statuses = service.catch_up()
    assert len({status.name for status in statuses}) == 8
    assert {(status.state, status.error) for status in statuses} == {("finished", None)}
    assert dict(tuples(tables.event_counts())) == {
        "raw_events": 2,
        "session_metrics": 2,
        "player_revenue": 1,
        "dead_letter_events": 1,
    }
    files_before = [sorted(table.read().inputFiles()) for table in tables]
    assert {status.input_rows for status in service.catch_up()} == {0}
    assert [sorted(table.read().inputFiles()) for table in tables] == files_before

    inbox.deliver(messages([make_event()]))
    streams_with_late_rows = [
        status.name for status in service.catch_up() if status.late_rows
    ]
    assert streams_with_late_rows == [routes.SESSION_METRICS.job_name]


def test_run_all_jobs_supports_separate_checkpoint_location(
    spark, awkward_dir, tmp_path
):
    locations = (f"{tmp_path}/output", f"{tmp_path}/progress")
    first_result = tuples(run_all_jobs(spark, awkward_dir, *locations))
    assert tuples(run_all_jobs(spark, awkward_dir, *locations)) == first_result
    assert len(list(tmp_path.glob("progress/*/commits"))) == 8


def test_single_job_failure_stops_live_service(spark, service, inbox):
    failing_route = replace(
        routes.DEAD_LETTER,
        to_records=lambda events_df: events_df.select(
            raise_error(lit("bad release")).cast("string")
        ),
    )
    inbox.deliver(messages([make_event()]))
    with pytest.raises(StreamingQueryException, match="bad release"):
        replace(service, routes=[routes.RAW_EVENTS, failing_route]).serve(
            "100 milliseconds"
        )
    assert spark.streams.active == []


def test_live_service_processes_new_messages(service, inbox, tables):
    with replace(service, routes=[routes.PLAYER_REVENUE]).live(
        "100 milliseconds"
    ) as queries:
        for expected_total in (2, 4):
            inbox.deliver(messages([purchase(2)]))
            for query in queries:
                query.processAllAvailable()
            assert tuples(tables.player_revenue.read(), "total_revenue_usd") == [
                (Decimal(expected_total),)
            ]


def test_service_runs_with_kafka_broker(spark, service, tables, tmp_path):
    spark.dataSource.register(FakeKafkaDataSource)
    input_messages = messages(
        [purchase(), make_event(time=at(120)), make_event(user_id=None)]
    )
    (tmp_path / routes.EVENT_TOPIC).write_text(
        "".join(f"{m['payload']}\n" for m in input_messages)
    )
    kafka_broker = KafkaBroker(str(tmp_path), connector=FakeKafkaDataSource.name())
    kafka_service = IngestService.on_broker(
        spark, kafka_broker, service.tables, service.checkpoints
    )
    with kafka_service.live("200 milliseconds") as queries:
        for query in queries:
            query.processAllAvailable()
    assert [table.read().count() for table in tables] == [2, 1, 1, 1]
    consumer_groups = [
        json.loads(file.read_text()) for file in tmp_path.glob("*.group")
    ]
    assert [group["startingoffsets"] for group in consumer_groups] == ["earliest"] * 8


@pytest.mark.parametrize("route", routes.ROUTES, ids=lambda route: route.name)
def test_batch_replayed_after_crash_is_stored_exactly_once(
    inbox, runner, tables, tmp_path, route
):
    record = make_event(
        window_start=at(0), window_end=at(60), event_count=1, revenue_usd="1"
    )
    table = getattr(tables, route.table.name)
    inbox.deliver(messages([record]))
    load_and_crash(runner, route, inbox.stream, table)
    assert table.read().count() == 1
    assert not (tmp_path / "checkpoints" / route.loader_name / "commits" / "0").exists()

    inbox.deliver(messages([record | {"country": "DE"}], first_offset=1))
    restarted_query = runner.run(route.loader_name, route.loader(inbox.stream, table))
    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]
    assert dict(tuples(tables.event_counts()))[route.table.name] == 2


def test_metrics_keep_latest_message_regardless_of_batch_order(inbox, runner, tables):
    route = routes.SESSION_METRICS
    table = tables.session_metrics

    def load_metrics(event_count, arrival_seconds, days=0):
        window = {"window_start": at(days=days), "window_end": at(60, days=days)}
        inbox.deliver(
            messages(
                [
                    window
                    | {"event_count": event_count, "arrived_at": at(arrival_seconds)}
                ]
            )
        )
        runner.run(route.loader_name, route.loader(inbox.stream, table))

    load_metrics(5, arrival_seconds=1, days=-1)
    previous_day_files = table.read().inputFiles()
    load_metrics(9, arrival_seconds=1)
    load_metrics(2, arrival_seconds=3)
    load_metrics(7, arrival_seconds=2)
    assert tuples(table.read(), "window_start", "event_count") == [
        (at(days=-1), 5),
        (at(0), 2),
    ]
    assert table.read([at(days=-1).date()]).inputFiles() == previous_day_files


def test_loader_rerun_does_not_duplicate_totals_or_feed(spark, awkward_dir, tmp_path):
    first_result = tuples(load_player_revenue(spark, awkward_dir, str(tmp_path)))
    assert (
        tuples(load_player_revenue(spark, awkward_dir, str(tmp_path))) == first_result
    )


def test_starting_stream_preserves_session_config(spark, broker, inbox, runner):
    conf_before = spark.conf.getAll
    runner.run("job", routes.RAW_EVENTS.job(inbox.stream, broker))
    assert spark.conf.getAll == conf_before


def test_live_broker_jobs_subscribe_and_trigger_every_minute(
    spark, broker, inbox, tmp_path, monkeypatch
):
    subscriptions, triggers = [], []
    original_subscribe = FolderBroker.subscribe
    original_trigger = DataStreamWriter.trigger

    def record_subscription(broker, spark, topic, consumer):
        subscriptions.append((topic, consumer))
        return original_subscribe(broker, spark, topic, consumer)

    def record_and_override_trigger(writer, **trigger_options):
        triggers.append(trigger_options)
        return original_trigger(writer, availableNow=True)

    monkeypatch.setattr(FolderBroker, "subscribe", record_subscription)
    monkeypatch.setattr(DataStreamWriter, "trigger", record_and_override_trigger)
    inbox.deliver(messages([purchase(), make_event(time=at(120))]))
    report_df = live_broker_jobs(spark, "unused", str(tmp_path), broker)
    assert [count for _, count in tuples(report_df, "job", "published_messages")] == [
        0,
        1,
        2,
        1,
    ]
    assert subscriptions[:4] == [
        (routes.EVENT_TOPIC, route.job_name) for route in routes.ROUTES
    ]
    assert triggers == [{"processingTime": "60 seconds"}] * 8


def test_kafka_progress_ends_at_last_committed_batch(spark, tmp_path, monkeypatch):
    # Write a synthetic checkpoint in the Kafka connector's format. Batch 1 is uncommitted.
    for log_dir, batch_id, content in [
        ("offsets", 0, 'v1\n{}\n{"game_events":{"0":2}}'),
        ("offsets", 1, 'v1\n{}\n{"game_events":{"0":3,"1":3}}'),
        ("commits", 0, "v1\n{}"),
    ]:
        (tmp_path / log_dir).mkdir(exist_ok=True)
        (tmp_path / log_dir / str(batch_id)).write_text(content)
    retained_df = make_df(
        spark, messages([make_event()] * 6, partitions=2), schemas.MESSAGE
    )
    monkeypatch.setattr(KafkaBroker, "read", lambda *_: retained_df)
    progress_df = KafkaBroker("unused").read_progress(
        spark, routes.EVENT_TOPIC, str(tmp_path)
    )
    assert tuples(
        progress_df.filter("consumed"), "topic_partition", "topic_offset"
    ) == [(0, 0), (0, 1)]
