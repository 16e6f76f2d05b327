"""Tests for message routing and the format of each route's output."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from questlens import schemas
from questlens.functions.times import parse_utc_datetime
from questlens.operators.events import dead_letter_records
from questlens.operators.revenue import revenue_rows
from questlens.plans.ingest.jobs import dead_letter_job, raw_events_job
from questlens.plans.specs import load_spec_sql
from questlens.sources.topics import (
    FolderBroker,
    KafkaBroker,
    from_kafka_records,
    to_kafka_records,
)
from questlens.streaming import routes
from tests.builders import (
    NOON,
    at,
    collect_dicts,
    make_event,
    make_df,
    messages,
    purchase,
    tuples,
    write_tables,
)
from tests.compare import assert_matches_sql

ESCAPED_PURCHASE = messages([purchase()])[0]["payload"].replace(
    "purchase", r"p\u0075rchase"
)

# Each case is (message, raw row count, session metrics event count, revenue, error reason).
CASES = {
    "valid": (purchase(), 1, 1, "4.99", None),
    "escaped name": (ESCAPED_PURCHASE, 1, 1, "4.99", None),
    "empty object": ({}, 0, 0, None, "missing_user_id"),
    "no object": ("[]", 0, 0, None, None),
    "no user or platform": (
        purchase(user_id=None, platform=None),
        0,
        0,
        None,
        "missing_user_id",
    ),
    "bad time and no platform": (
        purchase(event_timestamp="yesterday", platform=None),
        0,
        0,
        None,
        "missing_platform",
    ),
    "one space as user": (purchase(user_id=" "), 1, 1, "4.99", None),
    "empty name": (purchase(event_name=""), 0, 1, None, "missing_event_name"),
    "at the cutoff": (
        purchase(time=parse_utc_datetime("2020-01-01")),
        0,
        0,
        None,
        "invalid_timestamp",
    ),
    "just after the cutoff": (
        purchase(time=parse_utc_datetime("2020-01-01 00:00:00.001")),
        1,
        1,
        "4.99",
        None,
    ),
    "no time": (purchase(time=None), 0, 0, None, None),
    "no value": (purchase(None), 1, 1, None, None),
    "object as value": (purchase({"amount": 1}), 1, 1, None, None),
    "junk as value": (purchase("abc"), 1, 1, "0", None),
}


def topic(spark, *records):
    return make_df(spark, messages(records), schemas.MESSAGE)


@pytest.mark.parametrize("case", CASES)
def test_message_is_routed_to_expected_outputs(spark, case):
    record, raw_count, metrics_count, revenue, reason = CASES[case]
    messages_df = topic(spark, record)
    assert routes.RAW_EVENTS.records(messages_df).count() == raw_count
    assert routes.SESSION_METRICS.records(messages_df).count() == metrics_count
    actual_revenue = tuples(
        revenue_rows(routes.PLAYER_REVENUE.records(messages_df)), "total_revenue_usd"
    )
    assert actual_revenue == ([(Decimal(revenue),)] if revenue else [])
    actual_reasons = tuples(routes.DEAD_LETTER.records(messages_df), "error_reason")
    assert actual_reasons == ([(reason,)] if reason else [])


def test_route_options_keep_identity_and_dead_letter_missing_timestamps_with_payload(
    spark,
):
    raw_route = routes.build_raw_events_route(keep_identity=True)
    dead_letter_route = routes.build_dead_letter_route(strict=True, keep_message=True)
    no_timestamp_payload = (
        '{"user_id": "u1", "event_name": "purchase", "platform": "web"}'
    )
    messages_df = topic(spark, make_event(), no_timestamp_payload)
    assert tuples(raw_route.records(messages_df), "username", "device_model") == [
        ("ann", "phone")
    ]
    assert tuples(dead_letter_route.records(messages_df).drop("received_at")) == [
        (no_timestamp_payload, "invalid_timestamp", 1, 0)
    ]


def test_session_metrics_exclude_events_beyond_max_clock_lead(spark):
    messages_df = topic(
        spark, *[make_event(time=at(lead), arrived_at=NOON) for lead in (-900, 60, 61)]
    )
    metrics_df = routes.build_session_metrics_route(max_clock_lead=60).records(
        messages_df
    )
    assert tuples(metrics_df, "event_count") == [(1,), (1,)]


def test_dead_letter_event_summary_is_not_escaped(spark):
    rejected_df = make_df(spark, [make_event(user_id='"q" %s', platform=None)])
    summary = '{"user_id":""q" %s","event_name":"level_start","platform":""}'
    assert tuples(dead_letter_records(rejected_df, now=lit(NOON))) == [
        ("2026-03-16 12:00:00", summary, "missing_platform", -1, -1)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_dead_letter_job_sets_received_at_to_current_utc_time(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    started_at = datetime.now(UTC).replace(microsecond=0)
    dead_letters_df = dead_letter_job(spark, data_dir)
    assert_matches_sql(
        dead_letters_df.drop("received_at"),
        load_spec_sql("unstamped_dead_letters"),
        data_dir,
    )
    [(received_at,)] = tuples(dead_letters_df.select("received_at").distinct())
    assert started_at <= parse_utc_datetime(received_at) <= datetime.now(UTC)


def test_raw_events_job_serializes_nulls_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", event_messages=messages([make_event(country=None)])
    )
    for _ in range(2):
        raw_events_job(spark, data_dir, str(tmp_path))
    [message] = collect_dicts(
        FolderBroker(f"{tmp_path}/topics").read(spark, routes.RAW_EVENTS.topic)
    )
    assert json.loads(message["payload"]) == {
        "event_timestamp": "2026-03-16 12:00:00",
        "event_name": "level_start",
        "user_id": "u1",
        "session_id": "s1",
        "platform": "ios",
        "country": None,
        "game_version": "1.0.0",
        "level": 1,
        "event_params": "{}",
    }


def test_raw_events_job_reads_files_appended_to_input_directory(spark, tmp_path):
    input_dir = f"{tmp_path}/event_messages.parquet"
    for user_id in ("a", "b"):
        topic(spark, make_event(user_id=user_id)).write.parquet(
            input_dir, mode="append"
        )
        published_df = raw_events_job(spark, f"file://{tmp_path}/", f"{tmp_path}/out")
    assert tuples(published_df, "user_id") == [("a",), ("b",)]


def test_kafka_consumers_use_unique_groups_and_start_at_earliest_offset():
    broker = KafkaBroker(
        "broker.example:9092", 5000, {"kafka.security.protocol": "SSL"}
    )
    consumers = [
        name for route in routes.ROUTES for name in (route.job_name, route.loader_name)
    ]
    reader_options = [
        broker.reader_options(routes.EVENT_TOPIC, name) for name in consumers
    ]
    assert len({options["kafka.group.id"] for options in reader_options}) == 8
    assert {
        (options["startingOffsets"], options["maxOffsetsPerTrigger"])
        for options in reader_options
    } == {("earliest", "5000")}
    assert broker.writer_options("out") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "out",
        "kafka.security.protocol": "SSL",
    }


def test_kafka_records_convert_to_and_from_messages(spark):
    record_schema = schemas.build_schema(
        value=schemas.BINARY,
        partition=schemas.INT,
        offset=schemas.BIGINT,
        timestamp=schemas.TIMESTAMP,
    )
    records = [
        {"value": value, "partition": 3, "offset": offset, "timestamp": NOON}
        for offset, value in enumerate([b"{}", b"\xff", None])
    ]
    messages_df = from_kafka_records(make_df(spark, records, record_schema))
    assert messages_df.schema == schemas.MESSAGE
    assert tuples(messages_df) == [
        (0, 3, NOON, "{}"),
        (1, 3, NOON, "\ufffd"),
        (2, 3, NOON, None),
    ]
    kafka_df = to_kafka_records(
        messages_df.filter("topic_offset = 2").select("topic_offset", "payload")
    )
    assert collect_dicts(kafka_df) == [{"value": '{"topic_offset":2,"payload":null}'}]
