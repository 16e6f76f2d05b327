"""Tests for table storage: layout, idempotent and interrupted writes, overwrites and compaction."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from questlens import schemas
from questlens.operators.events import raw_event_rows
from questlens.plans.maintenance import backfill, compaction
from questlens.plans.reports.standing import get_latest_activity
from questlens.sources import tables as stored
from questlens.sources.folders import Folder
from questlens.sources.tables import Table
from questlens.sources.warehouse import Warehouse
from tests.builders import at, make_event, make_df, purchase, tuples, write_tables


@pytest.fixture
def tables(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/a folder, with punctuation/tables")


def make_raw_rows(spark, *events):
    return raw_event_rows(make_df(spark, events))


def totals(spark, *entries):
    records = [
        dict(
            zip(
                schemas.REVENUE_TOTALS.names,
                (user_id, "", country, "ios", Decimal(amount), 1),
            )
        )
        for user_id, country, amount in entries
    ]
    return make_df(spark, records, schemas.REVENUE_TOTALS)


def revenue(table):
    return tuples(table.read(), "user_id", "country", "total_revenue_usd")


def test_table_read_fails_before_create_and_is_empty_with_schema_after(tables):
    for table in tables:
        with pytest.raises(FileNotFoundError):
            table.read()
        table.create()
    assert tables.session_metrics.records().schema == schemas.MINUTE_METRICS
    assert tables.player_revenue.read().schema == schemas.REVENUE_TOTALS
    assert {event_count for _, event_count in tuples(tables.event_counts())} == {0}


def test_table_rejects_schema_mismatch_and_invalid_label(spark, tables):
    table = tables.player_revenue
    table.create()
    table.create()
    with pytest.raises(ValueError, match="was created as"):
        Table(
            spark, replace(table.spec, schema=schemas.SHOP_CATALOG), table.root
        ).create()
    with pytest.raises(ValueError, match="label"):
        table.append(totals(spark), "2026/03/16")


def test_rows_are_partitioned_by_date_and_sorted_within_files(spark, tables):
    events = [
        make_event(name, at(-second, days=day), user_id=user_id)
        for second in range(3)
        for user_id in "ba"
        for name in ("purchase", "level_start")
        for day in (0, 1)
    ]
    tables.raw_events.append(make_raw_rows(spark, *events))
    files = sorted(Path(tables.raw_events.path).rglob("*.parquet"))
    assert [file.parts[-3] for file in files] == [
        "event_date=2026-03-16",
        "event_date=2026-03-17",
    ]
    for file in files:
        sort_keys = (
            pq.ParquetFile(file).read(list(tables.raw_events.spec.sort_by)).to_pylist()
        )
        assert len(sort_keys) == 12
        assert sort_keys == sorted(sort_keys, key=lambda key: tuple(key.values()))
    assert len(tables.raw_events.read([at(0).date()]).inputFiles()) == 1


def test_large_partition_is_written_by_multiple_tasks(spark, tables):
    single_country_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "md5(string(id))", "''", "'US'", "'ios'", "1", "1"
    )
    tables.player_revenue.replace_all(
        single_country_df.toDF(*schemas.REVENUE_TOTALS.names)
    )
    result_df = tables.player_revenue.read()
    assert result_df.count() == 300_000
    assert len(result_df.inputFiles()) >= 4


def test_append_is_idempotent_per_label(spark, tables):
    table = tables.player_revenue
    totals_df = totals(spark, ("a", "US", 2), ("a", "US", 2))
    assert [table.append(totals_df, label) for label in ("s-0", "s-0", "s-1")] == [
        True,
        False,
        True,
    ]
    assert revenue(table) == [("a", "US", 8)]


def test_decimal_overflow_reads_as_null_without_data_loss(spark, tables):
    table = tables.player_revenue
    huge_amount = 9 * 10**13
    table.append(
        totals(
            spark, ("a", "US", huge_amount), ("a", "US", huge_amount), ("b", "US", 1)
        )
    )
    assert revenue(table) == [("a", "US", None), ("b", "US", 1)]
    table.append(totals(spark, ("a", "US", -huge_amount)))
    assert revenue(table) == [("a", "US", huge_amount), ("b", "US", 1)]


def test_arbitrary_country_values_round_trip(spark, tables):
    countries = [
        "",
        "US",
        "us",
        "NA",
        "007",
        "a/b",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    tables.player_revenue.append(
        totals(spark, *[("a", country, 1) for country in countries])
    )
    assert revenue(tables.player_revenue) == [
        ("a", country, 1) for country in sorted(countries)
    ]
    assert tuples(tables.player_revenue.read(["US"]), "country") == [("US",)]


@pytest.mark.parametrize(
    "write", ["append", "replace_partitions", "replace_all", "compact"]
)
def test_interrupted_write_leaves_table_unchanged(spark, tables, monkeypatch, write):
    table = tables.player_revenue
    for amount in (1, 2):
        table.append(totals(spark, ("a", "US", amount)))

    def fail_write(folder, name, text):
        raise OSError("lost the connection")

    write_args = [] if write == "compact" else [totals(spark, ("b", "US", 9))]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write", fail_write)
        getattr(table, write)(*write_args)
    table.append(totals(spark, ("a", "US", 4)))
    assert revenue(table) == [("a", "US", 7)]


def test_compaction_preserves_rows_and_batch_idempotency(spark, tables):
    table = tables.player_revenue
    table.append(totals(spark, ("a", "US", 1), ("b", "DE", 5)), "s-0")
    table.append(totals(spark, ("a", "US", -1)), "s-1")
    for _ in range(2):
        table.compact()
        assert len(table.superseded_folders()) == 2
    assert not table.append(totals(spark, ("a", "US", -1)), "s-1")
    assert revenue(table) == [("a", "US", 0), ("b", "DE", 5)]
    assert len(table.read().inputFiles()) == 2


def test_compaction_preserves_in_flight_append(spark, tables, monkeypatch):
    table = tables.player_revenue
    deferred_commits = []
    table.append(totals(spark, ("a", "US", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder, "write", lambda *write_args: deferred_commits.append(write_args)
        )
        table.append(totals(spark, ("a", "US", 2)))
    for _ in range(2):
        table.compact(min_loads=1)
    Folder.write(*deferred_commits[0])
    assert revenue(table) == [("a", "US", 3)]


def test_raw_events_backfill_overwrites_only_affected_date_partitions(spark, tables):
    table = tables.raw_events
    table.append(
        make_raw_rows(
            spark,
            make_event(user_id="old"),
            make_event(time=at(days=1), user_id="kept"),
        )
    )
    for _ in range(2):
        backfill.rebuild_raw_events(
            make_df(spark, [make_event(user_id="new")] * 2), table
        )
    table.append(make_raw_rows(spark, make_event(user_id="later")))
    assert tuples(table.read(), "user_id") == [
        ("kept",),
        ("later",),
        ("new",),
        ("new",),
    ]


def test_metrics_backfill_drops_stale_groups_in_affected_date_partitions(spark, tables):
    table = tables.session_metrics
    initial_events = [
        make_event(country="DE"),
        make_event(time=at(days=1), country="FR"),
    ]
    backfill.rebuild_session_metrics(make_df(spark, initial_events), table)
    backfill.rebuild_session_metrics(make_df(spark, [make_event()] * 2), table)
    assert tuples(table.read(), "country", "event_count") == [("FR", 1), ("US", 2)]


def test_revenue_backfill_overwrites_all_existing_totals(spark, tmp_path):
    table = Warehouse(spark, f"{tmp_path}/tables").player_revenue
    table.append(totals(spark, ("u1", "US", 100), ("gone", "DE", 1)))
    data_dir = write_tables(tmp_path / "in", game_events=[purchase(2), purchase(3)])
    for _ in range(2):
        backfill.backfill_player_revenue(spark, data_dir, str(tmp_path))
        assert revenue(table) == [("u1", "US", 5)]


@pytest.mark.parametrize(
    "rewrite", [compaction.compact_session_metrics, compaction.compact_player_revenue]
)
def test_compaction_is_idempotent(spark, awkward_dir, tmp_path, rewrite):
    first_result = tuples(rewrite(spark, awkward_dir, str(tmp_path)))
    assert tuples(rewrite(spark, awkward_dir, str(tmp_path))) == first_result


def test_backfill_preserves_rows_concurrently_appended_and_compacted_by_stream(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(stored, "_LOADS_PER_FOLD", 2)
    table = tables.player_revenue
    table.append_batch(totals(spark, ("a", "US", 1)), "stream.0")

    def backfill_with_concurrent_append(df):
        table.append_batch(totals(spark, ("a", "US", 2)), "stream.1")
        return totals(spark, ("a", "US", 100))

    table.rewrite(["US"], backfill_with_concurrent_append)
    assert revenue(table) == [("a", "US", 102)]


class InMemoryFolder:
    """In-memory fake of Folder that counts listed entries and existence checks."""

    def __init__(self):
        self.pages, self.names_seen = {}, 0

    def write(self, name, text):
        self.pages.setdefault(name.rpartition("/")[0], {})[name] = text

    def read(self, name):
        return self.pages[name.rpartition("/")[0]][name]

    def holds(self, name):
        self.names_seen += 1
        return name in self.pages

    def find(self, pattern):
        names = list(self.pages.get(pattern.removesuffix("/*"), ()))
        self.names_seen += len(names)
        return names


def corrupt_partition(table, partition):
    """Overwrite a partition's Parquet files with invalid bytes so that reading them fails."""
    for file in Path(table.path).glob(f"*={partition}/*/*.parquet"):
        file.write_bytes(b"not Parquet")


def test_column_filters_prune_partitions(spark, tables):
    for _ in range(2):
        tables.player_revenue.append(
            totals(spark, ("a", "US", 1), ("b", "DE", 1), ("c", "us", 1))
        )
    tables.player_revenue.append(totals(spark, ("d", "FR", 1), ("e", "NO", 1)))
    events_df = make_df(spark, [make_event(time=at(days=day)) for day in range(3)])
    backfill.rebuild_session_metrics(events_df, tables.session_metrics)
    tables.session_metrics.append(tables.session_metrics.read_stored())
    for country in ("DE", "NO"):
        corrupt_partition(tables.player_revenue, country)
    corrupt_partition(tables.session_metrics, "2026-03-16")

    filtered_revenue_df = tables.player_revenue.read().filter(
        "country IN ('US', 'FR', 'us')"
    )
    assert tuples(filtered_revenue_df, "user_id", "total_revenue_usd") == [
        ("a", 2),
        ("c", 2),
        ("d", 1),
    ]
    corrupt_partition(tables.player_revenue, stored.OTHER_PARTITION)
    assert tuples(tables.player_revenue.read().filter("country = 'US'"), "user_id") == [
        ("a",)
    ]
    recent_metrics_df = tables.session_metrics.read().filter(
        "window_date > '2026-03-17'"
    )
    assert tuples(recent_metrics_df, "window_start") == [(at(days=2),)]
    for limit in (1, 2):
        assert len(tuples(get_latest_activity(tables.session_metrics, limit))) == limit


def test_only_partitions_with_multiple_loads_are_merged_on_read(spark, tables):
    table = tables.player_revenue
    table.append(totals(spark, ("a", "US", 1), ("b", "DE", 1)))
    table.append(totals(spark, ("a", "US", 1)))
    instrumented_spec = replace(
        table.spec, merge=lambda df: table.spec.merge(df).replace("", "merged")
    )
    result_df = Table(spark, instrumented_spec, table.root).read()
    assert tuples(result_df, "country", "username") == [("DE", ""), ("US", "merged")]
