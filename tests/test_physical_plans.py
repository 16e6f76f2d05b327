"""Test the physical plan properties that performance at scale depends on."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from questlens.plans.catalog import all_queries
from questlens.plans.maintenance.backfill import backfill_raw_events
from questlens.plans.models.week_ahead import SCORING_DATE, build_player_features
from questlens.sources.datasets import read_dataset, read_events
from questlens.streaming.routes import ROUTES

QUERIES = all_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if len(inspect.signature(query).parameters) == 2
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_have_no_cross_joins_or_python_udfs(
    spark, data_root, plan_of, monkeypatch, name
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    captured_dfs.append(QUERIES[name](spark, str(data_root / "sf0.001")))
    plans = "".join(map(plan_of, captured_dfs))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plans)
    # Only purchase_reach_probability uses Arrow, to solve each block of its equations in one task.
    assert ("InArrow" in plans) == (name == "purchase_reach_probability")


@pytest.mark.parametrize("route", ROUTES, ids=lambda route: route.name)
def test_route_parses_each_payload_once(spark, sample_dir, plan_of, route):
    plan = plan_of(route.records(read_dataset(spark, sample_dir, "event_messages")))
    assert len(re.findall(r"from_json\([\w(,]*\(event_timestamp,", plan)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["active_players"](spark, sample_dir))
    assert "GreaterThan(event_timestamp" in plan
    columns = (
        "event_timestamp:timestamp,user_id:string,platform:string,event_name:string"
    )
    assert f"ReadSchema: struct<{columns}>" in plan


def test_player_features_push_down_forecast_horizon_filter(spark, sample_dir, plan_of):
    plan = plan_of(build_player_features(read_events(spark, sample_dir), SCORING_DATE))
    assert "LessThan(event_timestamp" in plan


def test_date_filter_prunes_raw_table_partitions(spark, awkward_dir, plan_of):
    single_day_df = backfill_raw_events(spark, awkward_dir).where(
        "event_date = DATE '2026-02-02'"
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ = 2026-02-02", plan_of(single_day_df)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["top_players_by_revenue"](spark, sample_dir)
    )
    assert "row_number(), 3, Partial" in plan_of(
        QUERIES["top_items_by_country"](spark, sample_dir)
    )
