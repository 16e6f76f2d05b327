"""Tests for report, revenue and repair queries using small inputs and hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from questlens import schemas
from questlens.functions import rules
from questlens.functions.times import parse_utc_datetime
from questlens.operators.metrics import COUNT_COLUMNS
from questlens.plans.engagement import audience, levels
from questlens.plans.maintenance.reconciliation import find_metric_discrepancies
from questlens.plans.monetization import ads, items, revenue, spenders
from questlens.plans.quality.clocks import repair_event_timestamps
from questlens.plans.quality.releases import (
    count_rejects_by_release,
    release_reject_rates,
)
from questlens.plans.reports import countries, end_to_end, standing
from questlens.sources.datasets import read_events
from questlens.sources.warehouse import Warehouse
from questlens.streaming.archive import EVENT_HISTORY
from tests.builders import (
    at,
    make_event,
    make_df,
    messages,
    purchase,
    tuples,
    write_tables,
)

MONDAY = date(2026, 3, 16)
TUESDAY = MONDAY + timedelta(1)
HUGE_AMOUNT = 9 * 10**13

# One player's total overflows the money decimal type, but the sum across all three players fits.
HUGE_PURCHASES = [
    *[purchase(HUGE_AMOUNT, user_id="whale")] * 2,
    purchase(-HUGE_AMOUNT, user_id="refunded"),
    purchase(5, user_id="minnow"),
]


def test_top_players_groups_by_user_and_name_with_ties_and_refunds(spark):
    totals = [
        ("a", "x", "US", 5),
        ("a", "x", "DE", 5),
        ("a", "x", "DE", -3),
        ("a", "", "US", 7),
    ]
    totals += [("B", "x", "US", 7), ("c", "x", "US", 0), ("d", "x", "US", -1)]
    rows = [
        dict(
            zip(
                schemas.REVENUE_TOTALS.names,
                (user_id, username, country, "ios", Decimal(amount), 1),
            )
        )
        for user_id, username, country, amount in totals
    ]
    leaderboard = standing.top_players(
        make_df(spark, rows, schemas.REVENUE_TOTALS), size=4
    ).collect()
    assert leaderboard == [
        ("B", "x", 7, 1),
        ("a", "", 7, 1),
        ("a", "x", 7, 3),
        ("c", "x", 0, 1),
    ]


def test_activity_report_returns_twenty_rows_and_deduplicates_replays(spark, tmp_path):
    groups = [
        (minute, platform, "US", 9)
        for minute in range(10)
        for platform in ("ios", "web")
    ]
    groups += [(10, "web", "US", 50), (10, "web", "US", 2)]
    groups += [(10, "web", None, 3), (10, "web", "", 4)]
    stored_metrics = [
        {
            "insert_id": insert_id,
            "window_start": at(minutes=minute),
            "platform": platform,
        }
        | {"country": country, "event_count": count, "unique_users": 1}
        for insert_id, (minute, platform, country, count) in enumerate(groups)
    ]
    report_df = standing.platform_activity_report(
        spark, write_tables(tmp_path, stored_metrics=stored_metrics)
    )
    first_row, second_row, *_, last_row = rows = tuples(report_df)
    assert (len(rows), first_row, second_row) == (
        20,
        (at(0), "ios", 9, 1),
        (at(60), "ios", 9, 1),
    )
    assert last_row == (at(minutes=10), "web", 9, 3)


def test_dead_letter_breakdown_groups_null_and_empty_reasons(spark, tmp_path):
    dead_letters = [
        {"error_reason": reason} for reason in ("a", "a", "A", "", None)
    ] + [{}, "junk"]
    data_dir = write_tables(tmp_path, dead_letter_feed=messages(dead_letters))
    assert tuples(standing.dead_letter_breakdown(spark, data_dir)) == [
        ("", 3),
        ("A", 1),
        ("a", 2),
    ]


def test_overflowing_total_is_included_in_aggregates_and_rankings(spark):
    events_df = make_df(spark, HUGE_PURCHASES)
    assert tuples(revenue.revenue_per_day(events_df), "revenue") == [(HUGE_AMOUNT + 5,)]
    assert tuples(revenue.compute_cohort_ltv(events_df), "revenue") == [
        (HUGE_AMOUNT + 5,)
    ]
    assert tuples(
        spenders.build_top_spender_timelines(events_df), "spender_rank", "user_id"
    ) == [
        (1, "whale"),
        (2, "minnow"),
        (3, "refunded"),
    ]
    assert tuples(spenders.revenue_by_percentile(events_df)) == [
        (34, 1, None, None, pytest.approx(2)),
        (67, 1, 5, 5, pytest.approx(2)),
        (100, 1, -HUGE_AMOUNT, -HUGE_AMOUNT, 1.0),
    ]


def test_live_leaderboard_preserves_overflowing_totals_and_nested_decimal_precision(
    spark, tmp_path
):
    input_messages = messages(
        [*HUGE_PURCHASES, purchase(user_id="nested", event_params={"value": "X"})]
    )
    input_messages[-1]["payload"] = input_messages[-1]["payload"].replace(
        '"X"', "12345678901234.5678"
    )
    data_dir = write_tables(tmp_path, event_messages=input_messages)
    leaderboard = end_to_end.revenue_leaderboard_end_to_end(spark, data_dir).collect()
    assert [(row.user_id, row.revenue) for row in leaderboard] == [
        ("whale", None),
        ("nested", Decimal("12345678901234.5678")),
        ("minnow", 5),
        ("refunded", -HUGE_AMOUNT),
    ]


def test_payer_count_includes_non_numeric_values_but_not_missing_values(spark):
    events = [
        purchase("2.50"),
        purchase(1.5, at(-0.001, hours=12)),
        purchase("junk", user_id="u2"),
    ]
    events += [
        purchase(None, user_id="u3"),
        make_event(user_id="u4"),
        make_event(time=at(hours=12)),
    ]
    assert tuples(revenue.revenue_per_day(make_df(spark, events))) == [
        (MONDAY, "ios", 4, 2, 3, 4, 0.5, 1.0, 2.0),
        (TUESDAY, "ios", 1, 0, 0, 0, 0.0, 0.0, None),
    ]


def test_cube_subtotal_counts_distinct_payers_and_is_separate_from_missing_country(
    spark,
):
    events_df = make_df(
        spark, [purchase(1), purchase(2, country=None), purchase(4, country="")]
    )
    assert tuples(revenue.build_revenue_cube(events_df, ["country"])) == [
        (0, "", 2, 6, 1),
        (0, "US", 1, 1, 1),
        (1, None, 3, 7, 1),
    ]


def test_cohort_ltv_includes_only_fully_observed_horizons(spark):
    events = [purchase(1), purchase(2, at(days=6)), purchase(4, at(days=7))]
    events += [
        make_event(time=at(days=1), user_id="u2"),
        purchase(8, at(days=2), user_id="u3"),
    ]
    assert tuples(revenue.compute_cohort_ltv(make_df(spark, events))) == [
        (MONDAY, 1, 3, 2, 9, 3.0),
        (MONDAY, 7, 2, 1, 3, 1.5),
    ]


def test_funnel_requires_steps_in_order(spark):
    sessions = {
        "all": ["session_start", "level_start", "level_complete", "purchase"],
        "bought early": ["session_start", "purchase", "level_start", "level_complete"],
        "skipped": ["session_start", "level_complete", "purchase"],
        "never started": ["level_start", "level_complete", "purchase"],
    }
    events = [
        make_event(event_name, at(second), session_id=session_id)
        for session_id, event_names in sessions.items()
        for second, event_name in enumerate(event_names)
    ]
    assert tuples(revenue.compute_daily_funnel(make_df(spark, events))) == [
        (MONDAY, 3, 2, 2, 1, 1 / 3)
    ]


def test_tied_spenders_are_spread_across_percentiles(spark):
    events = [purchase(value, user_id=f"p{n}") for n, value in enumerate([6, 2, 2, 0])]
    assert tuples(spenders.revenue_by_percentile(make_df(spark, events))) == [
        (25, 1, 6, 6, 0.6),
        (50, 1, 2, 2, 0.8),
        (75, 1, 2, 2, 1.0),
        (100, 1, 0, 0, 1.0),
    ]


def test_spender_timeline_includes_active_days_without_purchases(spark):
    events = [
        purchase(3),
        make_event(time=at(days=1), session_id=""),
        purchase(-1, at(days=3)),
    ]
    events += [purchase(2, user_id="u2")]
    assert tuples(
        spenders.build_top_spender_timelines(make_df(spark, events), size=1)
    ) == [
        (1, "u1", MONDAY, 1, 1, 3, 3),
        (1, "u1", TUESDAY, 1, 0, 0, 3),
        (1, "u1", MONDAY + timedelta(3), 1, 1, -1, 2),
    ]


def test_purchase_gaps_are_measured_between_distinct_purchase_dates(spark):
    events = [
        purchase(1),
        purchase(2, at(60)),
        purchase(4, at(days=3)),
        make_event(time=at(days=1)),
    ]
    events += [purchase(8, at(days=day), user_id="u2") for day in (1, 4, 7)]
    gaps_df = spenders.days_between_purchases(make_df(spark, events))
    assert tuples(gaps_df) == [(None, 2, 2, 11), (3, 3, 2, 20)]


def test_items_are_ranked_by_revenue_and_paired_by_buyer(spark):
    purchases = [
        ("u1", "a", 2),
        ("u1", "a", 2),
        ("u1", "B", 4),
        ("u2", "B", None),
        ("u3", "c", 1),
    ]
    events_df = make_df(
        spark,
        [
            purchase(amount, item=item, user_id=user_id)
            for user_id, item, amount in purchases
        ],
    )
    top_items_df = items.get_top_items_by_revenue(events_df, size=2)
    assert tuples(top_items_df) == [("US", 1, "B", 4, 1, 1), ("US", 2, "a", 4, 2, 1)]
    assert tuples(items.compute_item_lift(events_df)) == [("B", "a", 2, 1, 1, 1.5)]


def test_ad_attribution_window_is_thirty_minutes_inclusive(spark):
    events = [make_event("ad_impression")] * 2
    events += [purchase(1, at(second)) for second in (-0.001, 0, 1800, 1800.001)]
    attributed_df = ads.attribute_purchases(make_df(spark, events))
    assert tuples(attributed_df, "purchased_at", "ads_seen", "last_ad_at") == [
        (at(-0.001), 0, None),
        (at(0), 2, at(0)),
        (at(1800), 2, at(0)),
        (at(1800.001), 0, None),
    ]


def test_only_ads_after_ad_free_purchase_count_as_violations(spark):
    events = [
        purchase(5, item=ads.AD_FREE_ITEM),
        make_event(time=at(9), game_version=None),
    ]
    events += [make_event("ad_impression", at(second)) for second in (-1, 0, 1, 1)]
    events += [make_event("ad_impression", at(5), user_id="u2")]
    violations_df = ads.count_ads_shown_while_ad_free(make_df(spark, events))
    assert tuples(violations_df) == [("ios", "", 1, 0, 0), ("ios", "1.0.0", 1, 1, 2)]


def test_rejected_events_are_attributed_to_release_or_null(spark):
    events = [
        make_event(),
        make_event(time=at(1), game_version="2"),
        make_event(user_id=None, game_version=None),
        make_event(user_id="", session_id=None, game_version="2"),
        make_event(session_id=""),
        make_event(platform=None, session_id=None),
        make_event(platform="", session_id="broken"),
    ]
    assert tuples(count_rejects_by_release(make_df(spark, events))) == [
        (None, None, 1, 1, 2, 2, 1.0),
        ("ios", "1.0.0", 0, 0, 1, 0, 0.0),
        ("ios", "2", 1, 1, 4, 2, 0.5),
    ]


def test_player_churns_after_seven_inactive_days(spark):
    events = [
        make_event(level=3),
        make_event(time=at(1), level=None),
        make_event(user_id="u2", level=None),
    ]
    events += [
        make_event(time=at(days=1), user_id="u3", level=3),
        make_event(time=at(days=7), user_id="u4"),
    ]
    churn_df = levels.compute_churn_by_level(make_df(spark, events))
    assert tuples(churn_df) == [(None, 1, 1, 1.0), (1, 1, 0, 0.0), (3, 2, 1, 0.5)]


def test_invalid_timestamps_are_repaired_from_iso_epoch_or_arrival_time(spark):
    raw_timestamps = ["2026-03-16T11:59:00Z", 1773662280000]
    raw_timestamps += ["2020-01-01 00:00:00", "1999-01-01T00:00:00Z", None]
    events = [make_event(event_timestamp=timestamp) for timestamp in raw_timestamps]
    events += [make_event(), make_event(event_timestamp=raw_timestamps[0], user_id="")]
    repaired_df = repair_event_timestamps(
        make_df(spark, messages(events), schemas.MESSAGE)
    )
    assert tuples(repaired_df, "topic_offset", "event_timestamp", "time_source") == [
        (0, at(-60), "iso"),
        (1, at(-120), "epoch"),
        *[(offset, at(0), "arrival") for offset in (2, 3, 4)],
    ]


def test_archive_keeps_invalid_events_and_drops_malformed_payloads(spark):
    input_messages = messages([make_event(), make_event(), {"level": 7}, "[]", None])
    archived_df = EVENT_HISTORY.transform(
        EVENT_HISTORY.decode(make_df(spark, input_messages, schemas.MESSAGE))
    )
    assert tuples(archived_df, "level", "user_id") == [(1, "u1"), (1, "u1"), (7, None)]


def test_metric_discrepancies_include_missing_and_extra_events_in_closed_windows(spark):
    events = [
        make_event(),
        make_event(user_id="late"),
        make_event(time=at(60)),
        make_event(time=at(120)),
    ]
    published_metrics = [
        make_event(window_start=at(start), country=country)
        | dict.fromkeys(COUNT_COLUMNS, 1)
        for start, country in [(0, "US"), (60, "US"), (60, "DE")]
    ]
    discrepancies_df = find_metric_discrepancies(
        make_df(spark, events),
        make_df(spark, published_metrics, schemas.MINUTE_METRICS),
    )
    assert tuples(discrepancies_df.drop("event_name", "platform")) == [
        (at(0), "US", 1, 1, 0),
        (at(60), "DE", -1, -1, -1),
    ]


def test_filtered_country_report_matches_full_report_and_prunes_partitions(
    spark, tmp_path
):
    events = [
        purchase(2, country=None),
        make_event(None, country=""),
        make_event(None, country="DE"),
    ]
    events += [
        make_event(time=at(60)),
        purchase(3, at(days=1), country="", user_id="u2"),
    ]
    data_dir = write_tables(tmp_path / "in", event_messages=messages(events))
    full_report = tuples(countries.live_country_report(spark, data_dir, str(tmp_path)))
    assert full_report == [
        (MONDAY, "", 1, 1, 2, 5),
        (MONDAY, "US", 1, 1, 1, 0),
        (TUESDAY, "", 1, 1, 0, 5),
    ]
    filtered_df = countries.build_country_report(
        Warehouse(spark, f"{tmp_path}/tables"), [MONDAY], [""]
    )
    assert tuples(filtered_df) == full_report[:1]
    assert not [file for file in filtered_df.inputFiles() if str(TUESDAY) in file]


def test_timestamp_cutoff_is_exclusive(spark, tmp_path):
    timestamps = [
        parse_utc_datetime("2020-01-01"),
        parse_utc_datetime("2020-01-01 00:00:00.001"),
    ]
    events = [
        make_event(time=timestamp, user_id=str(timestamp)) for timestamp in timestamps
    ]
    active_players_df = audience.active_players(
        spark, write_tables(tmp_path, game_events=events)
    )
    assert tuples(active_players_df, "event_date", "dau") == [(date(2020, 1, 1), 1)]


def test_breakdowns_reconcile_with_overall_totals(spark, large_dir):
    def sum_column(df, column):
        return df.groupBy().sum(column).first()[0]

    events_df = read_events(spark, large_dir)
    releases_df = release_reject_rates(spark, large_dir)
    assert sum_column(releases_df, "events") == events_df.count()
    rejected_df = events_df.filter(rules.error_reason().isNotNull())
    assert sum_column(releases_df, "rejected_events") == rejected_df.count()

    cube_totals_df = (
        revenue.build_revenue_cube(events_df).groupBy("rolled_up").sum("revenue")
    )
    totals = [row[1] for row in cube_totals_df.collect()]
    breakdowns = [spenders.revenue_by_percentile, spenders.days_between_purchases]
    totals += [
        sum_column(breakdown(events_df), "revenue")
        for breakdown in (*breakdowns, revenue.revenue_per_day)
    ]
    assert len(totals) == 11 and len(set(totals)) == 1
