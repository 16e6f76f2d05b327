"""Event sequence analysis for play sessions of any length.

A session consists of the valid events with the same user id and session id, ordered by event time,
then arrival time, then event name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from questlens.operators.events import filter_session_events
from questlens.operators.ordered import time_slice, with_next_row
from questlens.operators.skew import find_hot_keys

SESSION_KEY = ("session_id", "user_id")
SESSION_ORDER_COLUMNS = ("event_timestamp", "arrived_at")


def session_slices(events: DataFrame) -> list[Column]:
    """Return nested slice expressions, coarse to fine, that are non-decreasing in session order.

    Time slices are enough for typical sessions, but a stuck clock or an endlessly resent event can
    produce any number of rows with the same event time. The time slices of very large sessions are
    therefore split further, by event time and then by arrival time slice.
    """
    session_hash = xxhash64(*SESSION_KEY)
    hot_sessions = find_hot_keys(events, session_hash)
    if not hot_sessions:
        return [time_slice()]
    fine_slice = struct("event_timestamp", time_slice("arrived_at"))
    return [time_slice(), when(session_hash.isin(list(hot_sessions)), fine_slice)]


def count_transitions(events: DataFrame, state_cols: Sequence[str]) -> DataFrame:
    """Count `transitions` from each `source` state to the `target` state of the next event.

    A state is a struct of `state_cols`, which also break timestamp ties. `target` is null for a
    session's last event.
    """
    order_cols = [*SESSION_ORDER_COLUMNS, *state_cols]
    events = filter_session_events(events)
    deduplicated = events.groupBy(*SESSION_KEY, *order_cols).agg(
        count("*").alias("copies")
    )
    current_state = struct(*state_cols)
    next_state = when(
        col("next").isNotNull(), struct(*[f"next.{name}" for name in state_cols])
    )
    # n duplicate events yield n - 1 self-transitions and one transition to the next state.
    targets = array(
        struct(current_state.alias("target"), (col("copies") - 1).alias("transitions")),
        struct(next_state.alias("target"), lit(1).cast("long").alias("transitions")),
    )
    return (
        with_next_row(deduplicated, SESSION_KEY, order_cols, *session_slices(events))
        .select(current_state.alias("source"), inline(targets))
        .filter(col("transitions") > 0)
        .groupBy("source", "target")
        .agg(F.sum("transitions").alias("transitions"))
    )


def compute_funnel_progress(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return `entered_at` and `steps_taken` for each session that completes the first funnel step.

    A step is completed by the earliest event with its name at or after the previous step. Each time
    slice of a session is reduced to a small transition table from steps completed on entry to steps
    completed on exit, and the tables are then applied in order. Memory per task is therefore bounded
    by the distinct timestamps per slice and the number of slices, not by the number of events.
    """
    event_time = col("event_timestamp")
    step_timestamps = [
        collect_set(when(col("event_name") == name, event_time)).alias(f"step_{index}")
        for index, name in enumerate(steps)
    ]

    def find_earliest_time(index: int, since: Column) -> Column:
        return array_min(F.filter(f"step_{index}", lambda ts: ts >= since))

    slices = (
        filter_session_events(events)
        .filter(col("event_name").isin(*steps))
        .groupBy(*SESSION_KEY, time_slice().alias("slice"))
        .agg(*step_timestamps)
    )
    # taken_i_j is the time step j is completed in this slice, given i steps completed on entry.
    for step in range(len(steps)):
        completion_cols = {
            f"taken_{prior_steps}_{step}": find_earliest_time(
                step, col(f"taken_{prior_steps}_{step - 1}")
            )
            for prior_steps in range(step)
        }
        slices = slices.withColumns(
            {**completion_cols, f"taken_{step}_{step}": array_min(f"step_{step}")}
        )

    def count_completed_steps(prior_steps: int) -> Column:
        completion_times = (
            col(f"taken_{prior_steps}_{step}")
            for step in range(prior_steps, len(steps))
        )
        return sum(
            (ts.isNotNull().cast("int") for ts in completion_times), lit(prior_steps)
        )

    outcomes = array(
        *[count_completed_steps(prior_steps) for prior_steps in range(len(steps) + 1)]
    )
    sorted_slices = sort_array(
        collect_list(struct("slice", outcomes.alias("outcomes")))
    )
    return (
        slices.groupBy(*SESSION_KEY)
        .agg(
            F.min("taken_0_0").alias("entered_at"),
            aggregate(sorted_slices, lit(0), lambda acc, x: x["outcomes"][acc]).alias(
                "steps_taken"
            ),
        )
        .filter(col("entered_at").isNotNull())
    )
