"""Sequential pattern mining over the event names in sessions, with gaps allowed.

Each session is encoded as a short string with one symbol per event. Identical strings are
deduplicated with a count, and frequent prefixes are extended one symbol at a time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    instr,
    least,
    lit,
    repeat,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from questlens.functions.binding import let
from questlens.functions.sketches import distinct_sketch
from questlens.operators.events import filter_session_events
from questlens.operators.sequences import (
    SESSION_ORDER_COLUMNS,
    SESSION_KEY,
    session_slices,
)
from questlens.operators.skew import repartition_for_explode
from questlens.workspace import materialize

_FIRST_SYMBOL = ord("0")

# Paths up to this length aren't worth compressing.
_SHORT_PATH_LENGTH = 24


def find_frequent_patterns(
    events: DataFrame, min_support: float, max_length: int
) -> DataFrame:
    """Find sequences of up to `max_length` event `names` in at least `min_support` of sessions.

    Each pattern is returned with its number of `sessions` and its `support`.
    """
    events = filter_session_events(events)
    event_names = _find_frequent_event_names(events, min_support)
    alphabet = "".join(chr(_FIRST_SYMBOL + index) for index in range(len(event_names)))
    paths = materialize(
        _count_session_paths(events, event_names, alphabet, max_length), "session-paths"
    )
    support = col("sessions") / paths.select(F.sum("sessions")).scalar()

    matches = repartition_for_explode(paths, "path").select(
        lit("").alias("pattern"), col("path").alias("rest"), "sessions"
    )
    pattern_dfs = []
    for _ in range(max_length):
        matches = _extend_patterns(matches, alphabet)
        counts = matches.groupBy("pattern").agg(F.sum("sessions").alias("sessions"))
        frequent = counts.withColumn("support", support).filter(
            col("support") >= min_support
        )
        pattern_dfs.append(materialize(frequent, "patterns"))
        matches = matches.join(pattern_dfs[-1], "pattern", "left_semi")

    decoded_names = transform(
        split("pattern", ""),
        lambda symbol: _string_array_literal(event_names)[
            F.ascii(symbol) - _FIRST_SYMBOL
        ],
    )
    return reduce(DataFrame.unionByName, pattern_dfs).select(
        decoded_names.alias("names"), "sessions", "support"
    )


def compress_path(path: Column, alphabet: str, max_length: int) -> Column:
    """Compress a path to a bounded length, preserving its subsequences of up to `max_length`.

    A pattern can always be matched greedily, taking each symbol as early as possible. For each
    symbol, `needed` holds the length of the shortest pattern whose greedy match would end at its
    next occurrence. Occurrences reached only by patterns longer than `max_length` are dropped.
    """

    def consume_symbol(acc: Column, symbol: Column) -> Column:
        index = instr(lit(alphabet), symbol) - 1
        depth = acc["needed"][index]
        min_lengths = transform(
            acc["needed"],
            lambda length, i: when(i == index, depth + 1).otherwise(
                least(length, depth + 1)
            ),
        )
        updated = struct(
            concat(acc["kept"], symbol).alias("kept"), min_lengths.alias("needed")
        )
        return when(depth <= max_length, updated).otherwise(acc)

    initial_lengths = array_repeat(lit(1), len(alphabet))
    initial_acc = struct(lit("").alias("kept"), initial_lengths.alias("needed"))
    return aggregate(split(path, ""), initial_acc, consume_symbol)["kept"]


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")


def _find_frequent_event_names(events: DataFrame, min_support: float) -> list[str]:
    """Return the small, sorted list of event names common enough to be in a frequent pattern.

    The threshold is half the required count, a wide margin for error in the session count estimate.
    """
    counts = materialize(
        events.withColumn("session", xxhash64(*SESSION_KEY))
        .groupBy("event_name")
        .agg(count("*").alias("count"), distinct_sketch("session").alias("sessions")),
        "event-names",
    )
    approx_sessions = counts.select(
        hll_sketch_estimate(hll_union_agg("sessions"))
    ).scalar()
    frequent = counts.filter(col("count") >= approx_sessions * min_support / 2)
    return sorted(row.event_name for row in frequent.collect())


def _count_session_paths(
    events: DataFrame, event_names: list[str], alphabet: str, max_length: int
) -> DataFrame:
    """Count `sessions` per distinct `path`.

    Paths are built and compressed per slice first, so no task holds an entire long session.
    """

    def concat_in_order(*order_cols: str) -> Column:
        sorted_segments = sort_array(collect_list(struct(*order_cols, "path")))["path"]
        return let(
            array_join(sorted_segments, ""),
            lambda path: when(F.length(path) <= _SHORT_PATH_LENGTH, path).otherwise(
                compress_path(path, alphabet, max_length)
            ),
        ).alias("path")

    position = array_position(
        _string_array_literal(event_names), col("event_name")
    ).cast("int")
    symbol = coalesce(get(_string_array_literal(list(alphabet)), position - 1), lit(""))
    repeat_count = least(count("*"), lit(max_length)).cast("int")
    slices = {
        f"slice_{depth}": column for depth, column in enumerate(session_slices(events))
    }
    segments = (
        events.withColumn("symbol", symbol)
        .groupBy(*SESSION_KEY, *SESSION_ORDER_COLUMNS, "symbol")
        .agg(repeat("symbol", repeat_count).alias("path"))
        .withColumns(slices)
        .groupBy(*SESSION_KEY, *slices)
        .agg(concat_in_order(*SESSION_ORDER_COLUMNS))
    )
    while slices:
        finest_slice, _ = slices.popitem()
        segments = segments.groupBy(*SESSION_KEY, *slices).agg(
            concat_in_order(finest_slice)
        )
    return segments.groupBy("path").agg(count("*").alias("sessions"))


def _extend_patterns(matches: DataFrame, alphabet: str) -> DataFrame:
    """Extend each matched `pattern` by every symbol in its path's remaining suffix, `rest`."""
    position = instr("rest", col("symbol"))
    return (
        matches.withColumn("symbol", explode(_string_array_literal(list(alphabet))))
        .filter(position > 0)
        .select(
            concat("pattern", "symbol").alias("pattern"),
            substr("rest", position + 1).alias("rest"),
            "sessions",
        )
    )
