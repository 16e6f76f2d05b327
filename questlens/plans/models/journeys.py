"""Session path analysis: purchase probabilities and frequent sequential patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, from_json, size, to_json

from questlens import schemas
from questlens.functions import rules
from questlens.operators.markov import compute_absorption_probabilities
from questlens.operators.patterns import find_frequent_patterns
from questlens.operators.sequences import count_transitions
from questlens.sources.datasets import read_events

_STATE_SCHEMA = schemas.select_fields(schemas.EVENT, ["event_name", "level"])


def compute_purchase_probability(events: DataFrame) -> DataFrame:
    """Compute the probability that a session reaches a purchase from each event name and level.

    Sessions are modelled as a Markov chain over those states, using the observed transitions.
    """
    transitions = (
        count_transitions(events, _STATE_SCHEMA.names)
        .filter(col("source.event_name") != rules.PURCHASE)
        .select(
            to_json("source").alias("source"),
            to_json("target").alias("target"),
            col("target.event_name").eqNullSafe(rules.PURCHASE).alias("to_goal"),
            "transitions",
        )
    )
    return (
        compute_absorption_probabilities(transitions)
        .withColumn("state", from_json("state", _STATE_SCHEMA))
        .select("state.*", col("visits").alias("events"), "probability")
    )


def mine_sequential_patterns(
    events: DataFrame, min_support: float = 0.05, max_length: int = 5
) -> DataFrame:
    """Return patterns of two or more events that occur in at least `min_support` of sessions."""
    return (
        find_frequent_patterns(events, min_support, max_length)
        .filter(size("names") > 1)
        .select(
            array_join("names", " > ").alias("event_path"),
            size("names").alias("path_length"),
            "sessions",
            "support",
        )
    )


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the purchase probability from each event and level, to guide offer placement."""
    return compute_purchase_probability(read_events(spark, data_dir))


def frequent_session_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequential patterns of two to five events that occur in at least 5% of sessions."""
    return mine_sequential_patterns(read_events(spark, data_dir))
