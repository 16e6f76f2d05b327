"""Segment players by activity, purchases and ad impressions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count_distinct, count_if, lit, log1p

from questlens.functions import rules
from questlens.operators.events import valid_events_with_date
from questlens.plans.models.reporting import new_model_path
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

BEHAVIOR_FEATURES = ("active_days", "levels_started", "purchase_events", "ads")


def player_habits(events: DataFrame) -> DataFrame:
    """Compute the four per-player count features used for clustering."""
    return (
        valid_events_with_date(events)
        .groupBy("user_id")
        .agg(
            count_distinct("event_date").cast("int").alias("active_days"),
            count_if(rules.has_event_name(rules.LEVEL_START)).alias("levels_started"),
            count_if(rules.has_event_name(rules.PURCHASE)).alias("purchase_events"),
            count_if(rules.has_event_name(rules.AD_IMPRESSION)).alias("ads"),
        )
    )


def _with_log_features(features: DataFrame) -> DataFrame:
    """Add a vector of log-scaled counts, so high-activity outliers don't get their own clusters."""
    return features.withColumn(
        "point", array_to_vector(array(*map(log1p, BEHAVIOR_FEATURES)))
    )


def fit_segments(features: DataFrame, num_segments: int = 5) -> PipelineModel:
    """Fit a pipeline that standardizes the log-scaled features and clusters them with k-means."""
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # Only the row solver supports fewer distinct feature vectors than clusters.
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        seed=0,
        maxIter=50,
        tol=0.01,
    )
    return Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(features))


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Assign each player, including unseen ones, to the `segment` with the nearest centroid."""
    return model.transform(_with_log_features(features)).select(
        "user_id", *BEHAVIOR_FEATURES, "segment"
    )


def player_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all players into five segments and save the fitted scaler and k-means model."""
    features = materialize(player_habits(read_events(spark, data_dir)), "player-habits")
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    model = fit_segments(features)
    model.save(new_model_path(spark, output, "player_segments"))
    return assign_segments(model, features)
