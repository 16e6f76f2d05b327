"""Week-ahead churn, purchase and spend predictions for recently active players.

All three models share one pipeline. Recent-activity and lifetime features are computed as of the
start of every complete week before the scoring date. A regression is trained on the outcomes of
those weeks, then applied to the features as of the scoring date. Data from that date onward is
excluded from training; the week starting on it is used only for evaluation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    pmod,
    sequence,
    var_pop,
    when,
    zeroifnull,
)

from questlens.functions import rules
from questlens.functions.params import purchase_amount
from questlens.functions.times import is_before_date
from questlens.operators.events import valid_events_with_date
from questlens.plans.models.reporting import new_model_path, report_evaluation_metrics
from questlens.schemas import MONEY
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

SCORING_DATE = date(2026, 3, 9)
RECENT_DAYS = 14
WEEK_DAYS = 7
MAX_WEEKLY_SPEND = 100

# Longest lookback window. Earlier days contribute through the lifetime features.
TREND_DAYS = 21
LIFETIME_MEASURES = ("days", "events", "buying_days", "spend")
HALF_LIFE_WEEKS = 2


@dataclass(frozen=True)
class Outcome:
    """A weekly prediction target: a `build_player_features` column ranging from 0 to `maximum`."""

    actual: str
    predicted: str
    maximum: int = 1

    def share(self) -> Column:
        """Return the actual outcome scaled to [0, 1]."""
        return col(self.actual).cast("double") / self.maximum


CHURN = Outcome("churned", "churn_probability")
BUYING = Outcome("purchased", "purchase_probability")
SPENDING = Outcome("actual_spend", "predicted_spend", MAX_WEEKLY_SPEND)


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    return (
        valid_events_with_date(events)
        .withColumn("amount", purchase_amount())
        .groupBy("user_id", "event_date")
        .agg(
            lit(1).alias("days"),
            count("*").alias("events"),
            count_if(rules.has_event_name(rules.LEVEL_START)).alias("starts"),
            count_if(rules.has_event_name(rules.LEVEL_COMPLETE)).alias("wins"),
            count_if(rules.has_event_name(rules.AD_IMPRESSION)).alias("ads"),
            count_if(rules.has_event_name(rules.PURCHASE)).alias("purchases"),
            bool_or(rules.has_event_name(rules.PURCHASE))
            .cast("int")
            .alias("buying_days"),
            F.sum("amount").alias("spend"),
        )
    )


def _build_feature_columns(trailing_sum: Callable[[int, str], Column]) -> list[Column]:
    """Build the model features. `trailing_sum(days, name)` sums a measure over the prior `days`."""
    days_ago = when(col("days_ago") > 0, col("days_ago"))
    lifetime = {
        name: min_by(f"lifetime_{name}", days_ago) for name in LIFETIME_MEASURES
    }
    trend_measures = [
        "days",
        "events",
        "starts",
        "wins",
        "ads",
        "purchases",
        "buying_days",
    ]
    raw_features = [
        F.min(days_ago),
        F.max(days_ago),
        trailing_sum(3, "days"),
        *[trailing_sum(WEEK_DAYS, name) for name in ("days", "events", "buying_days")],
        *[trailing_sum(TREND_DAYS, name) for name in trend_measures],
        _clip_spend(trailing_sum(TREND_DAYS, "spend") * WEEK_DAYS / TREND_DAYS),
        lifetime["days"],
        lifetime["events"] / lifetime["days"],
        lifetime["buying_days"] / lifetime["days"],
        _clip_spend(lifetime["spend"] / lifetime["days"]),
    ]
    return [log1p(feature) for feature in raw_features]


def _clip_spend(spend: Column) -> Column:
    return least(greatest(spend, lit(0)), lit(MAX_WEEKLY_SPEND))


def build_player_features(events: DataFrame, scoring_date: date) -> DataFrame:
    """Build weekly snapshots of recently active players, up to and including the scoring date.

    Each row has `features` from all days before `as_of` and labels from the week starting on it.
    Daily rows are exploded only to nearby snapshots; later ones include them via running totals.
    """
    days_ago = col("days_ago")

    def sum_if(name: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(name))))

    def trailing_sum(days: int, name: str) -> Column:
        return sum_if(name, days_ago.between(1, days))

    def next_week_sum(name: str) -> Column:
        return sum_if(name, days_ago <= 0)

    user_window = Window.partitionBy("user_id").orderBy("event_date")
    lifetime = {
        f"lifetime_{name}": F.sum(name).over(user_window) for name in LIFETIME_MEASURES
    }
    days_into_week = pmod(datediff("event_date", lit(scoring_date)), WEEK_DAYS)
    snapshot_offsets = sequence(-days_into_week, lit(TREND_DAYS), lit(WEEK_DAYS))
    is_before_cutoff = is_before_date(
        "event_timestamp", scoring_date + timedelta(WEEK_DAYS)
    )
    return (
        _aggregate_daily_activity(events.filter(is_before_cutoff))
        .withColumns(lifetime)
        .withColumn("days_ago", explode(snapshot_offsets))
        .withColumn("as_of", date_add("event_date", days_ago))
        .filter(col("as_of") <= scoring_date)
        .groupBy("user_id", "as_of")
        .agg(
            array(*_build_feature_columns(trailing_sum)).alias("features"),
            (next_week_sum("events") == 0).alias(CHURN.actual),
            (next_week_sum("purchases") > 0).alias(BUYING.actual),
            _clip_spend(next_week_sum("spend")).cast(MONEY).alias(SPENDING.actual),
            (trailing_sum(RECENT_DAYS, "events") > 0).alias("is_recent"),
        )
        .filter("is_recent")
        .drop("is_recent")
    )


def fit_outcome(
    examples: DataFrame, outcome: Outcome
) -> GeneralizedLinearRegressionModel:
    """Fit a binomial GLM weighted by `weight`. The logit link keeps predictions within range."""
    # A low-weight prior row with label 0.5 keeps the fit defined when there is too little history.
    num_features = len(_build_feature_columns(lambda days, name: lit(0)))
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
        array_repeat(lit(0.0), num_features), lit(0.5), lit(0.01)
    )
    training = examples.select("features", outcome.share().alias("label"), "weight")
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-4, maxIter=25
    )
    return regression.fit(
        training.union(prior).withColumn("features", array_to_vector("features"))
    )


def predict_outcome(
    model: GeneralizedLinearRegressionModel, snapshots: DataFrame, outcome: Outcome
) -> DataFrame:
    """Score each player snapshot and return the predicted and actual outcomes."""
    scored = model.transform(
        snapshots.withColumn("features", array_to_vector("features"))
    )
    # Round for reproducibility: the last digits of a fit depend on the row summation order.
    predicted = F.round(col("prediction") * outcome.maximum, 10).alias(
        outcome.predicted
    )
    return scored.select("user_id", predicted, outcome.actual)


def evaluate_predictions(
    predictions: DataFrame, outcome: Outcome
) -> dict[str, float | None]:
    """Compute the MSE, a constant baseline's MSE, and ROC AUC for positive vs. zero outcomes."""
    actual = col(outcome.actual).cast("double")
    predicted = col(outcome.predicted)
    metrics = predictions.agg(
        count("*").alias("players"),
        count_if(actual > 0).alias("positive_players"),
        avg((predicted - actual) ** 2).alias("squared_error"),
        var_pop(actual).alias("constant_squared_error"),
    ).first()
    scores_and_labels = predictions.select(
        predicted.alias("rawPrediction"), (actual > 0).cast("double").alias("label")
    )
    has_both_classes = 0 < metrics.positive_players < metrics.players
    auc = (
        BinaryClassificationEvaluator().evaluate(scores_and_labels)
        if has_both_classes
        else None
    )
    return metrics.asDict() | {"area_under_roc": auc}


def forecast_outcome(
    events: DataFrame,
    outcome: Outcome,
    scoring_date: date,
    output: str | None = None,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Train, score and evaluate, saving the fitted `model` and its holdout `quality` metrics.

    Training uses all earlier weeks, with sample weights that halve every `half_life_weeks`.
    """
    spark = events.sparkSession
    model_dir = new_model_path(spark, output, outcome.predicted)
    snapshots = materialize(
        build_player_features(events, scoring_date), "described-players"
    )
    age = datediff(lit(scoring_date), "as_of") / WEEK_DAYS - 1
    examples = snapshots.filter(age >= 0).withColumn(
        "weight", F.pow(0.5, age / half_life_weeks)
    )
    model = fit_outcome(examples, outcome)
    model.save(f"{model_dir}/model")
    predictions = predict_outcome(
        model, snapshots.filter(col("as_of") == scoring_date), outcome
    )
    report_evaluation_metrics(
        spark, model_dir, evaluate_predictions(predictions, outcome)
    )
    return predictions


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Predict which recently active players won't play in the coming week."""
    return forecast_outcome(read_events(spark, data_dir), CHURN, as_of, output)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Predict which recently active players will make a purchase in the coming week."""
    return forecast_outcome(read_events(spark, data_dir), BUYING, as_of, output)


def player_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Forecast each recently active player's spend in the coming week, capped at $100."""
    return forecast_outcome(read_events(spark, data_dir), SPENDING, as_of, output)
