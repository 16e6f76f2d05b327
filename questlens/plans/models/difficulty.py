"""Estimate the difficulty of each stage, adjusted for the skill of the players who attempt it.

This is the Rasch model: a player of skill s wins at a stage of hardness h with probability
1 / (1 + exp(h - s)), and all s and h have a standard normal prior.

The fit keeps one row per observed cell of the player-stage matrix. Stages are sorted by descending
attempts and partitioned into blocks. Each iteration computes a Newton step for every block in its
own task, accounting for the resulting change in skills. The update is the optimal linear
combination of that step and the previous update, which corrects for the coupling between blocks as
in the conjugate gradient method.
"""

import itertools
import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    struct,
    to_json,
    zeroifnull,
)

from questlens.operators.levels import STAGE_KEY, count_plays_per_stage
from questlens.operators.skew import HotKeys, find_hot_keys, lookup_join
from questlens.plans.models.reporting import new_model_path
from questlens.sources.datasets import read_events
from questlens.workspace import materialize

# Serialize this module's UDFs by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Hessian for a block of this size takes 2 MB.
STAGES_PER_BLOCK = 500

_PARAMETERS = ("skill", "hardness")
_DIRECTIONS = ("step", "move")
_TERMS_SCHEMA = "stage long, other long, slope double, curvature double"

# A Newton step is guaranteed to increase the likelihood if no log-odds change exceeds this.
_MAX_SAFE_STEP = 1.75


class Ratings(NamedTuple):
    """The `hardness` of each stage and the `skill` of each player."""

    stages: DataFrame
    players: DataFrame


def count_attempts_per_stage(events: DataFrame) -> DataFrame:
    """Count `wins` and `attempts` per player and stage. Wins without starts count as attempts."""
    return count_plays_per_stage(events).select(
        "user_id",
        *STAGE_KEY,
        greatest("starts", "completes").alias("attempts"),
        col("completes").alias("wins"),
    )


def fit_ratings(
    attempts: DataFrame, block_size: int = STAGES_PER_BLOCK, tolerance: float = 0.001
) -> Ratings:
    """Fit the skill and hardness parameters, iterating until no update exceeds `tolerance`."""
    attempts = materialize(
        attempts.withColumn("name", to_json(struct(*STAGE_KEY))), "attempts"
    )
    stage_totals = attempts.groupBy(*STAGE_KEY, "name").agg(
        count("*").alias("players"),
        F.sum("attempts").alias("attempts"),
        F.sum("wins").alias("wins"),
    )
    sorted_stages = stage_totals.orderBy(desc("attempts"), *STAGE_KEY)
    stages = materialize(
        sorted_stages.withColumn("stage", monotonically_increasing_id()), "stages"
    )
    cells = materialize(_initialize_parameters(attempts, stages), "cells")

    hot_keys = {key: find_hot_keys(cells, key) for key in ("user_id", "stage")}
    max_update = math.inf
    while max_update > tolerance:
        cells, max_update = _move(
            materialize(_with_update_steps(cells, block_size, hot_keys), "cells")
        )

    hardness = cells.groupBy("stage").agg(F.max("hardness").alias("hardness"))
    return Ratings(
        stages.join(hardness, "stage").drop("stage", "name"),
        cells.groupBy("user_id").agg(F.max("skill").alias("skill")),
    )


def _initialize_parameters(attempts: DataFrame, stages: DataFrame) -> DataFrame:
    """Initialize each cell's skill and hardness, their previous updates and their prior weights."""
    loss_odds = (col("attempts") - col("wins") + 2) / (col("wins") + 2)
    stage_params = stages.select("name", "stage", log(loss_odds), 1 / col("players"))
    stage_params = stage_params.toDF("name", "stage", "hardness", "hardness_share")
    player_params = attempts.groupBy("user_id").agg(
        (1 / count("*")).alias("skill_share")
    )
    cells = lookup_join(attempts.drop(*STAGE_KEY), stage_params, "name").drop("name")
    cells = lookup_join(
        cells, player_params, "user_id", hot=find_hot_keys(attempts, "user_id")
    )
    return cells.withColumns(
        dict.fromkeys(["skill", "skill_move", "hardness_move"], lit(0.0))
    )


def _with_update_steps(
    cells: DataFrame, block_size: int, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Add each cell's win residual (`surplus`), `variance` and Newton steps for both parameters."""
    win_prob = 1 / (1 + exp(col("hardness") - col("skill")))
    expected_wins = col("attempts") * win_prob
    variance = col("variance")
    cells = cells.withColumns(
        {
            "surplus": col("wins") - expected_wins,
            "variance": expected_wins * (1 - win_prob),
        }
    )
    precision = 1 + F.sum(variance)
    skill_gradient = F.sum("surplus") - F.max("skill")
    player_terms = cells.groupBy("user_id").agg(
        precision.alias("precision"), skill_gradient.alias("pull")
    )

    # Eliminate the skills (Schur complement): adjust the gradient by each skill's independent
    # step, and the Hessian by its `shared` coupling term.
    independent_step = col("pull") / col("precision")
    prior_weight = col("hardness_share")
    cell_terms = struct(
        "stage",
        (
            variance * independent_step
            - col("surplus")
            - prior_weight * col("hardness")
        ).alias("slope"),
        (variance + prior_weight).alias("curvature"),
        (variance / sqrt("precision")).alias("shared"),
    )
    block = call_function("div", col("stage"), lit(block_size)).alias("block")
    stage_steps = (
        lookup_join(cells, player_terms, "user_id", hot=hot_keys["user_id"])
        .groupBy(block, "user_id")
        .agg(collect_list(cell_terms).alias("plays"))
        .select("block", "plays")
        .mapInArrow(_compute_likelihood_terms, _TERMS_SCHEMA)
        .groupBy("stage", "other")
        .agg(F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature"))
        .groupBy(block)
        .applyInArrow(_compute_newton_step, "stage long, hardness_step double")
    )
    cells = lookup_join(
        cells, materialize(stage_steps, "steps"), "stage", hot=hot_keys["stage"]
    )
    skill_step = (skill_gradient + F.sum(variance * col("hardness_step"))) / precision
    player_steps = cells.groupBy("user_id").agg(skill_step.alias("skill_step"))
    return lookup_join(cells, player_steps, "user_id", hot=hot_keys["user_id"])


def _compute_likelihood_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial gradient (`slope`) and within-block Hessian (`curvature`)."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            plays = batch["plays"].filter(blocks == block)
            stage, gradient, curvature, coupling = map(
                np.asarray, plays.flatten().flatten()
            )
            stages, stage_idx = np.unique(stage, return_inverse=True)
            coupling_matrix = np.zeros((len(plays), len(stages)))
            coupling_matrix[plays.value_parent_indices().to_numpy(), stage_idx] = (
                coupling
            )
            hessian = (
                np.diag(np.bincount(stage_idx, curvature))
                - coupling_matrix.T @ coupling_matrix
            )
            row_idx, col_idx = np.nonzero(hessian)
            yield pa.record_batch(
                {
                    "stage": stages[row_idx],
                    "other": stages[col_idx],
                    "slope": np.bincount(stage_idx, gradient)[row_idx]
                    * (row_idx == col_idx),
                    "curvature": hessian[row_idx, col_idx],
                }
            )


def _compute_newton_step(terms: pa.Table) -> pa.Table:
    stages, row_idx = np.unique(terms["stage"], return_inverse=True)
    hessian = np.zeros((len(stages), len(stages)))
    hessian[row_idx, np.searchsorted(stages, terms["other"])] = terms["curvature"]
    step = np.linalg.solve(hessian, np.bincount(row_idx, terms["slope"]))
    return pa.table({"stage": stages, "hardness_step": step})


def _move(cells: DataFrame) -> tuple[DataFrame, float]:
    """Apply the optimal linear combination of the Newton step and the previous update.

    Returns the updated cells and an upper bound on any parameter's update before damping.
    """

    def log_odds_delta(direction: str) -> Column:
        return col(f"skill_{direction}") - col(f"hardness_{direction}")

    def prior_term(left_suffix: str, right_suffix: str) -> Column:
        terms = (
            f"{name}_share * {name}{left_suffix} * {name}{right_suffix}"
            for name in _PARAMETERS
        )
        return expr(" + ".join(terms))

    def max_norm(direction: str) -> Column:
        return greatest(*(F.abs(f"{name}_{direction}") for name in _PARAMETERS))

    gradient = [
        F.sum(col("surplus") * log_odds_delta(d) - prior_term("", f"_{d}"))
        for d in _DIRECTIONS
    ]
    hessian = [
        F.sum(
            col("variance") * log_odds_delta(d) * log_odds_delta(e)
            + prior_term(f"_{d}", f"_{e}")
        )
        for d, e in itertools.product(_DIRECTIONS, repeat=2)
    ]
    log_odds_bounds = [F.max(F.abs(log_odds_delta(d))) for d in _DIRECTIONS]
    norms = [F.max(max_norm(d)) for d in _DIRECTIONS]
    agg_exprs = [
        array(*map(zeroifnull, exprs))
        for exprs in (gradient, hessian, log_odds_bounds, norms)
    ]
    gradient, hessian, log_odds_bounds, norms = map(
        np.array, cells.agg(*agg_exprs).first()
    )

    weights = np.linalg.lstsq(hessian.reshape(2, 2), gradient, rcond=1e-13)[0]
    max_update = np.abs(weights) @ norms
    max_log_odds_delta = np.abs(weights) @ log_odds_bounds
    if max_log_odds_delta > _MAX_SAFE_STEP:
        weights *= (
            max(_MAX_SAFE_STEP, math.log1p(max_log_odds_delta)) / max_log_odds_delta
        )
    step_weight, momentum_weight = weights.tolist()
    for name in _PARAMETERS:
        update = step_weight * col(f"{name}_step") + momentum_weight * col(
            f"{name}_move"
        )
        cells = cells.withColumns({name: col(name) + update, f"{name}_move": update})
    return cells.drop("skill_step", "hardness_step"), max_update


def level_difficulty_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rate every level and difficulty, and write each player's fitted skill to a table."""
    ratings = fit_ratings(count_attempts_per_stage(read_events(spark, data_dir)))
    ratings.players.write.parquet(new_model_path(spark, output, "player_skills"))
    return ratings.stages
