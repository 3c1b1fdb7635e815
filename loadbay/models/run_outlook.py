"""Predict the duration and failure risk of a planned load, and recommend its settings.

The models use only features known before a load starts: its route, save mode, chunk and file
sizes, executor settings and row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.frames import struct_array_literal
from loadbay.functions.times import seconds_between
from loadbay.products import LOAD_SLA_SECONDS
from loadbay.reports.runs import has_duration, total_cores

# Startup overhead as an equivalent row count, so the model also fits very small loads.
_START_UP_ROWS = 100_000

# The 90th percentile of the standard normal distribution.
_P90_Z_SCORE = 1.2816

# The standard error of log durations assumed until there are more runs than model weights.
_DEFAULT_STD_ERROR = 0.5


def _features() -> list[str]:
    """Return the features as SQL expressions.

    Sizes are log-transformed because their effects multiply. A null setting contributes 0.
    """

    def log_feature(name: str, offset: int = 1) -> str:
        return f"ln(greatest({name}, 0) + {offset}D)"

    def indicator(condition: str) -> str:
        return f"double({condition})"

    sizes = [
        log_feature("source_rows", _START_UP_ROWS),
        *map(
            log_feature, ["executor_cores", "executor_instances", "executor_memory_gb"]
        ),
    ]
    routes = [indicator(f"route <=> '{route}'") for route in ("chunked", "staged")]
    return [
        *sizes,
        *routes,
        *(f"{route} * {sizes[0]}" for route in routes),
        f"{sizes[1]} * {sizes[2]}",
        log_feature("chunk_size"),
        log_feature("max_records_per_file"),
        indicator("save_mode <=> 'overwrite'"),
        indicator("source_rows IS NULL"),
    ]


def _build_training_examples(runs: DataFrame, label: Column) -> DataFrame:
    features = array_to_vector(F.expr(f"array({', '.join(_features())})"))
    return runs.select(features.alias("features"), label.alias("label"))


def _linear_predictor(intercept: float, weights: Sequence[float]) -> Column:
    terms = (
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(weights, _features())
    )
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def timed_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs with a known row count and duration, adding ``actual_seconds``."""
    eligible = (
        (F.col("run_state") == "success")
        & F.col("source_rows").isNotNull()
        & has_duration()
    )
    seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    return runs.filter(eligible).withColumn("actual_seconds", seconds)


def finished_first_attempts(runs: DataFrame) -> DataFrame:
    """Return finished runs with ``did_fail``, excluding retries so failures are counted once."""
    eligible = F.col("retry_of").isNull() & F.col("run_state").isin("success", "failed")
    return runs.filter(eligible).withColumn("did_fail", F.col("run_state") == "failed")


@dataclass(frozen=True)
class DurationModel:
    """A log-linear model of load duration in seconds, trained on ``n_runs`` runs.

    ``spread`` is its standard error. With no training runs, it predicts the SLA for every load.
    """

    intercept: float
    weights: Sequence[float] = ()
    spread: float = _DEFAULT_STD_ERROR
    n_runs: int = 0

    @classmethod
    def fit(cls, training_runs: DataFrame) -> DurationModel:
        """Fit a ridge regression in one pass, with stronger regularization for fewer runs."""
        examples = _build_training_examples(training_runs, F.log("actual_seconds"))
        if not (n_runs := examples.count()):
            return cls(math.log(LOAD_SLA_SECONDS))
        model = LinearRegression(solver="normal", regParam=1e-4 + 0.1 / n_runs).fit(
            examples
        )
        sum_squared_errors = (
            n_runs * model.summary.meanSquaredError + _DEFAULT_STD_ERROR**2
        )
        std_error = math.sqrt(sum_squared_errors / max(1, n_runs - len(_features())))
        return cls(
            model.intercept, model.coefficients.toArray().tolist(), std_error, n_runs
        )

    def seconds(self) -> Column:
        """Predict the median duration, clamped between one millisecond and one year."""
        log_seconds = _linear_predictor(self.intercept, self.weights)
        return F.least(
            F.greatest(F.exp(log_seconds), F.lit(0.001)), F.lit(365 * 86400.0)
        )

    def cautious_seconds(self) -> Column:
        """Predict the 90th percentile (p90) duration."""
        return self.seconds() * math.exp(_P90_Z_SCORE * self.spread)


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression model of the probability that a first attempt fails."""

    intercept: float
    weights: Sequence[float] = ()

    @classmethod
    def fit(cls, attempts: DataFrame) -> FailureModel:
        n_failed, n_ok = attempts.selectExpr(
            "count_if(did_fail)", "count_if(!did_fail)"
        ).first()
        if not (n_failed and n_ok):
            return cls(math.log((n_failed + 1) / (n_ok + 1)))
        estimator = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4)
        model = estimator.fit(
            _build_training_examples(attempts, F.col("did_fail").cast("double"))
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def risk(self) -> Column:
        return 1 / (1 + F.exp(-_linear_predictor(self.intercept, self.weights)))


class RunSettings(NamedTuple):
    route: str
    chunk_size: int | None
    max_records_per_file: int | None
    executor_cores: int
    executor_instances: int


SETTINGS_DDL = (
    "route string, chunk_size bigint, max_records_per_file bigint, executor_cores int, "
    "executor_instances int"
)


def get_candidate_settings(runs: DataFrame, model: DurationModel) -> list[RunSettings]:
    """Return the previously used settings predicted to be fastest for each route and core count.

    Within a group, the model ranks settings the same for every load, so no others could be
    recommended.
    """
    reference_loads = runs.select(*RunSettings._fields).withColumns(
        {
            "source_rows": F.lit(0),
            "save_mode": F.lit("append"),
            "executor_memory_gb": F.lit(0),
        }
    )
    fastest = F.min(F.struct(model.seconds(), *RunSettings._fields))
    fastest_rows = (
        reference_loads.groupBy("route", total_cores()).agg(fastest).collect()
    )
    return [RunSettings(*settings) for *_, (_, *settings) in fastest_rows]


def recommend_settings(
    runs: DataFrame,
    choices: Sequence[RunSettings] | None = None,
    sla_seconds: int = LOAD_SLA_SECONDS,
) -> DataFrame:
    """For each target, recommend the settings that meet the SLA at p90 with the fewest cores.

    ``choices`` defaults to the settings of successful loads, or of all loads if none succeeded.
    Each target is sized for the p90 row count of its past loads and keeps the save mode and memory
    of its latest run. A target with no known row count falls back to the p90 across all targets.
    If no candidate meets the SLA, the fastest is returned and ``meets_goal`` is false.
    ``n_runs_learnt_from`` is the number of training runs. When it is 0, ``predicted_seconds`` and
    ``meets_goal`` are null.
    """
    training_runs = timed_runs(runs)
    model = DurationModel.fit(training_runs)
    p90_rows = F.percentile_approx("source_rows", 0.9)
    (global_p90_rows,) = training_runs.select(p90_rows).first()
    candidates = choices or get_candidate_settings(
        training_runs if model.n_runs else runs, model
    )
    has_training_data = F.lit(model.n_runs > 0)

    latest_run = F.max(
        F.struct("started_at", "run_id", "save_mode", "executor_memory_gb")
    )
    planned_loads = runs.groupBy("target_name").agg(
        F.coalesce(p90_rows, F.lit(global_p90_rows or 0)).alias("source_rows"),
        latest_run["save_mode"].alias("save_mode"),
        latest_run["executor_memory_gb"].alias("executor_memory_gb"),
    )
    meets_sla = model.cautious_seconds() <= sla_seconds
    ranking_key = F.struct(
        (~meets_sla).alias("misses_goal"),
        F.when(meets_sla, total_cores()).alias("cost"),
        model.seconds().alias("predicted_seconds"),
        *RunSettings._fields,
        total_cores().alias("total_cores"),
    )
    return (
        planned_loads.select(
            "*", F.inline(struct_array_literal(candidates, SETTINGS_DDL))
        )
        .groupBy("target_name", F.col("source_rows").alias("expected_rows"))
        .agg(F.min(ranking_key).alias("best"))
        .select(
            "target_name",
            "expected_rows",
            *(f"best.{name}" for name in [*RunSettings._fields, "total_cores"]),
            F.when(has_training_data, F.col("best.predicted_seconds")).alias(
                "predicted_seconds"
            ),
            F.when(has_training_data, ~F.col("best.misses_goal")).alias("meets_goal"),
            F.lit(model.n_runs).cast("bigint").alias("n_runs_learnt_from"),
        )
    )
