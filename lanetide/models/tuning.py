"""Seeded random search over tree hyperparameters. Trials are logged so that an interrupted search can resume."""

from __future__ import annotations

import math
import os
import random
import statistics
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanetide.models.boosting import TreeSettings
from lanetide.models.saved_work import digest
from lanetide.models.validation import CrossValidation, FoldModels
from lanetide.runtime import run_in_fair_pools, small_table
from lanetide.sources.versioned import AppendLog

MAX_ROUNDS_ENV_VAR = "LANETIDE_MAX_ROUNDS"
MAX_TRIALS_ENV_VAR = "LANETIDE_MAX_TRIALS"
TRIAL_SCHEMA = """
    study string, trial int, rounds int, learning_rate double, max_depth int, min_leaf_rows int,
    row_fraction double, column_fraction double, max_bins int, min_gain double, patience int, seed bigint,
    fold_r2 array<double>, score double
"""


@dataclass(frozen=True)
class IntUniform:
    low: int
    high: int

    def draw(self, rng: random.Random) -> int:
        return self.low + int(rng.random() * (self.high - self.low + 1))


@dataclass(frozen=True)
class Uniform:
    low: float
    high: float

    def draw(self, rng: random.Random) -> float:
        return rng.uniform(self.low, self.high)


@dataclass(frozen=True)
class LogUniform:
    low: float
    high: float

    def draw(self, rng: random.Random) -> float:
        return self.low * (self.high / self.low) ** rng.random()


@dataclass(frozen=True)
class Choice:
    options: Sequence

    def draw(self, rng: random.Random) -> object:
        return self.options[int(rng.random() * len(self.options))]


# Search range for the minimum split gain on a target in [0, 1]. MLlib measures gain as variance per row of the node.
SPLIT_GAIN_RANGE = Uniform(0.0, 2e-5)


@dataclass(frozen=True)
class Study:
    """A hyperparameter search: `space` maps `TreeSettings` fields to distributions, and `base` supplies the rest.

    R-squared is undefined for a fold with a constant target. Such a fold scores `constant_fold_r2` if that is set,
    and is otherwise excluded from the trial's mean.
    """

    name: str
    trials: int
    space: Mapping[str, IntUniform | Uniform | LogUniform | Choice]
    base: TreeSettings = TreeSettings()
    constant_fold_r2: float | None = None

    def settings(self, trial: int) -> TreeSettings:
        """Sample a trial's settings. Each trial has its own seed, so trials can run in any order or be added later."""
        rng = random.Random(f"{self.base.seed}:{self.name}:{trial}")
        return replace(
            self.base,
            **{
                field: distribution.draw(rng)
                for field, distribution in self.space.items()
            },
        )


@dataclass(frozen=True)
class Budget:
    """Upper limits on boosting rounds per model and on trials per study. None leaves them as configured."""

    rounds: int | None = None
    trials: int | None = None

    @classmethod
    def from_environment(cls, default: Budget | None = None) -> Budget:
        """Read `LANETIDE_MAX_ROUNDS` and `LANETIDE_MAX_TRIALS`, using `default` where unset. 0 means unlimited."""
        fallbacks = zip(
            (MAX_ROUNDS_ENV_VAR, MAX_TRIALS_ENV_VAR),
            asdict(default or cls()).values(),
            strict=True,
        )
        return cls(
            *(
                int(os.environ.get(name) or fallback or 0) or None
                for name, fallback in fallbacks
            )
        )

    def limit(self, settings: TreeSettings) -> TreeSettings:
        return replace(
            settings, rounds=min(settings.rounds, self.rounds or settings.rounds)
        )

    def limit_patiently(self, settings: TreeSettings) -> TreeSettings:
        """Apply `limit` and cap patience at a third of the rounds, so that early stopping can still trigger."""
        limited = self.limit(settings)
        return replace(
            limited,
            patience=settings.patience
            and min(settings.patience, max(limited.rounds // 3, 1)),
        )

    def limit_study(self, study: Study) -> Study:
        """Cap a study's trials and boosting rounds.

        A range of rounds is scaled down so that trials still vary in length but use at least half the limit.
        """
        space = dict(study.space)
        rounds = study.space.get("rounds")
        if rounds and self.rounds and rounds.high > self.rounds:
            min_rounds = max(
                2, math.ceil(self.rounds * max(rounds.low / rounds.high, 0.5))
            )
            space["rounds"] = IntUniform(min(min_rounds, self.rounds), self.rounds)
        trials = min(study.trials, self.trials or study.trials)
        return replace(study, trials=trials, space=space, base=self.limit(study.base))


UNLIMITED = Budget()


@dataclass(frozen=True)
class TuningResult:
    """A study's trial log, with an `is_best` flag, and the best trial's settings."""

    trials: DataFrame
    settings: TreeSettings
    validation: CrossValidation
    fitted: FoldModels | None

    @cached_property
    def fold_models(self) -> FoldModels:
        """The best trial's fold models. They are refitted only if that trial ran before a restart."""
        return self.fitted or self.validation.fit(self.settings)


def tune(
    validation: CrossValidation,
    study: Study,
    log_path: str,
    floor: bool = False,
    at_once: int = 3,
) -> TuningResult:
    """Find the trial with the highest mean R-squared across folds, breaking ties by lowest trial number.

    Trials are queued across `at_once` scheduler pools, so a slow trial does not block the others. Each is logged under
    `log_path` on completion. Logged trials are skipped unless the search space, the feature selection or any value in
    the labelled rows has changed. With `floor`, negative predictions are clipped to 0.
    """
    spark = validation.rows.sparkSession
    log = AppendLog(
        spark,
        f"{log_path}/{study.name}-{digest(replace(study, trials=0), floor, validation.fingerprint)}",
    )
    is_planned = col("trial") < study.trials
    scores = (
        dict(log.read().filter(is_planned).select("trial", "score").collect())
        if log.next_version()
        else {}
    )
    best_models, scores_lock = None, threading.Lock()

    def get_best_trial() -> int:
        return max(
            sorted(scores),
            key=lambda trial: -math.inf if scores[trial] is None else scores[trial],
        )

    def run_trial(trial: int) -> None:
        nonlocal best_models
        settings = study.settings(trial)
        fold_models = validation.fit(settings)
        fold_r2 = [
            study.constant_fold_r2 if value is None else value
            for value in fold_models.fold_r2(floor)
        ]
        valid_r2 = [value for value in fold_r2 if value is not None]
        score = statistics.fmean(valid_r2) if valid_r2 else None
        record = (study.name, trial, *asdict(settings).values(), fold_r2, score)
        log.append(small_table(spark, [record], TRIAL_SCHEMA), version=trial)
        with scores_lock:
            scores[trial] = score
            if get_best_trial() == trial:
                best_models = fold_models

    pending_trials = [
        partial(run_trial, trial)
        for trial in range(study.trials)
        if trial not in scores
    ]
    run_in_fair_pools(
        spark,
        pending_trials,
        [f"{study.name}-{pool_index}" for pool_index in range(at_once)],
    )
    best_trial = get_best_trial()
    trials_df = (
        log.read().filter(is_planned).withColumn("is_best", col("trial") == best_trial)
    )
    return TuningResult(trials_df, study.settings(best_trial), validation, best_models)
