"""The training job: tune, fit, evaluate, record and publish any number of models."""

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.concurrency import map_concurrently, run_concurrently
from lodgelens.functions.numbers import RANKING_DECIMALS
from lodgelens.models import balancing, families, tuning
from lodgelens.models.encoding import (
    LABEL,
    TrainingSet,
    class_sizes,
    drop_incomplete_examples,
)
from lodgelens.models.families import Family, ParamGrid, Hyperparameters
from lodgelens.models.runs import Run, RunLog
from lodgelens.models.trained import ModelStore, TrainedModel
from lodgelens.operators import metrics
from lodgelens.sources import files
from lodgelens.sources.tables import load
from lodgelens.sources.workspace import stage

log = logging.getLogger(__name__)

MODELS_FOLDER = "models"
RUNS_FOLDER = "runs"


@dataclass(frozen=True)
class SuiteResult:
    """A training job's runs, ordered by balancing preset and then model, and the run published as the default."""

    runs: Sequence[Run]
    default: Run | None

    @property
    def failed(self) -> list[Run]:
        return [run for run in self.runs if not run.succeeded]


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    models: Iterable[str | Family] | None = None,
    balance_methods: Sequence[str] = ("none",),
    search: str = "fixed",
    grids: Mapping[str, ParamGrid] | None = None,
    folds: int = 3,
    experiment: str | None = None,
    draws: int = families.RANDOM_CANDIDATES,
) -> SuiteResult:
    """Train each model with each balancing preset on ``train_examples`` and evaluate it on ``test_examples``.

    ``search`` is ``fixed``, ``grid`` or ``random``; random search samples ``draws`` candidates per model. ``grids``
    overrides parameter grids by model name. Each run is logged under ``runs`` with all its trials, and its model
    is saved under ``models``. A failed run is logged and does not stop the others. The default model is selected
    by cross-validation score, so the test set never influences selection. ``folds=0`` skips cross-validation,
    requires a single candidate per model and publishes no default.
    """
    model_families = families.resolve(models)
    presets = {name: balancing.preset(name) for name in balance_methods}
    candidates = {
        family.name: family.candidates(search, (grids or {}).get(family.name), draws)
        for family in model_families
    }
    if not folds and any(len(param_sets) > 1 for param_sets in candidates.values()):
        raise ValueError(
            "choosing among several candidates needs cross-validation folds"
        )

    train_df, test_df = (
        drop_incomplete_examples(load(spark, data_dir, name))
        for name in ("train_examples", "test_examples")
    )
    training_set, test_class_sizes = run_concurrently(
        spark, lambda: TrainingSet.of(train_df), lambda: class_sizes(test_df)
    )
    trainer = _Trainer(
        train_df.withColumn("split_name", F.lit("train")).unionByName(
            test_df.withColumn("split_name", F.lit("test"))
        ),
        sorted({*training_set.encoding.classes, *test_class_sizes}),
        ModelStore(spark, files.join(output_dir, MODELS_FOLDER)),
        RunLog(spark, files.join(output_dir, RUNS_FOLDER)),
    )

    def train_with_balancing(method: str) -> list[Run]:
        balanced, shared_folds = run_concurrently(
            spark,
            lambda: balancing.balance(training_set, presets[method]),
            lambda: (
                tuning.make_folds(train_df, folds, presets[method]) if folds else []
            ),
        )

        def train_family(family: Family) -> Run:
            run = Run(
                experiment=experiment or search,
                model_name=family.name,
                balance_method=method,
                train_rows=training_set.table.rows,
                added_rows=balanced.added_rows,
                removed_rows=balanced.removed_rows,
                test_rows=sum(test_class_sizes.values()),
                feature_count=training_set.encoding.feature_count,
                cv_folds=folds,
            )
            return trainer.attempt(
                run, family, candidates[family.name], balanced.training, shared_folds
            )

        return map_concurrently(spark, train_family, model_families)

    runs = [
        run
        for method_runs in map_concurrently(spark, train_with_balancing, presets)
        for run in method_runs
    ]
    best_run = _select_best_run(runs) if folds else None
    if best_run:
        trainer.store.publish(best_run.model_version)
    return SuiteResult(runs, best_run)


@dataclass(frozen=True)
class _Trainer:
    examples: DataFrame
    classes: list[str]
    store: ModelStore
    run_log: RunLog

    def attempt(
        self,
        run: Run,
        family: Family,
        candidates: Sequence[Hyperparameters],
        training_set: TrainingSet,
        folds: Sequence[tuning.Fold],
    ) -> Run:
        """Execute a training run and record its final status."""
        self.run_log.record(run)
        start = time.monotonic()
        try:
            trials = tuning.cross_validate(family, candidates, folds)
            best = tuning.best_trial(trials)
            model = TrainedModel.fit(family, training_set, best.settings)
            name = (
                family.name
                if run.balance_method == "none"
                else f"{family.name}-{run.balance_method}"
            )
            version, (scores, confusion) = run_concurrently(
                training_set.spark,
                lambda: self.store.save(model, name),
                lambda: self._evaluate(model),
            )
            run = replace(
                run,
                run_status="FINISHED",
                params=best.settings,
                trials=trials,
                model_version=version,
            )
            scores["cv_f1_macro"] = best.cv_f1_macro
            run = replace(
                run, metrics=scores, classes=self.classes, confusion=confusion
            )
            log.info(
                "%s: test macro F1 %s with %s",
                name,
                scores.get("test_f1_macro"),
                best.settings,
            )
        except Exception as error:
            log.exception(
                "%s failed under balancing %s", family.name, run.balance_method
            )
            run = replace(
                run, run_status="FAILED", error=f"{type(error).__name__}: {error}"
            )
        return self.run_log.record(replace(run, seconds=time.monotonic() - start))

    def _evaluate(
        self, model: TrainedModel
    ) -> tuple[dict[str, float | None], list[int]]:
        """Return train and test metrics, keyed like ``test_accuracy``, and the flattened test confusion matrix."""
        group_cols = ["split_name"]
        predictions = model.predict(self.examples).withColumnRenamed(LABEL, "actual")
        counts = stage(metrics.confusion_counts(predictions, group_cols)).gathered()
        metric_dfs = [
            metric_fn(counts, group_cols)
            for metric_fn in (metrics.standard_metrics, metrics.business_metrics)
        ]
        metric_dfs += [
            metrics.per_class_metrics(counts, group_cols),
            counts.filter("split_name = 'test'"),
        ]
        standard, business, per_class, cells = map_concurrently(
            counts.sparkSession, lambda df: df.collect(), metric_dfs
        )

        scores = {
            f"{row.split_name}_{name}": score
            for row in standard + business
            for name, score in row.asDict().items()
            if name not in ("split_name", "n")
        }
        for row in per_class:
            scores |= {
                f"{row.split_name}_{name}_{row.label}": row[name]
                for name in ("precision", "recall", "f1")
            }
        confusion = {(cell.actual, cell.predicted): cell.n for cell in cells}
        return scores, [
            confusion.get((actual, predicted), 0)
            for actual in self.classes
            for predicted in self.classes
        ]


def _select_best_run(runs: Sequence[Run]) -> Run | None:
    successful_runs = sorted(
        (run for run in runs if run.succeeded), key=lambda run: run.model_name
    )
    return max(
        successful_runs,
        key=lambda run: round(run.metrics["cv_f1_macro"], RANKING_DECIMALS),
        default=None,
    )
