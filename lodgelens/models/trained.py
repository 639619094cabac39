"""Trained models and a versioned store that persists them with their encoding."""

import uuid
from dataclasses import dataclass
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.functions.numbers import RANKING_DECIMALS
from lodgelens.models.classifiers import Classifier, fit_majority
from lodgelens.models.encoding import Encoding, TrainingSet
from lodgelens.models.families import Family, Hyperparameters
from lodgelens.sources import files

DEFAULT_MODEL_NAME = "default"

_CLASSIFIER_TYPES = {cls.__name__: cls for cls in get_args(Classifier)}


@dataclass(frozen=True)
class TrainedModel:
    name: str
    settings: Hyperparameters
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        family: Family,
        training: TrainingSet,
        settings: Hyperparameters | None = None,
    ) -> "TrainedModel":
        """Fit a model family with the given hyperparameters, defaulting to ``family.fixed``.

        Falls back to the majority-class classifier if the training set has only one class.
        """
        if not training.table.rows:
            raise ValueError("there are no usable training examples")
        settings = family.fixed if settings is None else settings
        is_trainable = sum(map(bool, training.class_sizes)) > 1
        return cls(
            family.name,
            settings,
            (
                family.fit(training, **settings)
                if is_trainable
                else fit_majority(training)
            ),
        )

    @property
    def encoding(self) -> Encoding:
        return self.classifier.encoding

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and ``probabilities``. Examples must be complete and unique by ``example_id``."""
        scored_df = self.classifier.with_probabilities(self.encoding.apply(examples))
        predicted = self.encoding.class_of(argmax_label())
        return scored_df.select(
            *examples.columns, predicted.alias("predicted"), "probabilities"
        )


def argmax_label() -> Column:
    """Return the index of the largest value in ``probabilities``, breaking ties by lowest index."""
    rounded_expr = f"transform(probabilities, p -> rint(p * 1e{RANKING_DECIMALS}))"
    return F.expr(f"int(array_position({rounded_expr}, array_max({rounded_expr})) - 1)")


@dataclass(frozen=True)
class ModelStore:
    """A model directory. Each save creates a new version, and a pointer file maps a name to a fully written one.

    Versions are immutable, so running scoring jobs are unaffected and old versions stay available for rollback.
    """

    spark: SparkSession
    folder: str

    def save(self, model: TrainedModel, name: str | None = None) -> str:
        """Save a model under ``name`` (default: ``model.name``) and return the new version."""
        name = name or model.name
        version = files.join(name, uuid.uuid4().hex)
        version_dir = files.join(self.folder, version)
        _, state = run_concurrently(
            self.spark,
            lambda: model.encoding.save(version_dir),
            lambda: model.classifier.save(files.join(version_dir, "classifier")),
        )
        classifier_type = type(model.classifier).__name__
        metadata = {
            "name": model.name,
            "settings": model.settings,
            "kind": classifier_type,
            "state": state,
        }
        files.write_json(self.spark, files.join(version_dir, "model.json"), metadata)
        self.publish(version, name)
        return version

    def publish(self, version: str, name: str = DEFAULT_MODEL_NAME) -> None:
        """Atomically point a name at a saved version. If interrupted, the name keeps its previous version."""
        files.write_json_atomic(
            self.spark, files.join(self.folder, f"{name}.json"), {"version": version}
        )

    def load(self, name: str = DEFAULT_MODEL_NAME) -> TrainedModel:
        pointer = files.read_json(self.spark, files.join(self.folder, f"{name}.json"))
        if pointer is None:
            raise FileNotFoundError(
                f"there is no model {name!r} in {self.folder}; train one first"
            )
        version_dir = files.join(self.folder, pointer["version"])
        metadata = files.read_json(self.spark, files.join(version_dir, "model.json"))
        classifier = _CLASSIFIER_TYPES[metadata["kind"]].load(
            Encoding.load(self.spark, version_dir),
            files.join(version_dir, "classifier"),
            **metadata["state"],
        )
        return TrainedModel(metadata["name"], metadata["settings"], classifier)
