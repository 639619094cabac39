"""The run log: one JSON record per training run, in a directory that Spark reads as a table.

Each run writes its own file, so concurrent runs cannot corrupt each other's records.
"""

import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lodgelens.models.families import Hyperparameters
from lodgelens.models.tuning import Trial
from lodgelens.operators.metrics import leaderboard
from lodgelens.sources import files

_SCHEMA = """
    experiment string, model_name string, balance_method string, train_rows bigint, added_rows bigint,
    removed_rows bigint, test_rows bigint, feature_count int, cv_folds int, run_id string,
    started_at timestamp, run_status string, params map<string, string>, metrics map<string, double>,
    classes array<string>, confusion array<bigint>, seconds double, model_version string, error string,
    trials array<struct<settings: map<string, string>, fold_f1: array<double>>>
"""


@dataclass(frozen=True)
class Run:
    """A training run record.

    ``confusion`` is the test confusion matrix over ``classes``, flattened by actual class and then predicted class.
    """

    experiment: str
    model_name: str
    balance_method: str
    train_rows: int
    added_rows: int
    removed_rows: int
    test_rows: int
    feature_count: int
    cv_folds: int
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: str = field(default_factory=lambda: datetime.now(UTC).isoformat())
    run_status: str = "RUNNING"
    params: Hyperparameters = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    classes: list[str] = field(default_factory=list)
    confusion: list[int] = field(default_factory=list)
    seconds: float | None = None
    model_version: str | None = None
    error: str | None = None
    trials: list[Trial] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return self.run_status == "FINISHED"


@dataclass(frozen=True)
class RunLog:
    spark: SparkSession
    folder: str

    def record(self, run: Run) -> Run:
        """Upsert a run's record, keyed by ``run_id``."""
        files.write_json_atomic(
            self.spark, files.join(self.folder, f"{run.run_id}.json"), asdict(run)
        )
        return run

    def table(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no run log at {self.folder}")
        return self.spark.read.json(self.folder, schema=_SCHEMA, multiLine=True)

    def leaderboard(self) -> DataFrame:
        """Return a summary of all runs, with finished runs ranked by test macro F1 within each experiment."""
        metric_exprs = (
            f"metrics['{name}'] AS {name}"
            for name in ("cv_f1_macro", "test_accuracy", "test_f1_macro")
        )
        run_cols = (
            "run_id",
            "experiment",
            "model_name",
            "balance_method",
            "run_status",
            "params",
            "seconds",
        )
        return leaderboard(self.table().selectExpr(*run_cols, *metric_exprs))
