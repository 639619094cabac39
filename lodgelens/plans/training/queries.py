"""Training queries over the examples in a data directory. Examples containing a null or NaN are always excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.models import families
from lodgelens.models.classifiers import ConstantClassifier
from lodgelens.models.encoding import LABEL, TrainingSet, drop_incomplete_examples
from lodgelens.models.families import Family
from lodgelens.models.importance import permutation_importance
from lodgelens.models.trained import ModelStore, TrainedModel
from lodgelens.operators.transforms import hot_positions
from lodgelens.plans.training.job import train_models
from lodgelens.sources.tables import literal_table, load
from lodgelens.sources.workspace import new_folder

_TEST_SCORES_SCHEMA = {"test_accuracy": "double", "test_f1_macro": "double"}
_TRIAL_SCHEMA = {
    "fold_f1": "array<double>",
    "cv_f1_macro": "double",
    "is_best": "boolean",
}

# Report names: "C" is the conventional spelling, and "rounds" is only an upper bound with early stopping.
_PARAM_DISPLAY_NAMES = {"c": "C", "rounds": "max_rounds"}


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded labels and features of both splits. The encoding is fitted on the training set and saved."""
    training_set = _load_training_set(spark, data_dir)
    encoding = training_set.encoding
    encoding.save(new_folder(spark, "encoding"))

    def to_matrix(encoded_df: DataFrame, split_name: str) -> DataFrame:
        return encoded_df.select(
            F.lit(split_name).alias("split_name"),
            "example_id",
            "label",
            F.lit(encoding.vocabulary.width).alias("indicator_count"),
            hot_positions().alias("hot_positions"),
            "scaled",
        )

    return to_matrix(training_set.table.frame, "train").unionByName(
        to_matrix(encoding.apply(_load_test_examples(spark, data_dir)), "test")
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the majority training class for every test example, as a baseline for other models."""
    class_counts = (
        drop_incomplete_examples(load(spark, data_dir, "train_examples"))
        .groupBy(LABEL)
        .count()
    )
    majority_row = class_counts.orderBy(F.desc("count"), LABEL).first()
    majority_class = F.lit(majority_row[LABEL] if majority_row else None).cast("string")
    predictions = _load_test_examples(spark, data_dir).select(
        "example_id", F.col(LABEL).alias("actual"), majority_class.alias("predicted")
    )
    return predictions.filter("predicted IS NOT NULL").withColumn(
        "is_correct", F.expr("actual = predicted")
    )


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a class-balanced multinomial logistic regression."""
    return _fit_and_score(spark, data_dir, families.LOGISTIC_REGRESSION)


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a class-balanced random forest."""
    return _fit_and_score(spark, data_dir, families.RANDOM_FOREST)


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with gradient-boosted trees."""
    return _fit_and_score(spark, data_dir, families.GRADIENT_BOOSTING)


def column_sampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with deeper boosted trees trained using row and column subsampling."""
    return _fit_and_score(spark, data_dir, families.COLUMN_SAMPLED_BOOSTING)


def class_weighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with boosted trees that upweight minority classes."""
    return _fit_and_score(spark, data_dir, families.CLASS_WEIGHTED_BOOSTING)


def early_stopped_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with boosted trees early-stopped on a validation set, and report the rounds used."""
    model = TrainedModel.fit(
        families.EARLY_STOPPED_BOOSTING, _load_training_set(spark, data_dir)
    )
    rounds = (
        1
        if isinstance(model.classifier, ConstantClassifier)
        else model.classifier.rounds
    )
    return _score(model, _load_test_examples(spark, data_dir)).withColumn(
        "rounds", F.lit(rounds)
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with distance-weighted k-nearest neighbours (k = 7)."""
    return _fit_and_score(spark, data_dir, families.KNN)


def train_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic regression's regularization parameter, refit the model and return the logged run."""
    suite = train_models(
        spark,
        data_dir,
        new_folder(spark, "tuned"),
        ["logistic_regression"],
        search="grid",
    )
    [run] = suite.runs
    if not run.succeeded:
        raise RuntimeError(f"{run.model_name} could not be trained: {run.error}")
    run_schema = {"model_name": "string", "train_rows": "bigint", "test_rows": "bigint"}
    run_schema |= {"feature_count": "int", "cv_folds": "int"}
    scores_schema = {
        "cv_f1_macro": "double",
        "train_accuracy": "double",
        "train_f1_macro": "double",
        **_TEST_SCORES_SCHEMA,
    }
    row = (
        *(getattr(run, name) for name in run_schema),
        run.params["c"],
        *map(run.metrics.get, scores_schema),
        run.confusion,
    )
    return literal_table(
        spark,
        [row],
        {
            **run_schema,
            "best_c": "double",
            **scores_schema,
            "confusion": "array<bigint>",
        },
    )


def train_fixed_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline, logistic regression and random forest with fixed hyperparameters, and publish the best."""
    models = ["baseline", "logistic_regression", "random_forest"]
    suite = train_models(spark, data_dir, new_folder(spark, "fixed-suite"), models)
    scores_schema = {"cv_f1_macro": "double", **_TEST_SCORES_SCHEMA}
    rows = [
        (
            *(
                run.model_name,
                "SUCCESS" if run.succeeded else "FAILED",
                run.train_rows,
                run.test_rows,
            ),
            *map(run.metrics.get, scores_schema),
            run is suite.default,
        )
        for run in suite.runs
    ]
    run_schema = {
        "model_name": "string",
        "status": "string",
        "train_rows": "bigint",
        "test_rows": "bigint",
    }
    return literal_table(
        spark, rows, {**run_schema, **scores_schema, "is_default": "boolean"}
    )


def train_random_search_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune four model families by random search. Return all trials, with a test score for each family's best."""
    models = ["logistic_regression", "random_forest", "knn", "early_stopped_boosting"]
    rows = []
    for run in train_models(
        spark, data_dir, new_folder(spark, "random-suite"), models, search="random"
    ).runs:
        for candidate_no, trial in enumerate(run.trials, start=1):
            params = sorted(
                f"{_PARAM_DISPLAY_NAMES.get(name, name)}={value}"
                for name, value in trial.settings.items()
            )
            is_best = trial.settings == run.params
            scores = (
                trial.fold_f1,
                trial.cv_f1_macro,
                is_best,
                run.metrics.get("test_f1_macro") if is_best else None,
            )
            rows.append((run.model_name, candidate_no, params, run.train_rows, *scores))
    candidate_schema = {
        "model_name": "string",
        "candidate_no": "int",
        "settings": "array<string>",
        "train_rows": "bigint",
    }
    return literal_table(
        spark, rows, {**candidate_schema, **_TRIAL_SCHEMA, "test_f1_macro": "double"}
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's permutation importance: the drop in test score when each feature is shuffled."""
    model = TrainedModel.fit(
        families.RANDOM_FOREST, _load_training_set(spark, data_dir)
    )
    return permutation_importance(model, _load_test_examples(spark, data_dir))


def train_balanced_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression with four balancing presets, and compare them on the original test set."""
    methods = ("none", "mild_smote", "borderline", "smote_tomek")
    suite = train_models(
        spark,
        data_dir,
        new_folder(spark, "balanced"),
        ["logistic_regression"],
        methods,
        folds=0,
    )
    rows = [
        (
            run.balance_method,
            run.train_rows,
            run.added_rows,
            run.removed_rows,
            run.train_rows + run.added_rows - run.removed_rows,
            run.test_rows,
            *map(run.metrics.get, _TEST_SCORES_SCHEMA),
            run.metrics.get(
                "test_recall_Medium Rating", 0.0 if run.succeeded else None
            ),
        )
        for run in suite.runs
    ]
    counts_schema = dict.fromkeys(
        ("original_rows", "added_rows", "removed_rows", "fitted_rows", "test_rows"),
        "bigint",
    )
    return literal_table(
        spark,
        rows,
        {
            "balance_method": "string",
            **counts_schema,
            **_TEST_SCORES_SCHEMA,
            "medium_recall": "double",
        },
    )


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(load(spark, data_dir, "train_examples"))


def _load_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_examples(load(spark, data_dir, "test_examples"))


def _score(model: TrainedModel, test_df: DataFrame) -> DataFrame:
    return model.predict(test_df).selectExpr(
        "example_id", f"{LABEL} AS actual", "predicted", "probabilities"
    )


def _fit_and_score(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    return _score(
        TrainedModel.fit(family, _load_training_set(spark, data_dir)),
        _load_test_examples(spark, data_dir),
    )
