"""Batch job that writes a class-balanced training set."""

import logging

from pyspark.sql import SparkSession

from lodgelens import schemas
from lodgelens.concurrency import run_concurrently
from lodgelens.models import balancing
from lodgelens.models.encoding import LABEL, TrainingSet
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def balance_examples(
    spark: SparkSession, examples_path: str, output_dir: str, method: str
) -> balancing.Balanced:
    """Resample with the ``method`` preset and write the ``balanced`` vectors, their ``encoding`` and the class sizes."""
    preset = balancing.preset(method)
    original = TrainingSet.of(read_table(spark, examples_path, schemas.EXAMPLES))
    balanced = balancing.balance(original, preset)
    encoding = original.encoding
    vectors = encoding.with_vector(balanced.members.filter("NOT removed"), blended=True)
    vectors = vectors.select(
        "example_id",
        encoding.class_of().alias(LABEL),
        "label",
        "is_synthetic",
        "features",
    )
    run_concurrently(
        spark,
        lambda: write_table(vectors, files.join(output_dir, "balanced")),
        lambda: encoding.save(files.join(output_dir, "encoding")),
    )
    class_sizes = zip(
        encoding.classes,
        original.class_sizes,
        balanced.training.class_sizes,
        strict=True,
    )
    report = {
        name: {"before": before, "after": after} for name, before, after in class_sizes
    }
    files.write_json(spark, files.join(output_dir, "class_sizes.json"), report)
    log.info("class sizes under %s: %s", method, report)
    return balanced
