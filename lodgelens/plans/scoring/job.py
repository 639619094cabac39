"""Batch scoring job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgelens import schemas
from lodgelens.models.scoring import Scorer
from lodgelens.models.trained import DEFAULT_MODEL_NAME
from lodgelens.sources.tables import read_table, write_table


def score_requests(
    spark: SparkSession,
    requests_path: str,
    known_homes_paths: Sequence[str],
    models_dir: str,
    output_path: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score each distinct request with a saved model, and write the scores with the features that were used."""
    scorer = Scorer.load(spark, models_dir, known_homes_paths, model_name)
    requests = read_table(
        spark,
        requests_path,
        {**schemas.SCORE_REQUESTS, "beds": "double"},
        schemas.SCORE_REQUESTS,
    )
    return write_table(scorer.score(requests.distinct()), output_path)
