"""Score listing requests with a saved model. Shared by the batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.models.trained import DEFAULT_MODEL_NAME, ModelStore, TrainedModel
from lodgelens.operators.features import Market
from lodgelens.sources.tables import read_table

_SEGMENT_SCHEMA = {"neighbourhood": "string", "city": "string", "room_type": "string"}
_KNOWN_HOME_SCHEMA = {**_SEGMENT_SCHEMA, "price": "double", "log_price": "double"}


def read_market(spark: SparkSession, known_homes_paths: Sequence[str]) -> Market:
    """Build a ``Market`` from tables of known homes with the same schema: feature tables or train/test examples."""
    if not known_homes_paths:
        raise ValueError("scoring needs at least one table of known homes")
    tables = [
        read_table(spark, path, _KNOWN_HOME_SCHEMA, required=_SEGMENT_SCHEMA)
        for path in known_homes_paths
    ]
    return Market.of(reduce(DataFrame.unionByName, tables))


@dataclass(frozen=True)
class Scorer:
    model: TrainedModel
    market: Market

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        models_dir: str,
        known_homes_paths: Sequence[str],
        model_name: str = DEFAULT_MODEL_NAME,
    ) -> "Scorer":
        return cls(
            ModelStore(spark, models_dir).load(model_name),
            read_market(spark, known_homes_paths),
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Return each request's ``status``, ``predicted`` class, ranked ``classes``, ``probabilities`` and features.

        Request IDs must be unique. Requests with a missing feature are marked FAILED, and the rest SCORED.
        """
        is_complete = " AND ".join(
            f"{name} IS NOT NULL" for name in schemas.MODEL_FEATURES
        )
        features_df = self.market.features(requests).selectExpr(
            "*",
            "request_id AS example_id",
            f"{is_complete} AS is_complete",
            "struct(*) AS given",
        )
        # Score incomplete requests with placeholder values and null out their results to avoid an extra pass.
        predictions = self.model.predict(features_df.fillna(0)).withColumn(
            "names", self.model.encoding.class_names()
        )
        ranking_expr = "sort_array(zip_with(probabilities, names, (p, name) -> struct(-p AS doubt, name, p)))"
        return predictions.withColumn(
            "ranking", F.expr(f"IF(is_complete, {ranking_expr}, NULL)")
        ).selectExpr(
            "request_id",
            "IF(is_complete, 'SCORED', 'FAILED') AS status",
            "ranking[0].name AS predicted",
            "ranking.name AS classes",
            "ranking.p AS probabilities",
            *(f"given.{name}" for name in schemas.MODEL_FEATURES),
        )
