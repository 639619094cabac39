"""Encode examples as model feature vectors, using an encoding fitted on the training rows only.

An encoded example has ``scaled`` (standardised numeric features) and a sparse one-hot encoding of its categorical
features: ``codes`` (indices) and ``code_weights`` (values). An original example has one entry per categorical
feature, with value 1; a synthetic example interpolated between two others has two.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens import presets
from lodgelens.concurrency import run_concurrently
from lodgelens.functions.columns import column
from lodgelens.operators.neighbours import NeighbourSearch
from lodgelens.operators.sampling import stratified_sample
from lodgelens.operators.transforms import Vocabulary, fit_scaling, scaled_columns
from lodgelens.session import max_fit_rows
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, write_table
from lodgelens.sources.workspace import Staged, checkpoint, stage

LABEL = presets.RATING_CLASS


@dataclass(frozen=True)
class Encoding:
    """Sorted class names, a one-hot vocabulary (each feature's smallest value dropped) and scaling parameters."""

    classes: Sequence[str]
    vocabulary: Vocabulary
    scaling: Mapping[str, Sequence[float]]

    @property
    def feature_count(self) -> int:
        return len(self.vocabulary.columns) + len(self.scaling)

    def apply(self, examples: DataFrame) -> DataFrame:
        """Add the encoded features and ``label``, the class index, which is null for a missing or unseen class."""
        class_name = (
            F.col(LABEL) if LABEL in examples.columns else F.lit(None).cast("string")
        )
        encoded_cols = {
            "code_weights": F.expr("transform(codes, code -> double(code >= 0))"),
            "scaled": F.array(*scaled_columns(self.scaling).values()).cast(
                "array<double>"
            ),
            "label": (
                F.nullifzero(F.array_position(self.class_names(), class_name)) - 1
            ).cast("int"),
        }
        return self.vocabulary.with_codes(examples).withColumns(encoded_cols)

    def class_names(self) -> Column:
        return F.lit(list(self.classes)).cast("array<string>")

    def class_of(self, label: Column | str = "label") -> Column:
        """Return the class name for a label index."""
        return F.get(self.class_names(), label)

    def with_vector(self, encoded: DataFrame, blended: bool = False) -> DataFrame:
        """Add ``features``, a Spark ML vector of the one-hot indicators followed by the numeric features."""
        if blended:
            return encoded.withColumn("features", self._blended_vector())
        sizes = self.vocabulary.sizes
        levels = {
            f"_level{i}": F.expr(
                f"IF(codes[{i}] < 0, {size}, codes[{i}] - {end - size})"
            ).alias(f"_level{i}", metadata=_nominal_metadata(size + 1))
            for i, (size, end) in enumerate(zip(sizes, accumulate(sizes), strict=True))
            if size
        }
        numeric = {
            f"_number{i}": F.expr(f"scaled[{i}] AS _number{i}")
            for i in range(len(self.scaling))
        }
        df = encoded.select("*", *levels.values(), *numeric.values())
        one_hot = [f"{name}_hot" for name in levels]
        if levels:
            # The category counts come from the column metadata, so this fit does not scan the data.
            df = (
                OneHotEncoder(inputCols=list(levels), outputCols=one_hot)
                .fit(df)
                .transform(df)
            )
        df = VectorAssembler(
            inputCols=[*one_hot, *numeric], outputCol="features", handleInvalid="keep"
        ).transform(df)
        return df.select(
            *map(column, encoded.columns),
            F.col("features").alias("features", metadata={"ml_attr": {}}),
        )

    def _blended_vector(self) -> Column:
        """Build a sparse vector via JSON, since Spark has no function to create one from indices and values."""
        width = self.vocabulary.width
        num_numeric = len(self.scaling)
        indicators = "sort_array(filter(arrays_zip(codes, code_weights), entry -> entry.codes >= 0))"
        numeric_indices = ", ".join(str(width + index) for index in range(num_numeric))
        json_expr = f"""to_json(named_struct('vector', named_struct(
            'type', 0, 'size', {width + num_numeric},
            'indices', concat({indicators}.codes, array({numeric_indices})),
            'values', concat({indicators}.code_weights, scaled))))"""
        return F.from_json(F.expr(json_expr), StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    def search(
        self, metric: str = "euclidean", same_class: bool = False, reach: float = 1.0
    ) -> NeighbourSearch:
        """Create a nearest-neighbour search for examples in this encoding."""
        num_classes = len(self.classes) if same_class else None
        return NeighbourSearch(
            len(self.scaling), len(self.vocabulary.columns), metric, num_classes, reach
        )

    def save(self, folder: str) -> None:
        table = self.vocabulary.table.gathered()
        write_table(table, files.join(folder, "vocabulary"))
        metadata = {
            "classes": self.classes,
            "text_features": self.vocabulary.columns,
            "scaling": self.scaling,
        }
        files.write_json(
            table.sparkSession, files.join(folder, "encoding.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        metadata = files.read_json(spark, files.join(folder, "encoding.json"))
        if metadata is None:
            raise FileNotFoundError(f"there is no encoding at {folder}")
        table = stage(read_table(spark, files.join(folder, "vocabulary")))
        return cls(
            metadata["classes"],
            Vocabulary(metadata["text_features"], table),
            metadata["scaling"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training examples and their row count per label."""

    encoding: Encoding
    table: Staged
    class_sizes: Sequence[int]

    COLUMNS = ("example_id", "label", "scaled", "codes", "code_weights")

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        text_features: Sequence[str] = presets.TEXT_FEATURES,
        numeric_features: Sequence[str] = presets.NUMERIC_FEATURES,
    ) -> "TrainingSet":
        """Drop incomplete examples, then fit an encoding on the rest and apply it."""
        examples = drop_incomplete_examples(examples)
        sizes, vocabulary, scaling = run_concurrently(
            examples.sparkSession,
            lambda: class_sizes(examples),
            lambda: Vocabulary.of(examples, text_features, drop_first=True),
            lambda: fit_scaling(examples, numeric_features),
        )
        encoding = Encoding(list(sizes), vocabulary, scaling)
        return cls(
            encoding,
            stage(encoding.apply(examples).select(*cls.COLUMNS)),
            list(sizes.values()),
        )

    @property
    def spark(self) -> SparkSession:
        return self.table.frame.sparkSession

    @property
    def class_weights(self) -> list[float]:
        """Balanced class weights, which give every non-empty class the same total weight."""
        num_rows = self.table.rows
        sizes = self.class_sizes
        return [
            num_rows / (size * sum(map(bool, sizes))) if size else 0.0 for size in sizes
        ]

    @cached_property
    def model_rows(self) -> DataFrame:
        """The training data in Spark ML format: ``label``, ``features`` and a class-balancing ``weight``.

        Each training iteration runs a job over all partitions, so partition count and size grow at the same rate.
        Both depend only on the examples, so a given seed produces the same model regardless of input partitioning.
        """
        num_rows = self.table.rows
        sizes = self.class_sizes
        num_partitions = math.isqrt(num_rows) // 25 + 1
        sorted_df = self.table.frame.repartition(
            num_partitions, "example_id"
        ).sortWithinPartitions("example_id")
        vectors_df = self.encoding.with_vector(
            sorted_df, blended="is_synthetic" in sorted_df.columns
        )
        label = F.col("label").alias("label", metadata=_nominal_metadata(len(sizes)))
        weight = F.lit(self.class_weights)[F.col("label")].alias("weight")
        return checkpoint(vectors_df.select("example_id", label, weight, "features"))

    @cached_property
    def bounded(self) -> "TrainingSet":
        """This training set, or a stratified sample of it if it exceeds ``spark.lodgelens.maxFitRows``."""
        limit = max_fit_rows(self.spark)
        if limit is None or self.table.rows <= limit:
            return self
        sizes = [
            min(size, max(1, size * limit // self.table.rows))
            for size in self.class_sizes
        ]
        sample_df = stratified_sample(
            self.table.frame,
            "label",
            self.class_sizes,
            sizes,
            ["example_id"],
            "fit rows",
        )
        return TrainingSet(self.encoding, stage(sample_df), sizes)


def drop_incomplete_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that contain a null or NaN. Duplicates are kept."""
    return examples.dropna()


def class_sizes(examples: DataFrame) -> dict[str, int]:
    """Return the number of examples per class, sorted by class name."""
    return dict(sorted(examples.groupBy(LABEL).count().collect()))


def _nominal_metadata(num_categories: int) -> dict:
    """Return column metadata declaring the category count, so Spark ML neither infers nor caps it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
