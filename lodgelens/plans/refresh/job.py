"""Pipeline job that runs all stages in order and resumes where a previous run stopped."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lodgelens import presets
from lodgelens.concurrency import map_concurrently
from lodgelens.plans.cleaning.job import clean_table
from lodgelens.plans.crawl.job import extract_listings
from lodgelens.plans.features.job import build_feature_tables
from lodgelens.plans.merge.job import merge_tables
from lodgelens.plans.quality.job import validate_table
from lodgelens.plans.training.job import train_models
from lodgelens.sources import files
from lodgelens.sources.tables import (
    fingerprint,
    load,
    read_table,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its upstream stage.
STAGES = {
    "scrape": None,
    "merge": "scrape",
    "validate": "merge",
    "clean": "merge",
    "features": "clean",
    "train": "features",
}

# Source tables that each stage reads directly from the data directory.
_SOURCE_TABLES = {
    "scrape": ("search_pages", "listing_pages", "scraped_listings"),
    "merge": ("bulk_listings",),
    "clean": ("city_aliases",),
}

# Stage output table -> (path relative to the output directory, price column, rating column).
_TABLES = {
    "scraped": ("scrape/scraped", "price_per_night", "rating"),
    "merged": ("merge/merged", "price", presets.RATING),
    "cleaned": ("clean/cleaned", "price", presets.RATING),
    "featured": ("features/featured", "price", presets.RATING),
    "train": ("features/train_examples.parquet", "NULL", "NULL"),
    "test": ("features/test_examples.parquet", "NULL", "NULL"),
}


@dataclass(frozen=True)
class RefreshPipeline:
    """Pipeline from the inputs in ``data_dir`` to a trained model, with one directory per stage in ``output_dir``.

    Each stage clears its completion marker before writing and sets a new one on success. The marker stores a
    build ID and a fingerprint of the stage's inputs and upstream build ID, so changing the input files, changing
    the model list or rerunning a stage invalidates all dependent stages.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    models: Sequence[str] = ("baseline", "logistic_regression")

    def run(self, restart: bool = False) -> list[str]:
        """Run incomplete or stale stages, or all stages if ``restart`` is set, and return their names."""
        executed_stages, build_ids = [], {None: None}
        for stage, upstream in STAGES.items():
            origin = self._origin(stage, build_ids[upstream])
            build_ids[stage] = None if restart else self._build_from(stage, origin)
            if not build_ids[stage]:
                build_ids[stage] = self._build(stage, origin)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it is already complete. Its upstream stage must be complete and up to date."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        upstream = STAGES[stage]
        upstream_build_id = upstream and self.finished_build(upstream)
        if upstream and not upstream_build_id:
            raise RuntimeError(
                f"stage {stage} needs stage {upstream}, which is not finished"
            )
        self._build(stage, self._origin(stage, upstream_build_id))

    def finished_build(self, stage: str) -> str | None:
        """Return the stage's build ID if its output is complete and up to date, otherwise ``None``."""
        upstream = STAGES[stage]
        return self._build_from(
            stage, self._origin(stage, upstream and self.finished_build(upstream))
        )

    def path(self, table: str) -> str:
        return files.join(self.output_dir, _TABLES[table][0])

    def summary(self) -> DataFrame:
        """Return the row count, mean price and mean rating of each stage output table."""

        def summarise_table(table: str) -> DataFrame:
            _, price_column, rating_column = _TABLES[table]
            mean_exprs = (
                f"avg({price_column}) AS mean_price",
                f"avg({rating_column}) AS mean_rating",
            )
            df = read_table(self.spark, self.path(table))
            return df.selectExpr(
                f"'{table}' AS stage", "count(*) AS row_count", *mean_exprs
            )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(self.spark, summarise_table, _TABLES),
        )

    def _marker(self, stage: str) -> str:
        return files.join(self.output_dir, "_progress", f"{stage}.json")

    def _origin(self, stage: str, upstream_build_id: str | None) -> str:
        """Return a fingerprint of the stage's source tables, upstream build ID and, for training, the model list."""
        table_paths = [
            table_path(self.data_dir, name) for name in _SOURCE_TABLES.get(stage, ())
        ]
        return fingerprint(
            self.spark,
            table_paths,
            upstream_build_id,
            list(self.models) if stage == "train" else None,
        )

    def _build_from(self, stage: str, origin: str) -> str | None:
        marker = files.read_json(self.spark, self._marker(stage)) or {}
        return marker["build"] if marker.get("origin") == origin else None

    def _build(self, stage: str, origin: str) -> str:
        log.info("running stage %s", stage)
        files.write_json(self.spark, self._marker(stage), {})
        stage_runners = (
            self._scrape,
            self._merge,
            self._validate,
            self._clean,
            self._features,
            self._train,
        )
        dict(zip(STAGES, stage_runners, strict=True))[stage](
            files.join(self.output_dir, stage)
        )
        marker = {"build": uuid.uuid4().hex, "origin": origin}
        files.write_json(self.spark, self._marker(stage), marker)
        return marker["build"]

    def _scrape(self, stage_dir: str) -> None:
        input_paths = table_path(self.data_dir, "search_pages"), table_path(
            self.data_dir, "listing_pages"
        )
        records = extract_listings(
            self.spark, *input_paths, files.join(stage_dir, "crawl")
        ).records.drop("crawl_id")
        write_table(
            records.unionByName(load(self.spark, self.data_dir, "scraped_listings")),
            self.path("scraped"),
        )

    def _merge(self, stage_dir: str) -> None:
        bulk_path = table_path(self.data_dir, "bulk_listings")
        merge_tables(
            self.spark,
            bulk_path,
            self.path("scraped"),
            self.path("merged"),
            add_row_key=True,
        )

    def _validate(self, stage_dir: str) -> None:
        validate_table(self.spark, self.path("merged"), stage_dir)

    def _clean(self, stage_dir: str) -> None:
        clean_table(
            self.spark,
            self.path("merged"),
            stage_dir,
            table_path(self.data_dir, "city_aliases"),
        )

    def _features(self, stage_dir: str) -> None:
        build_feature_tables(self.spark, self.path("cleaned"), stage_dir)

    def _train(self, stage_dir: str) -> None:
        examples_dir = files.join(self.output_dir, "features")
        if failed_runs := train_models(
            self.spark, examples_dir, stage_dir, self.models, experiment="refresh"
        ).failed:
            raise RuntimeError(
                "; ".join(
                    f"{run.model_name} failed: {run.error}" for run in failed_runs
                )
            )
