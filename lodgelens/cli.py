"""Command-line interface with one subcommand per job. Run ``lodgelens COMMAND --help`` for usage."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lodgelens import presets
from lodgelens.models import balancing, families
from lodgelens.models.runs import RunLog
from lodgelens.models.trained import DEFAULT_MODEL_NAME
from lodgelens.plans.balancing.job import balance_examples
from lodgelens.plans.cleaning.job import clean_batch, clean_table
from lodgelens.plans.crawl.job import PART_BYTES, extract_listings
from lodgelens.plans.exploration.job import refresh_dashboard
from lodgelens.plans.features.job import build_feature_tables, write_selected_features
from lodgelens.plans.merge.job import ingest_exports, merge_tables
from lodgelens.plans.quality.job import validate_table
from lodgelens.plans.refresh.job import STAGES, RefreshPipeline
from lodgelens.plans.scoring.job import score_requests
from lodgelens.plans.training.job import RUNS_FOLDER, SuiteResult, train_models
from lodgelens.session import build_session
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, write_table
from lodgelens.streaming import jobs as streams

log = logging.getLogger("lodgelens")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a model failed and 2 for invalid input."""
    args = vars(_build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    if "interval" in args:
        args["pace"] = streams.TriggerConfig(
            args.pop("interval"), args.pop("files_per_batch")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(build_session(master), **args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 2
    if isinstance(result, streams.RunningJob):
        result.query.awaitTermination()
    return 1 if isinstance(result, SuiteResult) and result.failed else 0


def _convert_table(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Convert a table between Parquet and CSV; paths ending in .csv are treated as CSV."""
    write_table(read_table(spark, input_path), output_path)


def _select_features(
    spark: SparkSession, featured_path: str, output_path: str, target: str, top: int
) -> None:
    """Drop redundant numeric features and write the top-ranked ones with the target column."""
    write_selected_features(
        read_table(spark, featured_path), output_path, target, top=top
    ).show(100, truncate=False)


def _compare_runs(spark: SparkSession, training_dir: str) -> None:
    """Show the leaderboard of training runs logged in a directory, best first."""
    leaderboard = RunLog(spark, files.join(training_dir, RUNS_FOLDER)).leaderboard()
    leaderboard.orderBy("experiment", leaderboard.run_rank.asc_nulls_last()).show(
        1000, truncate=False
    )


def _run_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    models: Sequence[str],
    stage: str | None,
    restart: bool,
) -> None:
    """Run all incomplete stages from page extraction to model training, or a single named stage."""
    pipeline = RefreshPipeline(spark, data_dir, output_dir, models)
    if stage:
        pipeline.run_stage(stage)
    else:
        pipeline.run(restart)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodgelens", description="Spark jobs for short-stay rental listings."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> Callable[..., argparse.Action]:
        sub = subparsers.add_parser(
            name,
            help=job.__doc__.splitlines()[0].replace("``", ""),
            description=job.__doc__,
        )
        sub.set_defaults(job=job)
        for path_arg in path_args:
            sub.add_argument(path_arg)
        if name.startswith("stream-"):
            sub.add_argument(
                "--interval",
                help="keep running at this pace, such as '1 minute'; else catch up and stop",
            )
            sub.add_argument("--files-per-batch", type=int)
        return sub.add_argument

    add_option = add_command(
        "extract",
        extract_listings,
        "search_pages_path",
        "listing_pages_path",
        "output_dir",
    )
    add_option("--listings-per-crawl", type=int, default=presets.LISTINGS_PER_CRAWL)
    add_option("--site-root", default=presets.SITE_ROOT)
    add_option(
        "--part-bytes",
        type=int,
        default=PART_BYTES,
        help="stored listing pages to extract between two saves",
    )

    add_command("ingest", ingest_exports, "deliveries_path", "output_dir")
    add_command("convert", _convert_table, "input_path", "output_path")

    add_option = add_command(
        "merge", merge_tables, "bulk_path", "scraped_path", "output_path"
    )
    add_option("--add-row-key", action="store_true")

    add_command("validate", validate_table, "input_path", "report_dir")

    add_option = add_command("clean", clean_table, "merged_path", "output_dir")
    add_option(
        "--aliases",
        dest="aliases_path",
        help="table of city spellings; the built-in ones by default",
    )
    add_command(
        "clean-batch", clean_batch, "batch_path", "statistics_dir", "output_path"
    )

    add_option = add_command(
        "features", build_feature_tables, "cleaned_path", "output_dir"
    )
    add_option("--train-ratio", type=float, default=0.8)
    add_option("--test-ratio", type=float, default=0.2)
    add_option(
        "--keep-low",
        action="store_true",
        help="keep the listings of the lowest rating class",
    )

    add_option = add_command("select", _select_features, "featured_path", "output_path")
    add_option("--target", default=presets.RATING_CLASS)
    add_option("--top", type=int, default=15)

    add_option = add_command(
        "dashboard", refresh_dashboard, "cleaned_path", "output_dir"
    )
    add_option(
        "--correlation-method",
        choices=("pearson", "spearman", "kendall"),
        default="pearson",
    )

    add_option = add_command("balance", balance_examples, "examples_path", "output_dir")
    add_option("--method", choices=balancing.PRESETS, default="smote_tomek")

    add_option = add_command("train", train_models, "data_dir", "output_dir")
    add_option(
        "--models", nargs="+", choices=families.FAMILIES, help="all eight by default"
    )
    add_option(
        "--balance",
        dest="balance_methods",
        nargs="+",
        choices=balancing.PRESETS,
        default=["none"],
    )
    add_option("--search", choices=families.SEARCH_STRATEGIES, default="fixed")
    add_option(
        "--grids", type=json.loads, help='JSON such as {"knn": {"neighbours": [5, 9]}}'
    )
    add_option(
        "--draws",
        type=int,
        default=families.RANDOM_CANDIDATES,
        help="candidates per model in a random search",
    )
    add_option("--folds", type=int, default=3)
    add_option("--experiment")
    add_command("compare", _compare_runs, "training_dir")

    known_homes_kwargs = {"dest": "known_homes_paths", "nargs": "+", "required": True}
    add_option = add_command(
        "score", score_requests, "requests_path", "models_dir", "output_path"
    )
    add_option("--known-homes", **known_homes_kwargs)
    add_option("--model-name", default=DEFAULT_MODEL_NAME)

    add_option = add_command("refresh", _run_refresh, "data_dir", "output_dir")
    add_option(
        "--models", nargs="+", choices=families.FAMILIES, default=RefreshPipeline.models
    )
    add_option("--stage", choices=STAGES)
    add_option("--restart", action="store_true", help="redo finished stages too")

    add_command("stream-pages", streams.upsert_pages, "pages_path", "output_dir")
    add_command("stream-merge", streams.append_scraped, "scraped_path", "output_dir")
    add_command(
        "stream-quality",
        streams.monitor_quality,
        "listings_path",
        "aliases_path",
        "output_dir",
    )
    add_command(
        "stream-predictions",
        streams.monitor_predictions,
        "predictions_path",
        "output_dir",
    )
    add_option = add_command(
        "stream-score",
        streams.score_arrivals,
        "requests_path",
        "models_dir",
        "output_dir",
    )
    add_option("--known-homes", **known_homes_kwargs)
    return parser
