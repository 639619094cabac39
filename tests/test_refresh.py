"""Tests for the end-to-end refresh pipeline, resuming after an interruption, and the CLI."""

import math
import shutil

import pytest

from lodgelens import schemas
from lodgelens.cli import main
from lodgelens.models import families
from lodgelens.models.runs import RunLog
from lodgelens.plans.refresh import job, queries
from lodgelens.plans.refresh.job import STAGES, RefreshPipeline
from lodgelens.sources.tables import load, read_table, table_path, write_table
from tests.support.frames import assert_same_rows, index_by_key, read_stored_rows


@pytest.fixture(scope="module")
def refreshed(spark, tiny_dir, tmp_path_factory):
    """Interrupt a refresh in the clean stage, resume it, and return the pipeline and the stages run on resume."""
    pipeline = RefreshPipeline(
        spark, tiny_dir, str(tmp_path_factory.mktemp("refresh")), models=["baseline"]
    )

    def fail_mid_write(spark, merged_path, *_):
        read_table(spark, merged_path).limit(3).write.parquet(pipeline.path("cleaned"))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "clean_table", fail_mid_write)
        pipeline.run()
    with pytest.raises(RuntimeError, match="needs stage clean"):
        pipeline.run_stage("features")
    return pipeline, pipeline.run()


def test_refresh_resumes_at_first_incomplete_stage(refreshed):
    pipeline, resumed_stages = refreshed
    assert resumed_stages == ["clean", "features", "train"]
    assert pipeline.run() == []


def test_stage_outputs_are_consistent_with_upstream_tables(spark, tiny_dir, refreshed):
    pipeline, _ = refreshed
    summary = index_by_key(pipeline.summary(), "stage")
    counts = {stage: row.row_count for stage, row in summary.items()}
    merged_df = read_table(spark, pipeline.path("merged")).toPandas()
    valid_df = merged_df.dropna(
        subset=[
            "price",
            "city",
            "property_type",
            "review_scores_rating",
            "latitude",
            "longitude",
        ]
    )

    assert counts["scraped"] > len(read_stored_rows(tiny_dir, "scraped_listings"))
    assert counts["merged"] == counts["scraped"] + len(
        read_stored_rows(tiny_dir, "bulk_listings")
    )
    assert (counts["cleaned"], counts["featured"]) == (
        len(valid_df),
        (valid_df.review_scores_rating >= 3).sum(),
    )
    assert counts["test"] == math.ceil(counts["featured"] / 5)
    assert summary["cleaned"].mean_price == pytest.approx(
        valid_df.price.clip(10, 10000).mean()
    )
    assert summary["train"].mean_price is None

    train, test = (
        read_table(spark, pipeline.path(split)) for split in ("train", "test")
    )
    assert train.dtypes == list(schemas.EXAMPLES.items())
    assert_same_rows(
        train.union(test), read_table(spark, f"{pipeline.output_dir}/features/ready")
    )


def test_cli_commands_run_on_refreshed_tables(
    spark, tiny_dir, refreshed, tmp_path, capsys
):
    pipeline, _ = refreshed
    requests_path = table_path(tiny_dir, "score_requests")
    models_dir = f"{pipeline.output_dir}/train/models"
    commands = [
        [
            "score",
            requests_path,
            models_dir,
            f"{tmp_path}/scores",
            "--known-homes",
            pipeline.path("featured"),
        ],
        ["select", pipeline.path("featured"), f"{tmp_path}/selected.csv", "--top", "3"],
        ["dashboard", pipeline.path("cleaned"), f"{tmp_path}/dashboard"],
        [
            "clean-batch",
            pipeline.path("merged"),
            f"{pipeline.output_dir}/clean/statistics",
            f"{tmp_path}/batch",
        ],
        [
            "stream-merge",
            table_path(tiny_dir, "scraped_listings"),
            f"{tmp_path}/stream",
        ],
        ["compare", f"{pipeline.output_dir}/train"],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert "baseline" in capsys.readouterr().out
    assert read_table(spark, tmp_path / "scores").dtypes == list(schemas.SCORES.items())
    assert read_table(spark, tmp_path / "selected.csv").columns[::4] == [
        "row_id",
        "rating_category",
    ]
    assert_same_rows(
        read_table(spark, tmp_path / "batch"),
        read_table(spark, pipeline.path("cleaned")),
    )
    charts = {
        path.name: read_table(spark, path).count()
        for path in (tmp_path / "dashboard").iterdir()
    }
    assert (
        charts["headline"],
        charts["rating_histogram"],
        charts["correlation_matrix"],
    ) == (1, 50, 45)
    assert (
        min(charts["boxes_by_city"], charts["boxes_by_room_type"], charts["map_points"])
        > 0
    )


def test_exit_codes_report_failed_models_and_invalid_input(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        families.FAMILIES, "knn", families.Family("knn", lambda training: 1 / 0)
    )
    assert (
        main(
            [
                "train",
                tiny_dir,
                str(tmp_path),
                "--models",
                "knn",
                "baseline",
                "--folds",
                "0",
            ]
        )
        == 1
    )
    assert (tmp_path / "models" / "baseline.json").exists()
    assert main(["validate", f"{tmp_path}/absent", str(tmp_path)]) == 2
    assert main(["features", tiny_dir, str(tmp_path), "--test-ratio", "0.3"]) == 2


def test_full_refresh_matches_resumed_run_and_detects_changes(
    spark, tiny_dir, refreshed, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    shutil.copytree(
        tiny_dir, data_dir, ignore=shutil.ignore_patterns("bulk_listings.*")
    )
    data_dir.chmod(0o700)
    bulk_df = load(spark, tiny_dir, "bulk_listings")
    write_table(bulk_df, table_path(data_dir, "bulk_listings"))
    monkeypatch.setattr(queries, "new_folder", lambda *_: output_dir)
    assert_same_rows(queries.full_refresh(spark, str(data_dir)), refreshed[0].summary())

    rerun = RefreshPipeline(spark, str(data_dir), output_dir)
    merged_df = read_table(spark, refreshed[0].path("merged"))
    assert_same_rows(read_table(spark, rerun.path("merged")), merged_df)
    runs = (
        RunLog(spark, f"{output_dir}/train/runs")
        .leaderboard()
        .select("model_name", "run_status", "run_rank")
    )
    assert_same_rows(
        runs, [("logistic_regression", "FINISHED", 1), ("baseline", "FINISHED", 2)]
    )

    def get_pending_stages(pipeline):
        return [stage for stage in STAGES if not pipeline.finished_build(stage)]

    assert get_pending_stages(
        RefreshPipeline(spark, str(data_dir), output_dir, models=["knn"])
    ) == ["train"]
    bulk_df.limit(3).write.parquet(table_path(data_dir, "bulk_listings"), mode="append")
    assert get_pending_stages(rerun) == [
        "merge",
        "validate",
        "clean",
        "features",
        "train",
    ]
    rerun.run_stage("merge")
    assert read_table(spark, rerun.path("merged")).count() == merged_df.count() + 3
    rerun.run_stage("scrape")
    assert rerun.finished_build("scrape") and not rerun.finished_build("merge")
