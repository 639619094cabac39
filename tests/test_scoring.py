"""Tests for batch and streaming request scoring."""

from statistics import fmean

import pytest

from lodgelens import schemas
from lodgelens.plans.scoring.job import score_requests
from lodgelens.plans.scoring.queries import known_homes_paths, publish_default_model
from lodgelens.sources.tables import table_path
from lodgelens.streaming import jobs
from tests.support.examples import CLASSES
from tests.support.frames import assert_same_rows, read_stored_rows
from tests.support.streams import run_with_restarts


@pytest.fixture(scope="module")
def models_dir(spark, data_dir, tmp_path_factory):
    return publish_default_model(
        spark, data_dir, str(tmp_path_factory.mktemp("models"))
    )


@pytest.fixture(scope="module")
def scores(spark, data_dir, models_dir, tmp_path_factory):
    requests_path = table_path(data_dir, "score_requests")
    output_path = tmp_path_factory.mktemp("scores") / "table"
    return score_requests(
        spark, requests_path, known_homes_paths(data_dir), models_dir, output_path
    ).collect()


def test_each_request_is_scored_once_unless_a_feature_is_null(data_dir, scores):
    request_ids = {
        row["request_id"] for row in read_stored_rows(data_dir, "score_requests")
    }
    assert sorted(row.request_id for row in scores) == sorted(request_ids)
    for row in scores:
        if any(row[name] is None for name in schemas.MODEL_FEATURES):
            assert (row.status, row.predicted, row.classes, row.probabilities) == (
                "FAILED",
                None,
                None,
                None,
            )
        else:
            assert (row.status, row.predicted, sorted(row.classes)) == (
                "SCORED",
                row.classes[0],
                CLASSES,
            )
            assert row.probabilities == sorted(row.probabilities, reverse=True)
            assert sum(row.probabilities) == pytest.approx(1)


def test_homes_with_higher_predicted_ratings_have_more_amenities(scores):
    mean_amenities = {
        label: fmean(row.amenity_count for row in scores if row.predicted == label)
        for label in CLASSES
    }
    assert mean_amenities["Very High Rating"] > mean_amenities["Medium Rating"]


def test_streaming_scores_match_batch_scores(
    spark, data_dir, models_dir, scores, tmp_path
):
    def start_stream(source, output):
        return jobs.score_arrivals(
            spark, source, known_homes_paths(data_dir), models_dir, output
        )

    assert_same_rows(
        run_with_restarts(
            start_stream, table_path(data_dir, "score_requests"), tmp_path
        ),
        scores,
    )


def test_error_names_missing_model_or_known_homes_table(
    spark, data_dir, models_dir, tmp_path
):
    requests_path = table_path(data_dir, "score_requests")
    with pytest.raises(FileNotFoundError, match="no model 'default'"):
        score_requests(
            spark,
            requests_path,
            known_homes_paths(data_dir),
            str(tmp_path),
            tmp_path / "scores",
        )
    with pytest.raises(FileNotFoundError, match="homes"):
        score_requests(
            spark, requests_path, [tmp_path / "homes"], models_dir, tmp_path / "scores"
        )
