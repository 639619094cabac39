"""Check that streaming jobs match batch results regardless of arrival order, restarts and replays."""

from functools import partial

import pytest

from lodgelens.definitions import load_sql_definition
from lodgelens.operators.merging import conform_scraped
from lodgelens.plans.merge.job import merge_tables
from lodgelens.sources.tables import load, table_path
from lodgelens.streaming import jobs
from lodgelens.streaming.queries import stream_page_upsert
from lodgelens.streaming.tables import UpsertTable
from tests.support import pages
from tests.support.frames import assert_same_rows, read_stored_rows, table
from tests.support.streams import run_with_restarts

VERSIONED_SCHEMA = {"key": "string", "version": "int", "note": "string"}


def batch(spark, *rows):
    return table(spark, "key string, version int, note string", rows)


def test_upsert_handles_replays_compaction_and_partial_writes(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["key"], ["version"], max_parts=2
    )
    assert upsert_table.read().collect() == []
    upsert_table.upsert(batch(spark, ("a", 5, "first"), (None, 1, "first")), 0)
    for _ in range(2):
        upsert_table.upsert(batch(spark, ("a", 4, "late"), ("b", 1, "second")), 1)
    upsert_table.upsert(batch(spark, (None, 2, None)), 2)
    batch(spark, ("b", 9, "never finished")).write.parquet(
        str(tmp_path / "batch-000000000003")
    )

    assert_same_rows(
        upsert_table.read(), [("a", 5, "first"), ("b", 1, "second"), (None, 2, None)]
    )
    assert not any(
        "batch-000000000000" in path for path in upsert_table.read().inputFiles()
    )


def test_small_batches_do_not_rewrite_other_buckets_or_large_files(spark, tmp_path):
    upsert_table = UpsertTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        ["key"],
        keep_first=True,
        buckets=4,
        max_parts=3,
    )
    rows = [(str(i), i, "first") for i in range(10_000)]
    upsert_table.upsert(batch(spark, *rows), 0)
    large_files = set(upsert_table.read().inputFiles())
    for batch_id in (1, 2, 3):
        upsert_table.upsert(batch(spark, ("7", batch_id, "again")), batch_id)
    [compacted_file] = set(upsert_table.read().inputFiles()) ^ large_files
    assert spark.read.parquet(compacted_file).count() == 1
    assert_same_rows(upsert_table.read(), rows)


def test_streaming_into_merged_table_preserves_existing_rows(spark, tiny_dir, tmp_path):
    scraped_path = table_path(tiny_dir, "scraped_listings")
    target_path = str(tmp_path / "job" / "table")
    merge_result = merge_tables(
        spark, table_path(tiny_dir, "bulk_listings"), scraped_path, target_path
    )
    expected = (
        merge_result.table.collect()
        + conform_scraped(load(spark, tiny_dir, "scraped_listings")).collect()
    )
    run_with_restarts(partial(jobs.append_scraped, spark), scraped_path, tmp_path)
    assert_same_rows(spark.read.parquet(target_path), expected)

    batch(spark, ("a", 1, None)).write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileExistsError, match="other columns"):
        jobs.append_scraped(spark, scraped_path, str(tmp_path))


def test_page_upsert(spark, data_dir, tmp_path):
    fetches = sorted(
        read_stored_rows(data_dir, "listing_pages"),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    )
    latest_by_url = {
        page["url"]: page | pages.details(page["html"])
        for page in fetches
        if page["html"] is not None
    }
    single_run_df = stream_page_upsert(spark, data_dir)
    actual_df = single_run_df.drop("fetched_at")
    assert_same_rows(
        actual_df,
        [[page[name] for name in actual_df.columns] for page in latest_by_url.values()],
    )
    restarted_df = run_with_restarts(
        partial(jobs.upsert_pages, spark),
        table_path(data_dir, "listing_pages"),
        tmp_path,
    )
    assert_same_rows(restarted_df, single_run_df)


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_merge_scraped", "scraped_listings"),
        ("stream_quality_monitor", "listings"),
        ("stream_prediction_monitor", "predictions"),
    ],
)
def test_jobs_are_idempotent_across_restarts_and_replays(
    spark, data_dir, duck, tmp_path, name, source
):
    aliases_path = table_path(data_dir, "city_aliases")
    jobs_by_source = {
        "scraped_listings": partial(jobs.append_scraped, spark),
        "listings": lambda input_path, output_path: jobs.monitor_quality(
            spark, input_path, aliases_path, output_path
        ),
        "predictions": partial(jobs.monitor_predictions, spark),
    }
    actual_df = run_with_restarts(
        jobs_by_source[source], table_path(data_dir, source), tmp_path
    )
    assert_same_rows(actual_df, duck.sql(load_sql_definition(name)).fetchall())


def test_missing_source_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        jobs.append_scraped(spark, str(tmp_path / "absent"), str(tmp_path))
