"""Streaming jobs. Each produces the same table regardless of batching, arrival order or restarts.

A job stores its ``table`` and ``checkpoint`` in its output directory; restarting it with the same directory
resumes it. Late rows are never dropped, so there are no watermarks. The prediction monitor therefore keeps
every id in state, so the state store defaults to RocksDB unless the session configures another provider.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lodgelens import presets, schemas
from lodgelens.models.scoring import Scorer
from lodgelens.operators import cleaning, listing_pages, merging, metrics
from lodgelens.operators.quality.standards import (
    BEDS_COVER_BEDROOMS,
    INSIDE_BOUNDING_BOX,
    out_of_range_sql,
)
from lodgelens.sources import files
from lodgelens.sources.tables import read_table
from lodgelens.streaming.tables import AppendTable, UpsertTable, read_stream

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Data quality rules tracked by the monitor, each mapped to the SQL condition that identifies a violation.
MONITORED_RULES = {
    "missing_critical": " OR ".join(
        f"{name} IS NULL" for name in cleaning.CRITICAL_COLUMNS
    ),
    "missing_rating": f"{presets.RATING} IS NULL",
    "bad_price": out_of_range_sql("price"),
    "bad_rating": out_of_range_sql(presets.RATING),
    "too_few_beds": BEDS_COVER_BEDROOMS.broken_when,
    "outside_box": INSIDE_BOUNDING_BOX.broken_when,
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. With an ``interval`` (e.g. ``"1 minute"``) a job keeps running; otherwise it stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class RunningJob:
    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def upsert_pages(
    spark: SparkSession,
    pages_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Upsert each listing's capacity, location and rating from its latest successful fetch."""
    sections = (listing_pages.CAPACITY, listing_pages.LOCATION_AND_RATING)
    schema = {"url": "string", "fetch_id": "bigint", "fetched_at": "timestamp"}
    schema |= {
        name: schemas.SCRAPED[name] for section in sections for name in section.fields
    }
    table = UpsertTable(
        spark,
        files.join(output_dir, "table"),
        schema,
        ["url"],
        listing_pages.FETCH_ORDER,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            listing_pages.extract_latest_fields(batch_df, ["url"], sections), batch_id
        )

    pages = read_stream(spark, pages_path, schemas.LISTING_PAGES, pace.files_per_batch)
    return RunningJob(
        _start(pages.writeStream.foreachBatch(upsert_batch), output_dir, pace),
        table.read,
    )


def append_scraped(
    spark: SparkSession,
    scraped_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Append scraped records to a merged table, which may already contain output from the merge job."""
    merged = merging.conform_scraped(
        read_stream(spark, scraped_path, schemas.SCRAPED, pace.files_per_batch)
    )
    staging_dir = files.join(output_dir, "checkpoint", "staging")
    table = AppendTable(
        spark, files.join(output_dir, "table"), staging_dir, dict(merged.dtypes)
    )
    return RunningJob(
        _start(merged.writeStream.foreachBatch(table.append), output_dir, pace),
        table.read,
    )


def monitor_quality(
    spark: SparkSession,
    listings_path: str,
    aliases_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain running per-city counts of listings that violate each of the ``MONITORED_RULES``."""
    listings = read_stream(spark, listings_path, schemas.MERGED, pace.files_per_batch)
    listings = cleaning.replace_aliases(
        listings, "city", read_table(spark, aliases_path, schemas.CITY_ALIASES)
    )
    violation_counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in MONITORED_RULES.items()
    )
    city_counts = listings.groupBy("city").agg(
        F.expr("count(*) AS row_count"), *violation_counts
    )
    return _start_upsert_job(city_counts, ["city"], output_dir, pace)


def monitor_predictions(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain daily test accuracy, over-promise and undersell rates per run. Late rows update their event date."""
    predictions = read_stream(
        spark, predictions_path, schemas.PREDICTIONS, pace.files_per_batch
    )
    utc_day = (
        "date_from_unix_date(int(floor(unix_seconds(predicted_at) / 86400))) AS utc_day"
    )
    daily_metrics = (
        predictions.filter(
            "split_name = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL"
        )
        .dropDuplicates(["prediction_id"])
        .withColumn("gap", metrics.tier_gap())
        .groupBy("run_id", F.expr(utc_day))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(actual = predicted) / count(*) AS accuracy"),
            F.expr("count_if(gap > 0) / count(*) AS over_promise_rate"),
            F.expr("count_if(gap < 0) / count(*) AS undersell_rate"),
        )
    )
    return _start_upsert_job(daily_metrics, ["run_id", "utc_day"], output_dir, pace)


def score_arrivals(
    spark: SparkSession,
    requests_path: str,
    known_homes_paths: Sequence[str],
    models_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Score each request once, using the default model and the known homes as of job startup."""
    scorer = Scorer.load(spark, models_dir, known_homes_paths)
    # The sink deduplicates by request_id and keeps the first score, so the stream can be stateless.
    table = UpsertTable(
        spark,
        files.join(output_dir, "table"),
        schemas.SCORES,
        ["request_id"],
        keep_first=True,
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(scorer.score(batch_df.dropDuplicates(["request_id"])), batch_id)

    requests = read_stream(
        spark, requests_path, schemas.SCORE_REQUESTS, pace.files_per_batch
    )
    return RunningJob(
        _start(requests.writeStream.foreachBatch(score_batch), output_dir, pace),
        table.read,
    )


def _start_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str, pace: TriggerConfig
) -> RunningJob:
    spark = aggregated_df.sparkSession
    spark.conf.set(
        _STATE_STORE_KEY, spark.conf.get(_STATE_STORE_KEY, _ROCKSDB_PROVIDER)
    )
    table = UpsertTable(
        spark, files.join(output_dir, "table"), dict(aggregated_df.dtypes), keys
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return RunningJob(_start(writer, output_dir, pace), table.read)


def _start(
    writer: DataStreamWriter, output_dir: str, pace: TriggerConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=files.join(output_dir, "checkpoint")
    )
