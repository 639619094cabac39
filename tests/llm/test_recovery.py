"""Test that results are identical when recomputed after executor loss."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from lodgelens.llm import jaccard, mixing, substrings
from tests.llm.corpus import documents, edge_case_rows, random_words

OPERATORS = {
    "near_duplicates": jaccard.drop_near_duplicates,
    "repeated_passages": substrings.without_repeats,
    "source_mix": lambda docs: mixing.mix_corpus(docs, (1, 2, 3)),
}


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def collect_with_stage_count(df: DataFrame) -> tuple[list[str], int]:
    """Collect ``df`` and return its sorted row reprs and the number of stages run by the final job."""
    rows = sorted(map(repr, df.collect()))
    context = df.sparkSession.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = map(
        tracker.getStageInfo,
        tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds,
    )
    return rows, sum(stage.numCompletedTasks > 0 for stage in stages if stage)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=list(OPERATORS))
def test_recomputes_same_result_from_shared_storage(spark, operator):
    passage = random_words(60, 1000)
    rows = [
        (i, " ".join(random_words(70, i % 25) + passage * (i % 2)), f"source{i % 3}")
        for i in range(80)
    ]
    result = operator(documents(spark, rows + edge_case_rows()))
    before, stages_before = collect_with_stage_count(result)

    simulate_executor_loss(spark)
    after, stages_after = collect_with_stage_count(result)
    assert stages_after > stages_before
    assert before and after == before
