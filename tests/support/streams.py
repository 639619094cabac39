"""Feed a stored table to a streaming job with out-of-order rows, a restart and a replayed batch."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lodgelens.streaming.jobs import RunningJob


def run_with_restarts(
    start_job: Callable[[str, str], RunningJob], input_path: str, work_dir: Path
) -> DataFrame:
    """Stream the rows in random order as two batches, restarting the job between them.

    Simulates a failure after the first batch is written but before it is committed, so Spark replays it.
    """
    input_table = pq.read_table(input_path)
    source_dir = work_dir / "arriving"
    output_dir = work_dir / "job"
    source_dir.mkdir()
    first_half, second_half = np.array_split(
        np.random.default_rng(0).permutation(len(input_table)), 2
    )

    pq.write_table(input_table.take(first_half), source_dir / "first.parquet")
    start_job(str(source_dir), str(output_dir)).result()
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()

    pq.write_table(input_table.take(second_half), source_dir / "second.parquet")
    return start_job(str(source_dir), str(output_dir)).result()
