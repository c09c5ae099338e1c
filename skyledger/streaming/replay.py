"""Backfill streaming jobs by replaying a table's history in several incremental deliveries.

After each delivery the jobs start, process all available data and stop, so every delivery after
the first resumes from a checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.history import delivery_by_file, delivery_by_load_time
from skyledger.session import small_split_settings
from skyledger.sources import filesystem
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.scratch import new_folder
from skyledger.streaming.running import read_observation_stream

StreamJob = Callable[[DataFrame], StreamingQuery]


def replay_observations(
    observations: DataFrame, *jobs: StreamJob, num_deliveries: int = 3
) -> None:
    """Replay all observations in load order, never splitting a load across deliveries.

    All deliveries are written to a staging directory in one pass, then moved into the stream's
    input directory one at a time.
    """
    spark = observations.sparkSession
    staging_dir = new_folder(spark, "waiting")
    input_dir = new_folder(spark, "inbox")
    deliveries_df = observations.withColumn(
        "delivery", delivery_by_load_time(observations, num_deliveries)
    )
    with small_split_settings(spark):
        deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    filesystem.create_folder(spark, input_dir)
    for partition in (
        f"delivery={delivery_id}" for delivery_id in range(num_deliveries)
    ):
        if filesystem.exists(spark, f"{staging_dir}/{partition}"):
            filesystem.move(
                spark, f"{staging_dir}/{partition}", f"{input_dir}/{partition}"
            )
        _run_jobs_to_completion(read_observation_stream(spark, input_dir), jobs)


def replay_files(
    lines: DataFrame, raw_folder: RawFolder, *jobs: StreamJob, num_deliveries: int = 3
) -> None:
    """Replay all lines into ``raw_folder`` as text files, never splitting a file across deliveries."""
    for delivery_id in range(num_deliveries):
        raw_folder.write(lines.filter(delivery_by_file(num_deliveries) == delivery_id))
        _run_jobs_to_completion(raw_folder.stream(), jobs)


def _run_jobs_to_completion(stream: DataFrame, jobs: tuple[StreamJob, ...]) -> None:
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job(stream))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
