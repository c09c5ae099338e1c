"""Helpers for inspecting Spark physical plans and stage metrics."""

import contextlib
import io
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import scoped_settings


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan after adaptive execution."""
    df.collect()
    no_truncation_settings = {"spark.sql.maxMetadataStringLength": "10000"}
    with scoped_settings(df.sparkSession, no_truncation_settings):
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextlib.contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    attempts = map(
        status_store.lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())
