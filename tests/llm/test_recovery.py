"""Test the corpus jobs under large-cluster conditions: shuffle joins and executor failures."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from skyledger.llm import plans
from skyledger.operators import skew
from skyledger.session import scoped_settings
from tests.building import collect_row_counts

JOBS_BETWEEN_FAILURES = 7


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output every few jobs.

    The failure interval is measured in jobs rather than seconds so slow machines still make progress.
    """
    jvm_context = spark._jsc.sc()
    spark_env = jvm_context.env()
    scheduler = jvm_context.dagScheduler()
    stop_event = threading.Event()

    def inject_failures():
        next_failure_job = scheduler.numTotalJobs() + JOBS_BETWEEN_FAILURES
        while not stop_event.wait(0.002):
            if scheduler.numTotalJobs() >= next_failure_job:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                next_failure_job = scheduler.numTotalJobs() + JOBS_BETWEEN_FAILURES

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def get_retried_stages(spark):
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return {stage.stageId for stage in stages if stage.currentAttemptId > 0}


def test_results_are_unchanged_by_shuffle_loss_and_shuffle_joins(
    spark, sample_dir, monkeypatch
):
    def run_jobs():
        jobs = (corpus_pipeline.run, plans.nearest_embeddings, plans.archived_pages)
        return [collect_row_counts(job(spark, sample_dir)) for job in jobs]

    baseline_results = run_jobs()
    previously_retried_stages = get_retried_stages(spark)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with (
        scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        losing_shuffle_output(spark),
    ):
        assert run_jobs() == baseline_results
    assert get_retried_stages(spark) - previously_retried_stages
