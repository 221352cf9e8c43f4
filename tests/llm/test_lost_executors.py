"""Verify that jobs return the same results when executor shuffle output is repeatedly lost."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from faultsieve.llm import queries
from tests.llm.corpus import odd_documents, write_table
from tests.llm.test_embedding_dedup import make_near_duplicate_vectors
from tests.llm.test_prefix_trie import make_turn_rows
from tests.support import assert_rows_equal

JOBS = (
    corpus_pipeline.run,
    queries.conversation_trie,
    queries.corpus_manifest,
    queries.embedding_near_duplicates,
    queries.language_identification,
    queries.line_quality_scores,
    queries.masked_pseudo_likelihood,
    queries.shuffled_shards,
    queries.simple8b_token_files,
)


@contextmanager
def repeated_losses(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval grows exponentially so that jobs with any number of stages eventually complete.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    executor_id = context.env().executorId()

    def count_failed_tasks():
        return context.statusStore().executorSummary(executor_id).failedTasks()

    def drop_shuffle_outputs():
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            context.env().mapOutputTracker().removeOutputsOnExecutor(executor_id)
            interval_seconds *= 1.1

    initial_failures = count_failed_tasks()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert count_failed_tasks() > initial_failures, "no loss hit a running job"


def run_all_jobs(spark, data_dir):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in JOBS
        }


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("losses")
    write_table(directory, make_near_duplicate_vectors(), "embeddings")
    write_table(directory, make_turn_rows(), "conversations")
    write_table(directory, [(i, 1, int(i % 4 == 0)) for i in range(20)], "labels")
    data_dir = write_table(directory, odd_documents())
    baseline = run_all_jobs(spark, data_dir)
    with repeated_losses(spark):
        return baseline, run_all_jobs(spark, data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_by_shuffle_output_loss(outcomes, job):
    expected, actual = (futures[job].result() for futures in outcomes)
    assert expected.num_rows
    assert_rows_equal(actual, expected)
