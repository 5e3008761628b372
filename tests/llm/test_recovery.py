"""Losing an executor also loses its shuffle output, so every result must be recomputable from stored tables."""

from functools import partial

import corpus_pipeline
from brandweave.llm import queries
from brandweave.workspace import run_concurrently
from tests.support import bag

SHUFFLING_JOBS = (
    queries.simhash_groups,
    queries.url_verdicts,
    queries.source_mix,
    queries.exact_copies,
    queries.benchmark_leaks,
    corpus_pipeline.run,
)


def lose_shuffle_output(spark):
    """Unregister all shuffle map outputs to simulate executor loss, and return the number removed."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    statuses = tracker.shuffleStatuses().values().toList().iterator()
    num_removed = 0
    while statuses.hasNext():
        status = statuses.next()
        num_removed += status.numAvailableMapOutputs()
        status.removeOutputsOnExecutor(spark.sparkContext._jsc.sc().env().executorId())
    tracker.incrementEpoch()
    return num_removed


def test_results_are_unchanged_after_shuffle_output_loss(spark, odd):
    result_dfs = run_concurrently(
        spark, *(partial(job, spark, odd) for job in SHUFFLING_JOBS)
    )

    def collect_results():
        return list(
            map(bag, run_concurrently(spark, *(df.collect for df in result_dfs)))
        )

    baseline = collect_results()
    assert all(baseline) and lose_shuffle_output(spark)
    assert collect_results() == baseline
    assert lose_shuffle_output(spark), "the map tasks must have run again"
