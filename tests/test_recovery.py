"""Test that jobs produce the same results when shuffle output is lost during execution."""

import pytest

from reelworks.plans import billing, billing_sql, delivery, delivery_sql
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffles

JOBS = {
    billing.process_purchases: billing_sql.PROCESS_PURCHASES,
    delivery.server_peak_bandwidth: delivery_sql.SERVER_PEAK_BANDWIDTH,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffle_output_loss_does_not_change_results(spark, data, output, job):
    with losing_shuffles(spark):
        assert_matches_sql(job(spark, data, output), data, JOBS[job])


def test_shuffle_output_loss_reruns_completed_tasks(spark):
    n_runs = spark.sparkContext.accumulator(0)
    shuffled = (
        spark.sparkContext.parallelize([1], 1)
        .map(lambda key: (key, n_runs.add(1)))
        .partitionBy(1)
    )
    assert (shuffled.count(), shuffled.count(), n_runs.value) == (1, 1, 1)
    with losing_shuffles(spark):
        assert any(shuffled.count() and n_runs.value > 1 for _ in range(200))
