"""Simulate executor loss, to the extent possible in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

FIRST_PAUSE, PAUSE_GROWTH = 0.2, 1.5


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly report the only worker as lost, forcing the scheduler to discard and recompute its shuffle output.

    Failures are injected with exponential backoff so that every job eventually completes.
    """
    spark_context = spark._jsc.sc()
    stop_event = threading.Event()
    host = spark_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> int:
        n_failures = 0
        while not stop_event.wait(FIRST_PAUSE * PAUSE_GROWTH**n_failures):
            spark_context.dagScheduler().workerRemoved(
                "worker", host, "lost on purpose"
            )
            n_failures += 1
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()
