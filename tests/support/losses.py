"""Simulate shuffle output loss in a local session, as caused by a worker failure on a cluster."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Notify the scheduler, once per job in the block, that the worker holding all shuffle files was removed."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> None:
        while not stop_event.wait(0.01):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                affected_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids
