"""Test that concurrent steps inherit local properties and all finish before an error is raised."""

import threading
import time

import pytest

from estatebook.session import run_concurrently


def test_steps_run_concurrently_and_inherit_job_description(spark):
    barrier = threading.Barrier(2, timeout=60)

    def step():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, step, step) == ["nightly", "nightly"]
    finally:
        spark.sparkContext.setJobDescription(None)


def test_raises_error_only_after_other_steps_finish(spark):
    finished = threading.Event()

    def slow_step():
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert finished.is_set()
