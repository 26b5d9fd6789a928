import time

import pytest

from ledgerloom.plans.common import run_concurrently


def test_results_keep_the_order_of_steps():
    def step(value, delay):
        def run():
            time.sleep(delay)
            return value
        return run

    assert run_concurrently(step("a", 0.2), step("b", 0.0), step("c", 0.1)) == ["a", "b", "c"]


def test_steps_overlap():
    start = time.perf_counter()
    run_concurrently(*[lambda: time.sleep(0.5) for _ in range(4)])
    # Four half-second steps run side by side, not one after another.
    assert time.perf_counter() - start < 1.5


def test_a_failing_step_raises_after_all_steps_end():
    finished = []

    def fails():
        raise ValueError("step failed")

    def slow():
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ValueError, match="step failed"):
        run_concurrently(fails, slow)
    assert finished == ["slow"]
