"""Independent Spark jobs at the same time, so that many small tables do not wait for one another."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def together(jobs: Iterable[Callable[[], object]], at_once: int = 8) -> list:
    """Runs all jobs and returns their results in order; the first failure is raised once the others have ended."""
    with ThreadPoolExecutor(at_once) as pool:
        started = [pool.submit(job) for job in jobs]
    return [job.result() for job in started]
