"""Independent table writes submitted as concurrent Spark jobs.

One write of a small or heavily partitioned table keeps only a few task slots busy. Submitting the
writes of independent tables from a few driver threads lets Spark's scheduler run their tasks side by
side; each write is still an ordinary, fault-tolerant Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Writes in flight at once: enough to fill idle task slots, few enough not to crowd the scheduler.
MAX_CONCURRENT_WRITES = 4


def run_all(tasks: Iterable[Callable[[], T]], max_workers: int = MAX_CONCURRENT_WRITES) -> list[T]:
    """Run every task, at most ``max_workers`` at a time; re-raise the first failure after all end."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
