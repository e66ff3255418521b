"""Running independent loads as concurrent Spark jobs from one session.

The product, state and flags dimensions do not depend on each other, so
their jobs can share the cluster instead of waiting in turn.  Threads are
PySpark's inheritable threads, so the job group, description and scheduler
pool of the caller apply to every job they start.  Each task publishes its
own table; the first failure is raised after all tasks end.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import InheritableThread


def run_together(*tasks: Callable[[], Any]) -> list[Any]:
    """Run ``tasks`` in threads of the calling process and return their results in order."""
    results: list[Any] = [None] * len(tasks)
    errors: list[BaseException | None] = [None] * len(tasks)

    def run(index: int, task: Callable[[], Any]) -> None:
        try:
            results[index] = task()
        except BaseException as error:
            errors[index] = error

    threads = [InheritableThread(target=run, args=(i, t)) for i, t in enumerate(tasks)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    for error in errors:
        if error is not None:
            raise error
    return results
