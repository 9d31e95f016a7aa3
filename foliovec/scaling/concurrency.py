"""Run independent Spark actions concurrently."""

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_preceding_writes: contextvars.ContextVar[list[Future]] = contextvars.ContextVar(
    "earlier_changes"
)


@contextmanager
def alongside(
    spark: SparkSession, action: Callable[..., object], *arguments
) -> Iterator[Future]:
    """Run `action(*arguments)` in a background thread so a small job does not idle the cluster.

    Exiting the `with` block waits for the action and propagates its exception, if any. The
    action's jobs inherit the caller's job group and scheduler pool.
    """
    thread_target = inheritable_thread_target(spark)(action)
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(contextvars.copy_context().run, thread_target, *arguments)
        yield future
    future.result()


def run_with_ordered_commits(
    spark: SparkSession, *writes: Callable[[], object]
) -> list:
    """Run `writes` to different tables concurrently, committing them in the given order.

    No write may read another's output. If one fails, no later write commits. Returns their
    results.
    """

    def run_write(predecessors: list[Future], write: Callable[[], object]) -> object:
        _preceding_writes.set(_preceding_writes.get([]) + predecessors)
        return write()

    futures: list[Future] = []
    with ExitStack() as stack:
        for write in writes:
            futures.append(
                stack.enter_context(alongside(spark, run_write, [*futures], write))
            )
    return [future.result() for future in futures]


def wait_for_preceding_writes() -> None:
    """Wait for earlier writes in `run_with_ordered_commits` and propagate any failure.

    Call this before committing a write.
    """
    for future in _preceding_writes.get([]):
        future.result()
