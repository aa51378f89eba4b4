"""Concurrent execution of independent actions and streams, to keep the cluster utilized."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 1

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently. If any call fails, raise after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def await_all(
    queries: Iterable[StreamingQuery],
    on_poll: Callable[[StreamingQuery], object] | None = None,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``on_poll`` is called with each query every few seconds, and once more after it terminates.
    """
    active_queries = list(queries)

    def has_terminated(query: StreamingQuery) -> bool:
        try:
            return query.awaitTermination(_POLL_SECONDS)
        finally:
            if on_poll is not None:
                on_poll(query)

    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not has_terminated(query)
            ]
    finally:
        for query in active_queries:
            query.stop()
