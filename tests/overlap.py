"""Run parametrized test cases concurrently, since they mostly wait on query planning, not CPU."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def run_cases_concurrently(
    request, run_case: Callable[[str], None], **param_filter
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` for the ``name`` parameter of each selected test using the fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    param_sets = (item.callspec.params for item in test_items)
    names = [
        params["name"]
        for params in param_sets
        if param_filter.items() <= params.items()
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)
