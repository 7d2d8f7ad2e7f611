"""Run many small checks concurrently, since each mostly waits for Spark to schedule its stages."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor


def run_in_background(
    check: Callable[[str], None], names: Iterable[str]
) -> Iterator[Callable[[str], None]]:
    """Fixture helper: submit a check per name and yield a function that awaits one, or runs it inline if queued."""
    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(check, name) for name in names}
    yield lambda name: check(name) if futures[name].cancel() else futures[name].result()
    pool.shutdown(cancel_futures=True)
