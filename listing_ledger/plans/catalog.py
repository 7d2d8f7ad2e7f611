"""Registry of all jobs by name, used by the CLI and by tools that run jobs in bulk."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from listing_ledger.plans import (
    fragments,
    growth,
    history,
    links,
    models,
    pages,
    quality,
    ratings,
    streams,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        history,
        pages,
        fragments,
        upkeep,
        quality,
        growth,
        ratings,
        links,
        streams,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
