"""Registry of end-to-end jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.plans import (
    assistant,
    daily,
    diagnosis,
    history,
    intake,
    learning,
    quality,
    screens,
    steps,
    streams,
    strict,
    upkeep,
)

_MODULES = (
    daily,
    steps,
    assistant,
    intake,
    upkeep,
    strict,
    diagnosis,
    quality,
    history,
    screens,
    streams,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
