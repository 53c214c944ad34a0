"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vecspark.jobs import (
    cells,
    compression,
    evaluation,
    exact_search,
    forests,
    graphs,
    matching,
    requests,
    scans,
    services,
    storage,
    streams,
    trees,
)

_JOB_MODULES = (
    storage,
    scans,
    exact_search,
    requests,
    matching,
    services,
    cells,
    trees,
    forests,
    graphs,
    compression,
    evaluation,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
