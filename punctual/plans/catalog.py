"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from punctual.plans import (
    audits,
    datasets,
    features,
    feeds,
    flows,
    forecasts,
    grid,
    maps,
    models,
    network,
    promotions,
    refresh,
    reports,
    risk,
    sites,
    stored_runs,
    streams,
    weather,
)

_MODULES = (
    feeds,
    weather,
    features,
    network,
    audits,
    risk,
    grid,
    datasets,
    models,
    promotions,
    maps,
    sites,
    reports,
    stored_runs,
    flows,
    forecasts,
    streams,
    refresh,
)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if _is_job(job) and job.__module__ == module.__name__ and not name.startswith("_")
}
