"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from logfold.jobs import (
    cloudtrail_panels,
    details,
    exports,
    families,
    firewall_panels,
    integrations,
    investigations,
    quality,
    replays,
    rollups,
    streams,
    tables,
    upkeep,
    vpc_panels,
    waf_panels,
)

_JOB_MODULES = (
    tables,
    exports,
    details,
    rollups,
    streams,
    replays,
    families,
    upkeep,
    vpc_panels,
    cloudtrail_panels,
    waf_panels,
    firewall_panels,
    integrations,
    quality,
    investigations,
)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's functions whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        if [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = function
    return jobs


JOBS = {
    name: job for module in _JOB_MODULES for name, job in _discover_jobs(module).items()
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
