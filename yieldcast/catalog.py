"""Job registry. Run this module to print the job list as Markdown."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import groupby
from types import ModuleType

from pyspark.sql import DataFrame

from yieldcast import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public ``(spark, input_dir, ...)`` functions in definition order."""
    members = [
        m
        for m in inspect.getmembers(module, _is_job)
        if inspect.getmodule(m[1]) is module
    ]
    return dict(sorted(members, key=lambda member: member[1].__code__.co_firstlineno))


def jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(importlib.import_module(module.name))
    return registry


def get_doc_summary(obj: object) -> str:
    """Return the first line of a job or module docstring."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "`")


def options(job: Job) -> list[str]:
    """Return a job's option names, i.e. its keyword-only parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def uses_output(job: Job) -> bool:
    """Return whether a job reads from or writes to an output directory."""
    return "output_dir" in inspect.signature(job).parameters


def render_markdown() -> str:
    """Render the job list as Markdown, with one table per module."""
    lines = [
        "# Jobs",
        "",
        "Printed by `python -m yieldcast.catalog`. Docstrings have the details.",
    ]
    for module, module_jobs in groupby(jobs().values(), key=inspect.getmodule):
        lines += ["", f"## `{module.__name__}`", "", get_doc_summary(module), ""]
        lines += ["| Job | What it does | Options |", "| --- | --- | --- |"]
        for job in module_jobs:
            option_names = ", ".join(f"`{name}`" for name in options(job))
            lines.append(
                f"| `{job.__name__}` | {get_doc_summary(job)} | {option_names} |"
            )
    return "\n".join(lines)


if __name__ == "__main__":
    print(render_markdown())
