"""Every job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from tiffin.jobs import Job, delivery, estimates, loyalty, standing, streams, tables

_MODULES = (loyalty, delivery, tables, estimates, standing, streams)


def _is_job(value) -> bool:
    if not callable(value) or isinstance(value, type):
        return False
    try:
        signature = inspect.signature(value, follow_wrapped=False)
    except (TypeError, ValueError):
        return False
    return list(signature.parameters) == ["spark", "data_dir"] and signature.return_annotation in ("DataFrame", DataFrame)


def all_jobs() -> dict[str, Job]:
    """``{name: job}`` for every ``(spark, data_dir)`` job in :mod:`tiffin.jobs`."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if not name.startswith("_") and _is_job(value):
                found[name] = value
    return dict(sorted(found.items()))
