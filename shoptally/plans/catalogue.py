"""Discover the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptally.plans import (
    audits,
    behaviour,
    facts,
    intake,
    log,
    models,
    monitoring,
    products,
    rankings,
    rollups,
    streams,
)

_JOB_MODULES = (
    intake,
    log,
    facts,
    rollups,
    rankings,
    monitoring,
    behaviour,
    products,
    audits,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose signatures start with ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
