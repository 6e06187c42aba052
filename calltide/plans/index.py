"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from calltide.plans import (
    detection,
    ingestion,
    investigation,
    rehearsal,
    reports,
    sentiment,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every plan whose only required parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: plan
        for module in (
            sentiment,
            ingestion,
            detection,
            reports,
            investigation,
            streams,
            rehearsal,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and _get_required_parameters(plan) == ["spark", "folder"]
    }


def _get_required_parameters(plan: Callable) -> list[str]:
    parameters = inspect.signature(plan).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
