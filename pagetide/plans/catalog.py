"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pagetide.plans import (
    activity,
    estimates,
    ingest,
    live,
    quality,
    reads,
    reports,
    tables,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        ingest,
        tables,
        upkeep,
        reports,
        reads,
        quality,
        activity,
        live,
        estimates,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
