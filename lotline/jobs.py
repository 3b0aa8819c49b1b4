"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotline.plans import (
    annual,
    checks,
    cleaning,
    density,
    growth,
    layers,
    learning,
    locating,
    regions,
    trends,
    workbooks,
)
from lotline.streaming import permits, totals

_BATCH_MODULES = (
    workbooks,
    cleaning,
    locating,
    density,
    annual,
    regions,
    trends,
    growth,
    layers,
    checks,
    learning,
)


def _is_job(member: object) -> bool:
    """Check whether ``member`` is a function whose first parameters are ``spark`` and ``data_dir`` or ``store_dir``."""
    param_names = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return param_names[:2] in (["spark", "data_dir"], ["spark", "store_dir"])


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_BATCH_MODULES, permits, totals)
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
