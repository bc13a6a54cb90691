"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from upliftspark.queries import (
    evaluation,
    feature_review,
    features,
    inputs,
    monitoring,
    targeting,
    training,
    uplift,
)

_MODULES = (
    inputs,
    features,
    feature_review,
    training,
    evaluation,
    uplift,
    targeting,
    monitoring,
)


def collect_public_functions(
    modules: Iterable[ModuleType],
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = collect_public_functions(_MODULES)
