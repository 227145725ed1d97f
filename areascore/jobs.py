"""Discovery of runnable jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from areascore import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from every module in the ``plans`` and ``streaming`` packages."""
    return get_module_jobs(
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )


def get_module_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return public functions defined in ``modules`` that take ``spark, data_dir`` first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
