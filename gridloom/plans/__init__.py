"""Built-in jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output take an optional ``output_dir``, which must not already exist. It defaults to
a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Every public function defined in this package's modules is a job."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.ispkg
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
