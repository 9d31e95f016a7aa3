"""End-to-end jobs over a folder of input tables, each a function of (spark, data_dir).

A job reads the tables it needs, runs the operators, and returns its result as a DataFrame. Inputs
are never modified: all output is written to a new folder under `spark.checkpoint.dir`.
To use custom output paths, call the operators directly.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_JOB_MODULES = (
    "intake",
    "pages",
    "ingest",
    "runs",
    "exports",
    "extraction",
    "collections",
    "reports",
    "search",
    "learning",
    "streams",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _JOB_MODULES
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
