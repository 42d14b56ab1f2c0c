"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public function in `plans` and `streaming` that takes `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if is_public and list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
