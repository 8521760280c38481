"""Job discovery. A job is a public function under `plans` or `streaming` that takes `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from holdfast import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the independent DuckDB reference query stored next to the job's module, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
