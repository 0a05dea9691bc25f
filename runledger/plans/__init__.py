"""The runnable jobs. Each is ``job(spark, root) -> DataFrame`` over the tables under ``root``.

:func:`catalog` lists them by name (used by the command line); :func:`reference_sql`
gives, for the jobs whose result plain SQL can state, that statement.
"""

from __future__ import annotations

import importlib

# Modules holding jobs, in the order the catalog lists them.
JOB_MODULES = ["status_jobs", "cluster_jobs", "attempt_jobs", "run_jobs", "script_jobs",
               "log_jobs", "stream_jobs", "integrity_jobs"]


def _modules():
    return [importlib.import_module(f"runledger.plans.{m}") for m in JOB_MODULES]


def catalog() -> dict:
    """Job name -> function, for every job a module lists in its ``JOBS``."""
    out = {}
    for mod in _modules():
        for name in getattr(mod, "JOBS", ()):
            out[name] = getattr(mod, name)
    return out


def reference_sql() -> dict:
    """Job name -> SQL stating its result, where one exists (``<NAME>_SQL`` constants)."""
    out = {}
    for mod in _modules():
        for name in getattr(mod, "JOBS", ()):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql:
                out[name] = sql
    return out
