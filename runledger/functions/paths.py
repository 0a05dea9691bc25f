"""Store keys, object URIs, staged paths and run names for Spark jobs.

A job script is kept in the object store under ``<prefix>/<key>`` (an absolute
key is kept as it is), copied to ``<stage_dir>/<base name>`` on the cluster, and
each cluster launch is named ``<name_prefix><created_at>`` with its logs under
``<root>/logs/<run name>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def store_key(key: Column, prefix: str = "tasks") -> Column:
    return F.when(key.startswith("/"), key).otherwise(F.concat(F.lit(prefix + "/"), key))


def object_uri(root: str, key: Column) -> Column:
    return F.concat(F.lit(root.rstrip("/") + "/"), key)


def staged_path(key: Column, stage_dir: str = "/home/hadoop") -> Column:
    """Only the base name survives staging, so ``a/x.py`` and ``b/x.py`` collide."""
    return F.concat(F.lit(stage_dir.rstrip("/") + "/"), F.substring_index(key, "/", -1))


def run_name(created_at: Column, name_prefix: str = "run-") -> Column:
    """``name_prefix`` + ``yyyy-MM-dd_HH:mm:ss`` and ``.SSSSSS`` unless the microseconds are zero."""
    micros = F.pmod(F.unix_micros(created_at), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.lit(name_prefix), F.date_format(created_at, "yyyy-MM-dd_HH:mm:ss"), frac)


def log_uri(root: str, name: Column) -> Column:
    return F.concat(F.lit(root.rstrip("/") + "/logs/"), name)


def with_object_paths(df, root: str, prefix: str = "tasks", stage_dir: str = "/home/hadoop",
                      name_prefix: str = "run-", key_col: str = "key", created_col: str = "created_at"):
    """Add ``store_key``, ``uri``, ``staged_path``, ``run_name`` and ``log_uri`` from a job key and launch time."""
    sk = store_key(F.col(key_col), prefix)
    rn = run_name(F.col(created_col), name_prefix)
    return df.withColumns({"store_key": sk, "uri": object_uri(root, sk),
                           "staged_path": staged_path(F.col(key_col), stage_dir), "run_name": rn,
                           "log_uri": log_uri(root, rn)})
