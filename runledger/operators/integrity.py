"""Referential integrity: rows whose reference points at nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_count(name: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                 skip_nulls: bool = False) -> DataFrame:
    """One row ``(check, n_rows)``: rows of ``child`` whose ``child_col`` is absent from ``parent``.

    An anti-join against the parent's keys; rows count as stored. With
    ``skip_nulls`` a null reference is not an orphan (an optional link).
    """
    c = child.select(F.col(child_col).alias("_ref"))
    if skip_nulls:
        c = c.where(F.col("_ref").isNotNull())
    keys = parent.select(F.col(parent_col).alias("_ref"))
    orphans = c.join(keys, "_ref", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("check"), "n_rows")


def orphan_report(checks) -> DataFrame:
    """All checks, one row each, zero counts included: ``checks`` are :func:`orphan_count` argument tuples."""
    return reduce(DataFrame.unionByName, [orphan_count(*c) for c in checks])
