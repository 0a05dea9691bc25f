"""Frequent items: keys that make up at least a given share of all rows, in one pass.

One global aggregate computes the row count and a frequent-items sketch
(Spark's ``approx_top_k``, a mergeable Misra-Gries style summary): each task
keeps a fixed-size map of candidate keys, and the per-task sketches are
merged once. Memory is bounded by ``max_tracked`` however many distinct keys
there are, and no per-key shuffle happens at all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Error bound of the frequent-items sketch, as a share of all rows, for a map of this size.
SKETCH_ERROR_FACTOR = 3.5
DEFAULT_TRACKED = 8192


def heavy_hitters(df: DataFrame, key: str, share: float, max_tracked: int = DEFAULT_TRACKED) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``, with approximate counts.

    With sketch error ``eps = 3.5 / max_tracked`` (as a share of all rows),
    keys are kept when their estimate reaches ``0.75 * share``: every key with
    at least ``share`` of the rows is kept, none with less than half of it,
    and each reported count is within ``eps`` of all rows of the truth.
    """
    eps = SKETCH_ERROR_FACTOR / max_tracked
    cutoff = 0.75 * share
    if eps >= share / 4:
        raise ValueError(f"max_tracked={max_tracked} is too small for share={share}")
    k = min(max_tracked, math.ceil(1 / (cutoff - eps)) + 1)  # keys that can reach the cutoff
    summary = df.agg(F.count(F.lit(1)).alias("_n"),
                     F.expr(f"approx_top_k(`{key}`, {k}, {max_tracked})").alias("_top"))
    items = summary.select("_n", F.explode("_top").alias("_t"))
    return (items.where(F.col("_t.count") >= F.col("_n") * F.lit(cutoff))
            .select(F.col("_t.item").alias(key), F.col("_t.count").alias("approx_count")))
