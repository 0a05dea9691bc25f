"""Neighbours and running counts in ordered groups without a window over a whole group.

A window ``partitionBy(group).orderBy(pos)`` sends every row of a group to one
task. When one group can hold a large share of all rows (the shared cluster's
steps, the never-ending task's log file), that task becomes the job. Here the
order is cut into chunks (fixed-size ranges of an integer position, or time
buckets): work inside a chunk uses a window over ``(group, chunk)``, bounded
by the chunk, and what crosses chunk boundaries comes from a window over one
summary row per non-empty chunk, which is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def _chunk(order_cols, chunk: int, chunk_expr: Column | None) -> Column:
    if chunk_expr is not None:
        return chunk_expr
    if len(order_cols) != 1:
        raise ValueError("several order columns need a chunk_expr")
    return F.floor(F.col(order_cols[0]) / F.lit(chunk))


def consecutive_pairs(df: DataFrame, group_cols, order_col, payload_cols, chunk: int = DEFAULT_CHUNK,
                      chunk_expr: Column | None = None) -> DataFrame:
    """Every pair of consecutive rows within each group, by ``order_col``.

    ``order_col`` is a column name or a list of names that together are
    unique within a group. Returns ``group_cols``, then ``prev_<c>`` and
    ``next_<c>`` for each order column and each payload column.
    ``chunk_expr`` replaces the default ``floor(order_col / chunk)``; it must
    be monotone in the order.
    """
    group_cols = list(group_cols)
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    cols = order_cols + [c for c in payload_cols if c not in order_cols]
    x = df.select(*group_cols, *cols).withColumn("_chunk", _chunk(order_cols, chunk, chunk_expr))

    w = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_cols)
    inner = x.select(*group_cols,
                     *[F.col(c).alias(f"prev_{c}") for c in cols],
                     *[F.lead(c).over(w).alias(f"next_{c}") for c in cols],
                     F.lead(F.lit(1)).over(w).alias("_has_next"))
    inner = inner.where(F.col("_has_next").isNotNull()).drop("_has_next")

    rec = F.struct(*[F.col(c) for c in cols])
    summary = x.groupBy(*group_cols, "_chunk").agg(F.min(rec).alias("_first"), F.max(rec).alias("_last"))
    ws = Window.partitionBy(*group_cols).orderBy("_chunk")
    cross = summary.select(*group_cols, F.col("_last").alias("_p"), F.lead("_first").over(ws).alias("_n"))
    cross = cross.where(F.col("_n").isNotNull()).select(
        *group_cols,
        *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in cols],
        *[F.col(f"_n.{c}").alias(f"next_{c}") for c in cols])
    return inner.unionByName(cross)


def running_count(df: DataFrame, group_cols, order_cols, flag_col: str, out_col: str,
                  chunk_expr: Column) -> DataFrame:
    """Add ``out_col``: the number of rows with ``flag_col`` true up to and including each row.

    Within a chunk a running sum; across chunks, the flagged rows of all
    earlier chunks, from a cumulative sum over per-chunk counts.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    x = df.withColumn("_chunk", chunk_expr).withColumn("_f", F.col(flag_col).cast("long"))
    per_chunk = x.groupBy(*group_cols, "_chunk").agg(F.sum("_f").alias("_cf"))
    wc = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_before", F.coalesce(F.sum("_cf").over(wc), F.lit(0))).drop("_cf")
    wr = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_run", F.sum("_f").over(wr)).join(per_chunk, group_cols + ["_chunk"])
    return x.withColumn(out_col, F.col("_before") + F.col("_run")).drop("_chunk", "_f", "_run", "_before")


def with_previous(df: DataFrame, group_cols, order_cols, value_col: str, n: int, out_col: str, chunk_expr: Column,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out_col``: the ``value_col`` of up to ``n`` rows before each row of its group, as an array.

    Rows are numbered first, with ``chunk_expr`` as in :func:`running_count`;
    ``order_cols`` must be unique within a group. Windows then run over
    stretches of ``chunk`` rows, each with a copy of the last ``n`` rows of the
    stretch before.
    """
    group_cols = list(group_cols)
    x = running_count(df.withColumn("_one", F.lit(True)), group_cols, order_cols, "_one", "_n", chunk_expr).drop("_one")
    own = F.floor((F.col("_n") - 1) / max(chunk, n))
    also = F.floor((F.col("_n") - 1 + n) / max(chunk, n))
    x = x.withColumn("_own", own).withColumn("_stretch", F.explode(F.sequence(own, also)))
    w = Window.partitionBy(*group_cols, "_stretch").orderBy("_n").rowsBetween(-n, -1)
    return (x.withColumn(out_col, F.collect_list(value_col).over(w)).where("_stretch = _own")
            .drop("_own", "_stretch", "_n"))
